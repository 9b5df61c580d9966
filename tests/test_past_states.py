"""Earlier states of the presentation tables, and feeds that run ahead of others."""

import pytest
from pyspark.sql import functions as F

from golden import DATES, golden_feeds
from paddock.feeds import (DRIVER_STANDINGS_TABLE, FEEDS, LAP_TIMES_TABLE, PRESENTATION_TABLES,
                           RACE_RESULTS_TABLE)
from paddock.lakehouse import Lakehouse
from paddock.plans.catch_up import catch_up, catch_up_feed, catch_up_presentation
from paddock.plans.ingest import LoadError
from paddock.plans.presentation import driver_standings_of
from paddock.plans.restate import as_of, standing_at
from paddock.sources.feeds import FrameFeeds


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_feed_runs_ahead_and_earlier_states_stay_readable(spark, tmp_path):
    source = golden_feeds(spark)
    laps = spark.createDataFrame([(1, 1, lap, 1, "1:30.000", 90000, d) for lap, d in enumerate(DATES, 1)],
                                 source.feed("lap_times").schema)
    source = FrameFeeds(source.frames | {"lap_times": laps})
    circuits = source.feed("circuits")
    clashing = FrameFeeds(source.frames | {
        "circuits": circuits.union(circuits.withColumn("name", F.lit("Another Park")))})
    lake = Lakehouse(spark, str(tmp_path))
    catch_up_feed(lake, clashing, "lap_times")
    ahead = rows(lake.table(LAP_TIMES_TABLE).read())
    assert len(ahead) == 3
    with pytest.raises(LoadError):
        catch_up(lake, clashing)
    with pytest.raises(ValueError):
        catch_up_feed(lake, source, "results")

    first = FrameFeeds({f: df.where(F.col("file_date") <= DATES[1]) for f, df in source.frames.items()})
    catch_up(lake, first)
    then = {spec: rows(lake.table(spec).read()) for spec in PRESENTATION_TABLES}
    catch_up(lake, source)
    assert rows(lake.table(LAP_TIMES_TABLE).read()) == ahead  # load times too: not loaded again
    for spec in PRESENTATION_TABLES:
        table = lake.table(spec)
        assert rows(as_of(table, DATES[1])) == rows(as_of(table, "2021-04-01")) == then[spec]
        assert rows(as_of(table, DATES[2])) == rows(table.read()) != then[spec]
        assert rows(as_of(table, "2020-01-01")) == []
    stood = standing_at(lake.table(DRIVER_STANDINGS_TABLE), list(DATES))
    assert rows(stood.where(F.col("as_of") == DATES[1]).drop("as_of")) == then[DRIVER_STANDINGS_TABLE]


def test_the_presentation_layer_needs_no_laps(spark, tmp_path):
    source = golden_feeds(spark)
    whole, early = (Lakehouse(spark, str(tmp_path / n), database_prefix=f"{n}_") for n in ("whole", "early"))
    catch_up(whole, source)
    catch_up_presentation(early, source)
    assert not early.table(FEEDS["lap_times"].table).exists()

    def same(specs):
        for spec in specs:
            here, there = (sorted(map(str, lake.table(spec).read().drop(
                "created_date", "updated_date", "ingestion_date").collect())) for lake in (early, whole))
            assert here == there, spec.name

    same(PRESENTATION_TABLES)
    catch_up(early, source)
    same([*PRESENTATION_TABLES, *(feed.table for feed in FEEDS.values())])


def test_a_presentation_table_waits_for_no_other(spark, tmp_path):
    source = golden_feeds(spark)
    first = FrameFeeds({f: df.where(F.col("file_date") == DATES[0]) for f, df in source.frames.items()})
    lake = Lakehouse(spark, str(tmp_path), database_prefix="standings_only_")
    catch_up_presentation(lake, first, table="driver_standings")
    made = [spec for spec in PRESENTATION_TABLES if lake.table(spec).exists()]
    assert made == [RACE_RESULTS_TABLE, DRIVER_STANDINGS_TABLE]
    results, standings = (lake.table(spec).read() for spec in made)
    assert rows(standings) == rows(driver_standings_of(results)) != []
