"""Nothing delivered is lost: replaced files, deliveries in parts, corrected
seasons, and runs that stop halfway."""

import shutil

import pytest
from pyspark.sql import functions as F

from golden import DATES, golden_feeds
from paddock.feeds import CALCULATED_RACE_RESULTS_TABLE, FEED_ORDER, PRESENTATION_TABLES, RACE_RESULTS_TABLE
from paddock.lakehouse import Lakehouse, Table
from paddock.plans import presentation, reports, seasons
from paddock.plans.catch_up import catch_up
from paddock.plans.ingest import load_delivery, processed
from paddock.sources.feeds import FrameFeeds
from paddock.streaming.deliveries import apply_micro_batch


def rows_of(table):
    return sorted(map(str, table.read().drop("created_date", "updated_date", "ingestion_date").collect()))


def test_a_delivery_in_two_parts_is_stored_whole(spark, scratch):
    lake = Lakehouse(spark, scratch, database_prefix="parts_")
    lake.create_layers()
    rows = golden_feeds(spark).feed("results").where(F.col("file_date") == DATES[0])
    first, second = rows.where("raceId = 1"), rows.where("raceId = 2")
    apply_micro_batch(lake, "results", first, "feed", "a#0")
    apply_micro_batch(lake, "results", second, "feed", "a#1")
    apply_micro_batch(lake, "results", second, "feed", "a#1")
    assert processed(lake, "results").count() == 9
    with pytest.raises(ValueError, match="different results"):
        apply_micro_batch(lake, "results", first.withColumn("resultId", F.col("resultId") + 100), "feed", "a#2")


def test_a_corrected_season_leaves_one_row_per_key(spark, scratch):
    source = golden_feeds(spark)
    moved = source.feed("races").withColumn("year", F.when(
        (F.col("raceId") == 3) & (F.col("file_date") == DATES[2]), 2022).otherwise(F.col("year")))
    feeds = {f: source.feed(f) for f in FEED_ORDER} | {"races": moved}
    lake = Lakehouse(spark, scratch, database_prefix="season_")
    catch_up(lake, FrameFeeds(feeds))
    for spec in (RACE_RESULTS_TABLE, CALCULATED_RACE_RESULTS_TABLE):
        stored = lake.table(spec).read()
        assert stored.count() == stored.select("driver_id", "race_id").distinct().count() > 0


def test_a_run_stopped_while_partitions_are_replaced_loses_nothing(spark, tmp_path, monkeypatch):
    source = golden_feeds(spark)
    whole = Lakehouse(spark, str(tmp_path / "whole"), database_prefix="whole_")
    catch_up(whole, source)
    lake = Lakehouse(spark, str(tmp_path / "stopped"), database_prefix="stopped_")
    replace, calls = Table._replace_from_stage, []

    def stop_once(table):
        if table.spec.name == "results" and not calls and table.count() > 9:
            calls.append(1)
            # made-up damage: the old partition is gone, the new one isn't there yet
            for part in (tmp_path / "stopped/processed/results").glob("race_bucket=*"):
                shutil.rmtree(part)
            raise RuntimeError("stopped")
        replace(table)

    monkeypatch.setattr(Table, "_replace_from_stage", stop_once)
    with pytest.raises(Exception, match="stopped"):
        catch_up(lake, source)
    catch_up(lake, source)
    assert calls
    for spec in PRESENTATION_TABLES:
        assert rows_of(lake.table(spec)) == rows_of(whole.table(spec))


def test_a_failed_refresh_ends_there(spark, scratch, monkeypatch):
    lake = Lakehouse(spark, scratch, database_prefix="fail_")
    load_delivery(lake, golden_feeds(spark), DATES[0], "feed")

    def fail(*_):
        raise RuntimeError("no")

    steps = [(n, fail if n == "driver_standings" else s) for n, s in presentation.PRESENTATION_STEPS]
    monkeypatch.setattr(presentation, "PRESENTATION_STEPS", tuple(steps))
    with pytest.raises(presentation.RefreshError, match="driver_standings"):
        presentation.refresh_presentation_layer(lake, DATES[0])
    assert [lake.table(s).exists() for s in PRESENTATION_TABLES] == [True, False, False, False]


def test_first_win_and_open_spans(spark):
    wins = spark.createDataFrame([(1, 1, None, 1), (1, 2, "2000-05-01", 1)],
                                 "driver_id long, race_id long, d string, position int"
                                 ).withColumn("race_date", F.to_date("d"))
    born = spark.createDataFrame([(1, "1970-06-01")], "driver_id long, b string").select(
        "driver_id", F.to_date("b").alias("birth_date"))
    row = seasons.driver_age_at_first_win(wins, born).first()
    assert (row.first_win_race, row.age_years) == (2, 29)
    scored = spark.createDataFrame([("A", 2000, 5), ("A", 2010, 7)],
                                   "driver_name string, race_year int, calculated_points int")
    for span, points in (((2005, None), 7), ((None, 2005), 5), ((None, None), 12)):
        assert reports.dominance_groups(scored, "driver_name", 1, *span).first().total_points == points
