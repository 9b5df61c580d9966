"""Several deliveries applied at once to tables that don't exist yet."""

import pytest
from pyspark.sql import functions as F

from golden import DATES, golden_feeds
from paddock.feeds import CALCULATED_RACE_RESULTS_TABLE, FEEDS, PRESENTATION_TABLES, RESULTS_TABLE
from paddock.lakehouse import Lakehouse, Table
from paddock.plans import control
from paddock.plans.catch_up import catch_up_feed, catch_up_presentation
from paddock.plans.ingest import LoadError, load_delivery
from paddock.plans.presentation import refresh_presentation_layer
from paddock.sources.feeds import FrameFeeds

TIMES = ("created_date", "updated_date", "ingestion_date")


def rows(df):
    return sorted(map(str, df.select(*sorted(set(df.columns) - set(TIMES))).collect()))


def test_it_ends_as_one_delivery_after_another_but_writes_tables_once(spark, tmp_path, monkeypatch):
    source = golden_feeds(spark)
    single, together = (Lakehouse(spark, str(tmp_path / n), database_prefix=f"{n}_") for n in ("single", "together"))
    needed = ("circuits", "races", "constructors", "drivers", "results")
    for file_date in DATES:
        load_delivery(single, source, file_date, only=needed)
        refresh_presentation_layer(single, file_date)

    written, overwrite = [], Table.overwrite
    monkeypatch.setattr(Table, "overwrite", lambda table, *a, **k: (
        written.append(table.spec.name), overwrite(table, *a, **k)))
    monkeypatch.setattr(Table, "overwrite_partitions", lambda table, _: pytest.fail(f"{table.spec.name} rewritten"))
    catch_up_presentation(together, source)
    assert sorted(written) == sorted([*needed, *(spec.name for spec in PRESENTATION_TABLES)])

    for spec in (*(FEEDS[feed].table for feed in needed), *PRESENTATION_TABLES):
        assert rows(together.table(spec).read()) == rows(single.table(spec).read()), spec.name
    for spec in (RESULTS_TABLE, *PRESENTATION_TABLES):
        kept = [lake.table(spec).read_versions().select(*spec.key, "delivery") for lake in (together, single)]
        assert rows(kept[0]) == rows(kept[1]) != [], spec.name
    for log in ("feed_loads", "refresh_log", "results_change_log", "results_change_log_done"):
        assert rows(control.read_log(together, log)) == rows(control.read_log(single, log)) != [], log
    scored = [lake.table(CALCULATED_RACE_RESULTS_TABLE).read_stored().select(
        "driver_id", "race_id", "inserted_by", F.isnull("updated_date").alias("new")) for lake in (together, single)]
    assert rows(scored[0]) == rows(scored[1])


def test_deliveries_before_a_bad_one_are_loaded(spark, tmp_path):
    laps = [(1, 1, 1, 1, "1:30.000", 90000, DATES[0]), (1, 1, 2, 1, "1:31.000", 91000, DATES[1]),
            (1, 1, 2, 1, "1:32.000", 92000, DATES[1]), (1, 1, 3, 1, "1:33.000", 93000, DATES[2])]
    source = golden_feeds(spark)
    source = FrameFeeds(source.frames | {"lap_times": spark.createDataFrame(laps, source.feed("lap_times").schema)})
    lake = Lakehouse(spark, str(tmp_path), database_prefix="bad_")
    with pytest.raises(LoadError, match=DATES[1]):
        catch_up_feed(lake, source, "lap_times")
    assert [r.lap for r in lake.table(FEEDS["lap_times"].table).read().collect()] == [1]
