"""Plan checks: filters reach the scan, season reads prune partitions, the
top-k per season is limited before its shuffle, and no job evaluates rows in
Python."""

import pytest
from pyspark.sql import functions as F

from paddock.feeds import DRIVER_STANDINGS_TABLE, RACE_RESULTS_TABLE
from paddock.lakehouse import Lakehouse
from paddock.plans import audits, laps, presentation, reports, seasons
from paddock.plans.ingest import load_delivery, processed
from paddock.plans.presentation import refresh_presentation_layer

from golden import DATES, golden_feeds


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("plans")))
    feeds = golden_feeds(spark)
    load_delivery(lake, feeds, DATES[0])
    refresh_presentation_layer(lake, DATES[0])
    return lake


def test_delivery_filter_reaches_the_results_scan(lake):
    plan = plan_of(presentation.race_results_source(lake, DATES[0]))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan


def test_season_reads_prune_partitions(lake):
    rows = lake.table(DRIVER_STANDINGS_TABLE).read().where(F.col("race_year").isin([2020]))
    plan = plan_of(rows)
    assert "PartitionFilters: [isnotnull(race_year" in plan and "race_year" in plan


def test_season_filter_reaches_the_race_results_scan(lake):
    rows = lake.table(RACE_RESULTS_TABLE).read().where(F.col("race_year").isin([2020]))
    assert "PushedFilters: [IsNotNull(race_year), EqualTo(race_year,2020)" in plan_of(
        presentation.driver_standings_of(rows))


def test_top_k_per_season_is_limited_before_the_shuffle(lake):
    plan = plan_of(laps.fastest_pit_stops_by_season(processed(lake, "pit_stops"),
                                                    processed(lake, "races")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(lake):
    plan = plan_of(laps.lap_time_stats(processed(lake, "lap_times")))
    assert "ReadSchema: struct<race_id:bigint,driver_id:bigint,milliseconds:int>" in plan


def test_no_python_evaluation(lake):
    rr = lake.table(RACE_RESULTS_TABLE).read()
    lap = processed(lake, "lap_times")
    frames = [seasons.championship_leader_by_race(rr), seasons.driver_career_summary(rr),
              seasons.qualifying_gap_to_pole(processed(lake, "qualifying")),
              laps.stints(lap, processed(lake, "pit_stops")), laps.slow_laps(lap),
              laps.gap_to_leader_by_lap(lap),
              reports.top_driver_seasons(presentation.rebuilt_scores(lake))]
    for df in frames:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_a_feed_is_shuffled_once_to_be_profiled(spark):
    rows = [(1, 7, 3, "a"), (1, 7, 3, "a"), (1, 7, 3, "b"), (1, None, 1, "a"), (2, 7, 1, "a")]
    stops = spark.createDataFrame([(*row, "d1") for row in rows],
                                  "raceId long, driverId long, stop int, time string, file_date string")
    profile = audits.delivery_profile("pit_stops", stops)
    plan = plan_of(profile)
    assert plan.count("Exchange hashpartitioning") == 2  # rows by key, then sums by delivery
    assert [tuple(row) for row in profile.collect()] == [("d1", "pit_stops", 5, 1, 1, 1)]
