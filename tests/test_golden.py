"""The three-delivery scenario end to end: loads, refreshes, standings and
scores, with the row counts and standings worked out by hand."""

import pytest

from paddock.feeds import (CALCULATED_RACE_RESULTS_TABLE, CONSTRUCTOR_STANDINGS_TABLE,
                           DRIVER_STANDINGS_TABLE, RACE_RESULTS_TABLE, RESULTS_TABLE)
from paddock.lakehouse import Lakehouse
from paddock.plans import control, presentation
from paddock.plans.audits import scored_rows_per_delivery
from paddock.plans.catch_up import catch_up
from paddock.plans.ingest import load_delivery
from paddock.plans.presentation import refresh_presentation_layer

from golden import DATES, golden_feeds


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("golden")))
    feeds = golden_feeds(spark)
    counts = []
    for d in DATES:
        load_delivery(lake, feeds, d)
        refresh_presentation_layer(lake, d)
        counts.append(tuple(lake.table(t).count() for t in (
            RESULTS_TABLE, RACE_RESULTS_TABLE, CALCULATED_RACE_RESULTS_TABLE)))
    lake.counts = counts
    return lake


def test_row_counts_after_each_delivery(lake):
    assert lake.counts == [(9, 8, 6), (12, 11, 9), (13, 12, 10)]


def test_rebuild_clears_the_stale_score(lake):
    assert presentation.rebuilt_scores(lake).count() == 9
    log = {r.file_date: (r.batch_rows, r.table_rows, r.rebuild_rows)
           for r in scored_rows_per_delivery(lake, golden_feeds(lake.spark)).collect()}
    assert log == {DATES[0]: (6, 6, 6), DATES[1]: (3, 9, 9), DATES[2]: (2, 10, 9)}


def test_standings_read_only_partitions_with_their_seasons(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "ranges"), race_bucket_width=1)
    for d in DATES[:2]:
        load_delivery(lake, golden_feeds(spark), d)
        refresh_presentation_layer(lake, d)
    assert presentation.touched_seasons(lake, DATES[1]) == [2021]
    rows = presentation.season_rows(lake, [2021])
    assert {r.race_id for r in rows.collect()} == {3}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "race_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_driver_standings_with_ties(lake):
    got = {(r.race_year, r.driver_name): (r.total_points, r.wins, r.rank)
           for r in lake.table(DRIVER_STANDINGS_TABLE).read().collect()}
    assert got == {
        (2020, "First1 Last1"): (16.0, 1, 1), (2020, "First2 Last2"): (16.0, 1, 1),
        (2020, "First3 Last3"): (5.5, 0, 3), (2020, "First4 Last4"): (0.0, 0, 4),
        (2021, "First2 Last2"): (25.0, 1, 1), (2021, "First4 Last4"): (25.0, 0, 2),
        (2021, "First3 Last3"): (15.0, 0, 3), (2021, "First1 Last1"): (0.0, 0, 4),
    }


def test_constructor_standings(lake):
    got = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
           for r in lake.table(CONSTRUCTOR_STANDINGS_TABLE).read().collect()}
    assert got == {(2020, "Alpha"): (32.0, 2, 1), (2020, "Beta"): (5.5, 0, 2),
                   (2021, "Beta"): (40.0, 0, 1), (2021, "Alpha"): (25.0, 1, 2)}


def test_score_merge_updates_only_listed_columns(lake):
    rows = {(r.driver_id, r.race_id): r for r in
            lake.table(CALCULATED_RACE_RESULTS_TABLE).read().collect()}
    stale = rows[(1, 3)]            # corrected to no position: keeps its old score
    assert (stale.position, stale.calculated_points, stale.updated_date) == (1, 10, None)
    moved = rows[(2, 3)]            # matched again: position and score change
    assert (moved.position, moved.points, moved.calculated_points) == (1, 25.0, 10)
    assert moved.updated_date is not None
    assert rows[(4, 3)].updated_date is None


def test_half_points_survive(lake):
    pts = {r.result_id: r.points for r in lake.table(RESULTS_TABLE).read().collect()}
    assert pts[3] == 4.5


def test_interrupted_delivery_is_redone_whole(spark, tmp_path, lake):
    feeds = golden_feeds(spark)
    fresh = Lakehouse(spark, str(tmp_path))
    load_delivery(fresh, feeds, DATES[0])
    refresh_presentation_layer(fresh, DATES[0])
    control.record_applied(fresh, DATES[0], 1)
    load_delivery(fresh, feeds, DATES[1])       # stopped before its refresh
    record = catch_up(fresh, feeds)
    assert sorted((r.file_date, r.seq) for r in record.collect()) == \
        [(DATES[0], 1), (DATES[1], 2), (DATES[2], 3)]
    for spec in (RESULTS_TABLE, RACE_RESULTS_TABLE, DRIVER_STANDINGS_TABLE,
                 CONSTRUCTOR_STANDINGS_TABLE, CALCULATED_RACE_RESULTS_TABLE):
        cols = [c for c in spec.columns if c not in ("ingestion_date", "created_date",
                                                     "updated_date")]
        a = sorted(map(tuple, fresh.table(spec).read().select(*cols).collect()), key=str)
        b = sorted(map(tuple, lake.table(spec).read().select(*cols).collect()), key=str)
        assert a == b, spec.name
    def nulls(lk):
        return sorted((r.driver_id, r.race_id, r.updated_date is None)
                      for r in lk.table(CALCULATED_RACE_RESULTS_TABLE).read().collect())
    assert nulls(fresh) == nulls(lake)
    # nothing new: a second run changes nothing
    before = fresh.table(RESULTS_TABLE).read().select("ingestion_date").distinct().collect()
    catch_up(fresh, feeds)
    assert fresh.table(RESULTS_TABLE).read().select("ingestion_date").distinct().collect() \
        == before
