"""Reports and audits on small made-up rows: ties, a missing name, and groups on
both sides of each threshold."""

import datetime
import random
from collections import defaultdict

import pytest

from paddock.plans import audits, laps, reports, seasons

from test_laps import LAPS, made_up_laps


def made_up_scores():
    rnd = random.Random(4)
    rows = [(2010 + i % 3, name, "team " + (name or "?")[0], rnd.randint(1, 10))
            for name, n in (("ann", 12), ("bob", 9), ("cid", 5), (None, 8), ("dot", 4)) for i in range(n)]
    # equal averages and totals, and one average at the edge of a band
    return rows + [(2012, name, "team e", p) for name in ("eve", "eli") for p in (10, 9, 9, 10, 9)] \
        + [(2011, "flo", "team f", 5)] * 5


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(made_up_scores(), "race_year INT, driver_name STRING, "
                                                   "team_name STRING, calculated_points INT")


def figures(column, least, years=range(2000, 2100)):
    points = defaultdict(list)
    for row in made_up_scores():
        if row[0] in years:
            points[row[column]].append(row[3])
    return {name: (len(p), sum(p), sum(p) / len(p)) for name, p in points.items() if len(p) >= least}


def with_rank(groups):
    return {name: (*f, 1 + sum(other[2] > f[2] for other in groups.values()))
            for name, f in groups.items()}


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert [r[2] for r in rows] == sorted((r[2] for r in rows), reverse=True)
    return {r[0]: r[1:] for r in rows}


def test_dominance_lists_those_with_enough_races(scored):
    assert found(reports.dominant_drivers(scored, 5)) == figures(1, 5)
    assert found(reports.dominant_teams(scored, 6)) == figures(2, 6)
    assert found(reports.dominant_drivers_period(scored, 4, 2011, 2012)) == figures(1, 4, (2011, 2012))
    assert found(reports.dominant_teams_period(scored, 4, 2010, 2011)) == figures(2, 4, (2010, 2011))


def test_ranks_go_by_average_across_bands(scored):
    drivers = with_rank(figures(1, 5))
    assert found(reports.ranked_drivers(scored, 5)) == drivers
    assert drivers["eve"][3] == drivers["eli"][3] == 1
    assert found(reports.ranked_teams(scored, 5)) == with_rank(figures(2, 5))


def seasons_of(column, names):
    points = defaultdict(list)
    for row in made_up_scores():
        if row[column] in names:
            points[row[0], row[column]].append(row[3])
    return sorted((*key, len(p), sum(p), sum(p) / len(p)) for key, p in points.items())


def test_seasons_of_the_best(scored):
    drivers, teams = with_rank(figures(1, 5)), with_rank(figures(2, 5))
    top = {n for n, f in drivers.items() if n and f[3] <= 4}
    assert sorted(map(tuple, reports.top_driver_seasons(scored, 4, 5).collect())) == seasons_of(1, top)
    assert sorted(map(tuple, reports.elite_driver_seasons(scored, 4, 9, 5).collect())) \
        == seasons_of(1, {"eve", "eli"})
    top = {n for n, f in teams.items() if f[3] <= 2}
    assert sorted(map(tuple, reports.top_team_seasons(scored, 2, 5).collect())) == seasons_of(2, top)


def test_duplicate_keys_are_reported(spark):
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1)], "race_id BIGINT, driver_id BIGINT")
    assert [tuple(r)[:2] for r in audits.duplicate_key_audit(rows).collect()] == [(1, 1)]


def test_leader_may_lose_points(spark):
    days = [datetime.date(2020, 5, d) for d in (1, 2, 3)]
    rows = [(2020, 1, days[0], 1, 10.0), (2020, 1, days[0], 2, 8.0), (2020, 2, days[1], 1, -5.0),
            (2020, 3, days[2], 3, 8.0)]
    df = spark.createDataFrame(rows, "race_year INT, race_id BIGINT, race_date DATE, "
                                     "driver_id BIGINT, points DOUBLE")
    got = seasons.championship_leader_by_race(df).select("race_id", "driver_id", "points_to_date")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 10.0), (2, 2, 8.0), (3, 2, 8.0), (3, 3, 8.0)]


def test_overtakes_match_brute_force(spark):
    rows = made_up_laps(seed=9)
    stops = {(1, 1, 3), (1, 2, 8), (2, 2, 5), (3, 4, 12)}
    place = {(r, d, lap): p for r, d, lap, p, _ in rows}
    want = {(r, d): [0, 0] for r, d, *_ in rows}

    def fair(r, d, lap):
        return all(place.get((r, d, x)) is not None and (r, d, x) not in stops for x in (lap - 1, lap))

    for r, a, lap in place:
        for b in range(1, 5):
            if fair(r, a, lap) and fair(r, b, lap) and place[r, a, lap] < place[r, b, lap] \
                    and place[r, a, lap - 1] > place[r, b, lap - 1]:
                want[r, a][0] += 1
                want[r, b][1] += 1
    got = laps.overtakes_per_driver(
        spark.createDataFrame(rows, LAPS),
        spark.createDataFrame([*stops, (1, 1, None)], "race_id BIGINT, driver_id BIGINT, lap INT"))
    assert {(r.race_id, r.driver_id): [r.made, r.suffered] for r in got.collect()} == want
    assert any(made for made, _ in want.values())


def test_lap_loss_of_a_stop(spark):
    times = spark.createDataFrame([(1, 1, 1, 1, 90), (1, 1, 2, 1, 120), (1, 1, 3, 1, 92)], LAPS)
    stops = spark.createDataFrame([(1, 1, 1, 2), (1, 1, 2, 9), (1, 5, 1, 2)],
                                  "race_id BIGINT, driver_id BIGINT, stop INT, lap INT")
    assert sorted(map(tuple, laps.pit_stop_lap_loss(stops, times).collect())) == [
        (1, 1, 1, 2, 120, 92.0, 28.0), (1, 1, 2, 9, None, 92.0, None), (1, 5, 1, 2, None, None, None)]


def test_results_that_disagree_with_their_laps(spark):
    times = spark.createDataFrame([(1, d, lap, 1, 100 + d) for d in (1, 2) for lap in (1, 2)], LAPS)
    results = spark.createDataFrame(
        [(1, 1, 1, 1, 2, 202), (2, 1, 2, 2, 2, 999), (3, 1, 3, None, None, None),
         (4, 1, 4, 1, 0, None), (5, 2, 1, 7, 7, 7)],
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, position INT, laps INT, milliseconds INT")
    got = audits.classification_check(results, times).select("result_id", "computed_position", "failed")
    assert sorted(map(tuple, got.collect())) == [(2, 2, "time"), (3, None, "laps"), (4, 3, "position")]


def test_halved_points_and_renamed_nationalities(spark):
    results = spark.createDataFrame([(1, 1, 10.0), (2, 1, 10.0), (3, 1, 5.0), (3, 2, 0.0), (9, 1, 1.0)],
                                    "race_id BIGINT, position INT, points DOUBLE")
    races = spark.createDataFrame([(r, 2020) for r in (1, 2, 3)], "race_id BIGINT, race_year INT")
    assert sorted(map(tuple, audits.season_points_scale_audit(results, races).collect())) == [
        (2020, 1, 5.0, 1, 10.0, 0.5), (2020, 1, 10.0, 2, 10.0, 1.0), (2020, 2, 0.0, 1, 0.0, None)]
    drivers = spark.createDataFrame(
        [(1, "a", "New Zealander"), (1, "b", "new  zealander"), (1, "c", None), (2, "a", None), (2, "c", None)],
        "driverId BIGINT, file_date STRING, nationality STRING")
    assert sorted(map(tuple, audits.driver_nationality_drift(drivers).collect())) == [
        (1, "b", "a", "New Zealander", "new  zealander", True),
        (1, "c", "b", "new  zealander", None, False)]
