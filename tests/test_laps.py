"""Lap analytics against brute-force versions over small made-up laps,
odd rows included (NULL times and positions, missing laps, stops on one lap)."""

import math
import random


from paddock.plans import laps, seasons
from paddock.streaming.deliveries import running_order

LAPS = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, milliseconds INT"


def made_up_laps(seed=7, races=3, cars=4, n=12):
    rnd = random.Random(seed)
    rows = []
    for r in range(1, races + 1):
        for d in range(1, cars + 1):
            for lap in range(1, n + 1):
                if rnd.random() < 0.08:
                    continue                                  # a missing lap
                ms = None if rnd.random() < 0.05 else rnd.randint(80_000, 120_000)
                pos = None if rnd.random() < 0.05 else rnd.randint(1, cars)
                rows.append((r, d, lap, pos, ms))
    return rows


def test_stints_match_brute_force(spark):
    lap_rows = made_up_laps()
    stops = [(1, 1, 3), (1, 1, 3), (1, 1, 8), (2, 2, 5), (3, 4, 12), (3, 4, None)]
    got = {(r.race_id, r.driver_id, r.stint): (r.first_lap, r.last_lap, r.laps)
           for r in laps.stints(spark.createDataFrame(lap_rows, LAPS),
                                spark.createDataFrame(stops, "race_id BIGINT, driver_id BIGINT,"
                                                      " lap INT")).collect()}
    want = {}
    for race, drv, lap, _, _ in lap_rows:
        stint = 1 + len({s for (r, d, s) in stops if r == race and d == drv and s is not None
                         and s < lap})
        first, last, n = want.get((race, drv, stint), (lap, lap, 0))
        want[(race, drv, stint)] = (min(first, lap), max(last, lap), n + 1)
    assert got == want


def test_gap_to_leader_matches_brute_force(spark):
    lap_rows = made_up_laps(seed=3)
    got = {(r.race_id, r.driver_id, r.lap): (r.elapsed_ms, r.gap_ms)
           for r in laps.gap_to_leader_by_lap(spark.createDataFrame(lap_rows, LAPS)).collect()}
    by_car = {}
    for race, drv, lap, _, ms in lap_rows:
        by_car.setdefault((race, drv), {})[lap] = ms
    elapsed = {}
    for (race, drv), times in by_car.items():
        for lap in times:
            prior = [times.get(i) for i in range(1, lap + 1)]
            if all(t is not None for t in prior):
                elapsed[(race, drv, lap)] = sum(prior)
    want = {k: (v, v - min(e for (r, _, lp), e in elapsed.items() if r == k[0] and lp == k[2]))
            for k, v in elapsed.items()}
    assert got == want


def test_exact_median_and_quantile_ranks(spark):
    lap_rows = made_up_laps(seed=11)
    df = spark.createDataFrame(lap_rows, LAPS)
    med = {(r.race_id, r.driver_id): r.median_ms for r in laps.median_lap_time(df).collect()}
    for (race, drv), m in med.items():
        xs = sorted(ms for r, d, _, _, ms in lap_rows if (r, d) == (race, drv) and ms is not None)
        k = len(xs)
        assert m == (xs[k // 2] if k % 2 else (xs[k // 2 - 1] + xs[k // 2]) / 2)
    for r in laps.approx_lap_time_quantiles(df).collect():
        xs = sorted(ms for race, _, _, _, ms in lap_rows if race == r.race_id and ms is not None)
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * len(xs)


def test_running_order_is_order_free(spark):
    rows = made_up_laps(seed=5) + [(1, None, 4, 2, 1), (1, None, None, 1, 1), (9, 9, None, 3, 1)]
    df = spark.createDataFrame(rows + rows[:10], LAPS).withColumnsRenamed(
        {"race_id": "raceId", "driver_id": "driverId"})
    got = {(r.race_id, r.driver_id): (r.last_lap, r.position)
           for r in running_order(df).collect()}
    want = {}
    for race, drv, lap, pos, _ in rows:
        want.setdefault((race, drv), [])
        if lap is not None:
            want[(race, drv)].append((lap, pos))
    expect = {}
    for k, v in want.items():
        if not v:
            expect[k] = (None, None)
            continue
        last = max(lap for lap, _ in v)
        known = [p for lap, p in v if lap == last and p is not None]
        expect[k] = (last, min(known) if known else None)
    assert got == expect


def test_leader_by_race_matches_brute_force(spark):
    import datetime
    rnd = random.Random(2)
    rows = []
    for race in range(1, 9):
        day = datetime.date(2020, 1, 1) + datetime.timedelta(days=race * 7)
        for drv in rnd.sample(range(1, 7), 4):
            rows.append((2020, race, day, drv, rnd.choice([0.0, 1.0, 2.0, None])))
    df = spark.createDataFrame(rows, "race_year INT, race_id BIGINT, race_date DATE, "
                                     "driver_id BIGINT, points DOUBLE")
    got = sorted((r.race_id, r.driver_id, r.points_to_date)
                 for r in seasons.championship_leader_by_race(df).collect())
    want = []
    for race in range(1, 9):
        totals = {}
        for _, rc, _, drv, pts in rows:
            if rc <= race:
                totals[drv] = totals.get(drv, 0.0) + (pts or 0.0)
        best = max(totals.values())
        want += [(race, d, t) for d, t in totals.items() if t == best]
    assert got == sorted(want)


def test_position_changes_need_the_previous_lap(spark):
    df = spark.createDataFrame([(1, 1, 1, 5, 1), (1, 1, 2, 3, 1), (1, 1, 4, 2, 1),
                                (1, 1, 5, None, 1), (1, 1, 6, 1, 1)], LAPS)
    got = [(r.lap, r.change) for r in laps.position_changes(df).orderBy("lap").collect()]
    assert got == [(2, 2)]
