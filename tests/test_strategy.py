"""Race strategy against brute force over small made-up races: missing laps and
times, repeated stops, stops without a lap, cars without a driver."""

import random

import numpy as np

from paddock.plans import strategy

LAPS = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, milliseconds INT"
STOPS = "race_id BIGINT, driver_id BIGINT, lap INT"


def race_rows(seed, races=6, cars=6, n=30):
    rnd = random.Random(seed)
    laps, stops = [], []
    for r in range(races):
        for d in range(cars):
            # race 0 has no stops
            stops += [(r, d, lap) for lap in rnd.sample(range(2, n), 2 if r else 0)]
        for lap in range(1, n + 1):
            order = rnd.sample(range(1, cars + 1), cars) if lap % 7 == 0 or lap == 1 else order
            for d in range(cars):
                if rnd.random() > 0.03:
                    laps.append((r, d, lap, None if rnd.random() < 0.02 else order[d],
                                 None if rnd.random() < 0.02 else
                                 90_000 + 100 * d + rnd.randint(0, 900) + 40_000 * (rnd.random() < 0.03)))
    odd = [(1, None, 4, 2, 90_000), (1, None, 5, 1, 90_000), (2, 3, None, 1, 90_000)]
    return laps + odd, stops + stops[:3] + [(1, None, 5), (1, 2, None)]


def frames(spark, laps, stops):
    return spark.createDataFrame(laps, LAPS), spark.createDataFrame(stops, STOPS)


def test_clean_pace_equals_least_squares(spark):
    laps, stops = race_rows(1)
    got = {(r.race_id, r.driver_id): r for r in strategy.clean_race_pace(*frames(spark, laps, stops)).collect()}
    want = {}
    for race in range(6):
        rows = []
        for d in range(6):
            own = [x for x in laps if x[:2] == (race, d)]
            median = np.median([x[4] for x in own if x[4] is not None])
            stopped = {s[2] for s in stops if s[:2] == (race, d) and s[2]}
            rows += [(d, lap, lap - max([s for s in stopped if s < lap], default=0), ms)
                     for _, _, lap, _, ms in own
                     if lap and lap > 1 and ms is not None and ms <= 1.3 * median
                     and lap not in stopped and lap - 1 not in stopped]
        x = np.array([[float(d == i) for i in range(6)] + [lap, age] for d, lap, age, _ in rows])
        fit, _, rank, _ = np.linalg.lstsq(x, np.array([float(r[3]) for r in rows]), rcond=None)
        if rank == 8:
            for d in range(6):
                want[race, d] = (sum(r[0] == d for r in rows), fit[d], fit[6], fit[7])
    assert got.keys() == want.keys() and not any(race == 0 for race, _ in want)
    for k, (n, *values) in want.items():
        assert got[k].laps == n
        assert np.allclose([got[k].pace_ms, got[k].distance_ms, got[k].wear_ms], values, rtol=1e-6)


def test_undercuts_match_brute_force(spark):
    laps, stops = race_rows(2, races=40)
    got = {tuple(r) for r in strategy.undercuts(*frames(spark, laps, stops)).collect()}
    at = {x[:3]: x[3:] for x in laps}
    stopped = {s for s in stops if None not in s}
    want = set()
    for race, a, lap in stopped:
        for b in range(6):
            ahead, behind = (at.get((race, d, lap - 1), (None,))[0] for d in (b, a))
            later = [s for r, d, s in stopped if (r, d) == (race, b) and s > lap]
            if ahead is None or behind is None or ahead != behind - 1 or (race, b, lap) in stopped \
                    or not later or min(later) > lap + 5:
                continue
            m = min(later)
            ends = [at.get((race, d, m + 1), (None,))[0] for d in (a, b)]
            if None in ends or (race, b, m + 1) in stopped \
                    or any((race, a, i) in stopped for i in range(lap + 1, m + 2)):
                continue
            times = [[at.get((race, d, i), (None, None))[1] for i in range(lap, m + 2)] for d in (a, b)]
            gain = None if None in times[0] + times[1] else sum(times[1]) - sum(times[0])
            want.add((race, a, b, lap, m, ends[0] < ends[1], gain))
    assert got == want and any(w[5] for w in want) and any(w[6] is None for w in want)


def test_pace_goes_through_laps_once_and_joins_no_races(spark):
    laps, stops = frames(spark, *race_rows(1, races=2))
    plan = strategy.clean_race_pace(laps, stops)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # the medians


def test_only_laps_near_stops_are_joined_for_undercuts(spark):
    """Cars that never stop can't be part of an attempt: their laps reach no join."""
    laps, _ = race_rows(3)
    found = strategy.undercuts(*frames(spark, laps, [(1, 2, 10)]))
    assert found.collect() == []
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "last_stop" in plan and plan.count("Filter") >= 4
