"""Strengths of drivers and cars against an exact solution by Newton's method."""

import random

import numpy as np

from paddock.plans.strength import driver_and_car_strength

RESULTS = "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT"
RACES = "race_id BIGINT, race_year INT"


def exact(results, races):
    """Duels and strength per driver and car, every duel taken one by one."""
    year = dict(races)
    rows = [r for r in results if None not in r and r[0] in year]
    fought = [(a, b) for a in rows for b in rows
              if a[0] == b[0] and a[1] != b[1] and a[3] < b[3]]
    keys, counts, lines = {}, {}, []
    for a, b in fought:
        named = [[("driver", r[1], None), ("car", r[2], year[r[0]])] for r in (a, b)]
        for k in {*named[0], *named[1]}:
            counts[k] = counts.get(k, 0) + 1
            keys.setdefault(k, len(keys))
        lines.append(named)
    x = np.zeros((len(lines), len(keys)))
    for i, (ahead, behind) in enumerate(lines):
        for k in ahead:
            x[i, keys[k]] += 1
        for k in behind:
            x[i, keys[k]] -= 1
    beta = np.zeros(len(keys))
    for _ in range(50):
        p = 1 / (1 + np.exp(x @ beta))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(keys))
        beta += np.linalg.solve(hessian, x.T @ p - beta)
    return {k: (counts[k], float(np.exp(beta[i]))) for k, i in keys.items()}


def strengths(spark, results, races):
    got = driver_and_car_strength(spark.createDataFrame(results, RESULTS),
                                  spark.createDataFrame(races, RACES))
    return {(r.kind, r.id, r.race_year): (r.duels, r.strength) for r in got.collect()}


def same(got, want):
    assert got.keys() == want.keys()
    for k, (n, strength) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] / strength - 1) < 0.001


def test_equals_the_exact_solution(spark):
    rnd = random.Random(4)
    races = [(r, 2000 + r // 8) for r in range(40)]
    results = []
    for r, year in races:
        field = rnd.sample(range(12), 9)
        field.sort(key=lambda d: d + rnd.gauss(0, 4))
        results += [(r, d, (d + year) % 5, i + 1) for i, d in enumerate(field)]
    # places shared, missing keys, a driver placed twice, a race not in the calendar
    results += [(3, 50, 1, 2), (3, None, 1, 3), (4, 51, None, 1), (5, 52, 2, None),
                (6, 3, 1, 30), (99, 1, 1, 1), (99, 2, 1, 2)]
    same(strengths(spark, results, races), exact(results, races))


def test_one_duel_and_one_car(spark):
    results = [(1, 1, 7, 1), (1, 2, 7, 2)]
    got = strengths(spark, results, [(1, 2020)])
    same(got, exact(results, [(1, 2020)]))
    assert got[("car", 7, 2020)] == (1, 1.0)


def test_without_duels_there_are_no_rows(spark):
    assert strengths(spark, [(1, 1, 1, 1), (1, 2, 1, 1)], [(1, 2020)]) == {}
