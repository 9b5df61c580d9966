"""Checking many deliveries' keys in one sort."""

import pytest

from paddock.operators import keys

KEY, SCHEMA = ["race", "car", "lap"], "race BIGINT, car BIGINT, lap INT, ms INT, day STRING"


def ordered(spark, *rows):
    return keys.in_order(spark.createDataFrame(rows, SCHEMA), KEY, "day")


def test_repeats_count_once_and_new_keys_are_told_from_replaced_ones(spark):
    found = ordered(spark, (1, 1, 1, 90, "a"), (1, 1, 1, 90, "a"), (1, 1, 1, 91, "b"), (1, 1, 2, None, "b"),
                    (1, 1, 2, None, "b"), (2, 1, 1, 90, "b"), (2, 1, 1, 90, "c"))
    assert keys.sizes_in_order(found, "day", "laps") == {"a": (1, 1), "b": (3, 2), "c": (1, 0)}
    assert found.count() == 5


@pytest.mark.parametrize("row", [(1, 1, 1, 91, "a"), (1, 1, None, 90, "a"), (1, None, 1, 90, "a"), (1, 1, 1, None, "a")])
def test_null_and_repeated_keys_fail(spark, row):
    with pytest.raises(keys.BatchKeyError):
        keys.sizes_in_order(ordered(spark, (1, 1, 1, 90, "a"), row), "day", "laps")


def test_rows_are_shuffled_once_and_never_grouped_by_all_columns(spark):
    plan = ordered(spark, (1, 1, 1, 90, "a"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
