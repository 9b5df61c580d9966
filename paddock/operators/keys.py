"""Key discipline: de-duplication, fixed survivors and key checks.

All of these are aggregations with map-side partial aggregation, so a hot key
(one race, driver or copy holding a large share of the rows) is collapsed in
each task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class BatchKeyError(ValueError):
    """A batch holds NULL or repeated keys; nothing was written."""


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def exact_dedupe(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once (struct fields compared field by field)."""
    return df.dropDuplicates()


def keep_lowest(df: DataFrame, group: Sequence[str], order_column: str) -> DataFrame:
    """Keep, per group (NULL matching NULL), only the rows with the least
    ``order_column``: a fixed survivor instead of an arbitrary one.

    An aggregate plus a semi join rather than a window, so a hot group is
    pre-aggregated and the join can be split by adaptive skew handling.
    """
    lowest = df.groupBy(*group).agg(F.min(order_column).alias("__lowest"))
    cond = [F.col(f"d.{g}").eqNullSafe(F.col(f"l.{g}")) for g in group]
    cond.append(F.col(f"d.{order_column}") == F.col("l.__lowest"))
    return df.alias("d").join(lowest.alias("l"), cond, "left_semi")


def key_violations(df: DataFrame, key: Sequence[str], collect: str | None = None
                   ) -> tuple[int, int, int, list]:
    """(rows with a NULL key column, distinct keys held by more than one row,
    all rows, distinct values of ``collect``), in one aggregation.

    ``collect`` is meant for a partition column fixed by the key, so the
    values gathered are bounded by the table's partition count.
    """
    extra = [F.first(collect).alias("__part")] if collect else []
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *extra)
    gathered = [F.collect_set("__part").alias("parts"),
                F.max(F.col("__part").isNull().cast("int")).alias("null_part")] if collect else []
    row = per_key.agg(
        F.coalesce(F.sum(F.when(any_null(key), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count_if(~any_null(key) & (F.col("n") > 1)).alias("repeated"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        *gathered,
    ).first()
    parts = []
    if collect:
        parts = list(row["parts"] or []) + ([None] if row["null_part"] else [])
    return int(row["null_rows"]), int(row["repeated"]), int(row["rows"]), parts


def require_unique_keys(df: DataFrame, key: Sequence[str], what: str,
                        collect: str | None = None) -> tuple[int, list]:
    """Fail before anything is written when a key is NULL or repeats;
    returns the row count and the distinct values of ``collect``."""
    null_rows, repeated, rows, parts = key_violations(df, key, collect)
    if null_rows or repeated:
        raise BatchKeyError(
            f"{what}: {null_rows} row(s) with a NULL key and {repeated} repeated key(s) "
            f"on ({', '.join(key)}); nothing was written")
    return rows, parts


def sizes_by_delivery(df: DataFrame, key: Sequence[str], deliveries: list[str], what: str,
                      null_keys: bool = False) -> dict[str, tuple[int, int]]:
    """delivery -> (its rows, keys that no earlier one has), of those with rows. Fails when one
    of them repeats a key, or has a NULL in it unless ``null_keys`` are allowed."""
    null = any_null(key)
    wrong = (~null & (F.col("n") > 1)) | (F.lit(not null_keys) & null)
    # numbers, as the least of texts takes a sort
    nth = F.array_position(F.array(*map(F.lit, deliveries)), F.col("delivery"))
    each = df.groupBy(*key, nth.alias("nth")).agg(F.count(F.lit(1)).alias("n"))
    first = each.groupBy(*key).agg(F.min("nth").alias("nth"), F.max(wrong).alias("wrong"))
    found = first.groupBy("nth").agg(F.count(F.lit(1)), F.count_if("wrong")).collect()
    if any(bad for _, _, bad in found):
        raise BatchKeyError(f"{what}: NULL or repeated keys on ({', '.join(key)}); nothing was written")
    new = {deliveries[nth - 1]: keys for nth, keys, _ in found}
    return {delivery: (rows, new.get(delivery, 0)) for delivery, rows in
            df.groupBy("delivery").agg(F.count(F.lit(1))).collect()}


def in_order(df: DataFrame, key: Sequence[str], delivery: str) -> DataFrame:
    """Exact repeated rows once, with ``new`` (no earlier delivery has the row's key) and
    ``wrong`` (its key is NULL or repeats within the delivery).

    Rows are sorted by key once and compared with the one before, which for many rows that
    hardly ever repeat takes far less time than grouping them. The order is kept across
    partitions by all columns of the key but the last."""
    group, last = list(key[:-1]), key[-1]
    before = Window.partitionBy(*group).orderBy(last, delivery)
    others = [c for c in df.columns if c not in group]
    rows = df.repartitionByRange(*group).select(
        "*", F.lag(F.lit(True)).over(before).alias("__any"), *(F.lag(c).over(before).alias(f"__{c}") for c in others))

    def same(*columns: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns],
                      F.col("__any").isNotNull())

    return rows.where(~same(*others)).select(
        *df.columns, (~same(last)).alias("new"), (any_null(key) | same(last, delivery)).alias("wrong"))


def sizes_in_order(df: DataFrame, delivery: str, what: str) -> dict[str, tuple[int, int]]:
    """``sizes_by_delivery`` of what ``in_order`` returns."""
    found = df.groupBy(delivery).agg(
        F.count(F.lit(1)), F.count_if("new"), F.max("wrong")).collect()
    if any(wrong for *_, wrong in found):
        raise BatchKeyError(f"{what}: NULL or repeated keys; nothing was written")
    return {date: (rows, new) for date, rows, new, _ in found}


def conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys without NULLs held by two or more *different* rows."""
    distinct_rows = df.dropDuplicates()
    return (distinct_rows.where(~any_null(key)).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def duplicate_key_audit(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row (a NULL counting as one value), with n."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
