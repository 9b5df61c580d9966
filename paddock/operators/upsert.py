"""Keyed upserts on plain Parquet tables.

Stock Spark cannot ``MERGE INTO`` a Parquet table, so an upsert is built from
joins and a dynamic partition overwrite:

1. the source is persisted and its keys checked (no NULL, no repeats);
2. a missing target is created from the source;
3. only the target partitions the source touches are read (partition
   pruning: the partition column is fixed by the key, so a row never moves);
4. partitions of race tables where no stored row has a key of the source only
   gain files; the others are merged with the source by a join on the key;
5. the merged partitions replace the old ones by a dynamic overwrite, by
   path; every other partition keeps its files.

One writer per table. Merged partitions are first written whole beside the
table; a crash while they replace the old ones is mended by the next write to the
table, which begins with ``Table.recover``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.feeds import RACE_BUCKET
from paddock.lakehouse import TASKS_MOVE_FILES, Table, balanced, partition_filter, touched_values
from paddock.operators.keys import require_unique_keys


@dataclass
class UpsertStats:
    source_rows: int
    table_rows: int
    touched_partitions: int
    created: bool


def _key_join(left: str, right: str, key: Sequence[str], null_safe: bool) -> list[Column]:
    if null_safe:
        return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in key]
    return [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in key]


def upsert_all(table: Table, source: DataFrame, *, key: Sequence[str] | None = None,
               null_safe: bool = False, change_log=None,
               delivery: str | None = None, in_order: bool = False) -> UpsertStats:
    """Replace matched rows, insert new ones, keep all others.

    ``source`` holds the table's public columns. With ``null_safe`` a NULL key
    value matches a NULL (for state tables keyed by possibly-missing ids);
    otherwise NULL keys are rejected. ``change_log`` is called with the joined
    (source ``s``, old target ``t``) rows of matched keys before the write,
    or with None when nothing can match (new table or empty source). The rows
    are kept as those of ``delivery``, if given, so that it can be restated. Rows
    ``in_order`` of their partitions already aren't shuffled again to be written.
    """
    table.recover()
    key = list(key or table.spec.key)
    part = table.partition
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        src = table.with_layout(source)
        touched = None
        if null_safe:
            source_rows = src.count()
        else:
            source_rows, touched = require_unique_keys(
                src, key, f"upsert into {table.spec.name}", collect=part)
        if delivery is not None:
            table.keep_version(src, delivery)
        if not table.exists():
            if change_log is not None:
                change_log(None)
            table.overwrite(src, balance=not in_order)
            return UpsertStats(source_rows, table.count(), -1, True)
        if source_rows == 0:
            if change_log is not None:
                change_log(None)
            return UpsertStats(0, table.count(), 0, False)
        stored = table.read_stored()
        if part:
            if touched is None:
                touched = touched_values(src, part)
            target = stored.where(partition_filter(part, touched))
        else:
            touched = []
            target = stored
        if change_log is not None:
            matched = src.alias("s").join(target.alias("t"), _key_join("s", "t", key, null_safe),
                                          "inner")
            change_log(matched)
        join_key = key + ([part] if part and part not in key else [])
        if part == RACE_BUCKET and not null_safe:
            merge = _partitions_with_matches(target, src, key, part)
            new = [value for value in touched if value not in merge]
            if new:
                _append(table, src.where(partition_filter(part, new)), balance=not in_order)
            if not merge:
                return UpsertStats(source_rows, table.count(), len(touched), False)
            target, src = (rows.where(partition_filter(part, merge)) for rows in (target, src))
        kept = target.alias("t").join(
            src.select(*join_key).alias("s"), _key_join("t", "s", join_key, null_safe),
            "left_anti")
        merged = kept.unionByName(src)
        if part:
            table.overwrite_partitions(merged)
        else:
            # an unpartitioned table is rewritten whole; stage it first so the
            # files being read are not the files being replaced
            _overwrite_via_stage(table, merged)
        return UpsertStats(source_rows, table.count(), len(touched), False)
    finally:
        source.unpersist()


def create_from_deliveries(table: Table, rows: DataFrame, deliveries: list[str],
                           sizes: dict[str, tuple[int, int]], in_order: bool = False) -> None:
    """Create a table as upserts of several deliveries one after another leave it, but
    write it once: of each key the row of the latest delivery.

    ``rows`` hold the table's public columns and ``delivery``; ``sizes`` come from
    ``keys.sizes_by_delivery``. The rows are kept as what the deliveries wrote."""
    rows = table.with_layout(rows, "delivery")
    table.keep_versions(rows, [d for d in deliveries if d not in sizes])
    if any(wrote != new for wrote, new in sizes.values()):  # else no delivery replaces a row
        latest = F.row_number().over(Window.partitionBy(*table.spec.key).orderBy(F.col("delivery").desc()))
        rows = rows.withColumn("__nth", latest).where("__nth = 1")
    table.overwrite(rows, balance=not in_order)


def _partitions_with_matches(target: DataFrame, src: DataFrame, key: Sequence[str], part: str) -> list:
    """The partitions where a stored row has a key of the source. Only keys are read,
    and compared only for races that the source holds."""
    races = F.broadcast(src.select("race_id").distinct())
    stored = target.select(*key, part).join(races, "race_id", "left_semi")
    return touched_values(stored.join(src.select(*key), list(key), "left_semi"), part)


def upsert_columns(table: Table, source: DataFrame, *, update: Sequence[str],
                   delivery: str, now: Column | None = None) -> UpsertStats:
    """On a key match update only ``update`` and ``updated_date``; otherwise
    insert with ``created_date`` set and ``updated_date`` NULL. Nothing is
    deleted.

    The table carries ``inserted_by``, the delivery that inserted each row: a
    row inserted by this same delivery (an interrupted run being redone) is
    inserted afresh rather than counted as matched again.
    """
    table.recover()
    key = list(table.spec.key)
    part = table.partition
    # one value for the table and the kept version
    now = now if now is not None else F.lit(datetime.now(timezone.utc))
    public = table.spec.columns
    source = source.select(*[c for c in public if c not in ("created_date", "updated_date")])
    source = src = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if part == RACE_BUCKET:
            src = source.withColumn(part, table.race_bucket(source))
        source_rows, touched = require_unique_keys(
            src, key, f"upsert into {table.spec.name}", collect=part)
        table.keep_version(src.withColumn("created_date", now), delivery)
        created = table.create_if_missing()
        if source_rows == 0:
            return UpsertStats(0, table.count(), 0, created)
        target = table.read_stored().where(partition_filter(part, touched))
        t = target.withColumn("__in_t", F.lit(True)).alias("t")
        s = src.withColumn("__in_s", F.lit(True)).alias("s")
        joined = t.join(s, _key_join("t", "s", key, False), "full_outer")
        in_t = F.col("t.__in_t").isNotNull()
        in_s = F.col("s.__in_s").isNotNull()
        redo = in_t & in_s & (F.col("t.inserted_by") == F.lit(delivery))
        matched = in_t & in_s & ~redo
        keep_target = in_t & ~(redo & in_s)

        out = []
        for c in public:
            if c in key:
                out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
            elif c in update:
                out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
            elif c == "created_date":
                out.append(F.when(keep_target, F.col("t.created_date")).otherwise(now).alias(c))
            elif c == "updated_date":
                out.append(F.when(matched, now)
                           .when(in_t & ~in_s, F.col("t.updated_date")).alias(c))
            else:
                out.append(F.when(keep_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        out.append(F.when(keep_target, F.col("t.inserted_by")).otherwise(F.lit(delivery))
                   .alias("inserted_by"))
        merged = joined.select(*out)
        table.overwrite_partitions(merged)
        return UpsertStats(source_rows, table.count(), len(touched), created)
    finally:
        source.unpersist()


def append_partitions(table: Table, df: DataFrame) -> None:
    """Append rows without reading or changing stored rows; a replay duplicates."""
    table.recover()
    _append(table, df)


def _append(table: Table, df: DataFrame, balance: bool = True) -> None:
    rows = table.with_layout(df)
    if balance:
        rows = balanced(rows, table.partition)
    (rows.write.mode("append").option(*TASKS_MOVE_FILES)
     .partitionBy(table.partition).parquet(table.path))


def replace_partitions(table: Table, df: DataFrame) -> None:
    """Replace whole partitions that ``df`` holds; an empty ``df`` changes nothing."""
    if not table.exists():
        table.overwrite(df)
        return
    table.recover()
    table.overwrite_partitions(df)


def _overwrite_via_stage(table: Table, merged: DataFrame) -> None:
    spark = merged.sparkSession
    stage = f"{table.path}__stage"
    merged.write.mode("overwrite").parquet(stage)
    table.overwrite(spark.read.schema(table.stored_schema).parquet(stage))
