"""Taking in a delivery that was issued again after it had been applied.

Each applied delivery is recorded with a checksum per feed, and each upsert keeps the
rows that the delivery wrote. If the source now holds other rows for an applied
delivery, the tables concerned go back to their state before it, so that rows it had
overwritten return and rows that only its first issue held vanish. It and the later
deliveries are then applied as usual. Lap times and other feeds that didn't change
are left alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.feeds import CALCULATED_RACE_RESULTS_TABLE, FEED_ORDER, FEEDS, PRESENTATION_TABLES
from paddock.lakehouse import Lakehouse, Table
from paddock.plans import control
from paddock.plans.ingest import load_delivery
from paddock.plans.presentation import SCORE_UPDATES, refresh_presentation_layer

Checksums = dict[tuple[str, str], tuple[int, str]]


def checksums(source, feeds: tuple[str, ...] = FEED_ORDER,
              deliveries: list[str] | None = None) -> Checksums:
    """(delivery, feed) -> rows and a sum of their hashes, whatever their order; of all
    deliveries unless some are given."""
    def of(feed: str) -> DataFrame:
        rows = source.feed(feed)
        if deliveries is not None:
            rows = rows.where(F.col("file_date").isin(deliveries))
        columns = [c for c in rows.columns if c != "file_date"]
        # hashing skips nulls, so where they are is hashed as well
        nulls = F.concat_ws("", *(F.col(c).isNull().cast("string") for c in columns))
        rows = rows.select("file_date", F.xxhash64(*columns, nulls).alias("hash"))
        # halves of the hashes add up in whole numbers, which decimals do far slower
        high = F.sum(F.shiftright("hash", 32)).cast("decimal(20,0)") * F.lit(2 ** 32)
        low = F.sum(F.col("hash").bitwiseAND(F.lit(2 ** 32 - 1)))
        return rows.groupBy("file_date").agg(
            F.count("*").alias("row_count"),
            (high + low).cast("decimal(38,0)").cast("string").alias("digest")
        ).withColumn("feed", F.lit(feed))

    found = reduce(DataFrame.unionByName, map(of, feeds)).where("file_date IS NOT NULL")
    return {(r.file_date, r.feed): (r.row_count, r.digest) for r in found.collect()}


def record_checksums(lake: Lakehouse, file_date: str, sums: Checksums) -> None:
    control.write_log(lake, "feed_checksums", file_date, [
        (date, feed, *value) for (date, feed), value in sums.items() if date == file_date], by="feed")


def recorded_checksums(lake: Lakehouse) -> Checksums:
    """The checksums of what has been loaded."""
    return {(r.file_date, r.feed): (r.row_count, r.digest)
            for r in control.read_log(lake, "feed_checksums").collect()}


def changed_feeds(lake: Lakehouse, sums: Checksums,
                  held: tuple[str, ...] = FEED_ORDER) -> dict[str, set[str]]:
    """Applied deliveries that differ from what was applied, and in which of the feeds
    that the source has ``held``."""
    before = recorded_checksums(lake)
    applied = control.applied_deliveries(lake)
    changed: dict[str, set[str]] = {}
    for date, feed in before.keys() | sums.keys():
        if date in applied and feed in held and before.get((date, feed)) != sums.get((date, feed)):
            changed.setdefault(date, set()).add(feed)
    return changed


def state_before(table: Table, delivery: str) -> DataFrame:
    """The table's rows before a delivery, from what earlier ones wrote: the last
    version of each key. A scored row keeps all but its score from the first."""
    return _latest(table, F.col("delivery") < delivery)


def as_of(table: Table, day: str) -> DataFrame:
    """The table as it stood after the latest delivery dated on or before ``day``;
    empty if there was none. Nothing is applied again and no table changes."""
    return _latest(table, F.col("delivery") <= day).select(*table.spec.columns)


def state_after_all(table: Table) -> DataFrame:
    """The table's rows as all kept versions together give them."""
    return _latest(table, F.lit(True))


def _latest(table: Table, counts: Column) -> DataFrame:
    kept = table.lake.spark.read.parquet(table.versions).withColumn(
        "delivery", F.col("delivery").cast("string")).where(counts)
    key = list(table.spec.key)
    row = F.struct(*(c for c in kept.columns if c not in (*key, "delivery")))
    found = kept.groupBy(*key).agg(
        F.max_by(row, "delivery").alias("last"), F.min_by(row, "delivery").alias("first"),
        F.min("delivery").alias("inserted_by"), F.count("*").alias("n"))
    if table.spec != CALCULATED_RACE_RESULTS_TABLE:
        return found.select(*key, "last.*")
    return found.select(
        *key, "inserted_by", F.when(F.col("n") > 1, F.col("last.created_date")).alias("updated_date"),
        *(F.col(f"{'last' if c in SCORE_UPDATES else 'first'}.{c}") for c in kept.columns
          if c not in (*key, "delivery")))


def standing_at(table: Table, days: list[str]) -> DataFrame:
    """The table as it stood after each of some deliveries, in one pass over what they
    wrote: ``as_of`` names the delivery. A row stands until another replaces it. Not for
    the score table, whose rows are made from several versions."""
    replaced = F.lead("delivery").over(Window.partitionBy(*table.spec.key).orderBy("delivery"))
    stood = F.filter(F.array(*map(F.lit, days)).cast("array<string>"), lambda day: (
        day >= F.col("delivery")) & (F.col("replaced").isNull() | (day < F.col("replaced"))))
    return (table.read_versions().withColumn("replaced", replaced)
            .select(F.explode(stood).alias("as_of"), *table.spec.columns))


def restate(lake: Lakehouse, source, data_source: str = "feed",
            held: tuple[str, ...] = FEED_ORDER) -> list[str]:
    """Bring every table to the state that the source's present deliveries give;
    returns the deliveries that were applied again. ``held`` names the feeds that the
    source holds. A run that stops is done again from the start by the next one, as
    checksums are recorded last."""
    sums = checksums(source, held)
    changed = changed_feeds(lake, sums, held)
    if not changed:
        return []
    feeds = {"results", *set().union(*changed.values())}  # all presentation tables need results
    keyed = [FEEDS[f].table for f in sorted(feeds) if FEEDS[f].mode == "upsert"]
    for spec in (*keyed, *PRESENTATION_TABLES):
        table = lake.table(spec)
        table.overwrite(state_before(table, min(changed)))
    again = [d for d in sorted(control.applied_deliveries(lake)) if d >= min(changed)]
    only = tuple(f for f in FEED_ORDER if f in feeds or FEEDS[f].mode == "snapshot")
    for file_date in again:
        load_delivery(lake, source, file_date, data_source, only)
        refresh_presentation_layer(lake, file_date)
    for file_date in again:
        record_checksums(lake, file_date, sums)
    return again
