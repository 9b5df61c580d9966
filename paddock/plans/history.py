"""The history that snapshot loads overwrite: every version of each circuit,
team, race and driver, with the deliveries between which it held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.feeds import FEED_ORDER, FEEDS

SNAPSHOTS = [f for f in FEED_ORDER if FEEDS[f].mode == "snapshot"]


def delivery_dates(source) -> list[str]:
    """Dates on which any snapshot feed was delivered, in order."""
    dates = reduce(DataFrame.union, [source.feed(f).select("file_date") for f in SNAPSHOTS])
    return sorted(r[0] for r in dates.where("file_date IS NOT NULL").distinct().collect())


def versions(delivered: DataFrame, key: str, dates: list[str]) -> DataFrame:
    """One row per version of each id: its columns, ``valid_from``, ``valid_to``
    and ``changed``.

    A version lasts until a delivery brings another row for the id or none at
    all (``valid_to``; null while it holds). ``changed`` names the columns that
    differ from the version before, null for the first. Exact repeats count once;
    a delivery with different rows for an id tells nothing about that id. Rows
    without an id or a date are left out.
    """
    columns = [c for c in delivered.columns if c != "file_date"]
    known = delivered.where(F.col(key).isNotNull() & F.col("file_date").isNotNull())
    rows = known.dropDuplicates().select(F.col(key).alias("id"), "file_date",
                                         F.struct(*columns).alias("row"))
    # an empty row for every id and delivery shows where an id is missing
    expected = known.select(F.col(key).alias("id")).distinct().select(
        "id", F.explode(F.array(*map(F.lit, dates))).alias("file_date"))
    seen = (rows.unionByName(expected, allowMissingColumns=True).groupBy("id", "file_date")
            .agg(F.count("row").alias("n"), F.first("row", ignorenulls=True).alias("row"))
            .where("n < 2"))
    by_date = Window.partitionBy("id").orderBy("file_date")
    turns = seen.withColumn("last", F.lag("row").over(by_date)).where("NOT row <=> last")
    found = turns.select(
        "row", F.col("file_date").alias("valid_from"), F.lead("file_date").over(by_date).alias("valid_to"),
        F.last("row", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    differs = [F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in columns]
    return found.where("row IS NOT NULL").select(
        "row.*", "valid_from", "valid_to",
        F.when(F.col("before").isNotNull(), F.concat_ws(",", *differs)).alias("changed"))


def write_history(source, target: str) -> DataFrame:
    """Writes one history table per snapshot feed below ``target``; returns the
    versions of all of them without the feeds' own columns."""
    dates = delivery_dates(source)
    reports = []
    for feed in SNAPSHOTS:
        delivered, (key,) = source.feed(feed), FEEDS[feed].raw_key
        table = versions(delivered, key, dates)
        table.write.mode("overwrite").parquet(f"{target}/{feed}")
        stored = delivered.sparkSession.read.schema(table.schema).parquet(f"{target}/{feed}")
        reports.append(stored.select(F.lit(feed).alias("table_name"), F.col(key).alias("id"),
                                     "valid_from", "valid_to", "changed"))
    return reduce(DataFrame.unionByName, reports)
