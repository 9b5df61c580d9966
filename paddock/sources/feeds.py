"""Where deliveries come from.

Two layouts are supported, both read with each feed's declared schema (never
inferred):

* ``TableFeeds``: one Parquet table per feed holding every delivery, with a
  ``file_date`` column naming the delivery each row came in;
* ``DatedFolders``: the landing layout the feed provider ships, one folder
  per delivery (``<root>/<file_date>/``) holding each feed in its own format
  (CSV with a header, JSON lines, multi-line JSON, folders of parts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.feeds import FEED_ORDER, FEEDS, FeedSpec
from paddock.sources import files


def with_file_date(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("file_date", StringType())])


class TableFeeds:
    """Feeds stored as one Parquet table each, deliveries told apart by
    ``file_date``. Reading one delivery is a pushed-down filter."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, feed: str) -> str:
        return f"{self.folder}/{feed}.parquet"

    def feed(self, feed: str) -> DataFrame:
        """Every delivered row of a feed, with its ``file_date``."""
        spec = FEEDS[feed]
        return self.spark.read.schema(with_file_date(spec.raw_schema)).parquet(self.path(feed))

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        """The delivered columns of one delivery."""
        return self.feed(feed).where(F.col("file_date") == F.lit(file_date)).drop("file_date")

    def deliveries(self) -> list[str]:
        """Delivery dates present in any feed, in date order."""
        dates = reduce(DataFrame.unionByName,
                       [self.feed(f).select("file_date") for f in FEED_ORDER]).distinct()
        return sorted(r[0] for r in dates.collect() if r[0] is not None)


class DatedFolders:
    """The provider's landing layout: ``<root>/<file_date>/<feed file or folder>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{FEEDS[feed].file_name}"

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        return read_landing(self.spark, FEEDS[feed], f"{self.root}/{file_date}")

    def feed(self, feed: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            self.delivery(feed, d).withColumn("file_date", F.lit(d)) for d in self.deliveries()])

    def deliveries(self) -> list[str]:
        listing = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(self.root).select("path"))
        folder = F.regexp_extract("path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
        found = listing.select(folder.alias("d")).where(F.col("d") != "").distinct().collect()
        return sorted(r[0] for r in found)


def read_landing(spark: SparkSession, spec: FeedSpec, folder: str) -> DataFrame:
    """Read one feed of one delivery folder in the feed's own format."""
    path = f"{folder}/{spec.file_name}"
    schema = spec.raw_schema
    if spec.file_format == "csv":
        return files.csv_header_scan(spark, path, schema)
    if spec.file_format == "csv_folder":
        return files.csv_folder_scan(spark, path, schema)
    if spec.file_format == "json":
        return files.json_lines_scan(spark, path, schema)
    if spec.file_format == "json_multiline":
        return files.json_multiline_scan(spark, path, schema)
    if spec.file_format == "json_folder":
        return files.json_folder_scan(spark, path, schema)
    raise ValueError(f"unknown landing format {spec.file_format}")


class FrameFeeds:
    """Feeds given as DataFrames (delivered columns plus ``file_date``), for
    callers that assemble deliveries in code."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    def feed(self, feed: str) -> DataFrame:
        return self.frames[feed]

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        return self.feed(feed).where(F.col("file_date") == F.lit(file_date)).drop("file_date")

    def deliveries(self) -> list[str]:
        dates = reduce(DataFrame.unionByName,
                       [df.select("file_date") for df in self.frames.values()]).distinct()
        return sorted(r[0] for r in dates.collect() if r[0] is not None)
