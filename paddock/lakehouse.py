"""The layered store: raw, processed and presentation layers under one root.

Each layer is a folder and a catalog database; each table is a Parquet folder
written and read by path with its declared schema (so an empty table can
still be read), and registered in the catalog as an external table for SQL.
Any Hadoop-compatible URI works as the root.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from paddock import feeds
from paddock.feeds import RACE_BUCKET, TableSpec


#: A file that marks a stage as in place (Spark takes no notice of such names).
_IN_PLACE = "_IN_PLACE"

#: Lets each task move its files to their folders when it ends. Otherwise the driver
#: moves them all, one after another, which takes longest where there are many folders.
TASKS_MOVE_FILES = ("mapreduce.fileoutputcommitter.algorithm.version", "2")


@dataclass
class Lakehouse:
    """A root folder holding the layers, plus layout settings."""

    spark: SparkSession
    root: str
    race_bucket_width: int | None = None  # chosen for each table by its first rows, if not given
    database_prefix: str = ""
    _widths: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    _made: set[str] = field(default_factory=set, init=False, repr=False)

    def table(self, spec: TableSpec) -> "Table":
        return Table(self, spec)

    def layer_path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def database(self, layer: str) -> str:
        return f"{self.database_prefix}{layer}"

    def control_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_control/{name}"

    def create_layers(self, layers=(feeds.PROCESSED, feeds.PRESENTATION)) -> None:
        """Create each layer's catalog database at its folder (idempotent)."""
        for layer in layers:
            if not self.spark.catalog.databaseExists(self.database(layer)):
                self._made.add(layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                f"LOCATION '{self.layer_path(layer)}'")

    def drop_layers(self, layers=(feeds.PROCESSED, feeds.PRESENTATION)) -> None:
        """Drop each layer's catalog database with its folder.

        Only for layers made by this object, whose databases stand where they
        should: a database of that name may belong to another lakehouse.
        """
        for layer in layers:
            name = self.database(layer)
            found = self.spark.catalog.databaseExists(name) and self.spark.catalog.getDatabase(name).locationUri
            if layer not in self._made or not found or _plain(found) != _plain(self.layer_path(layer)):
                raise PermissionError(f"layer {layer} wasn't made by this lakehouse; drop it by hand")
        for layer in layers:
            self.spark.sql(f"DROP DATABASE `{self.database(layer)}` CASCADE")
            self._made.remove(layer)

    def register(self, spec: TableSpec) -> None:
        """(Re)declare a stored table in the catalog over its folder.

        Dropping the old definition of an external table leaves its files.
        """
        table = self.table(spec)
        if not table.exists():
            return
        name = table.qualified_name
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        schema = table.stored_schema
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f" PARTITIONED BY (`{spec.partition}`)" if spec.partition else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet{partitioned} "
            f"LOCATION '{table.path}'")
        if spec.partition:
            self.spark.catalog.recoverPartitions(name)


@dataclass
class Table:
    """One stored table of a lakehouse."""

    lake: Lakehouse
    spec: TableSpec

    @property
    def path(self) -> str:
        return f"{self.lake.layer_path(self.spec.layer)}/{self.spec.name}"

    @property
    def qualified_name(self) -> str:
        return f"`{self.lake.database(self.spec.layer)}`.`{self.spec.name}`"

    @property
    def stored_schema(self) -> StructType:
        return self.spec.stored_schema(bucket_partition=True)

    @property
    def partition(self) -> str | None:
        return self.spec.partition

    def exists(self) -> bool:
        files, path = self._file(self.path)
        return files.exists(path)

    def read_stored(self) -> DataFrame:
        """All stored columns, including layout and hidden columns."""
        return self.lake.spark.read.schema(self.stored_schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The table's public columns."""
        return self.read_stored().select(*self.spec.columns)

    def race_bucket(self, first: DataFrame | None = None) -> Column:
        """The range of ``race_id`` that a row is stored under. A new table's ranges are
        fitted to its ``first`` rows and recorded, as they can't change later."""
        widths, name = self.lake._widths, self.spec.name
        if self.lake.race_bucket_width:
            return feeds.race_bucket(self.lake.race_bucket_width)
        if name not in widths:
            place = self.lake.control_path(f"ranges_{name}")
            try:
                recorded = self.lake.spark.read.schema("width INT").parquet(place).first()
            except AnalysisException:
                recorded = None
            if recorded is None:
                if first is None or self.exists():
                    return feeds.race_bucket(feeds.DEFAULT_RACE_BUCKET_WIDTH)
                width = _fitting_width(first)
                (self.lake.spark.range(1).select(F.lit(width).alias("width"))
                 .write.mode("overwrite").parquet(place))
            widths[name] = recorded.width if recorded else width
        return feeds.race_bucket(widths[name])

    def with_layout(self, df: DataFrame, *others: str) -> DataFrame:
        """Add layout columns (the race range bucket) to public rows. Of further columns
        only ``others`` stay."""
        if self.spec.partition == RACE_BUCKET and RACE_BUCKET not in df.columns:
            df = df.withColumn(RACE_BUCKET, self.race_bucket(df))
        return df.select(*[f.name for f in self.stored_schema.fields], *others)

    def overwrite(self, df: DataFrame, balance: bool = True) -> None:
        """Replace the whole table (every partition) with ``df``. Rows that lie in order
        of their partitions need no ``balance``."""
        self._finish_stage()
        rows = self.with_layout(df)
        writer = (balanced(rows, self.spec.partition) if balance else rows).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static").option(*TASKS_MOVE_FILES)
        if self.spec.partition:
            writer = writer.partitionBy(self.spec.partition)
        writer.parquet(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions ``df`` holds; others keep their files.

        The new partitions are written whole to the stage first, so a crash
        while old ones are being replaced loses nothing (see ``recover``).
        """
        if not self.spec.partition:
            raise ValueError(f"{self.spec.name} is not partitioned")
        df = self.with_layout(df)
        (balanced(df, self.spec.partition).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").option(*TASKS_MOVE_FILES)
         .partitionBy(self.spec.partition).parquet(self.stage))
        self._replace_from_stage()
        self._finish_stage()

    @property
    def stage(self) -> str:
        """Where the last replaced partitions were written first."""
        return self.lake.control_path(f"stage_{self.spec.name}")

    def _replace_from_stage(self) -> None:
        (self.lake.spark.read.schema(self.stored_schema).parquet(self.stage)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.spec.partition).parquet(self.path))

    def recover(self) -> None:
        """Put a stage in place that was written whole, but whose run stopped
        before all its partitions were. Every write to a table that keeps some of
        its rows begins with this."""
        if self._stage_has("_SUCCESS") and not self._stage_has(_IN_PLACE):
            self._replace_from_stage()
            self._finish_stage()

    def _file(self, location: str):
        path = self.lake.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.lake.spark._jsc.hadoopConfiguration()), path

    def _stage_has(self, name: str) -> bool:
        files, path = self._file(f"{self.stage}/{name}")
        return files.exists(path)

    def _finish_stage(self) -> None:
        """Mark the stage as in place, so that no later run applies it again. The
        next stage replaces the folder, and the mark with it."""
        if self._stage_has("_SUCCESS"):
            files, path = self._file(f"{self.stage}/{_IN_PLACE}")
            files.create(path, True).close()

    @property
    def versions(self) -> str:
        """Where the rows that each delivery wrote are kept, whatever came later."""
        return self.lake.control_path(f"versions_{self.spec.name}")

    def keep_version(self, rows: DataFrame, delivery: str) -> None:
        """Keep what a delivery writes; redoing the delivery replaces it."""
        rows.write.mode("overwrite").parquet(f"{self.versions}/delivery={delivery}")

    def keep_versions(self, rows: DataFrame, deliveries: list[str]) -> None:
        """The same for several deliveries at once; ``rows`` name theirs in ``delivery``,
        and those without rows are listed in ``deliveries``."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(*TASKS_MOVE_FILES)
         .partitionBy("delivery").parquet(self.versions))
        for delivery in deliveries:
            self.keep_version(self.lake.spark.createDataFrame([], rows.drop("delivery").schema), delivery)

    def read_versions(self) -> DataFrame:
        """Every row that a delivery wrote, overwritten ones included, with its
        ``delivery``."""
        columns = StructType([*self.stored_schema.fields, StructField("delivery", StringType())])
        return self.lake.spark.read.schema(columns).parquet(self.versions)

    def written_by(self, delivery: str) -> DataFrame:
        """The delivery's rows that no later one has replaced.

        Only partitions the delivery wrote to are read, as far as they are known
        (those of deliveries that came in parts aren't).
        """
        rows = self.read_stored().where(F.col("file_date") == F.lit(delivery))
        try:
            kept = self.lake.spark.read.parquet(f"{self.versions}/delivery={delivery}")
        except AnalysisException:
            return rows
        return rows.where(partition_filter(self.partition, touched_values(kept, self.partition)))

    def forget(self) -> None:
        """Forget the rows that deliveries wrote, once the table itself is gone."""
        self._finish_stage()
        none = self.lake.spark.createDataFrame([], self.stored_schema).select(
            F.lit("").alias("delivery"), *(F.col(c).alias(f"_{c}") for c in self.spec.columns))
        (none.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("delivery").parquet(self.versions))

    def create_if_missing(self) -> bool:
        """Create the empty typed table; True when it was created."""
        if self.exists():
            return False
        empty = self.lake.spark.createDataFrame([], self.stored_schema)
        writer = empty.write.mode("overwrite")
        if self.spec.partition:
            writer = writer.partitionBy(self.spec.partition)
        writer.parquet(self.path)
        return True

    def count(self) -> int:
        return self.read_stored().count() if self.exists() else 0


def _fitting_width(rows: DataFrame) -> int:
    """How many race ids a folder holds, so that the number of folders doesn't grow
    with the table. A few stray ids don't count."""
    low, high = rows.agg(F.percentile_approx("race_id", [0.05, 0.95], 1000)).first()[0] or (0, 0)
    return max(feeds.DEFAULT_RACE_BUCKET_WIDTH, ceil((high - low) / 0.9 / feeds.MAX_RACE_BUCKETS))


def balanced(df: DataFrame, partition: str | None) -> DataFrame:
    """Rebalance rows before a write: one task per output partition where it
    fits, split by adaptive execution where a partition is large, small ones
    merged. Keeps file counts low without letting a hot partition land in one
    task.

    Where each race has a folder, the time goes into making files, not into
    their few rows, so the races are dealt out to all cores whatever their size."""
    if partition == "race_id":
        return df.repartition(3 * df.sparkSession.sparkContext.defaultParallelism, partition)
    return df.hint("rebalance", partition) if partition else df.hint("rebalance")


def _plain(location: str) -> str:
    """A folder without the scheme that Spark puts before local paths."""
    return location.removeprefix("file:").replace("//", "/").rstrip("/")


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in ``df``.

    Only partition values reach the driver, never rows: their number is
    bounded by the table's partition count.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def partition_filter(column: str, values: list):
    """A pushed-down filter on partition values, NULL partition included."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond
