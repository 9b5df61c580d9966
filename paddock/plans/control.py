"""Durable run records kept beside the layers: which deliveries were applied,
and per-delivery logs of what each load and refresh wrote.

Each log holds one folder per delivery (``<log>/file_date=<F>/``), or one per
delivery and feed, replaced whole when it is redone, so logs never double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from paddock.lakehouse import Lakehouse
from paddock.schemas import schema

LOG_SCHEMAS = {
    "feed_loads": schema(
        "file_date STRING, table_name STRING, batch_rows BIGINT, table_rows BIGINT"),
    "refresh_log": schema(
        "file_date STRING, table_name STRING, source_rows BIGINT, table_rows BIGINT"),
    "season_ranges": schema("file_date STRING, race_year INT, race_bucket BIGINT"),
    "results_change_log": schema(
        "file_date STRING, result_id BIGINT, race_id BIGINT, old_position INT, "
        "new_position INT, old_points DOUBLE, new_points DOUBLE"),
    "results_change_log_done": schema("file_date STRING, seq INT"),
    "feed_checksums": schema(
        "file_date STRING, feed STRING, row_count BIGINT, digest STRING"),
    "presented_deliveries": schema("file_date STRING, seq INT"),
    "applied_deliveries": schema(
        "file_date STRING, seq INT, applied_at TIMESTAMP"),
}


def _without_date(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != "file_date"])


def log_folder(lake: Lakehouse, name: str, file_date: str) -> str:
    return f"{lake.control_path(name)}/file_date={file_date}"


def log_has_rows(lake: Lakehouse, name: str, file_date: str) -> bool:
    """Whether a delivery's entry holds rows; a write that was cut short left none."""
    try:
        return not lake.spark.read.schema(_without_date(LOG_SCHEMAS[name])).parquet(
            log_folder(lake, name, file_date)).isEmpty()
    except AnalysisException:
        return False


def write_log_frame(lake: Lakehouse, name: str, file_date: str, rows: DataFrame,
                    by: str | None = None) -> None:
    """Replace one delivery's entry of a log. One kept apart ``by`` a column, such as
    the feed, loses only the parts that ``rows`` holds."""
    cols = [f.name for f in _without_date(LOG_SCHEMAS[name]).fields]
    writer = rows.select(*cols).hint("rebalance").write.mode("overwrite")
    if by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(by)
    writer.parquet(log_folder(lake, name, file_date))


def write_log(lake: Lakehouse, name: str, file_date: str, rows: list[tuple],
              by: str | None = None) -> None:
    df = lake.spark.createDataFrame(rows, LOG_SCHEMAS[name]) if rows else \
        lake.spark.createDataFrame([], LOG_SCHEMAS[name])
    write_log_frame(lake, name, file_date, df, by)


def write_logs(lake: Lakehouse, name: str, rows: DataFrame | list[tuple], by: str | None = None) -> None:
    """Replace the entries of all deliveries that ``rows`` hold, in one write."""
    if isinstance(rows, list):
        rows = lake.spark.createDataFrame(rows, LOG_SCHEMAS[name]).coalesce(1)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_date", *([by] if by else [])).parquet(lake.control_path(name)))


def read_log(lake: Lakehouse, name: str) -> DataFrame:
    """A whole log, one entry per delivery; empty when nothing was logged."""
    schema = LOG_SCHEMAS[name]
    try:
        df = lake.spark.read.schema(schema).parquet(lake.control_path(name))
    except AnalysisException:
        return lake.spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])


def clear(lake: Lakehouse) -> None:
    """Empty every log."""
    for name, columns in LOG_SCHEMAS.items():
        (lake.spark.createDataFrame([], columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("file_date").parquet(lake.control_path(name)))


def applied_deliveries(lake: Lakehouse) -> dict[str, int]:
    """The record of fully applied deliveries: file_date -> seq."""
    return {r["file_date"]: r["seq"] for r in
            read_log(lake, "applied_deliveries").select("file_date", "seq").collect()}


def presented_deliveries(lake: Lakehouse) -> dict[str, int]:
    """Deliveries that the presentation layer holds, though feeds it doesn't read may
    still have to be loaded."""
    return {r["file_date"]: r["seq"] for r in read_log(lake, "presented_deliveries").collect()}


def record_applied(lake: Lakehouse, file_date: str, seq: int) -> None:
    df = lake.spark.createDataFrame([(file_date, seq)], "file_date STRING, seq INT")
    write_log_frame(lake, "applied_deliveries", file_date,
                    df.withColumn("applied_at", F.current_timestamp()))
