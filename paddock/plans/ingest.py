"""Loading deliveries into the processed layer.

Snapshot feeds (circuits, races, constructors, drivers) replace their table
with each delivery. Keyed feeds (results, pit stops, lap times, qualifying)
are upserted on their key, rewriting only the partitions a delivery touches.
Every row is tagged with the source label, the delivery date and the load
time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock import feeds
from paddock.feeds import FEED_ORDER, FEEDS, RESULTS_BY_RACE, FeedSpec
from paddock.functions.columns import ingestion_stamp, lineage_columns
from paddock.lakehouse import Lakehouse
from paddock.schemas import schema
from paddock.operators import keys
from paddock.operators.upsert import upsert_all
from paddock.plans import control


class LoadError(RuntimeError):
    """One or more feeds of a delivery failed to load."""


@dataclass
class LoadReport:
    file_date: str
    table_name: str
    batch_rows: int
    table_rows: int


def race_first(spec: FeedSpec) -> list[str]:
    """The delivered key of a feed, beginning with the race."""
    return sorted(spec.raw_key, key=lambda column: column != "raceId")


def prepare_batch(spec: FeedSpec, delivered: DataFrame, data_source: str, file_date: str | None,
                  at: Column | None = None) -> DataFrame:
    """The rows one delivery writes: exact repeats once, then for results
    the lowest ``resultId`` per race and driver, projected to the stored
    columns and tagged with lineage and load time.

    Other feeds are put in order of race and key first. Repeats, keys and folders are
    then found in one task each, so that the largest feeds are shuffled only once.

    Without a ``file_date``, ``delivered`` holds several deliveries and names them itself."""
    if spec.name == "results":
        each = ("raceId", "driverId") if file_date else ("raceId", "driverId", "file_date")
        batch = keys.keep_lowest(keys.exact_dedupe(delivered), each, "resultId")
    else:
        batch = keys.exact_dedupe(delivered.repartitionByRange(*race_first(spec)))
    out = spec.project(batch)
    out = lineage_columns(out, data_source, file_date) if file_date else out.withColumn(
        "data_source", F.lit(data_source))
    return ingestion_stamp(out, at).select(*spec.table.columns)


def ingest_snapshot(lake: Lakehouse, spec: FeedSpec, delivered: DataFrame, data_source: str,
                    file_date: str) -> LoadReport:
    """Replace a dimension table with one delivery's list.

    Two different rows sharing an id fail the load before anything is
    written, so the table keeps its previous content.
    """
    batch = keys.exact_dedupe(delivered).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, repeated, rows, _ = keys.key_violations(batch, spec.raw_key)
        if repeated:
            raise keys.BatchKeyError(
                f"{spec.name} delivery {file_date}: different rows share an id "
                f"({', '.join(spec.raw_key)}); the table was left unchanged")
        out = ingestion_stamp(lineage_columns(spec.project(batch), data_source, file_date))
        lake.table(spec.table).overwrite(out.select(*spec.table.columns))
        # replaced whole: the table now holds exactly the batch
        return LoadReport(file_date, spec.table.name, rows, rows)
    finally:
        batch.unpersist()


def ingest_keyed(lake: Lakehouse, spec: FeedSpec, delivered: DataFrame, data_source: str,
                 file_date: str, whole: bool = True) -> LoadReport:
    """Upsert one delivery of a keyed feed; creates the table on first load.

    NULL or repeated keys fail the batch before anything is written. For
    results, every stored row the delivery overwrites is recorded in the
    change log with its old and new position and points. A ``whole`` delivery can
    be restated later; one that comes in parts can't.
    """
    batch = prepare_batch(spec, delivered, data_source, file_date)
    table = lake.table(spec.table)
    change_log = None
    if spec.name == "results":
        change_log = _results_change_logger(lake, file_date)
    stats = upsert_all(table, batch, change_log=change_log, delivery=file_date if whole else None,
                       in_order=spec.name != "results")
    return LoadReport(file_date, spec.table.name, stats.source_rows, stats.table_rows)


def ingest_feed(lake: Lakehouse, source, feed: str, file_date: str,
                data_source: str = "feed") -> LoadReport:
    """Load one feed of one delivery from a feed source."""
    spec = FEEDS[feed]
    delivered = source.delivery(feed, file_date)
    if spec.mode == "snapshot":
        return ingest_snapshot(lake, spec, delivered, data_source, file_date)
    return ingest_keyed(lake, spec, delivered, data_source, file_date)


def load_delivery(lake: Lakehouse, source, file_date: str, data_source: str = "feed",
                  only: tuple[str, ...] = FEED_ORDER) -> list[LoadReport]:
    """Apply one dated delivery to all eight processed tables, or to ``only`` some.

    The processed layer is created first. Every feed is attempted; if any
    fails, the job fails naming each failed feed and its cause.
    """
    lake.create_layers()
    # the eight tables are independent: their loads are submitted as
    # concurrent Spark jobs, sharing the cluster instead of queueing
    with ThreadPoolExecutor(max_workers=len(FEED_ORDER)) as pool:
        futures = {feed: pool.submit(ingest_feed, lake, source, feed, file_date, data_source)
                   for feed in only}
    reports, failures = [], []
    for feed, future in futures.items():
        try:
            reports.append(future.result())
        except Exception as exc:  # collected and re-raised below
            failures.append(f"{feed}: {exc}")
    if failures:
        raise LoadError(f"delivery {file_date} failed for " + "; ".join(failures))
    control.write_log(lake, "feed_loads", file_date, [
        (r.file_date, r.table_name, r.batch_rows, r.table_rows) for r in reports], by="table_name")
    return reports


def load_full_history(lake: Lakehouse, source, data_source: str = "feed") -> list[LoadReport]:
    """Rebuild every processed table from all deliveries at once.

    Dimensions come from the latest delivery; keyed feeds keep every row of
    every delivery, with no de-duplication, key check or upsert, each row
    tagged with its own delivery. All tables are overwritten whole; results
    get one folder per race.
    """
    lake.create_layers()
    latest = source.deliveries()[-1]
    reports = []
    for feed in FEED_ORDER:
        spec = FEEDS[feed]
        if spec.mode == "snapshot":
            reports.append(ingest_snapshot(lake, spec, source.delivery(feed, latest),
                                           data_source, latest))
            continue
        projected = spec.project(source.feed(feed)).withColumn("data_source", F.lit(data_source))
        stored = RESULTS_BY_RACE if feed == "results" else spec.table
        projected = ingestion_stamp(projected).select(*stored.columns)
        table = lake.table(stored)
        table.overwrite(projected)
        n = table.count()
        reports.append(LoadReport(latest, spec.table.name, n, n))
    return reports


RESULTS_CHANGE_LOG = schema(
    "file_date STRING, result_id BIGINT, race_id BIGINT, old_position INT, new_position INT, "
    "old_points DOUBLE, new_points DOUBLE")


def _results_change_logger(lake: Lakehouse, file_date: str):
    """Records, once per delivery, the stored results a delivery overwrites.

    Written before the upsert commits and never rewritten, so a redone
    delivery keeps the log of its first attempt (taken against the state
    before it).
    """
    def log(matched: DataFrame | None) -> None:
        if control.log_has_rows(lake, "results_change_log_done", file_date):
            return
        if matched is None:
            rows = lake.spark.createDataFrame([], RESULTS_CHANGE_LOG)
        else:
            rows = matched.select(
                F.col("s.file_date").alias("file_date"),
                F.col("s.result_id").alias("result_id"),
                F.col("s.race_id").alias("race_id"),
                F.col("t.position").alias("old_position"),
                F.col("s.position").alias("new_position"),
                F.col("t.points").alias("old_points"),
                F.col("s.points").alias("new_points"))
        control.write_log_frame(lake, "results_change_log", file_date, rows)
        control.write_log(lake, "results_change_log_done", file_date, [(file_date, 1)])
    return log


def processed(lake: Lakehouse, name: str) -> DataFrame:
    """Read a processed table's public columns."""
    return lake.table(FEEDS[name].table).read()


__all__ = ["LoadError", "LoadReport", "prepare_batch", "ingest_snapshot", "ingest_keyed",
           "ingest_feed", "load_delivery", "load_full_history", "processed", "feeds"]
