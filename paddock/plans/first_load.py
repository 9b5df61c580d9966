"""Applying several deliveries at once to tables that don't exist yet.

Delivery by delivery, each upsert rewrites what the one before has written. Where nothing
is stored yet, the state after all of them can be worked out first and written once. Tables,
kept versions and logs end as if the deliveries had come one after another.

If a delivery can't be loaded, nothing is written here: applied one by one, those
before it are stored and the failure names it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.feeds import (CALCULATED_RACE_RESULTS_TABLE, CONSTRUCTOR_STANDINGS_TABLE,
                           DRIVER_STANDINGS_TABLE, FEEDS, PRESENTATION_TABLES, RACE_BUCKET,
                           RACE_RESULTS_TABLE, RESULTS_TABLE, FeedSpec, TableSpec)
from paddock.functions.columns import ingestion_stamp
from paddock.lakehouse import Lakehouse
from paddock.operators import keys
from paddock.operators.upsert import create_from_deliveries
from paddock.plans import control
from paddock.plans.ingest import RESULTS_CHANGE_LOG, prepare_batch, race_first
from paddock.plans.presentation import (constructor_standings_of, driver_standings_of, scored_rows,
                                        widen_results)
from paddock.plans.restate import recorded_checksums, standing_at, state_after_all

Sizes = dict[str, tuple[int, int]]


def load_together(lake: Lakehouse, source, feeds: tuple[str, ...], dates: list[str],
                  data_source: str = "feed") -> bool:
    """Load several deliveries of some feeds; False, with nothing written, if they have to
    be loaded one by one, as tables exist or keys are NULL or repeated."""
    held = {feed for _, feed in recorded_checksums(lake)}
    if len(dates) < 2 or any(f in held or lake.table(FEEDS[f].table).exists() for f in feeds):
        return False
    lake.create_layers()
    batches = {feed: _batch(source, FEEDS[feed], dates, data_source) for feed in feeds}
    try:
        with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
            sizes = dict(zip(feeds, pool.map(lambda feed: _sizes(FEEDS[feed], batches[feed], dates), feeds)))
            list(pool.map(lambda feed: _store(
                lake, FEEDS[feed], batches[feed], dates, sizes[feed], data_source), feeds))
    except keys.BatchKeyError:
        return False
    finally:
        for batch in batches.values():
            batch.unpersist()
    control.write_logs(lake, "feed_loads", [
        row for feed in feeds for row in _log(FEEDS[feed].table, dates, sizes[feed], FEEDS[feed].mode == "snapshot")
    ], by="table_name")
    return True


def _batch(source, spec: FeedSpec, dates: list[str], data_source: str) -> DataFrame:
    delivered = source.feed(spec.name).where(F.col("file_date").isin(dates))
    if spec.mode == "snapshot":
        rows = _snapshots(source, spec.name, dates).withColumn("data_source", F.lit(data_source))
        rows = ingestion_stamp(rows).select(*spec.table.columns)
    elif spec.name == "results":
        rows = prepare_batch(spec, delivered, data_source, None)
    else:
        return keys.in_order(delivered, race_first(spec), "file_date").persist(StorageLevel.MEMORY_AND_DISK)
    return rows.withColumn("delivery", F.col("file_date")).persist(StorageLevel.MEMORY_AND_DISK)


def _in_order(spec: FeedSpec) -> bool:
    """Whether a feed's batch is kept as delivered, in order of race and key."""
    return spec.mode != "snapshot" and spec.name != "results"


def _snapshots(source, feed: str, dates: list[str]) -> DataFrame:
    """A snapshot feed as each delivery lists it."""
    return FEEDS[feed].project(keys.exact_dedupe(source.feed(feed).where(F.col("file_date").isin(dates))))


def _sizes(spec: FeedSpec, batch: DataFrame, dates: list[str]) -> Sizes:
    if _in_order(spec):
        return keys.sizes_in_order(batch, "file_date", f"load of {spec.table.name}")
    return keys.sizes_by_delivery(batch, spec.table.key, dates, f"load of {spec.table.name}",
                                  null_keys=spec.mode == "snapshot")


def _store(lake: Lakehouse, spec: FeedSpec, batch: DataFrame, dates: list[str], sizes: Sizes,
           data_source: str) -> None:
    table = lake.table(spec.table)
    if _in_order(spec):
        rows = spec.project(batch).withColumns({"data_source": F.lit(data_source), "delivery": F.col("file_date")})
        # one value for the table and the kept versions
        rows = ingestion_stamp(rows, F.lit(datetime.now(timezone.utc)))
        create_from_deliveries(table, rows, dates, sizes, in_order=True)
        return
    if spec.mode == "snapshot":
        table.overwrite(batch.where(F.col("delivery") == dates[-1]))
        return
    if spec.name == "results":
        _log_changes(lake, batch, dates)
    create_from_deliveries(table, batch, dates, sizes)


def _log_changes(lake: Lakehouse, results: DataFrame, dates: list[str]) -> None:
    """Which results each delivery overwrites, as single loads record it."""
    def before(column: str):
        return F.lag(column).over(Window.partitionBy(*RESULTS_TABLE.key).orderBy("delivery"))

    changes = results.select(
        "file_date", "result_id", "race_id", before("position").alias("old_position"),
        F.col("position").alias("new_position"), before("points").alias("old_points"),
        F.col("points").alias("new_points"), before("delivery").alias("replaced"))
    control.write_logs(lake, "results_change_log", changes.where("replaced IS NOT NULL").select(
        *RESULTS_CHANGE_LOG.names).hint("rebalance"))
    control.write_logs(lake, "results_change_log_done", [(d, 1) for d in dates])


def _log(spec: TableSpec, dates: list[str], sizes: Sizes, replaced: bool = False) -> list[tuple]:
    """Per delivery the rows it wrote and the table's size after it."""
    wrote, new = zip(*(sizes.get(d, (0, 0)) for d in dates))
    return [(d, spec.name, *of) for d, *of in zip(dates, wrote, wrote if replaced else accumulate(new))]


def present_together(lake: Lakehouse, source, dates: list[str], only: tuple[str, ...] | None = None) -> None:
    """Make the presentation tables, or ``only`` some, from deliveries that
    ``load_together`` has loaded."""
    results = lake.table(RESULTS_TABLE).read_versions()
    dims = {feed: _snapshots(source, feed, dates) for feed in ("races", "circuits", "drivers", "constructors")}
    now = F.lit(datetime.now(timezone.utc))
    logged = []
    for spec in PRESENTATION_TABLES:
        if only is not None and spec.name not in only:
            continue
        if spec == RACE_RESULTS_TABLE:
            rows = widen_results(results, *dims.values(), "file_date").withColumns(
                {"created_date": now, "delivery": F.col("file_date")})
        elif spec == CALCULATED_RACE_RESULTS_TABLE:
            rows = scored_rows(results, dims["drivers"], dims["constructors"], dims["races"], "file_date")
            rows = rows.withColumnRenamed("file_date", "delivery").withColumn("created_date", now)
        else:
            build = {DRIVER_STANDINGS_TABLE: driver_standings_of,
                     CONSTRUCTOR_STANDINGS_TABLE: constructor_standings_of}[spec]
            rows = build(_touched_seasons(lake, dates), "delivery")
        logged += _log(spec, dates, _present(lake, spec, rows.persist(StorageLevel.MEMORY_AND_DISK), dates))
    control.write_logs(lake, "refresh_log", logged)


def _present(lake: Lakehouse, spec: TableSpec, rows: DataFrame, dates: list[str]) -> Sizes:
    table = lake.table(spec)
    try:
        sizes = keys.sizes_by_delivery(rows, spec.key, dates, f"refresh of {spec.name}")
        if spec == CALCULATED_RACE_RESULTS_TABLE:
            # a row keeps all but its score from the delivery that inserted it
            table.keep_versions(rows.withColumn(RACE_BUCKET, table.race_bucket(rows)),
                                [d for d in dates if d not in sizes])
            table.overwrite(state_after_all(table))
        else:
            create_from_deliveries(table, rows, dates, sizes)
        if spec == RACE_RESULTS_TABLE:
            control.write_logs(lake, "season_ranges", table.with_layout(rows).select(
                "file_date", "race_year", RACE_BUCKET).distinct().coalesce(1))
        return sizes
    finally:
        rows.unpersist()


def _touched_seasons(lake: Lakehouse, dates: list[str]) -> DataFrame:
    """After each ``delivery``, all race results of the seasons that it wrote to."""
    table = lake.table(RACE_RESULTS_TABLE)
    touched = table.read_versions().select("delivery", "race_year").distinct()
    return standing_at(table, dates).withColumnRenamed("as_of", "delivery").join(
        F.broadcast(touched), ["delivery", "race_year"])
