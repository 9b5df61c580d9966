"""Feeds read as streams of deliveries.

A landing folder receives each delivery of a feed as new Parquet files
(delivered columns plus ``file_date``). A file stream over that folder sees
each arrival as new data; ``foreachBatch`` applies every delivery of a
micro-batch, in date order, exactly as the batch load does (same key checks,
same upsert). Progress is the stream's checkpoint (offsets and commits) plus
the lakehouse's record of what each micro-batch applied, so a restart resumes
after the last committed micro-batch, and one re-run after a failure skips the
deliveries that it had applied.

A delivery may arrive over several micro-batches: each part is upserted. Where a
part would have changed which of a delivery's rows for one key stays, the order
of arrival would decide, so the stream stops instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from paddock.feeds import FEEDS, RACE_BUCKET, TableSpec
from paddock.lakehouse import Lakehouse
from paddock.operators.upsert import upsert_all
from paddock.plans.ingest import ingest_keyed
from paddock.schemas import schema
from paddock.sources.feeds import with_file_date


def delivery_stream(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """The landed deliveries of ``feed`` as a stream, read with its declared schema."""
    return (spark.readStream.schema(with_file_date(FEEDS[feed].raw_schema))
            .parquet(landing))


def _stream_log(feed: str) -> str:
    return f"stream_{feed}"


def apply_micro_batch(lake: Lakehouse, feed: str, batch: DataFrame, data_source: str,
                      micro_batch: str = "") -> None:
    """Apply each delivery of a micro-batch in date order, skipping those that
    a previous attempt at the same ``micro_batch`` already applied."""
    spec = FEEDS[feed]
    dates = sorted(r[0] for r in batch.select("file_date").distinct().collect())
    applied = _applied(lake, feed)
    for file_date in dates:
        if (file_date, micro_batch) in applied:
            continue
        rows = batch.where(F.col("file_date") == F.lit(file_date)).drop("file_date")
        if any(date == file_date for date, _ in applied):
            _require_same_survivors(lake, feed, rows, file_date)
        ingest_keyed(lake, spec, rows, data_source, file_date, whole=False)
        _record(lake, feed, file_date, micro_batch)


def _require_same_survivors(lake: Lakehouse, feed: str, rows: DataFrame, file_date: str) -> None:
    """Fail if a later part of a delivery holds another result for a race and
    driver that an earlier part has brought."""
    if feed != "results":
        return
    stored = (lake.table(FEEDS[feed].table).read().where(F.col("file_date") == F.lit(file_date))
              .select("race_id", "driver_id", "result_id"))
    other = rows.join(stored, (F.col("raceId") == F.col("race_id")) & (F.col("driverId") == F.col("driver_id"))
                      & (F.col("resultId") != F.col("result_id")))
    if not other.isEmpty():
        raise ValueError(f"delivery {file_date} arrived in parts that hold different results for "
                         "one race and driver; load it whole")


def _applied(lake: Lakehouse, feed: str) -> set[tuple[str, str]]:
    path = lake.control_path(_stream_log(feed))
    try:
        return {tuple(r) for r in lake.spark.read.parquet(path).select("file_date", "micro_batch").collect()}
    except AnalysisException:
        return set()


def _record(lake: Lakehouse, feed: str, file_date: str, micro_batch: str) -> None:
    df = lake.spark.createDataFrame([(file_date, micro_batch)], "file_date STRING, micro_batch STRING")
    df.write.mode("append").parquet(lake.control_path(_stream_log(feed)))


def upsert_stream(lake: Lakehouse, stream: DataFrame, feed: str, checkpoint: str,
                  data_source: str = "feed", available_now: bool = True) -> StreamingQuery:
    """Keep the processed table of a keyed feed current from its stream."""
    lake.create_layers()
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, number: apply_micro_batch(
                  lake, feed, df, data_source, f"{checkpoint}#{number}")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


RUNNING_ORDER_TABLE = TableSpec(
    "processed", "running_order",
    schema("race_id BIGINT, driver_id BIGINT, last_lap INT, position INT"),
    ("race_id", "driver_id"), RACE_BUCKET)


def running_order(laps: DataFrame) -> DataFrame:
    """Each car's latest lap and its running position on that lap.

    A streaming aggregation: per (race, driver), a NULL id forming its own
    group, the greatest (lap, -position) pair among rows with a lap. Pairs
    order by lap, then prefer a known position, then the smaller one, so the
    state per car is one small value and late or repeated rows merge into it
    in any order.
    """
    best = F.max(F.when(F.col("lap").isNotNull(),
                        F.struct(F.col("lap"), (-F.col("position")).alias("neg_position"))))
    agg = laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")) \
        .agg(best.alias("best"))
    return agg.select("race_id", "driver_id", F.col("best.lap").alias("last_lap"),
                      (-F.col("best.neg_position")).alias("position"))


def running_order_stream(lake: Lakehouse, stream: DataFrame, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain the running-order table from the lap-times stream: the
    aggregation state lives in the checkpoint; each micro-batch's updated
    cars are upserted (NULL ids matching NULL) into the table."""
    lake.create_layers()
    table = lake.table(RUNNING_ORDER_TABLE)

    def apply(df: DataFrame, _id: int) -> None:
        upsert_all(table, df, null_safe=True)

    writer = (running_order(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
