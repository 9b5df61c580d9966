"""Race results and standings kept current while all their feeds stream in.

A delivery arrives as any number of files (its pieces) over five feeds, in any order,
but whole before the next one begins. Results can only be widened once their
delivery's races, drivers, teams and circuits are all there, so each micro-batch first
puts its pieces aside. A delivery is complete once a *previous* micro-batch has seen a
later one: folders are listed one after the other, so the micro-batch that first meets
a later delivery may still miss a piece that landed just before it. ``end_of_input``
completes what is left.

Complete deliveries are applied by ``catch_up``, whose record of applied deliveries
makes a repeated micro-batch harmless. A piece that comes after its delivery was
applied is not lost: the delivery is restated with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from paddock.feeds import FEEDS
from paddock.lakehouse import Lakehouse
from paddock.plans import control
from paddock.plans.catch_up import catch_up
from paddock.plans.restate import restate
from paddock.schemas import schema
from paddock.sources.feeds import FrameFeeds
from paddock.streaming.deliveries import delivery_stream

STREAMED = ("circuits", "races", "constructors", "drivers", "results")


def _pieces(lake: Lakehouse, progress: str) -> DataFrame:
    """All pieces put aside: ``feed``, ``file_date`` and ``micro_batch`` are folders,
    and a row's values stand in the column named after its feed."""
    columns = [StructField(feed, FEEDS[feed].raw_schema) for feed in STREAMED]
    folders = schema("micro_batch BIGINT, feed STRING, file_date STRING").fields
    return lake.spark.read.schema(StructType([*columns, *folders])).parquet(f"{progress}/pieces")


def _source(pieces: DataFrame) -> FrameFeeds:
    return FrameFeeds({feed: pieces.where(F.col("feed") == feed).select(f"{feed}.*", "file_date")
                       for feed in STREAMED})


def _put_aside(batch: DataFrame, progress: str, number: int) -> None:
    """Write a micro-batch's pieces; a repeated micro-batch replaces its own."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("feed", "file_date").parquet(f"{progress}/pieces/micro_batch={number}"))


def _apply(lake: Lakehouse, progress: str, number: int, data_source: str) -> None:
    """Apply the deliveries that are complete after micro-batch ``number``."""
    pieces = _pieces(lake, progress)
    latest = max(control.applied_deliveries(lake), default="")
    late = pieces.where((F.col("micro_batch") == number) & (F.col("file_date") <= latest))
    if not late.isEmpty():
        restate(lake, _source(pieces.where(F.col("file_date") <= latest)), data_source, STREAMED)
    waiting = pieces.where(F.col("file_date") > latest).select("micro_batch", "file_date").distinct().collect()
    seen = max((r.file_date for r in waiting if r.micro_batch < number), default="")
    if any(r.file_date < seen for r in waiting):
        _catch_up(lake, pieces.where(F.col("file_date") < seen), data_source)


def _catch_up(lake: Lakehouse, pieces: DataFrame, data_source: str) -> None:
    catch_up(lake, _source(pieces), data_source, STREAMED)


def race_results_stream(lake: Lakehouse, landing: str, progress: str, data_source: str = "feed",
                        available_now: bool = True) -> StreamingQuery:
    """Keep race results, both standings and the scores current from the files that
    land in ``<landing>/<feed>``. ``progress`` is a folder of this stream alone; a
    stream started again with it goes on where the last one stopped."""
    lake.create_layers()
    for feed in STREAMED:  # a folder that nothing has landed in yet can't be watched
        folder = lake.spark._jvm.org.apache.hadoop.fs.Path(f"{landing}/{feed}")
        folder.getFileSystem(lake.spark._jsc.hadoopConfiguration()).mkdirs(folder)
    rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (delivery_stream(lake.spark, f"{landing}/{feed}", feed).select(
            F.lit(feed).alias("feed"), "file_date",
            F.struct(*FEEDS[feed].raw_schema.fieldNames()).alias(feed)) for feed in STREAMED))

    def take(batch: DataFrame, number: int) -> None:
        _put_aside(batch, progress, number)
        _apply(lake, progress, number, data_source)

    writer = rows.writeStream.option("checkpointLocation", f"{progress}/checkpoint").foreachBatch(take)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def end_of_input(lake: Lakehouse, landing: str, progress: str, data_source: str = "feed") -> None:
    """Take in what has landed and apply every delivery still waiting for pieces."""
    race_results_stream(lake, landing, progress, data_source).awaitTermination()
    _catch_up(lake, _pieces(lake, progress), data_source)
