"""Races published as JSON, one nested document each, for apps and websites.

After every delivery only the documents it changed are written, as a set of their
own (``changes/file_date=<F>/``) that readers can take up alone. A record beside them
says which set holds each race's latest document.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.feeds import (FEED_ORDER, LAP_TIMES_TABLE, PIT_STOPS_TABLE, PRESENTATION, RACE_BUCKET, TableSpec)
from paddock.lakehouse import Lakehouse, partition_filter, touched_values
from paddock.plans.ingest import load_delivery, processed
from paddock.schemas import schema

DOCUMENT = ["race_id", "name", "date", "circuit", "results"]
#: The stored documents, each in the set of its delivery.
DOCUMENTS = (
    "race_id BIGINT, name STRING, date DATE, circuit STRING, results ARRAY<STRUCT<result_id: BIGINT, "
    "driver: STRING, team: STRING, position: INT, points: DOUBLE, laps: ARRAY<INT>, stops: ARRAY<INT>>>, "
    "file_date STRING")
#: What each delivery changed: digests of a race's document, without and with laps and
#: stops. A race that is gone has none.
RECORD = schema("race_id BIGINT, headline STRING, document STRING, file_date STRING")


def _in_order(order: list[Column], value: Column) -> Column:
    """The values of a group as a list in the given order, NULLs kept."""
    rows = F.array_sort(F.collect_list(F.struct(*(o.alias(f"o{i}") for i, o in enumerate(order)),
                                                value.alias("value"))))
    return F.transform(rows, lambda r: r["value"])


def _listed(lake: Lakehouse, spec: TableSpec, chosen: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """One list per car of the chosen races, read from their partitions only."""
    ranges = touched_values(chosen.select(lake.table(spec).race_bucket().alias(RACE_BUCKET)), RACE_BUCKET)
    return (lake.table(spec).read_stored().where(partition_filter(RACE_BUCKET, ranges))
            .join(chosen, "race_id", "left_semi").groupBy("race_id", "driver_id")
            .agg(_in_order([F.col(order)], F.col(value)).alias(name)))


def race_documents(lake: Lakehouse, chosen: DataFrame | None = None) -> DataFrame:
    """A document for every race with results: of the ``chosen`` races (``race_id``), or
    of all, but then without laps and stops.

    Results are ordered by finishing order, then id; names not found are NULL.
    """
    results = processed(lake, "results").select(
        "race_id", "result_id", "driver_id", "constructor_id", "position", "position_order", "points")
    parts = ["result_id", "driver", "team", "position", "points"]
    if chosen is not None:
        results = results.join(chosen, "race_id", "left_semi")
        for listed in (_listed(lake, LAP_TIMES_TABLE, chosen, "lap", "milliseconds", "laps"),
                       _listed(lake, PIT_STOPS_TABLE, chosen, "stop", "lap", "stops")):
            name = listed.columns[-1]
            results = results.join(listed, ["race_id", "driver_id"], "left").withColumn(
                name, F.coalesce(name, F.array().cast("array<int>")))
            parts.append(name)
    results = (results
               .join(processed(lake, "drivers").select("driver_id", F.col("name").alias("driver")), "driver_id", "left")
               .join(processed(lake, "constructors").select("constructor_id", F.col("name").alias("team")),
                     "constructor_id", "left")
               .groupBy("race_id").agg(_in_order(
                   [F.col("position_order").isNull(), F.col("position_order"), F.col("result_id")],
                   F.struct(*parts)).alias("results")))
    circuits = processed(lake, "circuits").select("circuit_id", F.col("name").alias("circuit"))
    return (processed(lake, "races").join(results, "race_id").join(circuits, "circuit_id", "left")
            .select("race_id", F.col("race_name").alias("name"), "date", "circuit", "results"))


def _digest() -> Column:
    return F.sha2(F.to_json(F.struct(*DOCUMENT)), 256)


def _target(lake: Lakehouse) -> str:
    return f"{lake.layer_path(PRESENTATION)}/race_documents"


def _latest(lake: Lakehouse, before: str | None = None) -> DataFrame:
    """The newest record of each race, or the newest ``before`` a delivery."""
    try:
        record = lake.spark.read.schema(RECORD).parquet(f"{_target(lake)}/record")
    except AnalysisException:
        record = lake.spark.createDataFrame([], RECORD)
    if before:
        record = record.where(F.col("file_date") < before)
    newest = F.max_by(F.struct("headline", "document", "file_date"), "file_date")
    return record.groupBy("race_id").agg(newest.alias("newest")).select("race_id", "newest.*")


def publish(lake: Lakehouse, file_date: str) -> None:
    """Write the documents that a loaded delivery made new or changed.

    Laps are read for races only whose results or names changed, or that the
    delivery brought laps or stops for. Publishing a delivery again replaces its set.
    """
    known = _latest(lake, before=file_date).drop("file_date")
    headlines = race_documents(lake).select("race_id", _digest().alias("new_headline"))
    compared = headlines.join(known, "race_id", "full").persist(StorageLevel.MEMORY_AND_DISK)
    driven = [lake.table(spec).written_by(file_date).select("race_id") for spec in (LAP_TIMES_TABLE, PIT_STOPS_TABLE)]
    chosen = (compared.where(~F.col("new_headline").eqNullSafe(F.col("headline"))).select("race_id")
              .union(driven[0]).union(driven[1]).distinct().persist(StorageLevel.MEMORY_AND_DISK))
    changed = (race_documents(lake, chosen).withColumn("new_document", _digest())
               .join(compared, "race_id").where(~F.col("new_document").eqNullSafe(F.col("document")))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        changed.select(*DOCUMENT).write.mode("overwrite").json(
            f"{_target(lake)}/changes/file_date={file_date}")
        gone = compared.where(F.col("new_headline").isNull() & F.col("document").isNotNull())
        record = changed.select("race_id", F.col("new_headline").alias("headline"),
                                F.col("new_document").alias("document"))
        record.unionByName(gone.select("race_id", *(F.lit(None).cast("string").alias(c)
                                                    for c in ("headline", "document")))).write.mode(
            "overwrite").parquet(f"{_target(lake)}/record/file_date={file_date}")
    finally:
        for kept in (changed, chosen, compared):
            kept.unpersist()


def published(lake: Lakehouse) -> DataFrame:
    """Every race's document as last published, and the delivery that changed it."""
    newest = _latest(lake).where(F.col("document").isNotNull()).select("race_id", "file_date")
    stored = lake.spark.read.schema(DOCUMENTS).json(f"{_target(lake)}/changes")
    return stored.join(newest, ["race_id", "file_date"]).select(
        *DOCUMENT, F.col("file_date").alias("changed_on"))


def load_and_publish(lake: Lakehouse, source) -> DataFrame:
    """Load every delivery in date order, publishing after each what it changed."""
    for file_date in source.deliveries():
        load_delivery(lake, source, file_date, only=tuple(f for f in FEED_ORDER if f != "qualifying"))
        publish(lake, file_date)
    return published(lake)
