"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.session import shared_root


def lower_ascii(text: str) -> str:
    """Lower-cases A to Z alone; every character keeps its position."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """What names a row where ids may be missing or repeated: its id and a
    hash of its text. Rows that share both are alike, and so are their results."""
    return [F.coalesce(F.col(id_column).cast("string"), F.lit("-")).alias("key_id"),
            F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("key_text")]


#: Has Spark drop the shuffle files of a query once the query has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame, by: str | None = None) -> DataFrame:
    """The rows written once as a table in the shared checkpoint folder, so that
    later steps neither compute them again nor depend on the executors that did.
    With ``by``, each value of that column has a folder that can be read alone.
    What was shuffled to make them is dropped from the executors' disks."""
    spark = df.sparkSession
    place = f"{shared_root(spark)}/settled-{uuid.uuid4().hex}"
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        if by is None:
            df.write.parquet(place)
        else:
            df.hint("rebalance", by).write.partitionBy(by).parquet(place)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(place)


def join_spread(rows: DataFrame, values: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """``rows`` joined to the one row that ``values`` has for their key, however many
    rows share a key: each key is looked up once for each of its parts, and its rows
    are spread over those. Columns other than the key must differ in name."""
    part = F.pmod(F.xxhash64(*(c for c in rows.columns if c != key)), F.lit(parts)).alias("part")
    asked = rows.select(key, part).distinct().join(values, key)
    return rows.select("*", part).join(asked, [key, "part"]).drop("part")


def small_batches(spark: SparkSession) -> None:
    """Has Spark pass texts to Python 2 MB at a time: a batch of long texts,
    with what is made of it, must fit beside the executor's own memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, for a job on texts."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
