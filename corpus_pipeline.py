"""From raw documents to tokens: a corpus pipeline in five stages.

Each stage reads what the one before it wrote. ``run`` keeps the tables of a
run in a folder of its own under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import bpe_automaton, decontamination, quality_rules, repeated_spans, simhash
from paddock.llm.text import small_batches, table
from paddock.llm.tokenizer_files import default_path
from paddock.session import shared_root

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(df: DataFrame) -> DataFrame:
    """The columns of a document, its length that of the text as it is now."""
    return df.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject, and boilerplate lines."""
    small_batches(spark)
    judged = quality_rules.judge(docs).where("kept")
    return _documents(quality_rules.without_boilerplate(judged))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    small_batches(spark)
    return _documents(simhash.first_of_each(docs, simhash.near_duplicates(docs)))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words or more that also stand elsewhere, but for one
    copy of each."""
    small_batches(spark)
    left = repeated_spans.without_repeats(docs, scale=repeated_spans.WORDS_50)
    return _documents(left).where("n_chars > 0")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of benchmark items."""
    found = decontamination.find_passages(docs, table(spark, folder, "benchmark"))
    return _documents(decontamination.without_passages(found)).where("n_chars > 0")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts: ``tokens`` has 4 little-endian bytes for each."""
    small_batches(spark)
    encode = bpe_automaton.encoder(spark, default_path("byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", encode("text").alias("tokens")).withColumn(
        "n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the documents of ``folder``."""
    place = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{i}")
        docs = spark.read.parquet(f"{place}/{i}")
    return docs
