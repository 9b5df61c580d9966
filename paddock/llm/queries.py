"""The corpus operators as jobs over a folder of tables: each reads whole
tables and returns one row per document, conversation or page."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import (bpe_automaton, decontamination, html_text, lexical_search, quality_rules,
                         repeated_spans, sharding, simhash, token_counts, web_archives)
from paddock.llm.text import table
from paddock.llm.tokenizer_files import default_path
from paddock.session import shared_root


def _joined_hash(items: str):
    """Hex SHA-256 of an array of strings, joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontamination.find_passages(table(spark, folder, "documents"),
                                          table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _joined_hash("items").alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "boiler_words")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        "component_id")


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and whether it exceeds a context of 2,048."""
    found = token_counts.measure(table(spark, folder, "documents"),
                                 default_path("word_bpe_49k.json"), limit=2048)
    return found.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens and the text they decode to, as digests."""
    path = default_path("byte_bpe_50k.json")
    encode, decode = bpe_automaton.encoder(spark, path), bpe_automaton.decoder(spark, path)
    tokens = table(spark, folder, "documents").select("doc_id", encode("text").alias("tokens"))
    return tokens.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                         F.sha2("tokens", 256).alias("ids_sha256"),
                         F.sha2(decode("tokens"), 256).alias("decoded_sha256"))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 24 shards of equal counts each document goes to, and its place."""
    placed = sharding.assign(table(spark, folder, "documents"), 24)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32",
                         F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that
    stand elsewhere too."""
    found = repeated_spans.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to an archive that stores each payload once, and what
    the archive says of each when read back."""
    place = f"{shared_root(spark)}/archive-{uuid.uuid4().hex}"
    boundary = web_archives.write_archive(table(spark, folder, "pages"), place)
    found = web_archives.resolve(web_archives.read_archive(spark, place, boundary))
    return found.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to_page").cast("long").alias("refers_to"))
