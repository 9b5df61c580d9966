"""Quality rules: per-document measures, and lines that too many documents of
one host share.

Menus, notices and licence lines repeat across the pages of a host. A line is
boilerplate when more than ``host_share`` of its host's documents hold it; in a
small host, where one or two documents are such a share, they must also number
more than ``min_documents``. Such lines are removed, and a document that they
nearly filled is rejected.

Documents with the same text are one document here, so a text republished a
thousand times doesn't turn its own prose into boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T
from xxhash import xxh64_intdigest

from paddock.llm.text import row_key, settled

WINDOW = 5
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. ``min_words`` also is the least that must be left
    of a document once its boilerplate is gone."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_documents: int = 3
    host_share: float = 0.01


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more in the text. Windows
    are told apart by 64-bit hashes, which take far less room than the words."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    windows = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(windows)
    same = np.flatnonzero(np.diff(windows[order]) == 0)
    if not len(same):
        return 0
    covered = np.zeros(len(words), dtype=bool)
    starts = np.concatenate([order[same], order[same + 1]])
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The measures of one text. Words are runs without ASCII white space,
    which is what ``bytes.split`` yields."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    joined = b"".join(words)
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    return (len(words), len(joined.decode("utf-8", "surrogatepass")),
            sum(joined.count(c.encode()) for c in SYMBOLS), repeated_lines,
            repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in MEASURES]))
def measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure_text(x) for x in batch], columns=MEASURES, dtype="int64")


def line_key(host: str | None, line: bytes) -> int:
    """Names a line within its host, whatever its case and spacing."""
    plain = b" ".join(line.lower().split())
    return xxh64_intdigest(f"{host or ''}\n".encode("utf-8", "surrogatepass") + plain) - (1 << 63)


LINES = T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in ("keys", "words")])


@F.pandas_udf(LINES)
def lines_of(texts: pd.Series, hosts: pd.Series) -> pd.DataFrame:
    """Keys of a document's lines and the words that each has in all."""
    rows = []
    for text, host in zip(texts, hosts):
        lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
        words: Counter = Counter()
        for line in lines:
            if n := len(line.split()):
                words[line_key(host, line)] += n
        rows.append((list(words), list(words.values())))
    return pd.DataFrame(rows, columns=["keys", "words"])


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, hosts: pd.Series, keys: pd.Series) -> pd.Series:
    """Each text without the lines of these keys."""
    def of(text: str | None, host: str | None, gone) -> str | None:
        if text is None or gone is None:
            return text
        gone = set(gone)
        return "\n".join(x for x in text.split("\n")
                         if line_key(host, x.encode("utf-8", "surrogatepass")) not in gone)

    return pd.Series([of(*x) for x in zip(texts, hosts, keys)], index=texts.index, dtype=object)


def _lines(docs: DataFrame, text: str, host: str) -> DataFrame:
    """One row per document and line with a word, written once."""
    found = docs.select(*row_key(text_column=text), F.col(host).alias("host"),
                        lines_of(F.col(text), F.col(host)).alias("lines"))
    return settled(found.select(
        "key_id", "key_text", "host",
        F.inline(F.arrays_zip("lines.keys", "lines.words")).alias("line_key", "words")))


def boilerplate(lines: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``line_key`` of every line above the limits of its host."""
    hosts = (lines.select("host", "key_text").distinct().groupBy("host")
             .agg(F.count("*").alias("documents")))
    # lines on too few rows to matter, nearly all of them, need no distinct texts
    often = settled(lines.groupBy("line_key").agg(F.count("*").alias("n"))
                    .where(F.col("n") > rules.min_documents).select("line_key"))
    holders = (lines.join(often, "line_key").select("host", "line_key", "key_text").distinct()
               .groupBy("host", "line_key").agg(F.count("*").alias("holders")))
    above = holders.where(F.col("holders") > rules.min_documents).alias("a")
    return (above.join(hosts.alias("h"), F.col("a.host").eqNullSafe(F.col("h.host")))
            .where(F.col("holders") > rules.host_share * F.col("documents"))
            .select("line_key").distinct())


def judge(docs: DataFrame, rules: Rules = Rules(), text: str = "text",
          host: str = "source") -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``boiler_words``,
    ``boiler_lines`` (keys of the lines to remove; null if none) and ``kept``.

    A null text has no words and fails. Documents without a host form a host of
    their own. Repeated rows get equal verdicts. An existing column with the
    name of a result is replaced.
    """
    lines = _lines(docs, text, host)
    # written first, so that Spark knows its size: if small, texts need no shuffle
    found = settled(lines.join(boilerplate(lines, rules), "line_key")
             .groupBy("key_id", "key_text", "line_key").agg(F.max("words").alias("words"))
             .groupBy("key_id", "key_text")
             .agg(F.sum("words").alias("boiler_words"), F.collect_list("line_key").alias("boiler_lines")))
    new = {*MEASURES, "base_failed", "boiler_words", "boiler_lines", "kept", "key_id", "key_text"}
    own = [c for c in docs.columns if c.lower() not in new]
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    depleted = ((F.col("boiler_words") > 0)
                & (F.col("n_words") - F.col("boiler_words") < rules.min_words))
    return (docs.select(*own, *row_key(text_column=text), measures(text).alias("measured"))
            .join(found, ["key_id", "key_text"], "left")
            .select(*own, "measured.*", F.coalesce("boiler_words", F.lit(0)).alias("boiler_words"),
                    "boiler_lines")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~depleted))


def without_boilerplate(judged: DataFrame, text: str = "text",
                        host: str = "source") -> DataFrame:
    """``judged`` with the boilerplate lines taken out of ``text``."""
    return judged.withColumn(text, without_lines(F.col(text), F.col(host), F.col("boiler_lines")))
