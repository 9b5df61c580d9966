"""Benchmark decontamination: finds passages of test questions and answers in
documents.

Ten consecutive words of an item make a window (an item with fewer is one
window). One Aho-Corasick automaton over all windows scans each normalised text
once, and the hits are mapped back to offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from paddock.llm.text import lower_ascii, settled
from paddock.schemas import schema

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10

#: Characters of windows that one automaton takes, at about 30 bytes each.
AUTOMATON_CHARS = 20_000_000
#: Characters of items that are sent to every task; more are refused, not cut.
BENCHMARK_CHARS = 200_000_000


def windows(text: str, size: int = WINDOW) -> list[str]:
    """The windows of one item, each between spaces."""
    words = WORD.findall(lower_ascii(text))
    return [f" {' '.join(words[i:i + size])} "
            for i in range(max(1, len(words) - size + 1))] if words else []


def automaton(items: list[tuple[str, str]], size: int = WINDOW) -> ahocorasick.Automaton | None:
    """Finds every window; its value is the window's words and its items."""
    owners: dict[str, set[str]] = {}
    for item, text in items:
        for window in windows(text, size):
            owners.setdefault(window, set()).add(item)
    if not owners:
        return None
    built = ahocorasick.Automaton()
    for window, ids in owners.items():
        built.add_word(window, (window.count(" ") - 1, frozenset(ids)))
    built.make_automaton()
    return built


def hit_words(words: list[str], built: ahocorasick.Automaton) -> tuple[list[tuple], set[str]]:
    """First and last word of every window found in a text, and the items."""
    hits = list(built.iter(f" {' '.join(words)} "))
    if not hits:
        return [], set()
    # a word's place by the position of the space after it
    place = {end: i for i, end in enumerate(accumulate(len(w) + 1 for w in words))}
    return ([(place[end] - n + 1, place[end]) for end, (n, _) in hits],
            set().union(*(items for _, (_, items) in hits)))


def merged(hits: list[tuple]) -> list[list[int]]:
    """Word ranges joined where they overlap or touch."""
    runs: list[list[int]] = []
    for first, last in sorted(hits):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    return runs


def scan(texts: Iterable[str | None], built: ahocorasick.Automaton | None) -> pd.DataFrame:
    """Words, hits (first and last word of each) and items of each text."""
    rows = []
    for text in texts:
        words = WORD.findall(lower_ascii(text or ""))
        hits, items = hit_words(words, built) if words and built is not None else ([], ())
        rows.append((len(words), [{"first": a, "last": b} for a, b in merged(hits)], sorted(items)))
    return pd.DataFrame(rows, columns=["n_words", "hits", "items"])


def place(texts: Iterable[str | None], hits: Iterable) -> pd.DataFrame:
    """Hit words and spans of each text. A span has the offsets of its first and
    past its last character in the original text."""
    rows = []
    for text, found in zip(texts, hits):
        runs = merged([(h["first"], h["last"]) for h in found])
        places = [m.span() for m in WORD.finditer(lower_ascii(text))] if runs else []
        rows.append((sum(b - a + 1 for a, b in runs),
                     [{"start": places[a][0], "end": places[b][1]} for a, b in runs]))
    return pd.DataFrame(rows, columns=["n_hit", "spans"])


_PLACED = schema("n_hit BIGINT, spans NESTED", spans=T.ArrayType(schema("start INT, end INT")))


@F.pandas_udf(_PLACED)
def _place(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
    return place(texts, hits)


def grouped(items: list[tuple[str, str]], most: int) -> list[list[tuple[str, str]]]:
    """Items in groups whose windows fit one automaton each."""
    groups, room = [[]], most
    for item in items:
        size = WINDOW * len(item[1])
        if size > room and groups[-1]:
            groups.append([])
            room = most
        groups[-1].append(item)
        room -= size
    return groups


def search_with(spark: SparkSession, items: list[tuple[str, str]], build: Callable = automaton):
    """Scans texts for these items, with an automaton built once in each task."""
    sent = spark.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, hits array<struct<first:int,last:int>>, items array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        built = build(sent.value)
        for texts in batches:
            yield scan(texts, built)

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text",
                  automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a window's
    occurrence), ``items`` (ids of those found, as sorted strings) and ``spans``.

    A benchmark is short beside a corpus: its size is looked up, then it goes
    to every task. One too large for a single automaton is searched for with
    several. Each has a pass over the documents of its own, so a task builds one
    automaton and holds no other. A null text has no words; an item without id
    is called "null". An existing column with the name of a result is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("null")),
                             F.coalesce(item_text, F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; {BENCHMARK_CHARS} are the most "
                         "that one search takes: search for parts of it in turn")
    new = {"n_words", "n_hit", "items", "spans"}
    own = [c for c in docs.columns if c.lower() not in new]
    found = docs.select(F.struct(*own).alias("doc"), F.col(text).alias("text"))
    groups = grouped([tuple(r) for r in items.collect()], automaton_chars)
    for i, group in enumerate(groups):
        if i:  # a table between two passes, as Spark would run both in one worker
            found = settled(found)
        found = found.withColumn(f"part{i}", search_with(docs.sparkSession, group)("text"))
    parts = [f"part{i}" for i in range(len(groups))]
    every = {c: F.flatten(F.array(*(f"{p}.{c}" for p in parts))) for c in ("hits", "items")}
    return (found.select("doc", "part0.n_words", F.array_sort(F.array_distinct(every["items"])).alias("items"),
                         _place(F.when(F.size(every["hits"]) > 0, F.col("text")), every["hits"]).alias("placed"))
            .select("doc.*", "n_words", "placed.n_hit", "items", "placed.spans"))


def without_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """``found`` with the passages cut out of the text."""
    n = F.size("spans")
    kept = F.transform(F.sequence(F.lit(0), n), lambda i: F.substring(
        F.col(text), F.when(i == 0, 1).otherwise(F.get("spans", i - 1)["end"] + 1),
        F.coalesce(F.get("spans", i)["start"], F.length(text))
        - F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["end"])))
    return found.withColumn(text, F.when(n > 0, F.array_join(kept, "")).otherwise(F.col(text)))
