"""Spelling variant grouping: words one edit apart, and the usual form of each.

The words make a trie, kept as a table of edges: a node is a prefix, an edge a character
that follows it. The search for near words is a frontier of pairs of nodes that are one
edit apart. It begins where two branches part, and goes down the trie level by level
by joining the pairs with the nodes below them; a pair stays as long as both sides go
on with the same character. Pairs that end in two words are near words. Words with a
common prefix walk together, so a pair stands for all words below it.

Two near words agree on their first few characters or on their last ones. So the trie
has each word forwards and backwards, under a mark of its own, and the search need not
begin near the root, where nearly everything branches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from xxhash import xxh64

from paddock.llm.text import lower_ascii, settled
from paddock.schemas import schema

LETTER = "[A-Za-zÀ-ÿ]"
#: Code points of the longest words in the trie. Longer ones, mostly no words at
#: all, are matched by what stands before and after a character.
DEPTH = 40
#: Words that a task counts before it hands them on.
HELD = 200_000
#: How many times as frequent as a word its usual form must be.
RATIO = 10


def _counted(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Words and their counts, added up within a task as far as ``HELD`` words go."""
    def given(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    runs = re.compile(f"{LETTER}{{{min_length},}}")
    held: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):  # one text at a time becomes a Python string
            held.update(runs.findall(lower_ascii(text.as_py() or "")))
            if len(held) > HELD:
                yield given(held)
                held.clear()
    yield given(held)


def frequent_words(docs: DataFrame, text: str = "text", min_length: int = 7,
                   min_count: int = 2) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A to Z lower-cased, that are long
    and frequent enough. Null texts have none; repeated rows count each time."""
    return (docs.select(text).mapInArrow(lambda rows: _counted(rows, min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _edges(words: DataFrame, top: int) -> DataFrame:
    """Edges of the trie from ``top`` characters on: ``depth``, ``node`` and ``next``,
    the character that follows. At the end of a word nothing follows ('')."""
    steps = words.select("word", F.explode(F.sequence(F.lit(top), F.length("word"))).alias("depth"))
    return steps.select("depth", F.expr("left(word, depth)").alias("node"),
                        F.expr("substring(word, depth + 1, 1)").alias("next")).distinct()


def _near_in_trie(words: DataFrame, top: int) -> DataFrame:
    """``a``, ``b``: words one edit apart that share their first ``top``
    characters. Of words that differ in length, ``a`` is the longer."""
    edges = settled(_edges(words, top), by="depth")
    frontier = words.sparkSession.createDataFrame([], "a string, b string")
    found = [frontier]
    for depth in range(top, (edges.agg(F.max("depth")).first()[0] or 0) + 1):
        level = edges.where(F.col("depth") == depth)
        inner = level.where("next != ''").select("node", "next")
        # one side has one more character than the other, or another one
        added = inner.select(F.concat("node", "next").alias("a"), F.col("node").alias("b"))
        replaced = (inner.join(inner.withColumnRenamed("next", "other"), "node").where("next < other")
                    .select(F.concat("node", "next").alias("a"), F.concat("node", "other").alias("b")))
        below = edges.where(F.col("depth").isin(depth, depth + 1))
        met = settled(frontier.union(added).join(below.select(F.col("node").alias("a"), "next"), "a")
                      .join(level.select(F.col("node").alias("b"), "next"), ["b", "next"])
                      .select("a", "b", "next"))
        found.append(met.where("next = ''").select("a", "b"))
        onward = met.where("next != ''").select(F.concat("a", "next").alias("a"), F.concat("b", "next").alias("b"))
        frontier = onward.union(replaced)
    return reduce(DataFrame.union, found)


@F.pandas_udf(T.ArrayType(schema("before BIGINT, after BIGINT, gap NESTED", gap=T.BooleanType())))
def _around(words: pd.Series) -> pd.Series:
    """What stands before and after each character (a gap) and between any two."""
    def digests(chars) -> list[int]:
        state, out = xxh64(), [0]
        for c in chars:
            state.update(c.encode())
            out.append(state.intdigest() - (1 << 63))
        return out

    def of(word: str) -> list[dict]:
        before, after = digests(word), digests(reversed(word))[::-1]
        return [{"before": b, "after": a, "gap": gap} for gap in (False, True)
                for b, a in zip(before, after[gap:])]

    return pd.Series([of(w) for w in words], dtype=object)


def _near_by_context(words: DataFrame) -> DataFrame:
    """``a``, ``b``: words one edit apart, of any length. They are equal but for a
    character of each, or for one that only ``a`` has."""
    named = words.select("word", F.xxhash64("word").alias("id"))
    spots = settled(named.select("id", F.inline(_around("word"))))
    a, b = spots.where("gap").drop("gap").withColumnRenamed("id", "a"), spots.withColumnRenamed("id", "b")
    pairs = a.join(b, ["before", "after"]).where("NOT gap OR a < b").select("a", "b").distinct()
    return (pairs.join(named.toDF("word_a", "a"), "a").join(named.toDF("word_b", "b"), "b")
            .select(F.col("word_a").alias("a"), F.col("word_b").alias("b")))


def near_words(words: DataFrame, min_length: int = 7, depth: int = DEPTH) -> DataFrame:
    """``word``, ``near``: every two words that differ by one inserted, deleted or
    replaced character, both ways round. ``words`` has distinct words in ``word``,
    each of ``min_length`` code points at least."""
    words = words.select("word")
    usual = words.where(F.length("word") <= depth)
    marked = usual.select(F.concat(F.lit(">"), "word").alias("word")).union(
        usual.select(F.concat(F.lit("<"), F.reverse("word"))))
    # near words share this many characters at the start, or at the end
    forwards, plain = F.col("a").startswith(">"), [F.substring(c, 2, depth) for c in "ab"]
    found = _near_in_trie(marked, 1 + (min_length - 1) // 2).select(
        *(F.when(forwards, c).otherwise(F.reverse(c)).alias(name) for c, name in zip(plain, "ab")))
    long = _near_by_context(words.where(F.length("word") >= depth)).where(F.length("a") > depth)
    pairs = found.union(long).where(F.levenshtein("a", "b", 1) == 1)
    return settled(pairs.union(pairs.select("b", "a")).toDF("word", "near").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: the last form that forms lead to. A form is many times as
    frequent as its word, so chains are short, and each round doubles what is known."""
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = settled(now.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                          F.col("further").isNotNull().alias("moved")))
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def _most_frequent() -> Column:
    return F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))


def group_variants(words: DataFrame, min_length: int = 7, ratio: int = RATIO,
                   depth: int = DEPTH) -> DataFrame:
    """``word``, ``n``, ``n_near`` (how many words are near it), ``form``, ``form_n``
    and ``root`` for distinct words with their counts, as ``frequent_words`` gives.

    A word's form is the most frequent near word, the first in code-point order
    where several are, if it is ``ratio`` times as frequent as the word; else null.
    The root is what forms lead to in the end, or the word itself.
    """
    words = settled(words.select("word", "n"))
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(words, min_length, depth).join(others, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), _most_frequent().alias("best")))
    is_form = -F.col("best.minus") >= ratio * F.col("n")
    judged = settled(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus")).alias("form_n")))
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
