"""Finds everything in a corpus that lies in a passage of a given length which also
starts somewhere else. The length is a number of bytes, or of words.

As in prefix doubling, positions carry a rank for the string that starts there,
Spark brings equal ranks together, positions whose rank is unique drop out, and
the rest are ranked anew over a longer string, until the length is reached:

1. Of ``reach`` positions in a row, the one whose next few units hash lowest
   stands for all (its gap). Equal strings of full length have equal such places,
   so a gap whose first ``length - reach + 1`` units from there are unique is out.
2. The others are ranked by the pair of that rank and the rank of all their gap's
   strings together. Where the pair repeats, so does every string of the gap.
3. What is left are gaps at the ends of repeated passages. One for each pair is
   ranked position by position, over the full length.

A rank is a 64-bit hash of the string, the same on every machine, so no table of
ranks is passed on. Two different strings get the same one once in 10^19 pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T
from xxhash import xxh64_intdigest

from paddock.llm.text import settled


@dataclass(frozen=True)
class Scale:
    """What passages are measured in, and how many units make one."""

    length: int
    reach: int      # positions that one stands for
    gram: int       # units whose hash decides which
    words: bool = False

    def units(self, text: bytes) -> np.ndarray:
        """A number for each byte, or for each word between white space."""
        if not self.words:
            return _BYTE[np.frombuffer(text, dtype=np.uint8)]
        return np.fromiter(map(xxh64_intdigest, text.split()), dtype=np.uint64)

    def places(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where each unit begins and ends in the text."""
        if not self.words:
            return np.arange(len(text)), np.arange(1, len(text) + 1)
        found = np.array([m.span() for m in _WORD.finditer(text)], dtype=np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]


BYTES_400 = Scale(400, 160, 16)
WORDS_50 = Scale(50, 20, 2, words=True)
#: Bytes of texts that are worked on at once.
CHUNK = 1 << 18

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BYTE = np.random.default_rng(1).integers(1 << 62, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 32) - 1)


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Ranks:
    """Ranks of any strings within a run of units, from one sum over it."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, len(values).bit_length())
        self.back = _powers(size, pow(_BASE, -1, 1 << 64))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(size, _BASE)[:len(values)], out=self.sums[1:])

    def __call__(self, first: np.ndarray, past: np.ndarray) -> np.ndarray:
        rank = (self.sums[past] - self.sums[first]) * self.back[first]
        rank ^= rank >> np.uint64(32)
        rank *= np.uint64(0xD6E8FEB86659FD93)
        return rank ^ (rank >> np.uint64(32))


def gaps(texts: list[bytes], scale: Scale) -> list[tuple[np.ndarray, ...]]:
    """For each text its gaps as four arrays: rank from the place that stands
    for a gap, rank of the whole, first and last position."""
    runs = [scale.units(t) for t in texts]
    sizes = np.array([len(r) for r in runs])
    ends = np.cumsum(sizes)
    long = np.flatnonzero(sizes >= scale.length)
    if not len(long):
        return [(np.empty(0, dtype=np.int64),) * 4] * len(texts)
    ranks = Ranks(np.concatenate(runs))
    at = np.arange(ends[-1] - scale.gram + 1)
    least = (ranks(at, at + scale.gram) & ~_LOW) | at.astype(np.uint64)
    width = 1
    while width < scale.reach:
        step = min(width, scale.reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate([np.arange(ends[i] - sizes[i], ends[i] - scale.length + 1) for i in long])
    place = (least[starts] & _LOW).astype(np.int64)
    change = np.flatnonzero(np.diff(place)) + 1
    first = starts[np.concatenate([[0], change])]
    last = starts[np.concatenate([change - 1, [len(starts) - 1]])]
    place = place[np.concatenate([[0], change])]
    core = ranks(place, place + scale.length - scale.reach + 1).view(np.int64)
    # the same strings around the same place: the place is part of the rank
    whole = (ranks(first, last + scale.length) + (place - first).astype(np.uint64)).view(np.int64)
    owner = np.searchsorted(ends, first, side="right")
    begins = (ends - sizes)[owner]
    found = core, whole, first - begins, last - begins
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [tuple(x[a:b] for x in found) for a, b in zip(bounds, bounds[1:])]


def _chunks(texts: pd.Series) -> Iterator[list[bytes]]:
    """The texts in lists of about ``CHUNK`` bytes; null ones are empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(bytes(text or b""))
        size += len(chunk[-1])
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _arrays(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.ArrayType(T.LongType())) for n in names])


def gaps_of(scale: Scale):
    @F.pandas_udf(_arrays("core", "whole", "first", "last"))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for chunk in _chunks(texts):
                yield pd.DataFrame(gaps(chunk, scale), columns=["core", "whole", "first", "last"])

    return of


def strings_of(scale: Scale):
    """Rank of every full-length string in the wanted gaps, and its spot: the
    gap's number and the position in it."""
    def of(text: bytes, gap_list) -> tuple[np.ndarray, np.ndarray]:
        ranks = Ranks(scale.units(bytes(text)))
        sizes = [g["last"] - g["first"] + 1 for g in gap_list]
        at = np.concatenate([np.arange(g["first"], g["last"] + 1) for g in gap_list])
        spots = np.concatenate([np.arange(n) + g["gap"] * scale.reach for n, g in zip(sizes, gap_list)])
        return ranks(at, at + scale.length).view(np.int64), spots

    @F.pandas_udf(_arrays("rank", "spot"))
    def every(texts: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([of(*x) for x in zip(texts, wanted)], columns=["rank", "spot"])

    return every


def _exploded(df: DataFrame, arrays: str, *names: str) -> DataFrame:
    """One row for each place of the arrays in a struct, beside ``key``."""
    zipped = F.arrays_zip(*(F.col(f"{arrays}.{n}") for n in names))
    return df.select("key", F.inline(zipped).alias(*names))


CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                    T.StructField("n_spans", T.LongType())])


def cut_text(text: bytes | None, spans, scale: Scale) -> tuple[bytes, int, int]:
    """What is outside the strings that start within the spans, how many bytes went
    and in how many runs."""
    text = bytes(text or b"")
    if spans is None or not len(spans):
        return text, 0, 0
    begins, ends = scale.places(text)
    kept, past, n = [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if begins[first] > past or not n:
            kept.append(text[past:begins[first]])
            n += 1
        past = max(past, ends[last + scale.length - 1])
    left = b"".join([*kept, text[past:]])
    return left, len(text) - len(left), n


def cut(scale: Scale):
    @F.pandas_udf(CUT)
    def of(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_text(*x, scale) for x in zip(texts, spans)],
                            columns=["kept", "n_removed", "n_spans"])

    return of


def text_left(scale: Scale):
    """The same as text, without the characters that were cut in half."""
    @F.pandas_udf(T.StringType())
    def of(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else cut_text(x, s, scale)[0].decode("utf-8", "ignore")
                          for x, s in zip(texts, spans)], index=texts.index, dtype=object)

    return of


def _key(id_column: str, text: str) -> Column:
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text), F.lit(""))).alias("key")


def repeated(docs: DataFrame, scale: Scale, keep_first: bool, id_column: str, text: str) -> DataFrame:
    """``key`` and ``spans``: the positions of each document where a repeated
    string starts. With ``keep_first``, one place of each string is left out."""
    data = F.col(text).cast("binary")
    every = _exploded(docs.select(_key(id_column, text), gaps_of(scale)(data).alias("gaps")),
                      "gaps", "core", "whole", "first", "last")
    # counts in a table of their own, so that Spark can split a string that many rows share
    shared = settled(every.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    left = settled(every.join(shared, "core"))
    pairs = left.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one"))
    mixed = pairs.groupBy("core").agg(F.count("*").alias("m")).where("m > 1").select("core")
    ends = settled(pairs.join(mixed, "core").select("one.*").sort("key", "first")
                   .withColumn("gap", F.monotonically_increasing_id()))

    whole = left.join(settled(pairs.where("n > 1")), ["core", "whole"])
    if keep_first:
        whole = whole.where("key != one.key OR first != one.first")
    wanted = ends.groupBy("key").agg(F.collect_list(F.struct("gap", "first", "last")).alias("wanted"))
    strings = _exploded(docs.select(_key(id_column, text), data.alias("data")).join(wanted, "key")
                        .select("key", strings_of(scale)("data", "wanted").alias("found")),
                        "found", "rank", "spot").drop("key")
    again = strings.groupBy("rank").agg(F.count("*").alias("n"), F.min("spot").alias("least")).where("n > 1")
    spots = strings.join(again, "rank")
    if keep_first:
        spots = spots.where("spot != least")
    at_ends = (spots.select(F.expr(f"spot div {scale.reach}").alias("gap"), (F.col("spot") % scale.reach).alias("step"))
               .join(ends.select("gap", "key", "first"), "gap")
               .select("key", (F.col("first") + F.col("step")).alias("first"))
               .withColumn("last", F.col("first")))
    return settled(whole.select("key", "first", "last").union(at_ends)
                   .groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans")))


def _with_spans(docs: DataFrame, scale: Scale, keep_first: bool, id_column: str, text: str) -> DataFrame:
    """Each row as ``doc``, its text as ``data`` and its ``spans``."""
    return docs.select(F.struct("*").alias("doc"), F.col(text).cast("binary").alias("data"),
                       _key(id_column, text)).join(
        repeated(docs, scale, keep_first, id_column, text), "key", "left")


def remove_repeats(docs: DataFrame, keep_first: bool = False, id_column: str = "doc_id",
                   text: str = "text", scale: Scale = BYTES_400) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of the text), ``n_removed`` (bytes) and
    ``n_spans`` (maximal runs removed).

    Texts shorter than a passage stay whole; a null text is empty. A repeated row is
    a document of its own, so both lose what they share, or neither with
    ``keep_first``. An existing column with the name of a result is replaced.
    """
    own = [f"doc.`{c}`" for c in docs.columns if c.lower() not in {"kept", "n_removed", "n_spans"}]
    return (_with_spans(docs, scale, keep_first, id_column, text)
            .select("doc", cut(scale)("data", "spans").alias("cut")).select(*own, "cut.*"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    scale: Scale = BYTES_400) -> DataFrame:
    """``docs`` whose texts have lost what another document says already; one
    copy of each passage stays. Characters cut in half go; null stays null."""
    return (_with_spans(docs, scale, True, id_column, text)
            .select("doc", text_left(scale)("data", "spans").alias("left"))
            .select(*(F.col("left").alias(c) if c == text else f"doc.`{c}`" for c in docs.columns)))
