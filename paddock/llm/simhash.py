"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in a
few bits.

A fingerprint is cut into blocks. Two of them that differ in at most ``bits``
places agree on all but that many blocks, so they meet in the bucket of some
choice of blocks, where the Hamming distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T
from xxhash import xxh64_intdigest

from paddock.llm.components import components
from paddock.llm.text import row_key, settled

SEED = 42
SHINGLE = 4
BITS = 4
BLOCKS = 7
#: Fingerprints of a bucket that are compared with each other; larger buckets
#: are searched through the fingerprints between two near ones.
BUCKET = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits set in over half the hashes of the text's word shingles; a text
    without words has 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[shingle - 1:] or ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, last)),
                         dtype=">u8", count=len(last))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big", signed=True)


def fingerprints(texts: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(x, shingle) for x in batch], dtype="int64")

    return of(texts)


def masks(bits: int, blocks: int) -> list[int]:
    """One mask for each choice of blocks that two near fingerprints agree on."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64 if m >> 63 else 0)
            for m in (reduce(int.__or__, x) for x in combinations(parts, blocks - bits))]


LINK = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


@F.pandas_udf(T.ArrayType(LINK))
def spanning_links(buckets: pd.Series) -> pd.Series:
    """Links that connect what is near within each bucket: as many as it has
    members at most, not one for every near pair."""
    return pd.Series([_spanning(np.sort(np.asarray(b, dtype=np.int64)), BITS) for b in buckets])


def _spanning(left: np.ndarray, bits: int) -> list[dict[str, int]]:
    links = []
    while len(left):
        root, left = int(left[0]), left[1:]
        todo = [root]
        while todo and len(left):
            # of a signed number, the bits of its absolute value would be counted
            near = np.bitwise_count((left ^ np.int64(todo.pop())).view(np.uint64)) <= bits
            todo += left[near].tolist()
            links += [{"a": int(x), "b": root} for x in left[near]]
            left = left[~near]
    return links


def _halfway(crowd: DataFrame) -> DataFrame:
    """Links between near members of a crowd of any size, without pairs: two
    fingerprints at most 4 bits apart have one between them that is 2 bits from
    either, so each is linked to the least of those around every such point."""
    bit = "CASE WHEN {0} = 64 THEN 0L ELSE shiftleft(1L, {0}) END"
    points = (crowd.select("print", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i"))
              .select("print", "i", F.expr("explode(sequence(least(i + 1, 64), 64))").alias("j"))
              .select("print", F.expr(f"print ^ ({bit.format('i')}) ^ ({bit.format('j')})")
                      .alias("point")))
    least = points.groupBy("point").agg(F.min("print").alias("least"))
    return points.join(least, "point").where("print != least").select("print", "least").distinct()


def near_links(prints: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that
    connect exactly those at most ``BITS`` bits apart."""
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(masks(BITS, BLOCKS))))
    met = prints.select("print", F.explode(keys).alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = met.join(sizes, "bucket")
    usual = (met.where(F.col("n") <= bucket).groupBy("bucket")
             .agg(F.collect_list("print").alias("prints"))
             .select(F.explode(spanning_links("prints")).alias("link")).select("link.*"))
    crowded = met.where(F.col("n") > bucket).select("print").distinct()
    return usual.union(_halfway(crowded)).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                    bucket: int = BUCKET) -> DataFrame:
    """One row per document: its row key, id, ``print`` (signed 64-bit
    fingerprint), ``group`` (the least fingerprint that links lead to) and
    ``component_id`` (the smallest id among the documents of the group).

    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other. A document without id never names a group that has an id.
    """
    prints = settled(docs.select(*row_key(id_column, text), F.col(id_column).alias("id"),
                                 fingerprints(F.col(text)).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("id").alias("id"))
    roots = components(near_links(distinct.select("print"), bucket))
    named = (distinct.join(roots, F.col("print") == F.col("a"), "left")
             .select("print", F.coalesce("b", "print").alias("group"), "id"))
    least = named.groupBy("group").agg(F.min("id").alias("component_id"))
    return prints.join(named.drop("id").join(least, "group"), "print")


def first_of_each(docs: DataFrame, found: DataFrame, text: str = "text",
                  id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id."""
    first = (found.where(F.col("id").eqNullSafe(F.col("component_id")))
             .groupBy("group").agg(F.min(F.struct("key_id", "key_text")).alias("key"))
             .select("key.*"))
    keys = ["key_id", "key_text"]
    return (docs.withColumns(dict(zip(keys, row_key(id_column, text))))
            .join(first, keys, "left_semi").dropDuplicates(keys).drop(*keys))
