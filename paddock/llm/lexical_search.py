"""Ranked lexical search: the best documents for each of a set of queries.

Documents are scored by the weights of the query words they hold, damped by how
often each occurs and by the document's length. The length enters only as a whole
number, the normaliser ``m``. All documents with one normaliser form a stratum,
where what an occurrence count is worth (its impact) is worked out once. The
largest count of each word in a stratum bounds the scores there, so a query visits
strata from the highest bound on and ends where no bound reaches its worst hit.

Spark brings documents of like normaliser together, and a stratum too large for a
task is split over several. Each task hands on at most ``k`` hits for a query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from paddock.llm.text import settled

#: Characters of queries that are searched for in one pass over the documents.
QUERY_CHARS = 20_000_000
#: Stands for a missing document id, after all others.
_NO_ID = (1 << 63) - 1

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_WORDS = bytes(b if b in _LETTERS else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and anything beyond ASCII, A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORDS).split()


def weight(documents: int, holders: int) -> int:
    """What a word is worth that ``holders`` of all documents hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What ``tf`` occurrences are worth in a document with normaliser ``m``."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


@dataclass(frozen=True)
class Queries:
    """Queries as runs of word numbers and how often each query repeats them."""

    words: np.ndarray    # of all queries, one after the other
    repeats: np.ndarray
    starts: np.ndarray   # where each query's words begin, and the end
    weights: np.ndarray  # of each word number

    @staticmethod
    def of(texts: list[str], numbers: dict[bytes, int], weights: np.ndarray) -> Queries:
        counts = [Counter(words_of(t)) for t in texts]
        return Queries(np.array([numbers[w] for c in counts for w in c], dtype=np.int64),
                       np.array([n for c in counts for n in c.values()], dtype=np.int64),
                       np.cumsum([0, *map(len, counts)]), weights)

    def terms(self, query: int) -> list[tuple[int, int]]:
        part = slice(self.starts[query], self.starts[query + 1])
        return list(zip(self.words[part].tolist(), self.repeats[part].tolist()))


class Stratum:
    """Postings of documents with one normaliser, by word and occurrence count."""

    def __init__(self, m: int, ids: np.ndarray, doc: np.ndarray, word: np.ndarray,
                 tf: np.ndarray, queries: Queries):
        order = np.lexsort((tf, word))
        word = word[order]
        counts, which = np.unique(tf[order], return_inverse=True)
        self.ids, self.doc = ids, doc[order]
        self.value = queries.weights[word] * impact(counts, m)[which]
        last = np.flatnonzero(np.diff(word, append=-1))
        self.places = dict(zip(word[last].tolist(), zip([0, *(last[:-1] + 1).tolist()], (last + 1).tolist())))
        most = np.zeros(len(queries.weights), dtype=np.int64)
        most[word[last]] = self.value[last]
        # one more term, as a sum over no words at the end needs a place to begin
        found = np.append(queries.repeats * most[queries.words], 0)
        self.bounds = np.add.reduceat(found, queries.starts[:-1])

    def scores(self, terms: list[tuple[int, int]]) -> np.ndarray:
        total = np.zeros(len(self.ids), dtype=np.int64)
        for word, repeats in terms:
            if word in self.places:
                a, b = self.places[word]
                total[self.doc[a:b]] += repeats * self.value[a:b]
        return total


def strata(batch: pa.RecordBatch, queries: Queries) -> list[Stratum]:
    """The strata of a batch whose rows are sorted by normaliser."""
    ids, ms = (batch.column(c).to_numpy() for c in ("id", "m"))
    words = batch.column("words")
    sizes = np.diff(words.offsets.to_numpy())
    doc = np.repeat(np.arange(len(ids)), sizes)
    word, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "tf"))
    edges = np.flatnonzero(np.diff(ms, prepend=-1, append=-1))
    at = np.searchsorted(doc, edges)
    return [Stratum(int(ms[a]), ids[a:b], doc[p:q] - a, word[p:q], tf[p:q], queries)
            for a, b, p, q in zip(edges, edges[1:], at, at[1:])]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, the smaller id first where two are equal."""
    if len(scores) > 4 * k:
        enough = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def hits(batches: Iterable[pa.RecordBatch], queries: Queries, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the scores and ids of its best documents, above 0."""
    none = np.empty(0, dtype=np.int64)
    found = [(none, none)] * (len(queries.starts) - 1)
    for batch in batches:
        parts = strata(batch, queries)
        bounds = np.array([p.bounds for p in parts]).reshape(len(parts), -1)
        for query, order in enumerate(np.argsort(-bounds, axis=0).T):
            if not bounds[order[:1], query].any():
                continue
            terms = queries.terms(query)
            for i in order:
                scores, ids = found[query]
                least = max(1, scores[-1] if len(scores) == k else 1)
                if bounds[i, query] < least:
                    break
                total = parts[i].scores(terms)
                good = np.flatnonzero(total >= least)
                if len(good):
                    found[query] = best(np.append(scores, total[good]),
                                        np.append(ids, parts[i].ids[good]), k)
    return found


def _counter(numbers: Callable[[], dict[bytes, int]]):
    """Counts the words of texts, and the occurrences of numbered ones."""
    @F.pandas_udf("n long, words array<int>, tf array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = numbers()
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                counts = Counter(filter(known.__contains__, words))
                rows.append((len(words), [known[w] for w in counts], list(counts.values())))
            yield pd.DataFrame(rows, columns=["n", "words", "tf"])

    return of


def _search_block(docs: DataFrame, texts: list[str], k: int, id_column: str, text: str) -> DataFrame:
    """``query`` (its place in ``texts``), ``id``, ``score``: hits of every task."""
    spark = docs.sparkSession
    numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in words_of(t)}))}
    sent = spark.sparkContext.broadcast((texts, numbers))
    index = settled(docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
                                _counter(lambda: sent.value[1])(text).alias("found")).select("id", "found.*"))
    total = index.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    holders = index.select(F.explode("words").alias("word")).groupBy("word").count()
    for word, n in holders.collect():  # at most one row for each word of the queries
        weights[word] = weight(total.documents, n)
    m = F.expr(f"25 + (75 * n * {total.documents}L) div {total.words or 1}L")
    placed = (index.where(F.size("words") > 0).select("id", m.alias("m"), "words", "tf")
              .repartitionByRange("m", "id").sortWithinPartitions("m"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = sent.value
        found = hits(batches, Queries.of(asked, known, weights), k)
        sizes = [len(ids) for _, ids in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), sizes)),
             pa.array(np.concatenate([ids for _, ids in found])),
             pa.array(np.concatenate([scores for scores, _ in found]))], ["query", "id", "score"])

    return placed.mapInArrow(search, "query long, id long, score long")


def _blocks(rows: Iterable, most: int) -> Iterator[list]:
    block, room = [], most
    for row in rows:
        if block and len(row.text) > room:
            yield block
            block, room = [], most
        block.append(row)
        room -= len(row.text)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
           text: str = "text", item: str = "item_id", item_text: str = "text",
           query_chars: int = QUERY_CHARS) -> DataFrame:
    """``item``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` documents that
    score highest for each query, above 0; the smaller id first where two are equal.

    Queries are searched for in blocks of ``query_chars`` characters, each in one
    pass over all documents. A null or wordless text matches nothing; repeated
    queries count once; repeated documents are ranked each for itself; documents
    without an id come after others of equal score, with a null id. Document ids are
    whole numbers. The result has these columns alone.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where(
        "text IS NOT NULL").distinct().orderBy("item", "text")
    found = []
    for block in _blocks(asked.toLocalIterator(), query_chars):
        names = spark.createDataFrame([(i, row.item) for i, row in enumerate(block)], T.StructType([
            T.StructField("query", T.LongType()), asked.schema["item"]]))
        first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = (_search_block(docs, [row.text for row in block], k, id_column, text)
                  .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))
        found.append(ranked.join(names, "query").select(
            "item", "rank", F.nullif("id", F.lit(_NO_ID)).alias("id"), "score"))
    if not found:
        return asked.select("item", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, found)
