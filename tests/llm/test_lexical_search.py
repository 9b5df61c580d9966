"""Ranked lexical search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from paddock.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]


def by_brute_force(docs, queries, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    full = [c for _, c in counts if c]
    n_docs, n_words = len(full), sum(sum(c.values()) for c in full)
    holders = Counter(w for c in full for w in c)
    rows = []
    for item, text in set(queries):
        scored = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text) if w in c)
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def made_up_texts(seed, n):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Ärger", "naïve", "x1", "日本", "and", *(f"w{i}" for i in range(60))]
    texts = [rng.choice([" ", ", ", "\n", "-"]).join(
        rng.choice(vocabulary[:rng.choice([4, 67])]) for _ in range(rng.choice([1, 2, 5, 40, 300])))
        for _ in range(n)]
    return texts + [None, "", "...", "The THE the", texts[0], texts[0], "word " * 50_000]


@pytest.mark.parametrize("k, chars", [(10, 10**6), (3, 200)])
def test_the_best_documents_equal_brute_force(spark, k, chars):
    docs = list(enumerate(made_up_texts(1, 400)))
    queries = [(i % 12, t) for i, t in enumerate(made_up_texts(2, 12)[:14])] + [(5, None), (0, "unknown")]
    queries = [(i, t) for i, t in dict(queries).items()]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(queries + queries[:2], "item_id long, text string"), k, query_chars=chars)
    assert found.columns == ["item", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect())) == by_brute_force(docs, queries, k)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "red car", 1), (7, "red car", 2), (7, "red car", 3)],
                                 "doc_id long, text string, score int")
    ask = spark.createDataFrame([("a", "car")], "item_id string, text string")
    # a word that all documents hold still has some weight in so few of them
    assert [r.id for r in lexical_search.search(docs, ask).orderBy("rank").collect()] == [7, 7, None]
    assert lexical_search.search(docs.limit(0), ask).count() == 0
    assert lexical_search.search(docs, ask.limit(0)).count() == 0
