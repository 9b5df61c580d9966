import zlib
from collections import Counter, defaultdict

import pytest

from paddock.llm.sharding import assign


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_counts_differ_by_one_and_slots_have_no_gaps(documents, shards):
    rows = assign(documents, shards).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    expected = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode()))
                       for r in documents.collect())
    assert Counter((r.id, r["size"], r.text_crc32) for r in rows) == expected


def test_a_repeated_row_fills_many_shards(spark):
    same = spark.range(1000).selectExpr("cast(null AS bigint) AS doc_id", "'same' AS text")
    counts = Counter(r.shard for r in assign(same, 7).collect())
    assert sorted(counts.values()) == [142, 143, 143, 143, 143, 143, 143]
    assert assign(same.limit(0), 7).count() == 0


def test_another_shard_moves_little(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    before = {r.id: r.shard for r in assign(docs, 10).collect()}
    after = {r.id: r.shard for r in assign(docs, 11).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.4 * len(before)  # a modulo would move ten of eleven
