import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.components import components
from paddock.llm.simhash import first_of_each, masks, near_duplicates, near_links


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, bits=4):
    """Least member that links lead to, for each value."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_those_of_all_pairs(documents):
    rows = near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    texts = {(r.doc_id, r.text) for r in documents.collect()}
    prints = {(d, t): brute_fingerprint(t) for d, t in texts}
    group = brute_groups(set(prints.values()))
    least = {}
    for (d, _), p in prints.items():
        if d is not None:
            least[group[p]] = min(d, least.get(group[p], d))
    expected = sorted((str(d), p, least[group[p]]) for (d, t), p in prints.items())
    assert sorted({(str(r.id), r.print % (1 << 64), r.component_id) for r in rows}) == sorted(set(expected))


def test_two_fingerprints_share_a_bucket_whichever_bits_differ(spark):
    assert len(masks(4, 7)) == 35
    chain = [0, 0b1111, 0b1111 | 0xF << 40, -1, -2, 1 << 20 | 1 << 33 | 1 << 7, 12345678901234567]
    prints = spark.createDataFrame([(x,) for x in chain], "print long")
    expected = brute_groups(chain)
    for bucket in (4096, 1):  # 1: every shared bucket is searched as a crowded one
        found = {r.a: r.b for r in components(near_links(prints, bucket)).collect()}
        assert {x: found.get(x, x) for x in chain} == expected


def test_fingerprints_that_differ_in_the_top_bit_are_near_or_not_like_others(spark):
    top = -1 << 63
    base = [0x0123456789ABCDEF, 0x3C5A96E10F7842D1, 0x5AA5C33C96690FF0, 0x2B1D7F0046E8933A, 0x71E2084DB5AC6F17]
    apart = [top, top | 1, top | 1 << 61 | 1 << 20, top | 1 << 61 | 1 << 36 | 1 << 10, -1 << 54]
    values = [*base, *(b ^ d for b, d in zip(base, apart))]
    prints = spark.createDataFrame([(x,) for x in values], "print long")
    expected = brute_groups(values)
    assert len(set(expected.values())) == 6  # four near pairs, and two that differ in ten bits
    for bucket in (4096, 1):
        found = {r.a: r.b for r in components(near_links(prints, bucket)).collect()}
        assert {x: found.get(x, x) for x in values} == expected


def test_one_document_of_each_group_stays(documents):
    kept = first_of_each(documents, near_duplicates(documents))
    ids = sorted(r.doc_id for r in kept.collect())
    found = near_duplicates(documents).collect()
    assert ids == sorted(least for _, least in {(r.group, r.component_id) for r in found})
    assert kept.columns == documents.columns
    assert near_duplicates(documents.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links.union(links)).collect()
    assert len(found) == 40 and {r.b for r in found} == {0}
