import random
from collections import Counter

from pyspark.sql import functions as F

from paddock.llm.repeated_spans import BYTES_400, WORDS_50, remove_repeats, without_repeats

LENGTH = BYTES_400.length


def brute_force(texts):
    """Bytes removed of each text, by looking at every string."""
    places = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text in texts:
        gone = set()
        for i in range(len(text) - LENGTH + 1):
            if places[text[i:i + LENGTH]] > 1:
                gone |= set(range(i, i + LENGTH))
        yield (bytes(b for i, b in enumerate(text) if i not in gone), len(gone),
               sum(i - 1 not in gone for i in gone))


def made_up_texts():
    """Random letters with passages of many lengths put in at random places."""
    rng = random.Random(3)
    letters = "abcdefghijklmnop é中 "
    random_text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [random_text(n) for n in (390, 398, 400, 401, 420, 600, 1500)]
    texts = [random_text(rng.randint(0, 900)).join(["", *rng.sample(passages, 2), ""][:rng.randint(1, 4)])
             for _ in range(40)]
    near = random_text(2500)
    texts += [near[:i] + "X" + near[i + 1:] for i in (0, 399, 400, 1200, 2499)]
    texts += ["a" * 1000, "ab" * 500, "", None, "a" * 399, "b" * 400, "b" * 400, "c" * 401, near[100:600] * 2]
    return texts


def test_removed_bytes_equal_those_of_every_string(spark):
    texts = made_up_texts()
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, texts[5], 7), (3, texts[3], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, KEPT int").repartition(5)
    docs = docs.withColumns({c: F.lit(c) for c in ("spans", "cut", "key", "data")})
    expected = Counter((i, *found) for (i, _, _), found in zip(
        rows, brute_force([(t or "").encode() for _, t, _ in rows])))
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans)
                   for r in remove_repeats(docs).collect()) == expected
    assert {(r.spans, r.cut, r.key, r.data) for r in remove_repeats(docs).collect()} == {
        ("spans", "cut", "key", "data")}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_one_copy_of_each_passage_stays(spark):
    rng = random.Random(9)
    own = [f"{i}{''.join(rng.choices('abcdefgh é', k=300))}{i}" for i in range(6)]
    passage = "".join(rng.choice("ijklmnop") for _ in range(700))
    texts = [own[0] + passage + own[1], own[2] + passage + own[3], own[4], None, own[5] + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    whole = [i for i in (0, 1, 4) if left[i] == texts[i]]
    assert len(whole) == 1 and left[2] == own[4] and left[3] is None
    for i in {0, 1, 4} - set(whole):
        assert left[i] == texts[i].replace(passage, "")


def test_repeated_words_equal_those_of_every_passage(spark):
    """Passages of made-up words around the limit, some of a text's own."""
    rng = random.Random(4)
    make = lambda n, letters="abcdé": [
        "".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n)]
    passages = [make(n) for n in (49, 50, 51, 70, 200)]
    texts = [make(rng.randint(0, 80)) + p + make(rng.randint(0, 80)) for p in passages * 3]
    texts += [["a"] * 49, ["b"] * 50, ["c"] * 51, [], passages[2] * 2]
    places = Counter(tuple(t[i:i + 50]) for t in texts for i in range(len(t) - 49))
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n ", "\t"]).join(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string").repartition(4)
    for row in remove_repeats(docs, scale=WORDS_50).collect():
        words = texts[row.doc_id]
        gone = {i + k for i in range(len(words) - 49) if places[tuple(words[i:i + 50])] > 1 for k in range(50)}
        assert bytes(row.kept).decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_a_passage_of_55_short_words_stays_once(spark):
    rng = random.Random(5)
    make = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = make(55)
    assert len(passage) < 400
    docs = spark.createDataFrame([(i, f"{make(30)} {passage} {make(30)}") for i in range(3)] + [(3, make(90))],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_repeats(docs, scale=WORDS_50).collect()}
    assert sum(passage in t for t in left.values()) == 1
    assert sorted(len(t.split()) for t in left.values()) == [60, 60, 90, 115]
