"""Near words and their usual forms against comparing all words."""

import random

import pytest

from paddock.llm import spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[i + 1:] == b[i + (len(a) == len(b)):]


def by_brute_force(counts, ratio):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, n, len(near[w]), forms[w], counts.get(forms[w]), root))
    return rows


def made_up_words(seed, n, longest):
    """Random words over few letters, and words one or two edits from them."""
    rng = random.Random(seed)
    words = set()
    while len(words) < n:
        word = "".join(rng.choice("abéÿ") for _ in range(rng.randint(7, longest)))
        for _ in range(rng.randint(1, 4)):
            words.add(word)
            i = rng.randrange(len(word) + 1)
            word = word[:i] + rng.choice(["", "a", "b", "é"]) + word[i + rng.randint(0, 1):]
            if len(word) < 7:
                break
    return {w: rng.choice([2, 3, 20, 45, 500]) for w in words}


@pytest.mark.parametrize("longest, depth", [(11, 40), (14, 9)])
def test_groups_equal_brute_force(spark, longest, depth):
    counts = made_up_words(longest, 500, longest)
    found = spelling_variants.group_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long"), depth=depth)
    rows = found.select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(counts)
    assert set(map(tuple, rows)) == by_brute_force(counts, 10)


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Because-BECAUSE because2becausé", "because short Éclairs", "éclairs éclairs",
             "x" * 30_000, "x" * 30_000, "x" * 29_999, "x" * 29_999]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    words = spelling_variants.frequent_words(docs)
    counts = {r.word: r.n for r in words.collect()}
    assert counts == {"because": 4, "éclairs": 2, "x" * 30_000: 2, "x" * 29_999: 2}
    near = spelling_variants.near_words(words).collect()
    assert {len(r.word) for r in near} == {30_000, 29_999} and len(near) == 2


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants.group_variants(none).count() == 0
