import pytest

#: Made-up documents for the tests: odd and plain texts, copies, ties.
TEXTS = [
    None, "", " \n\t ", "one", "one two three four", "ONE two three, four five six seven",
    "the quick brown fox jumps over the lazy dog and then it sleeps until the morning comes",
    "The quick brown fox jumps over the lazy dog and then it sleeps until the morning comes",
    "the quick brown fox jumps over the lazy dog and then it sleeps until the evening comes",
    "a b c d e a b c d e a b c d e f g h", "x\nx\n x\n\ny #*$ %&|<>\ny #*$ %&|<>",
    "café naïve ÉTÉ \U0001f600 中文 text \x1c\x85 end", "word " * 3000,
    "line one is here\nline two is here\nline three is here " + "and more words " * 20,
]


@pytest.fixture(scope="session")
def documents(spark):
    """Every text under an id of its own, one row repeated, one id repeated
    with another text, one id missing, and columns named like results."""
    rows = [(i, t, f"host{i % 3}" if i % 5 else None) for i, t in enumerate(TEXTS)]
    rows += [rows[6], (3, "another text under a known id", "host0"), (None, TEXTS[6], "host1")]
    return spark.createDataFrame(
        [(*r, "mine", 1) for r in rows], "doc_id long, text string, source string, "
        "kept string, N_WORDS int").repartition(3)
