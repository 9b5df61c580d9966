import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm.bpe_automaton import TokenAutomaton, decoder, encoder
from paddock.llm.token_counts import measure
from paddock.llm.tokenizer_files import Memo, default_path, parse

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def texts(spark, documents):
    """The shared odd texts, and made-up strings of awkward characters."""
    rng = random.Random(5)
    made = ["".join(rng.choice("ab thein.'\n sè中0Σ\x1c\x85") for _ in range(rng.randint(1, 60)))
            for _ in range(400)]
    made += ["a" * 300, "<|endoftext|>a<|startoftext|><|endoftext|>", "it's I'LL 'S", "aꟋa Ƛ", "½ Ⅳ ٣ é"]
    # letters, marks and capitals newer than the library's tables
    made += ["■\U00019061", "a\U00019061b 1\U00011de0", "ุุ᫈ e᫈́", "\U00016eb8냴 Ꟛ"]
    return documents.select("doc_id", "text", "n_words").unionByName(spark.createDataFrame(
        [(1000 + i, t, 0) for i, t in enumerate(made)], "doc_id long, text string, n_words int"))


def test_counts_equal_the_tokenizer(texts):
    library = Tokenizer.from_file(default_path(WORDS))
    for row in measure(texts, default_path(WORDS), 100).collect():
        expected = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (expected, expected > 100)
        assert row.n_bytes == len((row.text or "").encode())


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(spark, texts):
    path = default_path(BYTES)
    library = Tokenizer.from_file(path)
    tokens = texts.select("text", encoder(spark, path)("text").alias("tokens"))
    for row in tokens.withColumn("decoded", decoder(spark, path)("tokens")).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, dtype="<u4").tolist() == expected
        assert row.decoded == (row.text or "") == library.decode(expected, skip_special_tokens=False)


def test_each_token_is_accepted_alone_and_its_halves_are_not():
    automaton = TokenAutomaton(parse(open(default_path(BYTES), encoding="utf-8").read()))
    for token, (left, right) in list(automaton.halves.items())[::97]:
        assert automaton.encode(automaton.labels[token]) == [token]
        assert not automaton.arc(left, right)


def test_memory_of_words_is_bounded():
    memo = Memo(len, most=3)
    assert [memo["x" * (i % 7)] for i in range(50)] == [i % 7 for i in range(50)]
    assert len(memo) <= 3 and len(memo.older) <= 3
