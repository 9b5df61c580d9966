"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads tokens and accepts just the sequences that merging yields.
It starts as one state that any byte leads back to. Each merge of u and v adds
its gadget: wherever u and then v could be read, the new token can be read
instead, and v can no longer follow u. What may follow a token depends on that
token alone, so each token has one state:

* the state after a new token uv is the one after v as it was at that moment;
* a state has an arc uv if it had the arc u at that moment;
* the state after u loses its arc v.

A pre-split word is encoded by following the arcs that spell it. Each beginning
of a word has one accepted reading, so the last token of each is all that needs
to be kept. Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import SparkSession, functions as F

from paddock.llm.characters import split_words
from paddock.llm.tokenizer_files import Memo, Vocabulary, parse, spelled_bytes

#: How a text is split into words; each keeps the space before it.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def labels(vocabulary: Vocabulary) -> dict[int, bytes]:
    """The bytes that each token writes."""
    spelling = spelled_bytes()
    return {i: bytes(spelling[c] for c in token) for token, i in vocabulary.ids.items()}


class TokenAutomaton:
    """States are token ids. ``arcs`` is the transition table, filled in as
    arcs are first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.labels = labels(vocabulary)
        self.start: dict = {}
        for i, label in self.labels.items():
            node = self.start
            for byte in label:
                node = node.setdefault(byte, {})
            node[-1] = i
        self.lengths = {i: len(label) for i, label in self.labels.items()}
        self.most = max(self.lengths.values())
        known = {label: i for i, label in self.labels.items()}
        self.shorter = {i: next((known[label[:n]] for n in range(len(label) - 1, 0, -1)
                                 if label[:n] in known), -1) for label, i in known.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.closed: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(vocabulary.merges, 1):
            self.add_gadget(time, vocabulary.ids[left], vocabulary.ids[right],
                            vocabulary.ids[left + right])
        self.arcs: dict[int, bool] = {}

    def add_gadget(self, time: int, left: int, right: int, new: int) -> None:
        self.halves[new] = left, right
        self.born[new] = time
        self.closed[left, right] = time

    def arc(self, state: int, token: int) -> bool:
        """An entry of the transition table. A full table starts anew."""
        entry = state << 24 | token
        found = self.arcs.get(entry)
        if found is None:
            if len(self.arcs) >= 200_000:
                self.arcs.clear()
            found = self.arcs[entry] = self.has_arc(state, token, len(self.halves) + 1)
        return found

    def has_arc(self, state: int, token: int, time: int) -> bool:
        """Whether ``token`` may follow ``state`` before the gadget of ``time``."""
        while True:
            if self.closed.get((state, token), time) < time:
                return False
            copied, added = self.born.get(state, 0), self.born.get(token, 0)
            if copied > added:
                state, time = self.halves[state][1], copied
            elif added == 0:
                return True
            else:
                # had the state the arc of the left half, once v was closed?
                token, time = self.halves[token][0], added + 1

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one word: follows the longest arc that is open, and
        takes back the last one where none leads on. A place found to lead
        nowhere is not entered again, as just one reading arrives there."""
        tokens: list[int] = []
        state, at, end, dead = -1, 0, len(word), set()
        token = self.longest(word, 0)
        while at < end:
            if token < 0:
                dead.add(at)
                token = tokens.pop()
                at -= self.lengths[token]
                state = tokens[-1] if tokens else -1
                token = self.shorter[token]
                continue
            past = at + self.lengths[token]
            if past not in dead and (state < 0 or self.arc(state, token)):
                tokens.append(token)
                state, at = token, past
                token = self.longest(word, at)
            else:
                token = self.shorter[token]
        return tokens

    def longest(self, word: bytes, at: int) -> int:
        """The longest token that the word goes on with."""
        node, found = self.start, -1
        for byte in word[at:at + self.most]:
            node = node.get(byte)
            if node is None:
                break
            found = node.get(-1, found)
        return found


def _content(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, path: str):
    """A function that turns a column of texts into their tokens under the
    vocabulary at ``path``: binary, each id as 4 little-endian bytes. Special
    strings in a text become their token. Null and empty texts have none."""
    content = _content(spark, path)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = parse(content.value)
        automaton = TokenAutomaton(vocabulary)
        special = vocabulary.special_pattern()
        packed = Memo(lambda word: np.array(
            automaton.encode(word.encode("utf-8", "surrogatepass")), dtype="<u4").tobytes())

        def of_text(text: str | None) -> bytes:
            parts = special.split(text or "") if special else [text or ""]
            return b"".join(
                vocabulary.special[part].to_bytes(4, "little") if i % 2
                else b"".join(map(packed.__getitem__, split_words(WORD, part)))
                for i, part in enumerate(parts))

        for batch in batches:
            yield pd.Series([of_text(x) for x in batch], index=batch.index, dtype=object)

    return encode


def decoder(spark: SparkSession, path: str):
    """A function that turns a column of such tokens back into texts. Bytes
    that are not UTF-8 become replacement characters; null stays null."""
    content = _content(spark, path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = parse(content.value)
        special = {i: text.encode() for text, i in vocabulary.special.items()}
        label = (labels(vocabulary) | special).__getitem__

        def of_tokens(tokens: bytes | None) -> str | None:
            if tokens is None:
                return None
            ids = np.frombuffer(tokens, dtype="<u4").tolist()
            return b"".join(map(label, ids)).decode("utf-8", "replace")

        for batch in batches:
            yield pd.Series([of_tokens(x) for x in batch], index=batch.index, dtype=object)

    return decode
