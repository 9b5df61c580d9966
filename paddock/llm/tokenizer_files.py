"""Reads byte-pair vocabularies from tokenizer JSON files.

The files spell bytes as printable characters; here a token is its bytes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import regex


def default_path(name: str) -> str:
    """A file of the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spelled_bytes() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens as bytes. ``suffix`` ends the last token of a word, if any;
    ``special`` strings are tokens wherever they stand in a text."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    suffix: str
    special: dict[str, int]

    def special_pattern(self) -> regex.Pattern | None:
        """Matches a special string, the longest of those that begin there."""
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None


@lru_cache(maxsize=4)
def parse(content: str) -> Vocabulary:
    """The vocabulary in the text of a tokenizer file."""
    spec = json.loads(content)
    model = spec["model"]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return Vocabulary(model["vocab"], pairs, model["end_of_word_suffix"] or "",
                      {t["content"]: t["id"] for t in spec["added_tokens"]})


class Memo(dict):
    """Remembers what a function gave for a word. When it is full, what was not
    asked for lately is forgotten: memory stays bounded, answers the same."""

    def __init__(self, function: Callable, most: int = 150_000):
        super().__init__()
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.function(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found
