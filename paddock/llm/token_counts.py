"""Token counts of whole texts, without making the tokens.

Each word starts as one symbol a byte. A heap holds the adjacent pairs that
may merge; the pair of lowest rank is merged again and again, in a linked list.
The count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.characters import compose_and_lower, split_words
from paddock.llm.tokenizer_files import Memo, Vocabulary, parse, spelled_bytes

#: How a text is split into words, once it is in lower case.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordCounter:
    """Counts the tokens of single words."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = {pair: i for i, pair in reversed(list(enumerate(vocabulary.merges)))}
        self.suffix = vocabulary.suffix
        self.spelling = str.maketrans({b: c for c, b in spelled_bytes().items()})

    def __call__(self, word: str) -> int:
        symbols = list(word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.spelling))
        symbols[-1] += self.suffix
        return len(symbols) - self.merges([*symbols, None])

    def merges(self, symbols: list[str | None]) -> int:
        """How many pairs merge. A merged pair stands in the place of its left
        symbol; the right one's place is emptied. ``symbols`` ends in None."""
        rank, places = self.ranks.get, len(symbols)
        before, after = list(range(-1, places - 1)), list(range(1, places + 1))
        # rank and place as one number: the leftmost of equal pairs comes first
        heap = [r * places + i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (r := rank(pair)) is not None]
        heapify(heap)
        done = 0
        while heap:
            r, left = divmod(heappop(heap), places)
            right = after[left]
            if rank((symbols[left], symbols[right])) != r:
                continue  # one of the two has merged since
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = None
            done += 1
            after[left] = follower = after[right]
            before[follower] = left
            if (r := rank((merged, symbols[follower]))) is not None:
                heappush(heap, r * places + left)
            leader = before[left]
            if leader >= 0 and (r := rank((symbols[leader], merged))) is not None:
                heappush(heap, r * places + leader)
        return done


def token_counts(spark: SparkSession, path: str):
    """A function that turns a column of texts into their token counts under
    the vocabulary at ``path``. Null and empty texts have none; the
    vocabulary's special strings count as one token each."""
    with open(path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = parse(content.value)
        of_word = Memo(WordCounter(vocabulary)).__getitem__
        special = vocabulary.special_pattern()

        def of_text(text: str | None) -> int:
            parts = special.split(text or "") if special else [text or ""]
            return len(parts) // 2 + sum(
                sum(map(of_word, split_words(WORD, compose_and_lower(part)))) for part in parts[::2])

        for batch in batches:
            yield pd.Series(map(of_text, batch), dtype="int64", index=batch.index)

    return count


def measure(docs: DataFrame, path: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens
    than ``limit``). An existing column with the name of a result is replaced."""
    own = [c for c in docs.columns if c.lower() not in {"n_bytes", "n_tokens", "over_limit"}]
    size: Column = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return (docs.select(*own, size.alias("n_bytes"),
                        token_counts(docs.sparkSession, path)(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
