"""Token counts under a scored vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a segment; dynamic
programming over the places carries only the best score and its number of
pieces.  Ties follow the tokenizer: of equal scores the piece that starts
first stays.  Characters without a piece count one token for each byte.

Defined results: a null or empty text has 0 tokens and score 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.pieces import Pieces, pieces

CACHED = 500_000  # segments in each of the two generations that a process remembers
LONGEST_CACHED = 48


class Counter(dict):
    """Maps a segment to its number of pieces, working it out when first asked."""

    def __init__(self, vocabulary: Pieces) -> None:
        super().__init__({"": 0})
        self.vocabulary = vocabulary
        self.older: dict[str, int] = {}

    def __missing__(self, segment: str) -> int:
        count = self.older.get(segment)
        if count is None:
            count = self.count(segment)[1]
        if len(segment) <= LONGEST_CACHED:
            if len(self) >= CACHED:
                self.older = dict(self)
                self.clear()
                self[""] = 0
            self[segment] = count
        return count

    def count(self, segment: str) -> tuple[float, int]:
        """Best score of a segment and the number of pieces that reach it."""
        n = len(segment)
        matches = self.vocabulary.matcher.iter(segment)
        lone = [1] * n  # tokens of a character that stands alone
        if not self.vocabulary.single.issuperset(segment):
            # A character that is no piece itself may stand alone as its bytes.
            matches = list(matches)
            for i, c in enumerate(segment):
                if c not in self.vocabulary.single:
                    lone[i] = len(self.vocabulary.unknown(c))
                    matches.append((i, (1, -1, self.vocabulary.unknown_score)))
            matches.sort(key=lambda m: (m[0], -m[1][0]))
        best, tokens = [-math.inf] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        for last, (length, _, gain) in matches:  # those that start first come first
            score = best[last + 1 - length] + gain
            if score > best[last + 1]:
                best[last + 1] = score
                tokens[last + 1] = tokens[last + 1 - length] + (lone[last] if length == 1 else 1)
        return best[n], tokens[n]

    def total(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.vocabulary.segments(text))) if text else 0


_counters: dict[bytes, Counter] = {}


def token_count(text: Column | str, model: bytes) -> Column:
    """Number of tokens of a text column, as a long."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if shared.value not in _counters:
            _counters[shared.value] = Counter(pieces(shared.value))
        counter = _counters[shared.value]
        for texts in batches:
            yield pd.Series([counter.total(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(documents: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document."""
    return documents.select(F.col(doc_id).alias("doc_id"), token_count(F.col(text), model).alias("n_tokens"))
