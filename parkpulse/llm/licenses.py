"""Short licence notices found with a bounded number of typing errors.

Texts are read as lower-case words.  A notice that may hold ``k`` errors is
cut into ``k + 1`` seeds: whatever the errors are, one seed must occur
unchanged.  Exact seed hits therefore locate every candidate place, and the
``regex`` library's bounded-error matching decides there, counts the errors
and gives the span.

Beside the notices, plain phrases are counted exactly wherever their words
stand one after another.

Defined results: a null text counts as empty: no words, no places, empty
labels and score 0.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact phrases and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices searched with errors, in lower-case words, and the label of each.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "released under the bsd license": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under a creative commons attribution": "cc-by",
}
CHARS_PER_ERROR = 10  # a notice may hold one error for so many characters
# Words that alone tell a notice from that of another licence: short ones must match exactly ("bsl" and "nd" are
# licences too), longer ones may hold one error.
NAMES = {"mit": 0, "bsd": 0, "nc": 0, "sa": 0, "nd": 0, "apache": 1, "mozilla": 1, "lesser": 1, "affero": 1}

# Lower-cases A to Z; digits, letters and all bytes of non-ASCII characters are word bytes, the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
         "score double, notices array<struct<label: string, first_word: long, last_word: long, errors: int>>")


@lru_cache(maxsize=1)
def _compiled() -> list[tuple[str, int, int, list[tuple[int, bytes]], regex.Pattern]]:
    """For each notice: label, length, most errors, seeds with their offsets, and the bounded-error pattern."""
    out = []
    for notice, label in NOTICES.items():
        raw = notice.encode()
        most = max(1, len(raw) // CHARS_PER_ERROR)
        cuts = [len(raw) * i // (most + 1) for i in range(most + 2)]
        seeds = [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        # Naming words that follow one another count as one part.
        parts = [(part.encode(), NAMES.get(part.split()[0], most))
                 for part in regex.split(rf"( (?:(?:{'|'.join(NAMES)}) )+)", notice)]
        pattern = regex.compile(b"(?b)" + b"".join(
            b"(?:" + regex.escape(part, literal_spaces=True) + b"){e<=%d}" % errors for part, errors in parts))
        out.append((label, len(raw), most, seeds, pattern))
    return out


def word_starts(words: bytes) -> np.ndarray:
    """Places of the spaces in a text that begins with one: space ``i`` stands before word ``i``."""
    return np.flatnonzero(np.frombuffer(words, np.uint8) == 32)


def find_notices(words: bytes) -> list[tuple[str, int, int, int]]:
    """Notices in a text of words parted by single spaces, as ``(label, first
    word, last word, errors)``; of overlapping hits the one with the fewest errors stays."""
    found, spaces = [], word_starts(words)
    for label, length, most, seeds, pattern in _compiled():
        places = set()
        for offset, seed in seeds:
            at = words.find(seed)
            while at >= 0:
                places.add(at - offset)
                at = words.find(seed, at + 1)
        done, known = -1, {}  # texts that repeat a notice are matched once for each surrounding
        for place in sorted(places):
            if place < done:
                continue
            low = max(0, place - 2 * most)
            around = words[low:place + length + 2 * most]
            if around not in known:
                hit = pattern.search(around)
                known[around] = hit and (sum(hit.fuzzy_counts), hit.start() + (around[hit.start()] == 32), hit.end())
            if known[around] and known[around][0] <= most:
                errors, start, end = known[around]
                done = low + end
                first, last = np.searchsorted(spaces, [low + start, done - 1]) - 1
                found.append((errors, int(first), int(last), label))
    kept: list[tuple[int, int, str, int]] = []  # by first word; none overlap
    for errors, first, last, label in sorted(found):
        at = bisect_left(kept, (first,))
        if (at == 0 or kept[at - 1][1] < first) and (at == len(kept) or last < kept[at][0]):
            kept.insert(at, (first, last, label, errors))
    return [(label, first, last, errors) for first, last, label, errors in kept]


def scan(text: str | None) -> tuple:
    """The columns of ``FOUND`` for one text."""
    tokens = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    words = b" " + b" ".join(tokens) + b" "
    starts, labels, spaces = [], set(), word_starts(words)
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at = words.find(wanted)
        while at >= 0:
            starts.append(int(np.searchsorted(spaces, at)))
            labels.add(label)
            at = words.find(wanted, at + 1)
    notices = find_notices(words)
    lengths = {label: length for label, length, *_ in _compiled()}
    score = 1.0 if labels else max((1 - errors / lengths[label] for label, _, _, errors in notices), default=0.0)
    return (len(tokens), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | {n[0] for n in notices})), score,
            [dict(zip(("label", "first_word", "last_word", "errors"), n)) for n in notices])


def licenses_in(text: Column | str) -> Column:
    """Struct of the columns of ``FOUND`` for a text column."""
    names = [part.split()[0] for part in FOUND.split(", notices")[0].split(", ")] + ["notices"]

    @F.pandas_udf(FOUND)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            frame = pd.DataFrame([scan(t) for t in texts], columns=names)
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return run(text)


def scan_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices of every document, one row each."""
    return (documents.select(F.col(doc_id).alias("doc_id"), licenses_in(F.col(text)).alias("_found"))
            .select("doc_id", "_found.*"))
