"""N-best segmentation of texts into subword pieces, and decoding.

A forward Viterbi pass gives every place in a segment its best score; these
scores are exact heuristics for an A* search that walks back from the end, so
segmentations come out best first.  A text's runners-up differ from its best
segmentation in the few segments where a change costs least.

Defined results: a null text gives nulls, an empty text an empty list.  Of
equal scores the segmentation with the longer earlier piece wins.  Decoding
the ids gives back the text exactly, byte for byte, apart from the
vocabulary's own space sign, which comes back as a space.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.llm.pieces import SPACE, Pieces, pieces

CACHED = 200_000  # segments in each of the two generations that a process remembers
LONGEST_CACHED = 48  # characters; longer segments are rare and not worth the memory
# Score of a segment's best ids, what the second best costs more, and whether the ids spell the segment.
FIGURES = np.dtype([("score", "f8"), ("loss", "f8"), ("spelled", "i8")])
HEAD = FIGURES.itemsize
NOTHING = pack("=ddq", 0.0, math.inf, True)  # an empty segment, solved
NO_EDGE = (0, -1, 0.0)

ENCODED = ("n_pieces long, ids array<int>, score double, alternatives array<struct<score: double, "
           "changes: array<struct<start: int, end: int, ids: array<int>>>>>, restored boolean")


class Encoder:
    """Encodes texts with one vocabulary, remembering the segments it has solved."""

    def __init__(self, vocabulary: Pieces, n_best: int) -> None:
        self.vocabulary = vocabulary
        self.n_best = n_best
        self.solved: dict[str, bytes] = {"": NOTHING}
        self.older: dict[str, bytes] = {}
        self.ranked: dict[str, list[tuple[float, list[int]]]] = {}

    def edges(self, segment: str) -> list[tuple[int, tuple[int, int, float]]]:
        """Every piece in a segment as ``(last place, (length, id, score))``,
        by last place and then longest first; id -1 is an unknown character."""
        found = list(self.vocabulary.matcher.iter(segment))
        if not self.vocabulary.single.issuperset(segment):
            found += [(i, (1, -1, self.vocabulary.unknown_score))
                      for i, c in enumerate(segment) if c not in self.vocabulary.single]
            found.sort(key=lambda e: (e[0], -e[1][0]))
        return found

    @staticmethod
    def forward(edges: list[tuple[int, tuple[int, int, float]]], n: int) -> tuple[list[float], list[tuple]]:
        """Best score up to each place, and the piece that wins there."""
        best, won = [-math.inf] * (n + 1), [()] * (n + 1)
        best[0] = 0.0
        for last, edge in edges:
            length, _, gain = edge
            last += 1
            score = best[last - length] + gain
            if score > best[last]:
                best[last] = score
                won[last] = edge
        return best, won

    def ids_of(self, segment: str, path: list[tuple[int, int]]) -> list[int]:
        """Ids of a path given as ``(place, piece)`` from the first piece to the last."""
        out: list[int] = []
        for at, piece in path:
            if piece >= 0:
                out.append(piece)
            else:
                out += self.vocabulary.unknown(segment[at])
        return out

    def solve(self, segment: str) -> bytes:
        """A segment's ``FIGURES``, then its best ids as int32: one object, since so many are remembered."""
        found = self.older.get(segment) or self.solve_anew(segment)
        if len(segment) <= LONGEST_CACHED:
            if len(self.solved) >= CACHED:
                self.older, self.solved = self.solved, {"": NOTHING}
            self.solved[segment] = found
        return found

    def solve_anew(self, segment: str) -> bytes:
        n = len(segment)
        best, won, second = [0.0] + [-math.inf] * n, [NO_EDGE] * (n + 1), [NO_EDGE] * (n + 1)
        for last, edge in self.edges(segment):
            length, _, gain = edge
            last += 1
            score = best[last - length] + gain
            if score > best[last]:
                best[last] = score
                second[last] = won[last]
                won[last] = edge
            else:
                length, _, gain = second[last]
                if not length or score > best[last - length] + gain:
                    second[last] = edge
        # The second best leaves the best path once, at the place where that costs least.
        ids, at, loss = [], n, math.inf
        while at:
            length, _, gain = second[at]
            if length:
                cost = best[at] - best[at - length] - gain
                if cost < loss:
                    loss = cost
            length, piece, _ = won[at]
            at -= length
            if piece >= 0:
                ids.append(piece)
            else:
                ids += self.vocabulary.unknown(segment[at])[::-1]
        ids.reverse()
        spelled = b"".join(map(self.vocabulary.spelled.__getitem__, ids))
        return pack(f"=ddq{len(ids)}i", best[-1], loss, spelled == segment.replace(SPACE, " ").encode("utf-8", "replace"), *ids)

    def rank(self, segment: str) -> list[tuple[float, list[int]]]:
        """The ``n_best`` segmentations of a segment as ``(score, ids)``, best first."""
        if segment in self.ranked:
            return self.ranked[segment]
        edges = self.edges(segment)
        best, _ = self.forward(edges, len(segment))
        ending: list[list[tuple[int, int, float]]] = [[] for _ in best]
        for last, (length, piece, gain) in edges:
            ending[last + 1].append((last + 1 - length, piece, gain))
        found: list[tuple[float, list[int]]] = []
        # Entries: minus the score of the whole path, a falling counter, place, score behind, path.  Of equal scores
        # the latest entry goes first, so that ties are followed to the start instead of being listed in full.
        agenda: list[tuple] = [(-best[-1], 0, len(segment), 0.0, None)]
        count = 0
        while agenda and len(found) < self.n_best:
            _, _, at, behind, path = heapq.heappop(agenda)
            if at == 0:
                steps = []
                while path:
                    steps.append(path[0])
                    path = path[1]
                found.append((behind, self.ids_of(segment, steps)))
                continue
            for start, piece, score in reversed(ending[at]):
                count -= 1
                heapq.heappush(agenda, (-(behind + score + best[start]), count, start, behind + score,
                                        ((start, piece), path)))
        if len(segment) <= LONGEST_CACHED:
            if len(self.ranked) >= CACHED // 8:
                self.ranked.clear()
            self.ranked[segment] = found
        return found

    def encode(self, text: str) -> tuple[bytes, float, list[dict]]:
        """Best ids as int32 bytes, their score, and the runners-up as changes to the best ids."""
        return self.encode_checked(text)[:3]

    def encode_checked(self, text: str) -> tuple[bytes, float, list[dict], bool]:
        """Best ids as int32 bytes, their score, the runners-up as changes to the best ids,
        and whether the ids give back the text."""
        segments = self.vocabulary.segments(text)
        solved = [self.solved.get(s) or self.solve(s) for s in segments]
        ids = b"".join([s[HEAD:] for s in solved])
        figures = np.frombuffer(b"".join([s[:HEAD] for s in solved]), FIGURES)
        score, loss = float(figures["score"].sum()), figures["loss"]
        # A runner-up changes only segments among the n_best - 1 with the smallest losses.
        open_to_change = np.flatnonzero(np.isfinite(loss))
        wanted = self.n_best - 1
        if len(open_to_change) > wanted > 0:
            limit = np.partition(loss[open_to_change], wanted - 1)[wanted - 1]
            below, equal = open_to_change[loss[open_to_change] < limit], np.flatnonzero(loss == limit)
            open_to_change = np.sort(np.concatenate([below, equal[:wanted - len(below)]]))
        combined: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])]
        for at in open_to_change.tolist() if wanted > 0 else []:
            choices = self.rank(segments[at])
            combined = sorted(((lost + choices[0][0] - s, [*changed, (at, k)] if k else changed)
                               for lost, changed in combined for k, (s, _) in enumerate(choices)),
                              key=lambda c: c[0])[:self.n_best]
        alternatives = []
        for lost, changed in combined[1:]:
            changes = []
            for at, k in changed:
                start = sum(len(s) - HEAD for s in solved[:at]) // 4
                changes.append({"start": start, "end": start + (len(solved[at]) - HEAD) // 4,
                                "ids": self.rank(segments[at])[k][1]})
            alternatives.append({"score": score - lost, "changes": changes})
        # Segments that are spelled as they stand make up the text, but for the vocabulary's space sign.
        restored = bool(figures["spelled"].all()) and SPACE not in text or self.decode(np.frombuffer(ids, np.int32).tolist()) == text
        return ids, score, alternatives, restored

    def decode(self, ids: list[int]) -> str:
        spelled = b"".join(map(self.vocabulary.spelled.__getitem__, ids))
        return spelled[1:].decode("utf-8", "replace") if spelled[:1] == b" " else spelled.decode("utf-8", "replace")


_encoders: dict[tuple[bytes, int], Encoder] = {}


def encoder(model: bytes, n_best: int) -> Encoder:
    """One encoder for each vocabulary in a Python process."""
    if (model, n_best) not in _encoders:
        _encoders[model, n_best] = Encoder(pieces(model), n_best)
    return _encoders[model, n_best]


def apply_changes(ids: list[int], changes: list[dict]) -> list[int]:
    """The ids of a runner-up, from the best ids and its changes."""
    out, done = [], 0
    for c in changes:
        out += [*ids[done:c["start"]], *c["ids"]]
        done = c["end"]
    return [*out, *ids[done:]]


def encode_documents(documents: DataFrame, model: bytes, n_best: int = 3, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """For every document its best piece ids, their score, up to
    ``n_best - 1`` runners-up, and whether decoding restored the text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    result = pa.struct([("n_pieces", pa.int64()), ("ids", pa.list_(pa.int32())), ("score", pa.float64()),
                        ("alternatives", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
                            [("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))),
                        ("restored", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value, n_best)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                parts, offsets, scores, others, restored, end = [], [], [], [], [], 0
                for value in part.column(1).to_pylist():
                    if value is None:
                        offsets.append(None)
                        scores.append(None)
                        others.append(None)
                        restored.append(None)
                        continue
                    ids, score, alternatives, back = coder.encode_checked(value)
                    offsets.append(end)
                    end += len(ids) // 4
                    parts.append(ids)
                    scores.append(score)
                    others.append(alternatives)
                    restored.append(back)
                flat = pa.array(np.frombuffer(b"".join(parts), np.int32))
                lists = pa.ListArray.from_arrays(pa.array([*offsets, end], pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists.value_lengths().cast(pa.int64()), lists, pa.array(scores, pa.float64()),
                     pa.array(others, result.field("alternatives").type), pa.array(restored, pa.bool_())],
                    ["doc_id", *[f.name for f in result]])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, {ENCODED}")


def decode_documents(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``text``: what the ids stand for (null where they are null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoder(shared.value, 1)
        for lists in batches:
            yield lists.map(lambda x: None if x is None else coder.decode(x.tolist()))

    return encoded.withColumn("text", run(F.col(ids)))
