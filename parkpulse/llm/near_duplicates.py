"""Near-duplicate groups by order MinHash and alignment.

A text is the row of its five-word passages, each labelled with how often it
has occurred before.  Every hash function picks the few labelled passages with
the lowest values and keeps them in text order; texts whose picks agree meet
in a bucket.  Short texts keep fewer picks, so that an added word leaves some alike.  Since the order counts, this finds texts that are a few edits
apart and passes by those that only share words.

Most texts of a large group are alike to its most central text, the one that
shares most buckets.  So every text is first compared with the most central one
it meets.  Then blocks of each bucket's texts are checked against each other by
short parity marks of their passages.  These prove most pairs unlike, and only
the others between different groups are aligned: first the nearest for each
text, then all.  So no bucket is expanded into its pairs, and only pairs inside
one group are never checked.
A pair is linked when an alignment of the two texts, within a band around the
diagonal, matches at least ``SIMILARITY`` of their passages.  Linked texts
form a group.

Defined results: equal texts are always one group, texts of fewer than five
words only then.  A null text is a group of its own row.  A group is named
after its lowest document id.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.llm.common import carry, pin, with_small_side

PASSAGE = 5  # words
SIMILARITY = 0.8
SKETCHES = 64  # hash functions
PICKS = 8  # passages that each of them keeps
SHORT = 20  # passages; texts of fewer meet by FEW_PICKS, since one edit changes most larger picks
FEW_PICKS = 3
MARKS = 2048  # bits that stand for the passages of a text
BLOCK = 1024  # texts of a bucket that are checked together
PAIRS_HELD = 100_000  # in a task, before they are passed on
BROADCAST_PASSAGES = 1 << 18  # 2 MB: larger ones fill the driver, which holds several copies of each broadcast
# Odd multipliers that spread 64-bit values.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
STIR = np.uint64(0xBF58476D1CE4E5B9)
ORDER = np.cumprod(np.full(PICKS, SPREAD))  # tells the first pick from the second and so on


def word_hashes(text: Column) -> Column:
    """The lower-cased words of a text as an array of 64-bit hashes."""
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * STIR
    return x ^ (x >> np.uint64(29))


def passages(words: np.ndarray) -> np.ndarray:
    """Hashes of the passages of a text in order, each with its occurrence number mixed in."""
    words = words.view(np.uint64)
    width = min(PASSAGE, len(words))
    out = np.full(max(0, len(words) - width + 1) if width else 0, len(words) if width < PASSAGE else 0, np.uint64)
    for k in range(width):
        out = _stir(out * SPREAD + words[k:k + len(out)])
    ranked = np.sort(out)
    new = np.ones(len(out), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if not new.all():
        order = np.argsort(out, kind="stable")
        at = np.arange(len(out))
        earlier = np.empty(len(out), np.uint64)
        earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        out = _stir(out + earlier * SPREAD)
    return out


def sketch(row: np.ndarray) -> np.ndarray:
    """The bucket keys of a text: one for each hash function, and two where
    both shorter and longer texts can be similar enough."""
    few = [_keys(row, FEW_PICKS)] if len(row) * SIMILARITY < SHORT else []
    return np.concatenate([*few, _keys(row, PICKS)] if len(row) >= SHORT else few)


def parity_marks(row: np.ndarray) -> bytes:
    """One bit for each class of passages: whether the text has an odd number of them.
    Two texts differ in at least as many passages as bits."""
    return np.packbits((np.bincount((row % np.uint64(MARKS)).astype(np.intp), minlength=MARKS) & 1).astype(bool)).tobytes()


def _keys(row: np.ndarray, picks: int) -> np.ndarray:
    keys = np.empty(SKETCHES, np.uint64)
    n, picks = len(row), min(picks, len(row))
    places = np.arange(n, dtype=np.uint64)
    low = np.uint64((1 << n.bit_length()) - 1)  # the bits of a hash value that hold its place instead
    block = max(1, (1 << 15) // n)  # stays in the processor's cache
    for first in range(0, SKETCHES, block):
        seeds = np.arange(first + 1, min(SKETCHES, first + block) + 1, dtype=np.uint64)[:, None]
        values = row ^ (seeds * SPREAD)
        values *= STIR
        values &= ~low
        values |= places
        values.partition(picks - 1, axis=1)
        lowest = values[:, :picks] & low
        lowest.sort(axis=1)  # text order
        keys[first:first + len(seeds)] = _stir((row[lowest.astype(np.intp)] * ORDER[:picks]).sum(axis=1) + seeds[:, 0])
    return keys


def aligned(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether an alignment matches ``similarity`` of all passages of two texts.

    Labelled passages occur once in a text, so the longest alignment is the
    longest rising run of matching places.  A pair that is similar enough
    leaves out few passages, and no match lies further from the diagonal.
    """
    if not len(a) or not len(b):
        return False
    least = similarity / (1 + similarity) * (len(a) + len(b))
    if min(len(a), len(b)) < least - 1e-9:
        return False
    both = np.sort(np.concatenate([a, b]))
    if np.count_nonzero(both[1:] == both[:-1]) < least - 1e-9:
        return False
    band = len(a) + len(b) - 2 * least
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    if len(i) < least - 1e-9:
        return False
    j = j[np.argsort(i)]
    if (j[1:] > j[:-1]).all():
        return True
    run: list[int] = []
    for place in j.tolist():
        at = bisect_left(run, place)
        run[at:at + 1] = [place]
    return len(run) >= least - 1e-9


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def _as_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*rows, ends[:0]])))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, keys, sizes, marks = [], [], [], []
        for name, words in zip(batch.column(0), _lists(batch.column(1))):
            if len(words) >= PASSAGE:
                row = passages(words)
                node.append(name)
                keys.append(sketch(row).view(np.int64))
                sizes.append(len(row))
                marks.append(parity_marks(row))
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), _as_lists(keys), pa.array(sizes, pa.int32()),
                                          pa.array(marks, pa.binary())], ["node", "keys", "size", "marks"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [passages(words).view(np.int64) for words in _lists(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), _as_lists(rows)], ["node", "passages"])


def _comparisons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [aligned(a, b) for a, b in zip(_lists(batch.column(2)), _lists(batch.column(3)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike, pa.bool_())],
                                         ["node", "leader", "alike"])


def _blocks(column: pa.ListArray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The nodes, labels, sizes and marks of each block of texts."""
    nodes, labels, sizes, marks = column.values.flatten()
    labels = np.frombuffer(b"".join(labels.to_pylist()), np.uint64).reshape(-1, 2)
    marks = np.frombuffer(b"".join(marks.to_pylist()), np.uint64).reshape(-1, MARKS // 64)
    sizes, ends = sizes.to_numpy(), column.offsets.to_numpy()
    return ((nodes[a:b], labels[a:b], sizes[a:b], marks[a:b]) for a, b in zip(ends, ends[1:]))


def possible_pairs(blocks: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of texts from two blocks, ``texts`` and ``others``, that are in different groups
    and may be alike; with ``nearest`` only the most promising one for each of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [(pa.array([], pa.binary()), pa.array([], pa.binary()))], 0
            for (nodes, labels, sizes, marks), (others, their_labels, their_sizes, their_marks) in zip(
                    _blocks(batch.column(0)), _blocks(batch.column(1))):
                left, right = [], []
                for i in range(len(nodes)):
                    apart = np.flatnonzero((their_labels != labels[i]).any(axis=1))
                    differ = np.bitwise_count(their_marks[apart] ^ marks[i]).sum(axis=1, dtype=np.int64)
                    most = (their_sizes[apart] + sizes[i]) * (1 - SIMILARITY) / (1 + SIMILARITY)
                    near = np.flatnonzero(differ <= most + 1e-6)
                    if nearest and len(near):
                        near = near[[np.argmin(differ[near] - most[near])]]
                    left.append(np.full(len(near), i))
                    right.append(apart[near])
                found.append((nodes.take(pa.array(np.concatenate(left))), others.take(pa.array(np.concatenate(right)))))
                size += len(found[-1][0])
                if size >= PAIRS_HELD:
                    yield as_batch(found)
                    found, size = found[:1], 0
            yield as_batch(found)

    def as_batch(found: list[tuple[pa.Array, pa.Array]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(side) for side in zip(*found)], ["node", "leader"])

    pairs = blocks.select("texts", "others").mapInArrow(run, "node binary, leader binary")
    return pairs.select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")).distinct()


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``alike`` to pairs of ``node`` and ``leader``; ``texts`` has ``node`` and ``text``."""
    involved = pin(pairs.select("node").union(pairs.select("leader")).distinct().withColumnRenamed("node", "_wanted"))
    rows = pin(with_small_side(texts, involved, F.col("node") == F.col("_wanted"), "inner")
               .select("node", word_hashes(F.col("text")).alias("words")).dropDuplicates(["node"])
               .mapInArrow(_passages, "node binary, passages array<bigint>"))
    if (rows.agg(F.sum(F.size("passages") + 8)).first()[0] or 0) <= BROADCAST_PASSAGES:
        rows = F.broadcast(rows)  # many pairs of few texts: no text is written once for each pair
    sides = (pairs.join(rows, "node")
             .join(rows.toDF("leader", "leader_passages"), "leader")
             .select("node", "leader", "passages", "leader_passages"))
    return sides.mapInArrow(_comparisons, "node binary, leader binary, alike boolean")


def shared_buckets(sketched: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``links`` of texts that meet others; ``links`` tells how central a text is."""
    keys = sketched.select("node", F.explode("keys").alias("key"))
    members = pin(keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1"))
    # Near copies meet in many buckets. Of those that hold the same texts, one gives all pairs.
    held = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("a"),
                                      F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"))
    kept = held.groupBy("n", "a", "b").agg(F.min("key").alias("key")).select("key")
    links = members.groupBy("node").agg(F.sum("n").alias("links"))
    return carry(members.select("key", "node").join(kept, "key").join(links, "node"))


def in_blocks(members: DataFrame, labels: DataFrame, sketched: DataFrame) -> DataFrame:
    """Every two blocks of texts from a bucket that holds more than one group."""
    placed = carry(members.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label")))
    mixed = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"),
                                      F.max("label").alias("high")).where("low != high").select("key", "n")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK))
    blocks = carry(placed.join(mixed, "key").join(sketched.select("node", "size", "marks"), "node")
                   .groupBy("key", part.alias("part")).agg(F.collect_list(F.struct("node", "label", "size", "marks")).alias("texts")))
    return blocks.join(blocks.toDF("key", "other", "others"), "key").where("part <= other")


def connected(texts: DataFrame) -> DataFrame:
    """``node`` and ``label`` of texts with near-duplicates; equal labels mean one group.

    The groups are those that comparing every pair in every bucket would give.
    """
    sketched = pin(texts.select("node", word_hashes(F.col("text")).alias("words")).mapInArrow(
        _sketches, "node binary, keys array<bigint>, size int, marks binary").dropDuplicates(["node"]))
    members = shared_buckets(sketched)
    central = members.groupBy("key").agg(F.max(F.struct("links", "node")).alias("central"))
    pairs = (members.join(central, "key").groupBy("node").agg(F.max("central").alias("central"))
             .select("node", F.col("central.node").alias("leader")).where("node != leader"))
    labels = joined(members.select("node", F.col("node").alias("label")).limit(0), pairs, texts)
    for nearest in (True, False):
        labels = joined(labels, possible_pairs(in_blocks(members, labels, sketched), nearest), texts)
    return labels


def joined(labels: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The groups of ``labels`` after linking those ``pairs`` that are alike."""
    pairs = carry(pairs)
    if pairs.isEmpty():
        return labels
    alike = carry(compare(pairs, texts).where("alike").select("node", "leader"))
    return labels if alike.isEmpty() else groups(alike.union(labels))


def groups(pairs: DataFrame) -> DataFrame:
    """``node`` and ``label`` of every linked node; equal labels mean connected nodes."""
    both = carry(pairs.union(pairs.select("leader", "node")).toDF("node", "other").distinct())
    labels = carry(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("label")))
    while True:
        named = labels.select(F.col("node").alias("other"), F.col("label").alias("seen"))
        lowest = both.join(named, "other").groupBy("node").agg(F.min("seen").alias("seen"))
        nearer = labels.join(lowest, "node").select("node", "label", F.least("label", "seen").alias("next"))
        # Follow the label's own label too, which halves long chains.
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        moved = carry(nearer.join(jump, "next", "left").select(
            "node", F.least("next", "far").alias("label"), (F.least("next", "far") != F.col("label")).alias("moved")))
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels


def text_node(text: Column) -> Column:
    """What stands for all equal texts: a 128-bit digest."""
    return F.unhex(F.md5(text))


def group_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``node`` and ``class_id`` of every document, one row each."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                            text_node(F.col(text)).alias("node"))
    labels = connected(rows.where("text is not null").select("node", "text"))
    ids = pin(rows.select("doc_id", "node"))
    copies = ids.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    classes = copies.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    names = classes.groupBy("label").agg(F.min("first").alias("class_id"))
    named = pin(classes.join(names, "label").select("node", "class_id"))
    return ids.join(named, "node", "left").select(
        "doc_id", "node", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def keep_one(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns: the one the group is named after."""
    grouped = group_duplicates(documents, doc_id, text)
    chosen = pin(grouped.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("doc_id", "node")
                 .agg(F.count(F.lit(1)).alias("n")).select(F.struct("doc_id", "node", "n").alias("_k")))
    same = F.col(doc_id).eqNullSafe(F.col("_k.doc_id")) & text_node(F.col(text)).eqNullSafe(F.col("_k.node"))
    columns = [F.col(f"`{c}`") for c in documents.columns]
    single = with_small_side(documents, chosen.where("_k.n = 1"), same, "inner").select(*columns)
    # Rows that are stored several times are the only ones to be looked at together.
    repeated = with_small_side(documents, chosen.where("_k.n > 1"), same, "inner").select(*columns)
    return single.union(repeated.dropDuplicates([doc_id, text]))
