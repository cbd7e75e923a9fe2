"""Phrases whose words stand together more often than their parts would explain.

Word sequences are counted in a trie that each task fills from its texts.  Its
upper levels are nodes keyed by word id; below them, hash containers hold whole
phrases, and a container that outgrows its bound bursts into a node.  When the
trie is full, its largest subtrees are written out as sorted runs.  Runs are dealt
over the cluster by the first words of their phrases and merged there.

There are three passes: words, pairs, and longer phrases.  No phrase is more
frequent than its parts, so a pass leaves out every sequence with a word or pair
that occurs fewer than ``least`` times.  Tasks look those up in a bitmap of fixed
size; a false hit there costs some work and changes no count.

Defined results: a null text is empty, a null language is ``und``, repeated rows
count again, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.llm.common import pin

LONGEST = 4
UNDETERMINED = "und"
# Every separator becomes a full stop, which then is a word of its own.
SEPARATORS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
BREAK = -1  # id of separators and of words that are too rare
PREFIX = 3  # words that decide where a phrase is merged
PAIR = 1 << 31  # marks a key whose lower half is a pair, not a word
RUNS = "lang string, phrase string, count bigint"
BITMAP_BITS = 1 << 26
BITMAP_PART = 1 << 19  # bits that one task builds


class PhraseTrie:
    """Counts of phrases given as 64-bit keys: the id of the first word or pair above, what follows below.

    Nodes branch by four bits of the key.  Below them lie hash containers; one that outgrows
    ``burst`` becomes a node, so frequent first words get the deeper subtrees.
    """

    def __init__(self, burst: int = 30_000):
        self.root: list | dict = {}
        self.burst, self.size = burst, 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted keys."""
        self.root = self._add(self.root, keys, counts, 56)

    def _add(self, child: list | dict, keys: np.ndarray, counts: np.ndarray, shift: int) -> list | dict:
        if isinstance(child, dict):
            before = len(child)
            held = child.get
            for key, n in zip(keys.tolist(), counts.tolist()):
                child[key] = held(key, 0) + n
            self.size += len(child) - before
            if len(child) <= self.burst or shift < 0:
                return child
            keys, counts = _sorted_entries(child)
            self.size -= len(child)
            child = [{} for _ in range(16)]
        bounds = np.searchsorted(keys >> shift & 15, np.arange(17))
        for digit in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[digit], bounds[digit + 1])
            child[digit] = self._add(child[digit], keys[part], counts[part], shift - 4)
        return child

    def take(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove whole subtrees, the largest first, until at most ``keep`` phrases are left."""
        def containers(child: list | dict) -> Iterator[dict]:
            if isinstance(child, dict):
                yield child
            else:
                for below in child:
                    yield from containers(below)

        taken = {}
        for container in sorted(containers(self.root), key=len, reverse=True):
            if self.size <= keep:
                break
            self.size -= len(container)
            taken |= container
            container.clear()
        return _sorted_entries(taken)


def _sorted_entries(container: dict) -> tuple[np.ndarray, np.ndarray]:
    keys = np.fromiter(container.keys(), np.int64, len(container))
    order = keys.argsort()
    return keys[order], np.fromiter(container.values(), np.int64, len(container))[order]


class Ids(dict):
    """Numbers for words or pairs as they are met; rare ones are breaks."""

    def __init__(self, lookup: Callable[[object], tuple[str, bytes] | None]):
        super().__init__()
        self.lookup = lookup
        self.langs: list[str] = []
        self.texts: list[bytes] = []

    def __missing__(self, key: object) -> int:
        number, found = BREAK, self.lookup(key)
        if found is not None:
            number = len(self.texts)
            self.langs.append(found[0])
            self.texts.append(found[1])
        self[key] = number
        return number


def _slot(lang: str, phrase: bytes) -> int:
    return crc32(lang.encode() + b"\0" + phrase) % BITMAP_BITS


class PhraseCounter:
    """Counts the phrases of ``lengths`` words in texts, if their shorter parts ``may_count``.

    ``lengths`` is 1, 2, or 3 to 4.  Memory is bounded by ``most`` phrases and as many words, and
    by ``chunk`` words (or one text, where that is longer) on the way to the trie.
    """

    def __init__(self, lengths: range, may_count: Callable[[str, bytes], bool], most: int, chunk: int = 200_000):
        self.lengths, self.may_count, self.most, self.chunk = lengths, may_count, most, chunk
        self.forget()

    def forget(self) -> None:
        self.trie, self.ids = PhraseTrie(), []
        self.words, self.pairs = Ids(self._word), Ids(self._pair)
        self.languages: dict[str, dict[bytes, int]] = {}

    def _word(self, key: tuple[str, bytes]) -> tuple[str, bytes] | None:
        return key if self.lengths[0] == 1 or self.may_count(*key) else None

    def _pair(self, key: int) -> tuple[str, bytes] | None:
        a, b = key >> 32, key & 0xFFFFFFFF
        lang, text = self.words.langs[a], self.words.texts[a] + b" " + self.words.texts[b]
        return (lang, text) if self.may_count(lang, text) else None

    def read(self, lang: str, text: bytes) -> int:
        """Add a text; returns its number of words."""
        known = self.languages.setdefault(lang, {b".": BREAK})
        words = text.lower().translate(SEPARATORS).replace(b".", b" . ").split()
        for word in set(words).difference(known):
            known[word] = self.words[lang, word]
        self.ids += map(known.__getitem__, words)
        self.ids.append(BREAK)
        return len(words) - words.count(b".")

    def count(self) -> None:
        """Move what was read to the trie."""
        ids, self.ids = np.array(self.ids, np.int64), []
        if self.lengths[0] == 1:
            found = [ids[ids >= 0] << 32]
        else:
            keys = ids[:-1] << 32 | ids[1:]
            linked = (ids[:-1] >= 0) & (ids[1:] >= 0)
            if self.lengths[0] == 2:
                found = [keys[linked]]
            else:
                pairs = np.full(len(keys), BREAK)
                pairs[linked] = [self.pairs[key] for key in keys[linked].tolist()]
                three = (pairs[:-1] >= 0) & (pairs[1:] >= 0)
                four = three[:-1] & three[1:]
                found = [(pairs[:-1] << 32 | ids[2:])[three], (pairs[:-2] << 32 | PAIR | pairs[2:])[four]]
        self.trie.add(*np.unique(np.concatenate(found), return_counts=True))

    def run(self, keep: int) -> pa.RecordBatch:
        """A sorted run of phrases with their counts, leaving ``keep`` phrases in the trie."""
        keys, counts = self.trie.take(keep)
        first, last = keys >> 32, keys & 0xFFFFFFFF
        heads = self.pairs if self.lengths[0] > 2 else self.words
        texts = pa.array(heads.texts, pa.binary()).take(pa.array(first))
        if self.lengths[0] > 1:
            words = pa.array(self.words.texts + self.pairs.texts, pa.binary())
            place = np.where(last & PAIR, (last & ~PAIR) + len(self.words.texts), last)
            texts = pc.binary_join_element_wise(texts, words.take(pa.array(place)), b" ")
        langs = pa.array(heads.langs, pa.string()).take(pa.array(first))
        run = pa.record_batch([langs, texts.cast(pa.string()), pa.array(counts)], ["lang", "phrase", "count"])
        return run.take(pc.sort_indices(run["phrase"]))

    def runs(self, texts: Iterator[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
        """All runs of ``texts``.  Beside single words, an empty phrase carries the number of all words."""
        totals = Counter()
        for lang, text in texts:
            totals[lang] += self.read(lang, text)
            if len(self.ids) > self.chunk:
                self.count()
                if self.trie.size > self.most:
                    yield self.run(self.most // 2)
                if len(self.words) + len(self.pairs) > self.most:  # all that uses their numbers goes too
                    yield self.run(0)
                    self.forget()
        self.count()
        yield self.run(0)
        if self.lengths[0] == 1:
            yield pa.record_batch([pa.array(totals.keys(), pa.string()), pa.array([""] * len(totals), pa.string()),
                                   pa.array(totals.values(), pa.int64())], ["lang", "phrase", "count"])


def count_phrases(texts: DataFrame, lengths: range, frequent: np.ndarray | None = None, most: int = 400_000) -> DataFrame:
    """``lang, phrase, count`` of the phrases in ``texts`` (``lang, text`` as bytes); those with a
    word or pair outside the bitmap ``frequent`` may be missing."""
    # Eight megabytes, whatever the corpus.
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = memoryview(shared.value) if shared.value is not None else b""

        def may_count(lang: str, phrase: bytes) -> bool:
            slot = _slot(lang, phrase)
            return bool(bitmap[slot >> 3] >> (slot & 7) & 1)

        rows = ((lang.as_py(), text.as_py()) for batch in batches for lang, text in zip(batch.column(0), batch.column(1)))
        yield from PhraseCounter(lengths, may_count, most).runs(rows)

    head = F.xxhash64("lang", F.substring_index("phrase", " ", PREFIX))
    runs = texts.mapInArrow(count, RUNS).withColumn("head", head)
    return runs.repartition("head").groupBy("head", "lang", "phrase").agg(F.sum("count").alias("count")).drop("head")


def to_bitmap(phrases: DataFrame) -> np.ndarray:
    """Mark every phrase in a bitmap of ``BITMAP_BITS``, built in parts by the cluster."""
    slot = F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), F.encode("phrase", "UTF-8"))) % BITMAP_BITS

    def pack(key: tuple, slots: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BITMAP_PART, np.uint8)
        bits[slots["slot"].to_numpy() % BITMAP_PART] = 1
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    parts = (phrases.select(slot.alias("slot")).distinct().groupBy(F.floor(F.col("slot") / BITMAP_PART).alias("part"))
             .applyInPandas(pack, "part bigint, bits binary").collect())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts:
        bitmap[row.part * BITMAP_PART // 8:(row.part + 1) * BITMAP_PART // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def mine_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, covered: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a >= least`` times is cut where its parts, of ``l`` and ``r`` occurrences,
    explain it best; its score is twice ``a`` over their sum, in millionths.  It is left out when a
    longer phrase holds it in at least ``covered`` percent of its places.  ``n`` counts all words.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                             F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
    often = (F.col("count") >= least) | (F.col("phrase") == "")
    words = pin(count_phrases(texts, range(1, 2)).where(often))
    pairs = pin(count_phrases(texts, range(2, 3), to_bitmap(words)).where(often))
    longer = pin(count_phrases(texts, range(3, LONGEST + 1), to_bitmap(words.unionByName(pairs))).where(often))
    return _best(words, pairs, longer, covered, top)


def _best(words: DataFrame, pairs: DataFrame, longer: DataFrame, covered: int, top: int) -> DataFrame:
    counts = words.where("phrase != ''").unionByName(pairs).unionByName(longer)
    totals = words.where("phrase = ''").select("lang", F.col("count").alias("n"))
    found = pairs.unionByName(longer).select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Whole-number division of decimals: the products may pass 64 bits.
    score = F.expr("2000000BD * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice("words", at, n), " "))))
    holders = (found.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("held")))
    a, held = F.col("a").cast("decimal(20, 0)"), F.col("held").cast("decimal(20, 0)")
    kept = (scored.join(holders, ["lang", "phrase"], "left").where(F.col("held").isNull() | (held * 100 < a * covered))
            .select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n",
                                              "score")
