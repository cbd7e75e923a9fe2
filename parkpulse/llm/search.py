"""Exact BM25 top-k search over sharded inverted indexes with block-max pruning.

Every scan partition indexes its documents in shards of bounded size; no text
is shuffled.  Document frequencies and the mean length come from all shards,
so scores do not depend on the sharding.  Queries meet the shards in blocks.

In a shard the query's terms are read in the order of what they can add at
most.  As soon as the rest cannot lift a document over the k-th best score so
far, only documents that could still get there stay in play, first by the
terms' maxima in the shard, then by their maxima in the document's block;
postings of all others are skipped.  Scores are summed in whole units, so the
result is exact and ties are real; the lower document id then comes first.

Defined results: null and empty texts match nothing, and a query without words
has no result rows.  Repeated rows are found as often as they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.llm.common import pin

K1 = 1.2
B = 0.75
UNIT = float(1 << 20)  # a score of 1 in whole units
SHARD_DOCS = 5_000
SHARD_WORDS = 4_000_000
BLOCK = 64  # documents that share a maximum
QUERIES_TOGETHER = 256
TERMS_AT_ONCE = 16

INDEX = "ids array<long>, lengths array<int>, terms array<long>, starts binary, docs binary, counts binary"


def terms_of(text: Column) -> Column:
    """The words of a text as hashes; empty for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _index(ids: list[int], texts: list[np.ndarray]) -> dict:
    lengths = np.array([len(t) for t in texts], np.int64)
    words = np.concatenate(texts).astype(np.int64)
    docs = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((docs, words))
    words, docs = words[order], docs[order]
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (docs[1:] != docs[:-1])
    at = np.flatnonzero(first)
    counts = np.diff(np.append(at, len(words)))
    terms, starts = np.unique(words[at], return_index=True)
    return {"ids": ids, "lengths": lengths.astype(np.int32), "terms": terms,
            "starts": np.append(starts, len(at)).astype(np.int64).tobytes(),
            "docs": docs[at].astype(np.uint16).tobytes(), "counts": counts.astype(np.int32).tobytes()}


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each shard of the inverted index."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, words = [], [], 0
        for batch in batches:
            for name, terms in zip(batch["doc_id"], batch["terms"]):
                if len(terms):
                    ids.append(name)
                    texts.append(terms)
                    words += len(terms)
                if len(ids) >= SHARD_DOCS or words >= SHARD_WORDS:
                    yield pd.DataFrame([_index(ids, texts)])
                    ids, texts, words = [], [], 0
        if ids:
            yield pd.DataFrame([_index(ids, texts)])

    return documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), terms_of(F.col(text)).alias("terms")).mapInPandas(run, INDEX)


class Shard:
    """A shard ready for queries: what each posting adds for a weight of one."""

    def __init__(self, row, mean_length: float) -> None:
        self.ids = np.asarray(row.ids)
        self.terms = np.asarray(row.terms)
        self.starts = np.frombuffer(row.starts, np.int64)
        self.docs = np.frombuffer(row.docs, np.uint16).astype(np.int64)
        counts = np.frombuffer(row.counts, np.int32)
        norm = K1 * (1 - B + B * np.asarray(row.lengths) / mean_length)
        self.gains = counts * (K1 + 1) / (counts + norm[self.docs])
        self.most = np.maximum.reduceat(self.gains, self.starts[:-1])
        # Maxima of each term in each block of documents that it occurs in.
        term = np.repeat(np.arange(len(self.terms)), np.diff(self.starts))
        block = self.docs // BLOCK
        new = np.ones(len(block), bool)
        new[1:] = (block[1:] != block[:-1]) | (term[1:] != term[:-1])
        at = np.flatnonzero(new)
        self.blocks, self.block_most = block[at], np.maximum.reduceat(self.gains, at)
        self.block_starts = np.searchsorted(at, self.starts)

    @staticmethod
    def _ranges(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the chosen terms' lists, and the length of each list."""
        sizes = starts[chosen + 1] - starts[chosen]
        shift = np.repeat(starts[chosen] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
        return np.arange(len(shift)) + shift, sizes

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Document places and scores (in units) of all that may be among the ``k`` best."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        limits = np.ceil(self.most[at] * weights * UNIT) + 1
        order = np.argsort(-limits, kind="stable")
        at, weights, limits = at[order], weights[order], limits[order]
        rest = np.append(np.cumsum(limits[::-1])[::-1], 0)
        scores = np.zeros(len(self.ids))
        open_docs = None
        for i in range(0, len(at), TERMS_AT_ONCE):
            chosen = at[i:i + TERMS_AT_ONCE]
            places, sizes = self._ranges(self.starts, chosen)
            weight = np.repeat(weights[i:i + TERMS_AT_ONCE], sizes)
            docs = self.docs[places]
            if open_docs is not None:
                wanted = open_docs[docs]
                places, weight, docs = places[wanted], weight[wanted], docs[wanted]
            scores += np.bincount(docs, np.rint(self.gains[places] * weight * UNIT), len(scores))
            done = min(i + TERMS_AT_ONCE, len(at))
            if open_docs is None and len(scores) > k and done < len(at):
                floor = np.partition(scores, -k)[-k]
                if rest[done] < floor:
                    # The k-th best is out of reach for untouched documents; look closer at the others.
                    places, sizes = self._ranges(self.block_starts, at[done:])
                    more = np.bincount(self.blocks[places], np.ceil(
                        self.block_most[places] * np.repeat(weights[done:], sizes) * UNIT) + 1,
                        len(scores) // BLOCK + 1)
                    open_docs = scores + more[np.arange(len(scores)) // BLOCK] >= floor
        found = np.flatnonzero(scores > 0 if open_docs is None else open_docs & (scores > 0))
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
            best = np.lexsort((self.ids[found], -scores[found]))[:k]
            found = found[best]
        return found, scores[found]


def search(documents: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "query_id", query: str = "query") -> DataFrame:
    """The ``k`` best documents of every query: ``query_id``, ``rank``, ``doc_id``, ``score``."""
    index = pin(build_index(documents, doc_id, text))
    size = index.select(F.size("ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
                        .alias("words")).agg(F.sum("n").alias("n"), F.sum("words").alias("words")).first()
    n, mean_length = size.n or 0, (size.words or 0) / max(1, size.n or 0)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for terms, starts in zip(batch["terms"], batch["starts"]):
                yield pd.DataFrame({"term": terms, "df": np.diff(np.frombuffer(starts, np.int64))})

    frequency = (index.select("terms", "starts").mapInPandas(listed, "term long, df long")
                 .groupBy("term").agg(F.sum("df").alias("df")))
    asked = (queries.select(F.col(query_id).alias("query_id"), F.explode(terms_of(F.col(query))).alias("term"))
             .groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("times")))
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = (asked.join(frequency, "term").groupBy("query_id")
                .agg(F.sort_array(F.collect_list(F.struct("term", (F.col("times") * idf).alias("weight")))).alias("q")))
    together = max(1, -(-queries.count() // QUERIES_TOGETHER))
    blocks = pin(weighted.select("query_id", F.col("q.term").alias("terms"), F.col("q.weight").alias("weights"))
                 .groupBy(F.pmod(F.xxhash64("query_id"), F.lit(together)).alias("block"))
                 .agg(F.collect_list("query_id").alias("queries"), F.collect_list("terms").alias("query_terms"),
                      F.collect_list("weights").alias("weights")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                shard = Shard(row, mean_length)
                found = []
                for name, terms, weights in zip(row.queries, row.query_terms, row.weights):
                    places, scores = shard.search(np.asarray(terms), np.asarray(weights), k)
                    found.append(pd.DataFrame({"query_id": name, "doc_id": shard.ids[places], "score": scores / UNIT}))
                yield pd.concat(found)

    hits = index.crossJoin(blocks.drop("block")).mapInPandas(run, "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
