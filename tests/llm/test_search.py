"""Top-k search against scoring every document."""

import math
import re
from collections import Counter

import pytest

from parkpulse.llm.search import search
from parkpulse.sources.tables import documents


def plain_search(rows, queries, k):
    docs = [(i, Counter(re.findall(r"[^\W_]+", (t or "").lower()))) for i, t in rows]
    docs = [(i, c, sum(c.values())) for i, c in docs if c and i is not None]
    df = Counter(t for _, c, _ in docs for t in c)
    mean = sum(n for *_, n in docs) / max(1, len(docs))
    out = {}
    for name, text in queries:
        asked = Counter(re.findall(r"[^\W_]+", (text or "").lower()))
        scored = []
        for i, c, n in docs:
            score = sum(times * math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2
                        / (c[t] + 1.2 * (0.25 + 0.75 * n / mean)) for t, times in asked.items() if t in c)
            if score:
                scored.append((-round(score, 3), i))
        out[name] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def test_matches_scoring_everything(spark, small, odd):
    for base in (small, odd):
        docs = documents(spark, base)
        queries = docs.where("doc_id % 20 = 0").selectExpr("doc_id as query_id", "text as query")
        expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in queries.collect()], 5)
        found = {}
        for r in search(docs, queries, 5).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.doc_id, r.score))
        assert set(found) == {q for q, hits in expected.items() if hits}
        for q, hits in found.items():
            assert [s for _, s in hits] == pytest.approx([s for _, s in expected[q]], abs=2e-3)


def test_odd_rows(spark):
    # Made-up rows: null ids and texts, equal texts, a very long text, a clashing column name.
    rows = [(1, "apple pie", 0), (2, "apple pie", 0), (2, "apple pie", 0), (3, None, 0), (4, "", 0), (None, "apple", 0),
            (5, "pear " * 100_000 + "apple", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms int")
    queries = spark.createDataFrame([(1, "Apple!"), (2, ""), (3, None), (4, "plum")], "query_id long, query string")
    assert [(r.query_id, r.doc_id) for r in search(docs, queries, 4).orderBy("rank").collect()] == [
        (1, 1), (1, 2), (1, 2), (1, 5)]
    assert search(docs.limit(0), queries, 4).count() == 0 and search(docs, queries.limit(0), 4).count() == 0
