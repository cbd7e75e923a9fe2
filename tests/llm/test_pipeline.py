"""The pipeline from documents to tokens."""

from collections import Counter

import corpus_pipeline
from parkpulse.sources.tables import documents


def test_stages(spark, small):
    docs = documents(spark, small)
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small).cache()
        assert kept.columns == docs.columns
        assert set(r.doc_id for r in kept.collect()) <= set(r.doc_id for r in docs.collect())
        counts.append(kept.count())
        docs = kept
    assert counts[0] >= counts[1] >= counts[2] > 0
    tokens = corpus_pipeline.run(spark, small)
    assert Counter(r.doc_id for r in tokens.collect()) == Counter(r.doc_id for r in docs.collect())
    assert tokens.where("not restored").count() == 0


def test_no_documents(spark, small):
    docs = documents(spark, small).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
