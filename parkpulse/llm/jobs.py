"""Named jobs over the stored tables, each taking ``(spark, base)``: the folder
``base`` holds ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm import (encoding, language, licenses, main_text, manifest, mixing, near_duplicates, phrases,
                           quality, search, sharding, token_counts, toxicity)
from parkpulse.llm.common import read_pages
from parkpulse.sources.tables import documents

VOCABULARY = "piece_bpe_32k.model"


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A tokenizer's vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, base)
    return language.identify(docs, language.fit(language.training_rows(docs)))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Subword ids of every document with the runners-up of the best segmentation."""
    return encoding.encode_documents(documents(spark, base), vocabulary())


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_pages(spark, base)
    return main_text.extract_pages(pages, main_text.fit(pages))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that answer best to the whole text of every fiftieth document."""
    docs = documents(spark, base)
    queries = docs.where(F.col("doc_id") % 50 == 0).select(F.col("doc_id").alias("query_id"), F.col("text").alias("query"))
    return search.search(docs, queries)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_documents(documents(spark, base))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix with target weights takes."""
    return mixing.mix(documents(spark, base))


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.group_duplicates(documents(spark, base)).select("doc_id", "class_id")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_documents(documents(spark, base))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(documents(spark, base))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(documents(spark, base), vocabulary())


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Digest and inclusion proof of every document, and whether each proof notices lost line breaks."""
    return manifest.build_manifest(documents(spark, base), changed={"text": manifest.without_line_breaks()})


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 most telling phrases of every language."""
    return phrases.mine_phrases(documents(spark, base))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = documents(spark, base), spark.read.parquet(f"{base}/labels.parquet")
    return toxicity.score_documents(docs, toxicity.fit(docs, labels.where(~toxicity.held_out())))
