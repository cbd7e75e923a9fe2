"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it lets
through, which are written as Parquet and read again for the next one:
documents without a recognisable language go, then those of poor quality, then
all but one of each group of near-duplicates; the rest is mixed to the target
weights of its sources and encoded as subword ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkpulse.llm import encoding, jobs, language, mixing, near_duplicates, quality
from parkpulse.session import shared_dir
from parkpulse.sources.tables import documents


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(docs, language.fit(language.training_rows(docs)))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encoding.encode_documents(docs, jobs.vocabulary())


STAGES = [
    ("languages", identify_languages),
    ("quality", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, sf_dir)
    folder = shared_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
