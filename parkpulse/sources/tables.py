"""Readers for the stored tables, each with a declared schema.

Paths are always arguments.  ``base`` is a folder holding one Parquet
dataset per table, named ``<table>.parquet``.  The declared column lists
let Catalyst prune everything a job does not use at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the record-log and file tables, as Spark DDL.
SENSOR_RECORDS_DDL = (
    "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, arrival_ts TIMESTAMP"
)
RIDE_FRAGMENTS_DDL = "topic STRING, partition INT, offset BIGINT, value STRING, arrival_ts TIMESTAMP"
READING_FILES_DDL = "file_id BIGINT, path STRING, body STRING, modified_ts TIMESTAMP"
SEALED_FILES_DDL = "file_id BIGINT, path STRING, key_id BIGINT, body STRING, modified_ts TIMESTAMP"
VAULT_KEYS_DDL = "key_id BIGINT, passphrase STRING, digest STRING"
DOCUMENTS_DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

DDL = {
    "sensor_records": SENSOR_RECORDS_DDL,
    "ride_fragments": RIDE_FRAGMENTS_DDL,
    "reading_files": READING_FILES_DDL,
    "reading_uploads": READING_FILES_DDL,
    "sealed_files": SEALED_FILES_DDL,
    "vault_keys": VAULT_KEYS_DDL,
    "documents": DOCUMENTS_DDL,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table; declared tables use their declared schema."""
    reader = spark.read
    if name in DDL:
        reader = reader.schema(DDL[name])
    return reader.parquet(table_path(base, name))


def sensor_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_records")


def ride_fragments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ride_fragments")


def reading_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reading_files")


def sealed_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sealed_files")


def vault_keys(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vault_keys")


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer partitions than
    there are task slots (a few large files or row groups).

    With ``keys`` the rows are hash-partitioned on them, so a later
    de-duplication or grouping on a superset of the keys needs no second
    shuffle.  Large inputs already have more partitions than slots and are
    returned unchanged, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys) if keys else df.repartition(slots)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole text files under ``path`` as ``(doc_id, text)`` rows, the file's
    path standing in for the document id; feed them to the text operators."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("doc_id"), F.col("value").alias("text")))


def read_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole reading files under ``path`` as ``(file_id, body)`` rows."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("file_id"), F.col("value").alias("body")))
