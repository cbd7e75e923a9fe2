"""Streaming sources and idempotent sinks for the record-log jobs.

Records come from a Kafka topic in production, or from a folder of Parquet
files with the same columns (used to replay stored logs and in tests).
Sinks write each micro-batch to its own ``epoch=<id>`` folder in overwrite
mode, so a micro-batch replayed after a failure replaces its own output and
never duplicates it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.sources.tables import DDL


def kafka_records(spark: SparkSession, brokers: str, topics: str, starting: str = "earliest",
                  offsets_per_trigger: int = 1_000_000) -> DataFrame:
    """Records of one or more Kafka topics in the record-log layout; a first
    start reads the topic in batches of ``offsets_per_trigger``."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topics).option("startingOffsets", starting)
           .option("maxOffsetsPerTrigger", offsets_per_trigger).load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrival_ts"))


def file_records(spark: SparkSession, path: str, table: str = "sensor_records",
                 files_per_trigger: int | None = None) -> DataFrame:
    """Records from Parquet files: ``path`` is a folder of files, or a single
    ``.parquet`` file (read through its folder with a name filter)."""
    reader = spark.readStream.schema(DDL[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def write_epoch(df: DataFrame, folder: str, epoch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``folder/epoch=<id>``.

    Only this job writes that folder; when Spark replays the micro-batch
    after a failure, the replay replaces the folder's earlier attempt.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(folder, f"epoch={epoch_id}"))


def read_epochs(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_epoch`, with their ``epoch``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", folder).parquet(folder)


def write_kafka(encoded: DataFrame, brokers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows (see ``encode_messages``) to a Kafka topic."""
    (encoded.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", brokers)
     .option("topic", topic).save())


def write_json_lines(encoded: DataFrame, path: str) -> None:
    """Write encoded message values as JSON-lines text, one message per line."""
    encoded.select("value").write.text(path)


def start_preview(stream: DataFrame, rows: int = 20, trigger: dict | None = None):
    """Print each micro-batch's first ``rows`` rows to the console."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
