"""Writers for job outputs.

Paths are always arguments and nothing already stored is deleted.  Plain
writers refuse an existing path.  Tables that change (the per-batch report,
the telemetry table) are versioned: each write adds a ``version=<n>``
partition holding the complete merged table, and readers take the newest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _write_version(df: DataFrame, path: str, version: int, partition_by: list[str] = ()) -> None:
    # Dynamic overwrite touches only the new version's own partitions.
    (df.withColumn("version", F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version", *partition_by).parquet(path))


def write_report(spark: SparkSession, report: DataFrame, path: str) -> int:
    """Per-batch report tables: a new version in which the batches present in
    ``report`` replace their earlier rows (a rerun of a batch replaces that
    batch) and all other batches are kept; inside a version the table is
    partitioned by ``batch_id``."""
    return upsert(spark, report, path, ["batch_id"], partition_by=["batch_id"])


def _latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest ``version`` partition of the table at ``path`` (None if absent)."""
    try:
        row = spark.read.parquet(path).agg(F.max("version")).first()
    except AnalysisException:  # no table yet
        return None
    return row[0]


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a versioned table, or None when there is none."""
    v = _latest_version(spark, path)
    return None if v is None else spark.read.parquet(path).where(F.col("version") == v).drop("version")


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, keys: list[str],
           partition_by: list[str] = ()) -> int:
    """Merge ``new_rows`` into the versioned table at ``path`` by ``keys``.

    The table is partitioned by ``version``; the new version holds the old
    rows whose keys are not in ``new_rows`` plus all of ``new_rows``, so a
    rerun with the same rows gives the same table.  Older versions stay for
    readers still using them.  Returns the new version number.
    """
    v = _latest_version(spark, path)
    merged = new_rows
    if v is not None:
        old = spark.read.parquet(path).where(F.col("version") == v).drop("version")
        merged = old.join(new_rows.select(*keys), keys, "left_anti").unionByName(new_rows)
    nxt = 0 if v is None else v + 1
    _write_version(merged, path, nxt, partition_by)
    return nxt


def write_sealed_files(sealed: DataFrame, path: str) -> None:
    """One text file per sealed file: a partition folder per ``file_id``,
    holding that file's body alone.  Bodies end in a line break, which the
    text writer adds back after each row."""
    body = F.regexp_replace("body", "\n\\z", "")
    sealed.select("file_id", body.alias("body")).repartition("file_id").write.partitionBy("file_id").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table; an existing path is an error, never replaced."""
    df.write.parquet(path)


def append_alerts(alerts: DataFrame, path: str) -> None:
    """Append alerts; keys already present are skipped, so a replay adds none."""
    key = ["topic", "partition", "offset", "element"]
    spark = alerts.sparkSession
    try:
        existing = spark.read.parquet(path).select(*key)
        alerts = alerts.join(existing, key, "left_anti")
    except AnalysisException:  # no table yet
        pass
    alerts.write.mode("append").parquet(path)
