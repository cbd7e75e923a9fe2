"""Sensor values pulled straight out of raw JSON text lines, and the running
statistics built on them.

No JSON is parsed: one regular expression finds every ``"key": number``
pair of the watched keys on a line.  Both vibration channels feed the one
metric ``vibration``.  Running statistics are one long-form aggregate keyed
by metric instead of one pipeline per sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.functions.times import batch_id
from parkpulse.operators.cumulative import rank_within, running

# Watched payload keys, in producer order.
LINE_KEYS = ["ambientTemp", "ambientHumidity", "passengerCount", "totalTrainMass", "speed", "acceleration",
             "vibration1", "vibration2", "chainDog", "brakeEngaged", "moisture"]
# The ten metrics: the keys with the vibration channels pooled.
METRICS = ["ambientTemp", "ambientHumidity", "passengerCount", "totalTrainMass", "speed", "acceleration",
           "vibration", "chainDog", "brakeEngaged", "moisture"]

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def metric_pattern(keys: list[str] = LINE_KEYS) -> str:
    """Quoted key, optional space, colon, optional space, then a number that
    ends at a comma, white space or the end of the line."""
    return f'"({"|".join(keys)})"\\s*:\\s*({NUMBER})(?=[,\\s]|$)'


def extract_line_metrics(lines: DataFrame, keys: list[str] = LINE_KEYS, dedupe: bool = True) -> DataFrame:
    """One row per value: ``partition, offset, arrival_ts, metric, value,
    value_text``.  Lines repeated at one coordinate count once.

    Extraction is narrow and runs before de-duplication, so the shuffle
    carries only the few matched values, not the raw lines.
    """
    pat = metric_pattern(keys)
    found = lines.select(
        "topic", "partition", "offset", "arrival_ts",
        F.arrays_zip(F.regexp_extract_all("value", F.lit(pat), 1).alias("k"),
                     F.regexp_extract_all("value", F.lit(pat), 2).alias("v")).alias("_kv"))
    pairs = found.select("topic", "partition", "offset", "arrival_ts", F.posexplode("_kv").alias("_at", "_p"))
    key = F.col("_p.k")
    # The place in the line keeps equal values of one line apart.
    vals = pairs.select(
        "topic", "partition", "offset", "arrival_ts", "_at",
        F.when(key.rlike("^vibration[12]$"), F.lit("vibration")).otherwise(key).alias("metric"),
        F.col("_p.v").alias("value_text"))
    vals = vals.distinct() if dedupe else vals
    return vals.select("partition", "offset", "arrival_ts", "metric",
                                  F.col("value_text").cast("double").alias("value"), "value_text")


def running_stats(values: DataFrame) -> DataFrame:
    """Total, count and mean per metric over all values."""
    agg = values.groupBy("metric").agg(F.sum("value").alias("total"), F.count("value").alias("count"))
    return agg.select("metric", "total", "count", (F.col("total") / F.col("count")).alias("mean"))


def message_count(values: DataFrame, seconds: int = 2) -> DataFrame:
    return (values.withColumn("batch_id", batch_id("arrival_ts", seconds))
            .groupBy("batch_id", "metric").agg(F.count(F.lit(1)).alias("values")))


def running_stats_by_batch(values: DataFrame, first_batch: int, last_batch: int,
                           seconds: int = 2, metrics: list[str] = METRICS) -> DataFrame:
    """Cumulative total, count and mean for every metric after every batch in
    ``[first_batch, last_batch]``; idle batches repeat the last figures.

    The batch grid is generated by ``range`` (distributed) with one row per
    metric via ``explode``; per-batch partials are joined on, and the
    cumulative sums come from the chunked running total.
    """
    spark = values.sparkSession
    partials = (values.withColumn("batch_id", batch_id("arrival_ts", seconds))
                .groupBy("batch_id", "metric")
                .agg(F.sum("value").alias("_total"), F.count("value").alias("_count")))
    grid = spark.range(first_batch, last_batch + 1).select(
        F.col("id").alias("batch_id"), F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    dense = grid.join(partials, ["batch_id", "metric"], "left").select(
        "batch_id", "metric", F.coalesce("_total", F.lit(0.0)).alias("_total"),
        F.coalesce("_count", F.lit(0)).alias("_count"))
    run = running(dense, ["metric"], "batch_id", {"_total": "sum", "_count": "sum"})
    return run.select(
        "batch_id", "metric", F.col("running__total").cast("double").alias("total"),
        F.col("running__count").cast("bigint").alias("count"),
        F.when(F.col("running__count") > 0, F.col("running__total") / F.col("running__count")).alias("mean"))


def sorted_values(values: DataFrame, metric: str = "ambientTemp", lexical: bool = False,
                  seconds: int = 2) -> DataFrame:
    """Values of one metric ranked within each batch, numerically or as text.

    The rank is computed over range partitions of (batch, value, position),
    so even a batch holding most of the values is spread over many tasks.
    """
    v = values.where(F.col("metric") == metric).withColumn("batch_id", batch_id("arrival_ts", seconds))
    key = "value_text" if lexical else "value"
    ranked = rank_within(v, ["batch_id"], [key, "partition", "offset"])
    return ranked.select("batch_id", "rank", "partition", "offset", key)
