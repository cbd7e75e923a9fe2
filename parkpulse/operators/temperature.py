"""Temperature monitor: per-batch maxima, thresholds, top readings and the
running maximum, plus the daily thermometer summary.

Readings are messages of any format with a non-null ``temperature`` and a
``batch_id``.  Per-batch figures are one ``groupBy(batch_id)`` with a
partial aggregate; the running maximum is a chunked running max over
batches (see :mod:`parkpulse.operators.cumulative`), never a window over
the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.functions.times import batch_id, utc_day
from parkpulse.operators.cumulative import running
from parkpulse.operators.lines import NUMBER
from parkpulse.operators.report import ranked_within

THERMO_TOPIC = "park.thermo"
# A reading in raw message text: the quoted key, a colon and a number that ends there.
TEXT_READING = f'"temperature"\\s*:\\s*({NUMBER})(?=[,}}\\]\\s]|\\z)'

READING_COLUMNS = ["batch_id", "topic", "partition", "offset", "element", "guid", "temperature"]


def readings(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("temperature").isNotNull())


def temperature_equals(rd: DataFrame, value: float = 100.0) -> DataFrame:
    return rd.where(F.col("temperature") == F.lit(value)).select(*READING_COLUMNS)


def temperature_above(rd: DataFrame, limit: float = 85.0) -> DataFrame:
    return rd.where(F.col("temperature") > F.lit(limit)).select(*READING_COLUMNS)


def top_readings(rd: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` hottest readings per batch; ties by arrival and position."""
    ranked = ranked_within(rd, ["batch_id"], [F.col("temperature").desc(), F.col("arrival_ts"),
                                              F.col("partition"), F.col("offset"), F.col("element")], k)
    return ranked.select("batch_id", "rank", "topic", "partition", "offset", "element", "guid", "temperature",
                         "arrival_ts")


def peak_reading(rd: DataFrame) -> DataFrame:
    """The batch maximum (the 'current' temperature of the monitor)."""
    return rd.groupBy("batch_id").agg(F.max("temperature").alias("batch_max"))


def running_max(rd: DataFrame) -> DataFrame:
    """Batch maximum and the maximum over this and all earlier batches."""
    peaks = peak_reading(rd)
    return running(peaks, [], "batch_id", {"batch_max": "max"}).select(
        "batch_id", "batch_max", F.col("running_batch_max").alias("running_max"))


def temperature_monitor(rd: DataFrame, equal: float = 100.0, above: float = 85.0) -> DataFrame:
    t = F.col("temperature")
    per_batch = rd.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(t).alias("batch_max"),
        F.count_if(t == F.lit(equal)).cast("bigint").alias("at_100"),
        F.count_if(t > F.lit(above)).cast("bigint").alias("above_85"),
    )
    return running(per_batch, [], "batch_id", {"batch_max": "max"}).select(
        "batch_id", "readings", "batch_max", F.col("running_batch_max").alias("running_max"),
        "at_100", "above_85")


def thermometer_daily(thermo: DataFrame) -> DataFrame:
    """Per sensor (guid) and UTC event day: messages, readings, min/max/mean."""
    t = F.col("temperature")
    return thermo.groupBy("guid", utc_day("event_ts").alias("event_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(t).alias("readings"),
        F.min(t).alias("min"),
        F.max(t).alias("max"),
        F.avg(t).alias("mean"),
    )


def record_sums(records: DataFrame) -> DataFrame:
    """Number and sum of the thermometer readings in the raw text of each message, valid JSON or not,
    with the record's place in the log.  Every place in the text that names a reading gives one."""
    texts = records.where((F.col("topic") == THERMO_TOPIC) & F.col("value").isNotNull())
    found = F.transform(F.regexp_extract_all("value", F.lit(TEXT_READING), 1), lambda text: text.cast("double"))
    return texts.select("topic", "partition", "offset", batch_id("arrival_ts").alias("batch_id"), found.alias("_found")).select(
        "topic", "partition", "offset", "batch_id", F.size("_found").cast("bigint").alias("readings"),
        F.aggregate("_found", F.lit(0.0), lambda total, t: total + t).alias("sum"))


def running_mean(sums: DataFrame) -> DataFrame:
    """Total, count and mean over each batch and all earlier ones, from ``readings`` and ``sum`` of each."""
    run = running(sums, [], "batch_id", {"sum": "sum", "readings": "sum"})
    return run.select("batch_id", "readings", F.col("running_sum").alias("total"),
                      F.col("running_readings").cast("bigint").alias("count"),
                      (F.col("running_sum") / F.col("running_readings")).alias("mean"))
