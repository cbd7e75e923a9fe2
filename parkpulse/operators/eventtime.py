"""Event-time windows with a watermark, computed over stored records.

The watermark of a 2-second arrival batch is the largest event time seen in
earlier batches minus the allowed lateness, exactly as a streaming query
with ``withWatermark`` advances it between micro-batches.  Per-batch maxima
are one small aggregate; the running maximum over batches is the chunked
scan of :mod:`parkpulse.operators.cumulative`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkpulse.functions.times import MICROS_PER_SECOND, utc_minute
from parkpulse.operators.cumulative import running


def watermarks(msgs: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """``batch_id, watermark``: the watermark in force while a batch runs."""
    peaks = msgs.groupBy("batch_id").agg(F.max(F.unix_micros("event_ts")).alias("_peak"))
    earlier = running(peaks, [], "batch_id", {"_peak": "max"}, inclusive=False)
    late = F.lit(lateness_seconds * MICROS_PER_SECOND)
    return earlier.select("batch_id", F.timestamp_micros(F.col("running__peak") - late).alias("watermark"))


def windowed_block_means(rides: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Mean speed and harness rate per block in one-minute event-time windows,
    dropping messages older than the watermark of their arrival batch."""
    timed = rides.where(F.col("event_ts").isNotNull())
    wm = watermarks(timed, lateness_seconds)
    kept = timed.join(wm, "batch_id").where(F.col("watermark").isNull() | (F.col("event_ts") >= F.col("watermark")))
    return kept.groupBy(utc_minute("event_ts").alias("window_start"), "block_location").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("speed").alias("avg_speed"),
        F.avg("safety_harness").alias("harness_rate"))
