"""Laps of a ride's trains: when each message's lap began, how long trains take from
block to block, and when a harness fault set in.

A ride's messages are ranked once over the cluster (one ride may hold a tenth of all
rows), and cut into chunks of equal row count.  What reaches over a chunk's border, such
as the lap number or the next message, comes from one small row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.functions.times import seconds_between, utc_day
from parkpulse.operators.cumulative import rank_within, running
from parkpulse.operators.quality import LAP_BLOCKS

ORDER = ["event_ts", "topic", "partition", "offset", "element"]


def lap_messages(rides: DataFrame, columns: list[str]) -> DataFrame:
    """Messages that belong to a lap, in order: ``destination, place, lap_no``, the order columns,
    ``block_location`` and ``columns``.

    Only messages of the current shape count, and messages sent again count once.  Each station
    message starts a lap; what comes before a ride's first one belongs to none.
    """
    current = rides.where(F.col("destination").isNotNull() & F.col("event_ts").isNotNull() & F.col("safety_harness").isNotNull())
    kept = ["destination", "block_location", *columns]
    once = current.groupBy("guid", "event_time").agg(F.min(F.struct(*ORDER, *kept)).alias("_m")).select("_m.*")
    placed = rank_within(once, ["destination"], ORDER, "place").withColumn(
        "_station", F.coalesce((F.col("block_location") == "station").cast("int"), F.lit(0)))
    laps = running(placed, ["destination"], "place", {"_station": "sum"})
    return laps.where(F.col("running__station") > 0).withColumn("lap_no", F.col("running__station").cast("bigint")).drop(
        "_station", "running__station")


def block_transit_times(messages: DataFrame) -> DataFrame:
    """Seconds from each block to the next, per ride and day, over complete laps.

    A complete lap has exactly the ten blocks in their order, so its messages lie side by side and
    are few; they are gathered per lap, whatever chunk they came from.
    """
    size = len(LAP_BLOCKS)
    # Longer laps are recognised by their count; their rows are not gathered.
    counted = messages.groupBy("destination", "lap_no").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    whole = counted.where(F.col("n") == size).drop("n")
    laps = messages.join(whole, ["destination", "lap_no"]).groupBy("destination", "lap_no").agg(F.array_sort(F.collect_list(
        F.struct((F.col("place") - F.col("first")).alias("at"), "event_ts", F.col("block_location").alias("block")))).alias("m"))
    complete = laps.where(F.transform("m", lambda x: x["block"]) == F.array(*map(F.lit, LAP_BLOCKS)))
    steps = F.transform(F.sequence(F.lit(0), F.lit(size - 2)), lambda i: F.struct(
        F.get("m", i)["block"].alias("block_location"),
        seconds_between(F.get("m", i + 1)["event_ts"], F.get("m", i)["event_ts"]).alias("seconds")))
    transits = complete.select("destination", utc_day(F.col("m")[0]["event_ts"]).alias("event_day"), F.inline(steps))
    return transits.groupBy("destination", "event_day", "block_location").agg(
        F.count(F.lit(1)).alias("transits"), F.avg("seconds").alias("mean_seconds"), F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"))


def harness_fault_onset(messages: DataFrame, laps: int = 10) -> DataFrame:
    """The first message of each ride at which a block's harness rate over the last ``laps`` laps
    is below 1: ``destination, onset_ts, block_location, lap_no, harness_rate``.

    The look-back window reaches over chunk borders, so each chunk of ``laps`` laps also gets a copy
    of the chunk before it; only a chunk's own messages can be an onset.
    """
    known = messages.where(F.col("block_location").isNotNull()).select(
        "destination", "block_location", "lap_no", "place", "event_ts", "safety_harness")
    wide = 50 * laps
    own = F.floor((F.col("lap_no") - 1) / wide)
    near_end = F.pmod(F.col("lap_no") - 1, F.lit(wide)) > wide - laps
    copies = known.select("*", own.alias("_own"), F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))).alias("_chunk"))
    back = Window.partitionBy("destination", "block_location", "_chunk")
    # By lap for all earlier ones, and by place within the message's own lap.
    earlier = back.orderBy("lap_no").rangeBetween(1 - laps, -1)
    same = back.partitionBy("destination", "block_location", "_chunk", "lap_no").orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0)
    h = F.col("safety_harness")
    rates = copies.select("*", (F.coalesce(F.sum(h).over(earlier), F.lit(0)) + F.sum(h).over(same)).alias("_sum"),
                          (F.count(h).over(earlier) + F.count(h).over(same)).alias("_n"))
    below = rates.where((F.col("_own") == F.col("_chunk")) & (F.col("_sum") < F.col("_n")))
    first = below.groupBy("destination").agg(F.min(F.struct(
        "place", F.col("event_ts").alias("onset_ts"), "block_location", "lap_no",
        (F.col("_sum") / F.col("_n")).alias("harness_rate"))).alias("_m"))
    return first.select("destination", "_m.onset_ts", "_m.block_location", "_m.lap_no", "_m.harness_rate")
