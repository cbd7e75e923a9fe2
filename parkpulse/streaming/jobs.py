"""Long-running Structured Streaming jobs over the record log.

Each ``start_*`` function wires a record stream to its sinks and returns the
running :class:`StreamingQuery`.  The default trigger cuts the stream into
2-second processing-time micro-batches; ``{"availableNow": True}`` replays
everything available and stops.  Progress and the log places already read live
in ``checkpoint``, so neither a restart nor a redelivery skips or repeats a record.

Figures go to stream tables (:mod:`parkpulse.streaming.tables`): a 2-second batch
whose records straddle micro-batches, or arrive hours later, still ends with exactly
its own figures.  Rows that never change are appended, each micro-batch in its own
``epoch=<id>`` folder, which a replay overwrites.  The matching ``*_result`` functions
read the current output back.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parkpulse.functions import messages as M
from parkpulse.operators import fragments as G
from parkpulse.operators import lines as L
from parkpulse.operators import messages as msg
from parkpulse.operators import quality, report
from parkpulse.operators import temperature as temp
from parkpulse.operators.cumulative import running
from parkpulse.streaming.deliveries import first_deliveries
from parkpulse.streaming.sources import read_epochs, write_epoch
from parkpulse.streaming.tables import StreamTable, read_table

EVERY_2_SECONDS = {"processingTime": "2 seconds"}
BATCHES_PER_PERIOD = 1800  # an hour of 2-second batches is rewritten at a time

# The framing function runs in Python workers; ship it by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPORT_INPUT = ["block_location", "speed", "vibration1", "vibration2", "safety_harness", "ambient_temp",
                "ambient_humidity", "moisture"]


def _sub(out: str, name: str) -> str:
    return os.path.join(out, name)


def _start(stream: DataFrame, batch_fn, checkpoint: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(mode).foreachBatch(batch_fn)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _by_hour(df: DataFrame) -> DataFrame:
    """Rows of 2-second batches with the period of the stream table that holds them."""
    return df.withColumn("period", F.floor(F.col("batch_id") / BATCHES_PER_PERIOD))


def _with_ticks(records: DataFrame, trigger: dict) -> DataFrame:
    """New records, with a micro-batch on every trigger if the job runs until it is stopped."""
    return first_deliveries(records, tick_while_idle="processingTime" in trigger)


def _latest(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep, per key, the row of the latest epoch (a hash aggregate, no sort)."""
    cols = [c for c in df.columns if c not in key and c != "epoch"]
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_row"))
    return agg.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


# ------------------------------------------------------- maintenance report

def start_maintenance_report(records: DataFrame, out: str, checkpoint: str,
                             trigger: dict = EVERY_2_SECONDS) -> StreamingQuery:
    """Per-batch block report, mass statistics, alerts and quarantine.

    Each micro-batch adds its sums to those of the hours it touches and writes the finished report
    of these hours, so ``out/report`` and ``out/mass_stats`` always hold complete rows.
    """
    spark = records.sparkSession
    sums, finished = ({name: StreamTable(spark, _sub(out, name + end)) for name in ("report", "mass_stats")}
                      for end in ("_sums", ""))
    keys = ["batch_id", "block_location"]

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        rides = msg.with_batch(msg.parse_rides(df, columns=["arrival_ts", "event_time", "destination", "total_train_mass",
                                                            *REPORT_INPUT], dedupe=False))
        write_epoch(msg.quarantine_records(df), _sub(out, "quarantine"), epoch_id)
        write_epoch(report.vibration_alert_feed(rides), _sub(out, "alerts"), epoch_id)
        for name, partials, finish in (
                ("report", report.block_partials(rides, keys), lambda rows: report.finish_block_report(rows, keys)),
                ("mass_stats", report.mass_partials(rides), report.finish_mass_stats)):
            hours = sums[name].update(_by_hour(partials), epoch_id, merge=lambda rows: rows)
            if hours is not None:
                finished[name].update(_by_hour(finish(hours)), epoch_id)
        df.unpersist()
    return _start(first_deliveries(records), batch, checkpoint, trigger)


def maintenance_report_result(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, _sub(out, "report"))


def mass_stats_result(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, _sub(out, "mass_stats"))


# ------------------------------------------------------------ latest states

def start_latest_block_states(records: DataFrame, out: str, checkpoint: str, trigger: dict = EVERY_2_SECONDS,
                              buckets: int = 64) -> StreamingQuery:
    """The latest known state of every block of every ride.

    The table is the state: each micro-batch keeps its own latest messages and merges them into the
    buckets of the rides concerned.  Late and redelivered messages lose against what is stored.
    """
    table = StreamTable(records.sparkSession, _sub(out, "states"))
    fields = ["arrival_ts", "event_time", "destination", "block_location"] + [
        c for c in report.BLOCK_STATE if c not in ("event_ts", "arrival_ts", *msg.MESSAGE_KEY)]

    def latest(rows: DataFrame) -> DataFrame:
        return report.latest_block_states(rows).withColumn("period", F.pmod(F.hash("destination"), F.lit(buckets)))

    def batch(df: DataFrame, epoch_id: int) -> None:
        rides = latest(msg.event_times(msg.parse_rides(df, columns=fields, dedupe=False))).persist()
        table.update(rides, epoch_id, merge=latest)
        rides.unpersist()
    return _start(records, batch, checkpoint, trigger)


def latest_block_states_result(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, _sub(out, "states"))


# --------------------------------------------------------- running statistics

def _publish(table: StreamTable, news: DataFrame, epoch_id: int, keys: list[str], totals: dict) -> None:
    """Merge ``news`` into the current totals and publish them again, changed or not."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("period", *keys).agg(*[how(c).cast(rows.schema[c].dataType).alias(c) for c, how in totals.items()],
                                                 F.current_timestamp().alias("published_at"))

    rows = news.withColumns({"period": F.lit(0), "published_at": F.current_timestamp()})
    table.update(rows, epoch_id, merge, refresh=(0,))


def start_running_stats(lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict = EVERY_2_SECONDS) -> StreamingQuery:
    """Running total, count and mean per metric, published to ``out/current`` by every
    trigger, idle ones included."""
    table = StreamTable(lines.sparkSession, _sub(out, "current"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        news = L.running_stats(L.extract_line_metrics(df, dedupe=False)).drop("mean").persist()
        _publish(table, news, epoch_id, ["metric"], {"total": F.sum, "count": F.sum})
        news.unpersist()
    return _start(_with_ticks(lines, trigger), batch, checkpoint, trigger)


def running_stats_result(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, _sub(out, "current")).select(
        "metric", "total", "count", (F.col("total") / F.col("count")).alias("mean"))


def start_thermometer_mean(records: DataFrame, out: str, checkpoint: str,
                           trigger: dict = EVERY_2_SECONDS) -> StreamingQuery:
    """Running total and count of thermometer readings from raw message text: the current ones in
    ``out/current``, published by every trigger, and each batch's own in ``out/batches``."""
    current, batches = (StreamTable(records.sparkSession, _sub(out, name)) for name in ("current", "batches"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("period", "batch_id").agg(F.sum("readings").alias("readings"), F.sum("sum").alias("sum"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        news = merge(_by_hour(df.where("readings > 0"))).persist()
        batches.update(news, epoch_id, merge)
        total = news.agg(F.sum("sum").alias("total"), F.sum("readings").alias("count")).where("count > 0")
        _publish(current, total, epoch_id, [], {"total": F.sum, "count": F.sum})
        news.unpersist()
    # Only each record's sums pass through the Python workers that drop redeliveries, not its text.
    return _start(_with_ticks(temp.record_sums(records), trigger), batch, checkpoint, trigger)


def thermometer_mean_result(spark: SparkSession, out: str) -> DataFrame:
    """Figures after each batch with a reading, over it and all earlier batches."""
    return temp.running_mean(read_table(spark, _sub(out, "batches")))


# ------------------------------------------------------- temperature monitor

def start_temperature_monitor(records: DataFrame, out: str, checkpoint: str,
                              trigger: dict = EVERY_2_SECONDS, k: int = 100) -> StreamingQuery:
    """Figures of each batch, the running maximum so far (``out/current``), the hottest readings of
    each batch and the message schema."""
    current, batches = (StreamTable(records.sparkSession, _sub(out, name)) for name in ("current", "batches"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("period", "batch_id").agg(F.sum("readings").alias("readings"), F.max("batch_max").alias("batch_max"),
                                                      F.sum("at_100").alias("at_100"), F.sum("above_85").alias("above_85"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        rd = msg.with_batch(msg.parse_messages(df, where=F.col("temperature").isNotNull(),
                                               columns=["arrival_ts", "guid", "temperature"], dedupe=False)).persist()
        t = F.col("temperature")
        news = _by_hour(rd.groupBy("batch_id").agg(F.count(F.lit(1)).alias("readings"), F.max(t).alias("batch_max"),
                                                   F.count_if(t == 100.0).alias("at_100"),
                                                   F.count_if(t > 85.0).alias("above_85"))).persist()
        batches.update(news, epoch_id, merge)
        peak = news.agg(F.max("batch_max").alias("running_max")).where("running_max IS NOT NULL")
        _publish(current, peak, epoch_id, [], {"running_max": F.max})
        write_epoch(temp.top_readings(rd, k), _sub(out, "top"), epoch_id)
        write_epoch(quality.discover_schema(quality.raw_messages(df)), _sub(out, "schema"), epoch_id)
        for held in (news, rd, df):
            held.unpersist()
    return _start(first_deliveries(records), batch, checkpoint, trigger)


def top_readings_result(spark: SparkSession, out: str, k: int = 100) -> DataFrame:
    """The k hottest readings of each batch over all micro-batches."""
    top = read_epochs(spark, _sub(out, "top"))
    return report.ranked_within(top.drop("rank"), ["batch_id"], [
        F.col("temperature").desc(), F.col("arrival_ts"), F.col("partition"), F.col("offset"), F.col("element")], k)


def temperature_monitor_result(spark: SparkSession, out: str) -> DataFrame:
    return running(read_table(spark, _sub(out, "batches")), [], "batch_id", {"batch_max": "max"}).select(
        "batch_id", "readings", "batch_max", F.col("running_batch_max").alias("running_max"), "at_100", "above_85")


# ------------------------------------------------------------ landing table

def start_land_telemetry(records: DataFrame, out: str, checkpoint: str,
                         trigger: dict = EVERY_2_SECONDS) -> StreamingQuery:
    """Land every message into ``out/telemetry`` (partitioned by arrival
    date) and bad records into ``out/quarantine``."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        landed = msg.land_telemetry(df, dedupe=False).withColumn("arrival_date", F.to_date("arrival_ts"))
        write_epoch(landed, _sub(out, "telemetry"), epoch_id, ["arrival_date"])
        write_epoch(msg.quarantine_records(df), _sub(out, "quarantine"), epoch_id)
        df.unpersist()
    return _start(first_deliveries(records), batch, checkpoint, trigger)


def land_telemetry_result(spark: SparkSession, out: str) -> DataFrame:
    """The telemetry table: one row per record element, the latest landing wins."""
    rows = read_epochs(spark, _sub(out, "telemetry")).drop("arrival_date")
    return _latest(rows, msg.MESSAGE_KEY).select(*msg.LANDED_COLUMNS)


# ------------------------------------------------------ alerts and violations

def start_vibration_alerts(records: DataFrame, out: str, checkpoint: str,
                           trigger: dict = EVERY_2_SECONDS) -> StreamingQuery:
    def batch(df: DataFrame, epoch_id: int) -> None:
        rides = msg.with_batch(msg.parse_rides(df, columns=["arrival_ts", "event_time", "destination",
                                                            "block_location", "vibration1", "vibration2"],
                                               dedupe=False))
        write_epoch(report.vibration_alert_feed(rides), _sub(out, "alerts"), epoch_id)
    return _start(first_deliveries(records), batch, checkpoint, trigger)


def vibration_alerts_result(spark: SparkSession, out: str) -> DataFrame:
    return _latest(read_epochs(spark, _sub(out, "alerts")), msg.MESSAGE_KEY)


VIOLATION_KEY = msg.MESSAGE_KEY + ["rule", "field"]


def start_contract_violations(records: DataFrame, out: str, checkpoint: str,
                              trigger: dict = EVERY_2_SECONDS) -> StreamingQuery:
    fields = ["guid", "destination", "event_time"] + [c for _, c, _ in M.DATA_FIELDS]

    def batch(df: DataFrame, epoch_id: int) -> None:
        rides = msg.parse_rides(df, keep=(), columns=fields, dedupe=False)
        write_epoch(quality.contract_violations(rides), _sub(out, "violations"), epoch_id)
    return _start(first_deliveries(records), batch, checkpoint, trigger)


def contract_violations_result(spark: SparkSession, out: str) -> DataFrame:
    return _latest(read_epochs(spark, _sub(out, "violations")), VIOLATION_KEY)


# --------------------------------------------------------- message framing

FRAMED_LINES = ("topic string, partition int, msg_offset bigint, offset bigint, value string, arrival_ts timestamp, "
                "ended boolean")
FRAME_STATE = "last_offset bigint, open_message bigint"
NO_MESSAGE = -1


def _frame(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Name the message of each new line of one log partition by its first offset.

    The state holds two numbers: the last offset read, since lines at or below it are repeats, and
    the message still open.  Lines leave at once; where a message ends, a row without a value says so.
    Boundary lines (a start ``{`` or a bracket) are flagged and carried forward over the lines.
    """
    last, opened = state.get if state.exists else (-1, NO_MESSAGE)
    lines = pd.concat(list(batches), ignore_index=True)
    lines = lines[lines["offset"] > last].drop_duplicates("offset").sort_values("offset", ignore_index=True)
    if lines.empty:
        return
    trimmed = lines["value"].fillna("").str.strip()
    starts = (trimmed == "{").to_numpy()
    boundary = starts | trimmed.isin(["[", "]"]).to_numpy()
    offsets = lines["offset"].to_numpy()
    marks = np.concatenate([[opened], np.where(starts, offsets, NO_MESSAGE)[boundary]])
    message = marks[boundary.cumsum()]
    state.update((int(offsets[-1]), int(message[-1])))
    inside = (message != NO_MESSAGE) & (trimmed != "").to_numpy()
    yield lines[inside].assign(msg_offset=message[inside], ended=False)
    ended = marks[:-1][marks[:-1] != NO_MESSAGE]
    yield pd.DataFrame({"topic": key[0], "partition": key[1], "msg_offset": ended, "offset": ended, "value": None,
                        "arrival_ts": pd.NaT, "ended": True})


def start_reassemble(lines: DataFrame, out: str, checkpoint: str,
                     trigger: dict = EVERY_2_SECONDS, buckets: int = 64) -> StreamingQuery:
    """Rebuild messages as soon as they end, into ``out/messages`` or ``out/quarantine``.

    The lines of open messages wait in the table ``out/lines``, not in the stream's state, so a
    message may be of any length and span any number of micro-batches.
    """
    waiting = StreamTable(lines.sparkSession, _sub(out, "lines"))
    framed = lines.select("topic", "partition", "offset", "value", "arrival_ts").groupBy(
        "topic", "partition").applyInPandasWithState(_frame, FRAMED_LINES, FRAME_STATE, "append", GroupStateTimeout.NoTimeout)

    def merge(rows: DataFrame) -> DataFrame:
        message = Window.partitionBy("period", "topic", "partition", "msg_offset")
        return rows.where(~F.col("done")).withColumn("done", F.max("ended").over(message)).where(~F.col("ended"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        df = df.withColumns({"period": F.pmod(F.hash("topic", "partition"), F.lit(buckets)), "done": F.lit(False)}).persist()
        rows = waiting.update(df, epoch_id, merge)
        if rows is not None:
            messages = G.join_lines(rows.where("done")).persist()
            write_epoch(messages, _sub(out, "messages"), epoch_id)
            write_epoch(G.invalid_messages(messages), _sub(out, "quarantine"), epoch_id)
            messages.unpersist()
        df.unpersist()
    return _start(framed, batch, checkpoint, trigger)


def reassemble_result(spark: SparkSession, out: str) -> DataFrame:
    """Finished messages, and those still open as far as their lines have come."""
    still_open = G.join_lines(read_table(spark, _sub(out, "lines")).where(~F.col("done")))
    return read_epochs(spark, _sub(out, "messages")).drop("epoch").unionByName(still_open).drop("last_arrival")


# ---------------------------------------------------------- ad hoc queries

def start_query_messages(records: DataFrame, sql: str, out: str, checkpoint: str,
                         trigger: dict = EVERY_2_SECONDS, table: str = "messages") -> StreamingQuery:
    """Run ``sql`` against each micro-batch's parsed messages, exposed as the
    temporary view ``table`` and dropped again, and store each result."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        parsed = msg.with_batch(msg.parse_messages(df, dedupe=False))
        write_epoch(msg.query_messages(parsed, sql, table), _sub(out, "results"), epoch_id)
    return _start(first_deliveries(records), batch, checkpoint, trigger)


# ------------------------------------------------------ event-time windows

def start_windowed_block_means(records: DataFrame, out: str, checkpoint: str,
                               trigger: dict = EVERY_2_SECONDS, lateness: str = "10 minutes") -> StreamingQuery:
    """Mean speed and harness rate per block in one-minute event-time windows.

    The watermark trails the largest event time of earlier micro-batches by
    ``lateness``; older messages are dropped, and a window is appended once
    the watermark passes its end, its state then released.
    """
    # One watermark, on event time, serves both the removal of repeated
    # records (copies share their event time) and the window state.
    rides = msg.event_times(msg.parse_rides(records, dedupe=False,
                                            columns=["arrival_ts", "event_time", "block_location", "speed",
                                                     "safety_harness"]))
    once = (rides.where(F.col("event_ts").isNotNull()).withWatermark("event_ts", lateness)
            .dropDuplicates([*msg.MESSAGE_KEY, "event_ts"]))
    means = (once.groupBy(F.window("event_ts", "1 minute"), "block_location")
             .agg(F.count(F.lit(1)).alias("messages"), F.avg("speed").alias("avg_speed"),
                  F.avg("safety_harness").alias("harness_rate"))
             .select(F.col("window.start").alias("window_start"), "block_location", "messages", "avg_speed",
                     "harness_rate"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, _sub(out, "windows"), epoch_id)
    return _start(means, batch, checkpoint, trigger, mode="append")


def windowed_block_means_result(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, _sub(out, "windows")).drop("epoch")
