"""Named jobs over the ``sensor_records`` record log.

Each function takes ``(spark, base)``: a session and the folder holding the
tables.  It reads only the columns it needs and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.functions.messages import DATA_FIELDS, NUMERIC_FIELDS, RIDE_FORMAT, THERMO_FORMAT
from parkpulse.functions.times import utc_day
from parkpulse.operators import eventtime, laps, quality, report, sketches
from parkpulse.operators import messages as msg
from parkpulse.operators import temperature as temp
from parkpulse.sources import sinks
from parkpulse.sources.tables import sensor_records, spread
from parkpulse.streaming.tables import StreamTable

NUMERIC = [c for _, c in NUMERIC_FIELDS]


def _records(spark: SparkSession, base: str) -> DataFrame:
    recs = sensor_records(spark, base).select("topic", "partition", "offset", "value", "arrival_ts")
    return spread(recs, ["topic", "partition", "offset"])


def all_messages(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return msg.parse_messages(_records(spark, base), columns=columns)


def rides(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Ride messages with their 2-second arrival batch, projected to ``columns``.

    Filtering and projection happen before repeated records are removed,
    so the de-duplicating shuffle moves only these columns.
    """
    return msg.with_batch(msg.parse_rides(_records(spark, base), columns=["arrival_ts", *columns]))


def parse_messages(spark: SparkSession, base: str) -> DataFrame:
    return all_messages(spark, base).drop("arrival_ts")


def quarantine_records(spark: SparkSession, base: str) -> DataFrame:
    return msg.quarantine_records(_records(spark, base))


def land_telemetry(spark: SparkSession, base: str) -> DataFrame:
    return msg.land_telemetry(_records(spark, base))


def event_time_parse(spark: SparkSession, base: str) -> DataFrame:
    return msg.event_times(all_messages(spark, base)).select(
        *msg.MESSAGE_KEY, "event_time", "event_ts", "lag_seconds")


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    return msg.encode_messages(msg.parse_rides(_records(spark, base), keep=()))


def maintenance_report(spark: SparkSession, base: str) -> DataFrame:
    return report.maintenance_report(rides(spark, base, ["block_location", "speed", "vibration1", "vibration2", "safety_harness", "ambient_temp", "ambient_humidity", "moisture"]))


def speed_by_location(spark: SparkSession, base: str) -> DataFrame:
    return report.speed_by_location(rides(spark, base, ["block_location", "speed"]))


def vibration_by_location(spark: SparkSession, base: str) -> DataFrame:
    return report.vibration_by_location(rides(spark, base, ["block_location", "vibration1", "vibration2"]))


def harness_by_location(spark: SparkSession, base: str) -> DataFrame:
    return report.harness_by_location(rides(spark, base, ["block_location", "safety_harness"]))


def environment_by_location(spark: SparkSession, base: str) -> DataFrame:
    return report.environment_by_location(rides(spark, base, ["block_location", "ambient_temp", "ambient_humidity", "moisture"]))


def speed_by_ride_location(spark: SparkSession, base: str) -> DataFrame:
    return report.speed_by_ride_location(rides(spark, base, ["destination", "block_location", "speed", "safety_harness"]))


def mass_stats(spark: SparkSession, base: str) -> DataFrame:
    return report.mass_stats(rides(spark, base, ["total_train_mass"]))


def vibration_alert_feed(spark: SparkSession, base: str) -> DataFrame:
    return report.vibration_alert_feed(rides(spark, base, ["event_time", "destination", "block_location", "vibration1", "vibration2"]))


def vibration_alerts(spark: SparkSession, base: str) -> DataFrame:
    return report.vibration_alerts(rides(spark, base, ["event_time", "vibration1", "vibration2"]))


def heaviest_trains(spark: SparkSession, base: str) -> DataFrame:
    return report.heaviest_trains(rides(spark, base, ["destination", "block_location", "passenger_count", "total_train_mass"]))


def distinct_guids(spark: SparkSession, base: str) -> DataFrame:
    return report.distinct_guids(rides(spark, base, ["guid"]))


def describe_sensors(spark: SparkSession, base: str) -> DataFrame:
    return report.describe_sensors(rides(spark, base, NUMERIC))


def sensor_means_by_location(spark: SparkSession, base: str) -> DataFrame:
    return report.sensor_means_by_location(rides(spark, base, ["block_location"] + NUMERIC))


def formatted_report(spark: SparkSession, base: str) -> DataFrame:
    return report.formatted_report(rides(spark, base, ["block_location", "speed", "vibration1", "vibration2", "safety_harness", "ambient_temp", "ambient_humidity", "moisture"]))


# --------------------------------------------------------------- temperature

def temperature_readings(spark: SparkSession, base: str) -> DataFrame:
    """Messages of any format with a temperature, with their arrival batch."""
    parsed = msg.parse_messages(_records(spark, base), where=F.col("temperature").isNotNull(),
                                columns=["arrival_ts", "guid", "temperature"])
    return msg.with_batch(parsed)


def temperature_equals(spark: SparkSession, base: str) -> DataFrame:
    return temp.temperature_equals(temperature_readings(spark, base))


def temperature_above(spark: SparkSession, base: str) -> DataFrame:
    return temp.temperature_above(temperature_readings(spark, base))


def top_readings(spark: SparkSession, base: str) -> DataFrame:
    return temp.top_readings(temperature_readings(spark, base)).drop("arrival_ts")


def peak_reading(spark: SparkSession, base: str) -> DataFrame:
    return temp.peak_reading(temperature_readings(spark, base))


def running_max(spark: SparkSession, base: str) -> DataFrame:
    return temp.running_max(temperature_readings(spark, base))


def temperature_monitor(spark: SparkSession, base: str) -> DataFrame:
    return temp.temperature_monitor(temperature_readings(spark, base))


def thermometer_daily(spark: SparkSession, base: str) -> DataFrame:
    thermo = msg.parse_messages(_records(spark, base), where=F.col("format") == THERMO_FORMAT,
                                columns=["arrival_ts", "guid", "event_time", "temperature"])
    return temp.thermometer_daily(msg.event_times(thermo))


# ------------------------------------------------------------ quality checks

ALL_RIDE_FIELDS = ["guid", "destination", "event_time"] + [c for _, c, _ in DATA_FIELDS]


def dated_rides(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Ride messages with ``event_ts``, ``lag_seconds`` and arrival batch."""
    cols = list(dict.fromkeys(["arrival_ts", "event_time", *columns]))
    return msg.with_batch(msg.event_times(msg.parse_rides(_records(spark, base), columns=cols)))


def contract_violations(spark: SparkSession, base: str) -> DataFrame:
    return quality.contract_violations(msg.parse_rides(_records(spark, base), keep=(), columns=ALL_RIDE_FIELDS))


def lap_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.lap_summary(dated_rides(spark, base, ["guid", "destination", "block_location", "safety_harness",
                                                         "passenger_count", "total_train_mass"]))


def block_name_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.block_name_audit(msg.parse_rides(_records(spark, base), keep=(), columns=["block_location"]))


def ride_fault_days(spark: SparkSession, base: str) -> DataFrame:
    return quality.ride_fault_days(dated_rides(spark, base, ["destination", "block_location", "safety_harness"]))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_arrivals(dated_rides(spark, base, ["destination"]))


def resent_messages(spark: SparkSession, base: str) -> DataFrame:
    return quality.resent_messages(_records(spark, base))


def payload_shapes(spark: SparkSession, base: str) -> DataFrame:
    return quality.payload_shapes(quality.raw_messages(_records(spark, base)))


def discover_schema(spark: SparkSession, base: str) -> DataFrame:
    return quality.discover_schema(quality.raw_messages(_records(spark, base)))


def clean_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Every real message once, resends folded together and block names repaired."""
    return quality.clean_telemetry(land_telemetry(spark, base))


def log_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Account of every log record, per log partition."""
    return msg.log_reconciliation(_records(spark, base))


def ridership_hourly(spark: SparkSession, base: str) -> DataFrame:
    return report.ridership_hourly(dated_rides(spark, base, ["guid", "destination", "block_location", "passenger_count"]))


def block_vibration_trend(spark: SparkSession, base: str) -> DataFrame:
    return report.block_vibration_trend(dated_rides(spark, base, ["destination", "block_location", "vibration1", "vibration2"]))


def _lap_messages(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    return laps.lap_messages(dated_rides(spark, base, ["guid", "destination", "block_location", "safety_harness"]), columns)


def block_transit_times(spark: SparkSession, base: str) -> DataFrame:
    """How long trains take from each block to the next, per ride and day."""
    return laps.block_transit_times(_lap_messages(spark, base, []))


def harness_fault_onset(spark: SparkSession, base: str) -> DataFrame:
    """When a harness fault set in, per ride."""
    return laps.harness_fault_onset(_lap_messages(spark, base, ["safety_harness"]))


# ------------------------------------------------- sketches and event time

def approx_distinct_guids(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_guids(dated_rides(spark, base, ["guid", "destination"]))


def sensor_quantiles_by_location(spark: SparkSession, base: str) -> DataFrame:
    return sketches.sensor_quantiles_by_location(rides(spark, base, ["block_location", "speed", "vibration1"]))


def lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    parsed = msg.parse_messages(_records(spark, base), columns=["arrival_ts", "event_time"])
    return sketches.lag_quantiles(msg.event_times(parsed))


def windowed_block_means(spark: SparkSession, base: str) -> DataFrame:
    return eventtime.windowed_block_means(dated_rides(spark, base, ["block_location", "speed", "safety_harness"]))


# Example statement for ``query_messages``: a per-batch summary that any
# user statement over the ``messages`` view can replace.
BATCH_SUMMARY_SQL = """
SELECT batch_id, format, count(*) AS messages, count(temperature) AS readings,
       max(temperature) AS batch_max, avg(speed) AS avg_speed
FROM messages
GROUP BY batch_id, format
"""


def query_messages(spark: SparkSession, base: str, sql: str = BATCH_SUMMARY_SQL) -> DataFrame:
    """Parsed messages with their batch as the ``messages`` view, queried by ``sql``."""
    return msg.query_messages(msg.with_batch(all_messages(spark, base)), sql)


# ------------------------------------------------------------------ outputs

def write_maintenance_report(spark: SparkSession, base: str, out: str) -> None:
    """Batch run of the report job: report and mass tables partitioned by
    batch (a rerun replaces its batches), alerts and quarantined records."""
    sinks.write_report(spark, maintenance_report(spark, base), f"{out}/report")
    sinks.write_report(spark, mass_stats(spark, base), f"{out}/mass_stats")
    sinks.write_report(spark, vibration_alerts(spark, base), f"{out}/vibration_alerts")
    sinks.upsert(spark, quarantine_records(spark, base), f"{out}/quarantine", ["topic", "partition", "offset"])


def land_telemetry_into(spark: SparkSession, base: str, table: str, quarantine: str) -> int:
    """Merge the record log into the telemetry table keyed by record
    coordinates and element; bad records go to ``quarantine``."""
    rows = land_telemetry(spark, base).withColumn("arrival_date", F.to_date("arrival_ts"))
    version = sinks.upsert(spark, rows, table, msg.MESSAGE_KEY, partition_by=["arrival_date"])
    sinks.upsert(spark, quarantine_records(spark, base), quarantine, ["topic", "partition", "offset"])
    return version


def write_clean_telemetry(spark: SparkSession, base: str, table: str, run: int) -> None:
    """Store the cleaned telemetry by day of arrival.  A later ``run`` replaces the days it has
    messages of and leaves the files of all others alone; ``streaming.tables.read_table`` reads it."""
    rows = clean_telemetry(spark, base)
    StreamTable(spark, table).update(rows.withColumn("period", F.unix_date(utc_day("arrival_ts"))), run)


def landed_rides(spark: SparkSession, table: str) -> DataFrame:
    """Ride messages of the newest landed telemetry version, with their batch.

    The landed table holds one row per record element already, so no JSON is
    parsed and no de-duplication shuffle is needed.
    """
    landed = sinks.read_latest(spark, table)
    return msg.with_batch(landed.where(F.col("format") == RIDE_FORMAT))


def maintenance_report_from_landed(spark: SparkSession, table: str) -> DataFrame:
    """The per-batch block report computed from the landed telemetry table."""
    return report.maintenance_report(landed_rides(spark, table))


def ride_downtime(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry outages per ride and day: gaps over five minutes."""
    return quality.ride_downtime(dated_rides(spark, base, ["guid", "destination"]))
