"""Named jobs that run the streaming pipelines over stored record logs.

Each function replays a stored table through the streaming job with the
``availableNow`` trigger (everything available, then stop), writing its
sinks and checkpoint under a fresh folder of the cluster's shared
checkpoint folder, and returns the job's output read back from the sinks.
The same ``start_*`` functions run against Kafka with the 2-second trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parkpulse.session import shared_dir
from parkpulse.sources.tables import table_path
from parkpulse.streaming import jobs
from parkpulse.streaming.sources import file_records

REPLAY = {"availableNow": True}


def _replay(spark: SparkSession, base: str, table: str, name: str, start, result) -> DataFrame:
    work = shared_dir(spark, name)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    query = start(file_records(spark, table_path(base, table), table), out, ckpt, REPLAY)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return result(spark, out)


def maintenance_report_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "sensor_records", "maintenance-report", jobs.start_maintenance_report,
                   jobs.maintenance_report_result)


def running_stats_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "ride_fragments", "running-stats", jobs.start_running_stats,
                   jobs.running_stats_result)


def temperature_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "sensor_records", "temperature-monitor", jobs.start_temperature_monitor,
                   jobs.temperature_monitor_result)


def reassemble_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "ride_fragments", "reassemble", jobs.start_reassemble, jobs.reassemble_result)


def land_telemetry_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "sensor_records", "land-telemetry", jobs.start_land_telemetry,
                   jobs.land_telemetry_result)


def vibration_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "sensor_records", "vibration-alerts", jobs.start_vibration_alerts,
                   jobs.vibration_alerts_result)


def contract_violations_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "sensor_records", "contract-violations", jobs.start_contract_violations,
                   jobs.contract_violations_result)


def latest_block_state_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "sensor_records", "latest-block-states", jobs.start_latest_block_states,
                   jobs.latest_block_states_result)


def thermometer_mean_stream(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, "sensor_records", "thermometer-mean", jobs.start_thermometer_mean,
                   jobs.thermometer_mean_result)
