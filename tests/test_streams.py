"""Streaming jobs equal their batch forms, across a restart."""

import os
import re
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from parkpulse.plans import telemetry
from parkpulse.streaming import deliveries, jobs
from parkpulse.streaming.sources import file_records
from parkpulse.streaming.tables import read_table


def _split(src, dst, table, parts=3):
    """Write the table as ``parts`` files cut by arrival time, oldest first."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by("arrival_ts")
    os.makedirs(dst)
    n = t.num_rows
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), os.path.join(dst, f"part-{i}.parquet"))
        os.utime(os.path.join(dst, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))


def _rows(df, cols):
    out = []
    for r in df.collect():
        out.append(tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in cols))
    return sorted(out, key=repr)


def _wait(query, done, seconds=90):
    deadline = time.time() + seconds
    while time.time() < deadline and not done():
        assert query.exception() is None
        time.sleep(0.5)
    assert done()


def _run_twice(spark, start, records_dir, table, out, ckpt):
    # The first run stops after a file or two, the restart picks up the rest from the checkpoint.
    q = start(file_records(spark, records_dir, table, files_per_trigger=1), out, ckpt, {"processingTime": "0 seconds"})
    _wait(q, lambda: any(p["numInputRows"] for p in q.recentProgress))
    q.stop()
    q = start(file_records(spark, records_dir, table, files_per_trigger=1), out, ckpt, {"availableNow": True})
    q.awaitTermination()


def test_report_stream_equals_batch(spark, small, tmp_path):
    src = str(tmp_path / "records")
    _split(small, src, "sensor_records")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_twice(spark, jobs.start_maintenance_report, src, "sensor_records", out, ckpt)
    batch = telemetry.maintenance_report(spark, small)
    stream = jobs.maintenance_report_result(spark, out)
    assert _rows(stream, batch.columns) == _rows(batch, batch.columns)
    mass = telemetry.mass_stats(spark, small)
    assert _rows(jobs.mass_stats_result(spark, out), mass.columns) == _rows(mass, mass.columns)


def test_query_messages_per_batch(spark, small, tmp_path):
    src = str(tmp_path / "records")
    _split(small, src, "sensor_records")
    out = str(tmp_path / "out")
    sql = "SELECT batch_id, count(*) AS messages FROM messages GROUP BY batch_id"
    q = jobs.start_query_messages(file_records(spark, src, "sensor_records"), sql, out, str(tmp_path / "ckpt"),
                                  {"availableNow": True})
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(out, "results")).groupBy("batch_id").sum("messages").collect()
    assert sum(r[1] for r in got) == telemetry.parse_messages(spark, small).count()
    assert "messages" not in [t.name for t in spark.catalog.listTables()]


def test_other_streams_equal_batch(spark, small, tmp_path):
    src = str(tmp_path / "records")
    _split(small, src, "sensor_records")
    cases = [
        (jobs.start_temperature_monitor, jobs.temperature_monitor_result, telemetry.temperature_monitor),
        (jobs.start_land_telemetry, jobs.land_telemetry_result, telemetry.land_telemetry),
        (jobs.start_vibration_alerts, jobs.vibration_alerts_result, telemetry.vibration_alert_feed),
        (jobs.start_contract_violations, jobs.contract_violations_result, telemetry.contract_violations),
    ]
    for i, (start, result, batch_job) in enumerate(cases):
        out, ckpt = str(tmp_path / f"out{i}"), str(tmp_path / f"ckpt{i}")
        _run_twice(spark, start, src, "sensor_records", out, ckpt)
        batch = batch_job(spark, small)
        assert _rows(result(spark, out), batch.columns) == _rows(batch, batch.columns), start.__name__


def _redelivering(small, dst):
    """The log as it may arrive: one log partition only after all others, and then everything again."""
    t = pq.read_table(os.path.join(small, "sensor_records.parquet"))
    lagging = pc.equal(t["partition"], t["partition"][0])
    os.makedirs(dst)
    for i, part in enumerate([t.filter(pc.invert(lagging)), t.filter(lagging), t]):
        pq.write_table(part, os.path.join(dst, f"part-{i}.parquet"))
        os.utime(os.path.join(dst, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_lagging_partitions_and_redelivered_records_count_once(spark, small, tmp_path):
    src = str(tmp_path / "records")
    _redelivering(small, src)
    for i, (start, result, batch_job) in enumerate([
            (jobs.start_maintenance_report, jobs.maintenance_report_result, telemetry.maintenance_report),
            (jobs.start_temperature_monitor, jobs.temperature_monitor_result, telemetry.temperature_monitor)]):
        out = str(tmp_path / f"out{i}")
        _run_twice(spark, start, src, "sensor_records", out, str(tmp_path / f"ckpt{i}"))
        batch = batch_job(spark, small)
        assert _rows(result(spark, out), batch.columns) == _rows(batch, batch.columns)


def test_latest_block_states(spark, odd, tmp_path):
    src, out = str(tmp_path / "records"), str(tmp_path / "out")
    _redelivering(odd, src)
    _run_twice(spark, jobs.start_latest_block_states, src, "sensor_records", out, str(tmp_path / "ckpt"))
    best = {}
    for r in telemetry.dated_rides(spark, odd, telemetry.ALL_RIDE_FIELDS).collect():
        if None not in (r.destination, r.block_location, r.event_ts):
            order = (-r.event_ts.timestamp(), r.arrival_ts, r.topic, r.partition, r.offset, r.element)
            key = r.destination, r.block_location
            if key not in best or order < best[key][0]:
                best[key] = order, r
    states = jobs.latest_block_states_result(spark, out)
    assert _rows(states, states.columns) == sorted([tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in states.columns)
                                                    for _, r in best.values()], key=repr)


def test_thermometer_mean(spark, odd, tmp_path):
    src, out = str(tmp_path / "records"), str(tmp_path / "out")
    _redelivering(odd, src)
    # Made-up message texts: glued messages, numbers that are none, and another topic.
    t0 = datetime(2026, 5, 4, 9, 0, 0)
    texts = ['{"temperature": 1.5}{"temperature" :\t-2e1}', '{"temperature": "7"}', '{"temperature": NaN, "Temperature": 3}',
             '["temperature":8]', 'cut "temperature": 9', '{"temperature": 1x}', None]
    rows = [("park.thermo", 99, i, None, v, t0) for i, v in enumerate(texts)] + [("other", 0, 0, None, texts[0], t0)]
    names = ["topic", "partition", "offset", "key", "value", "arrival_ts"]
    table = pa.table([pa.array(c) for c in zip(*rows)], names).cast(pq.read_schema(os.path.join(src, "part-0.parquet")))
    pq.write_table(table, os.path.join(src, "part-3.parquet"))
    _run_twice(spark, jobs.start_thermometer_mean, src, "sensor_records", out, str(tmp_path / "ckpt"))

    seen, batches = set(), {}
    for r in spark.read.parquet(src).collect():
        place = r.topic, r.partition, r.offset
        if r.topic == "park.thermo" and r.value is not None and place not in seen:
            seen.add(place)
            found = re.findall(r'"temperature"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=[,}\]\s]|\Z)', r.value, re.A)
            batches.setdefault(int(r.arrival_ts.timestamp()) // 2, []).extend(map(float, found))
    expected, total, count = [], 0.0, 0
    for batch, values in sorted(batches.items()):
        if values:
            total, count = total + sum(values), count + len(values)
            expected.append((batch, len(values), pytest.approx(total), count, pytest.approx(total / count)))
    got = jobs.thermometer_mean_result(spark, out)
    assert [tuple(r) for r in got.orderBy("batch_id").collect()] == expected
    current = read_table(spark, os.path.join(out, "current")).first()
    assert (current["count"], current.total) == (count, pytest.approx(total))


def test_thermometer_texts_stay_out_of_python_workers(spark, small, tmp_path, monkeypatch):
    passed = []

    def first_deliveries(records, **options):
        passed.extend(records.columns)
        return deliveries.first_deliveries(records, **options)
    monkeypatch.setattr(jobs, "first_deliveries", first_deliveries)
    src = str(tmp_path / "records")
    _split(small, src, "sensor_records")
    _run_twice(spark, jobs.start_thermometer_mean, src, "sensor_records", str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert passed and not {"key", "value"} & set(passed)


def test_windowed_means_stream(spark, small, tmp_path):
    src = str(tmp_path / "records")
    _split(small, src, "sensor_records")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_twice(spark, jobs.start_windowed_block_means, src, "sensor_records", out, ckpt)
    got = jobs.windowed_block_means_result(spark, out)
    batch = {(r.window_start, r.block_location): r.messages for r in telemetry.windowed_block_means(spark, small).collect()}
    rows = got.collect()
    assert rows
    # Closed windows never hold more messages than the batch form keeps.
    for r in rows:
        assert r.messages <= batch.get((r.window_start, r.block_location), r.messages)
