"""Laps, ridership, trends, the cleaned table, the log's account and file copies against plain Python."""

import hashlib
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from parkpulse.operators import laps
from parkpulse.plans import files, telemetry
from parkpulse.streaming.tables import read_table

LAP = ["station", "liftHill", "section1", "section2", "section3", "midCourseBrake", "section4", "section5", "section6", "endBrake"]
PLACE = ("topic", "partition", "offset", "element")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rides(spark, base):
    return [r for r in telemetry.dated_rides(spark, base, telemetry.ALL_RIDE_FIELDS).collect() if r.event_ts is not None]


def place(r, *first):
    return (*[r[c] for c in first], *[r[c] for c in PLACE])


def same(df, expected):
    """Rows agree, numbers up to rounding; ``expected`` maps the leading key columns to the rest."""
    got = {}
    for r in df.collect():
        key = tuple(r[:len(next(iter(expected)))])
        assert key not in got
        got[key] = tuple(r[len(key):])
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert row == tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in expected[key]), key


def laps_of(rides):
    once = {}
    for r in sorted(rides, key=lambda r: place(r, "event_ts")):
        if r.destination is not None and r.safety_harness is not None:
            once.setdefault((r.guid, r.event_time), r)
    found = defaultdict(list)  # ride -> laps
    for r in once.values():
        if r.block_location == "station":
            found[r.destination].append([])
        if found[r.destination]:
            found[r.destination][-1].append(r)
    return found


def test_block_transit_times(spark, base, rides):
    seconds = defaultdict(list)
    for ride, runs in laps_of(rides).items():
        for lap in runs:
            if [r.block_location for r in lap] == LAP:
                for a, b in zip(lap, lap[1:]):
                    seconds[ride, lap[0].event_ts.date(), a.block_location].append((b.event_ts - a.event_ts).total_seconds())
    same(telemetry.block_transit_times(spark, base), {k: (len(v), sum(v) / len(v), min(v), max(v)) for k, v in seconds.items()})


@pytest.mark.parametrize("back", [1, 3, 10])
def test_harness_fault_onset(spark, base, rides, back):
    expected = {}
    for ride, runs in laps_of(rides).items():
        readings = defaultdict(list)
        for number, lap in enumerate(runs, 1):
            for r in lap:
                if r.block_location is not None and (ride,) not in expected:
                    readings[r.block_location].append((number, r.safety_harness))
                    recent = [h for n, h in readings[r.block_location] if n > number - back]
                    if sum(recent) < len(recent):
                        expected[ride,] = (r.event_ts, r.block_location, number, sum(recent) / len(recent))
    messages = laps.lap_messages(telemetry.dated_rides(spark, base, telemetry.ALL_RIDE_FIELDS), ["safety_harness"])
    same(laps.harness_fault_onset(messages, back), expected)


def test_look_back_crosses_chunks(spark):
    # Made-up laps: the rate falls in lap 101, whose look-back lies in the chunk before it.
    rows = [("r", "station", lap, lap, None, 2 if lap < 100 else 0 if lap == 101 else 1) for lap in range(1, 130)]
    df = spark.createDataFrame(rows, "destination string, block_location string, lap_no long, place long, event_ts timestamp, safety_harness int")
    # Laps 100 and 101 read 1 and 0.
    assert tuple(laps.harness_fault_onset(df, 2).first()) == ("r", None, "station", 101, 0.5)


def hour(r):
    return r.event_ts.replace(minute=0, second=0, microsecond=0)


def test_ridership_hourly(spark, base, rides):
    sent = {}
    for r in sorted(rides, key=lambda r: place(r, "arrival_ts")):
        if r.block_location == "station" and r.destination is not None:
            sent.setdefault((r.destination, r.guid, r.event_time), r)
    hours = defaultdict(list)
    for r in sent.values():
        hours[r.destination, hour(r)].append(r.passenger_count)
    expected = {}
    for key, riders in hours.items():
        known = [n for n in riders if n is not None]
        expected[key] = (len(riders), sum(known) if known else None, sum(known) / 12 / len(known) if known else None)
    same(telemetry.ridership_hourly(spark, base), expected)


def test_block_vibration_trend(spark, base, rides):
    hours = defaultdict(list)
    for r in rides:
        hours[r.destination, r.block_location, hour(r)] += [abs(v) for v in (r.vibration1, r.vibration2) if v is not None]
    means = {k: sum(v) / len(v) for k, v in hours.items() if v}
    same(telemetry.block_vibration_trend(spark, base), {
        k: (len(hours[k]), m, m - means[before] if (before := (*k[:2], k[2] - timedelta(hours=1))) in means else None)
        for k, m in means.items()})


def test_clean_telemetry(spark, base, tmp_path):
    landed = telemetry.land_telemetry(spark, base)
    said = [c for c in landed.columns if c not in ("partition", "offset", "element", "arrival_ts")]
    groups = defaultdict(list)
    for r in landed.collect():
        if any(r[c] is not None for c in said if c != "topic"):
            groups[tuple(r[c] for c in said)].append(r)
    names = {b.lower(): b for b in [*LAP, "section7", "section8"]}
    expected = Counter()
    for rows in groups.values():
        row = min(rows, key=lambda r: (r.arrival_ts, r.partition, r.offset, r.element)).asDict()
        block = row["block_location"]
        row["block_location"] = block and names.get("".join(block.lower().split()).replace("_", ""), block)
        expected[(*row.values(), len(rows))] += 1
    assert Counter(map(tuple, telemetry.clean_telemetry(spark, base).collect())) == expected
    # A second run replaces what it covers, so the stored table stays the same.
    for run in (1, 2):
        telemetry.write_clean_telemetry(spark, base, str(tmp_path / "table"), run)
        stored = read_table(spark, str(tmp_path / "table"))
        assert Counter(map(tuple, stored.collect())) == expected


def test_log_reconciliation(spark, base):
    rows = defaultdict(Counter)
    for r in spark.read.parquet(f"{base}/sensor_records.parquet").collect():
        rows[r.topic, r.partition][r.offset] += 1
    messages = Counter((r.topic, r.partition, r.offset) for r in telemetry.parse_messages(spark, base).collect())
    bad = Counter((r.topic, r.partition) for r in telemetry.quarantine_records(spark, base).collect())
    expected = {}
    for key, offsets in rows.items():
        first, last = min(offsets), max(offsets)
        of = [n for place, n in messages.items() if place[:2] == key]
        expected[key] = (first, last, len(offsets), sum(offsets.values()) - len(offsets), last - first + 1 - len(offsets), len(of), bad[key], sum(of))
        assert len(of) + bad[key] == len(offsets)
    same(telemetry.log_reconciliation(spark, base), expected)


def test_reading_file_duplicates(spark, base):
    groups = defaultdict(list)
    for source in ("reading_files", "reading_uploads"):
        for r in spark.read.parquet(f"{base}/{source}.parquet").collect():
            if r.body is not None:
                groups[r.body].append((r.modified_ts, source, r.file_id))
    same(files.reading_file_duplicates(spark, base), {
        (source, file_id): (hashlib.sha256(body.encode()).hexdigest(), len(group), len(body.encode()), (at, source, file_id) == min(group))
        for body, group in groups.items() if len(group) > 1 for at, source, file_id in group})
