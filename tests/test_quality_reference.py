"""Quality and event-time jobs against plain-Python versions on dirty data."""

import calendar
import hashlib
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from parkpulse.plans import telemetry

TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|\+00:00)?", re.ASCII)
LAP = ["station", "liftHill", "section1", "section2", "section3", "midCourseBrake", "section4", "section5",
       "section6", "endBrake"]


def event_ts(text):
    if text is None:
        return None
    m = TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    return t + timedelta(microseconds=int((frac or "0").ljust(6, "0")))


def seconds(a, b):
    return (a - b) / timedelta(microseconds=1) / 1e6


@pytest.fixture(scope="module")
def msgs(odd):
    out = brute.messages(odd)
    for m in out:
        m["event_ts"] = event_ts(m["event_time"])
        m["arrival_ts"] = m["arrival_ts"].replace(tzinfo=None) if m["arrival_ts"].tzinfo is None else \
            m["arrival_ts"].astimezone(timezone.utc).replace(tzinfo=None)
    return out


def rides(msgs):
    return [m for m in msgs if m["format"] == brute.RIDE_FORMAT]


def close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


def test_late_arrivals(spark, odd, msgs):
    exp = defaultdict(lambda: [0, 0, 0, None])
    for m in rides(msgs):
        if m["event_ts"] is None:
            continue
        d = seconds(m["arrival_ts"], m["event_ts"])
        e = exp[(m["destination"], m["arrival_ts"].date())]
        e[0] += 1
        e[1] += d > 60
        e[2] += d < 0
        e[3] = d if e[3] is None else max(e[3], d)
    got = {(r.destination, r.arrival_day): r for r in telemetry.late_arrivals(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, (n, late, early, mx) in exp.items():
        r = got[k]
        assert (r.messages, r.late, r.early) == (n, late, early) and close(r.max_delay_seconds, mx)


def test_thermometer_daily(spark, odd, msgs):
    exp = defaultdict(list)
    for m in msgs:
        if m["format"] == "urn:park:sensor:thermo":
            exp[(m["guid"], m["event_ts"].date() if m["event_ts"] else None)].append(m["temperature"])
    got = {(r.guid, r.event_day): r for r in telemetry.thermometer_daily(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, temps in exp.items():
        vals = [t for t in temps if t is not None]
        r = got[k]
        assert (r.messages, r.readings) == (len(temps), len(vals))
        if vals:
            assert (r.min, r.max) == (min(vals), max(vals)) and close(r.mean, sum(vals) / len(vals))


def test_ride_fault_days(spark, odd, msgs):
    blocks = defaultdict(list)
    for m in rides(msgs):
        if m["destination"] is not None and m["event_ts"] is not None:
            blocks[(m["destination"], m["event_ts"].date(), m["block_location"])].append(m["safety_harness"])
    days = defaultdict(lambda: {"below": [], "opens": 0})
    for (dest, day, block), hs in blocks.items():
        vals = [h for h in hs if h is not None]
        days[(dest, day)]["opens"] += sum(1 for h in vals if h == 0)
        if vals and sum(vals) / len(vals) < 1:
            days[(dest, day)]["below"].append((sum(vals) / len(vals), block))
    exp = {k: v for k, v in days.items() if v["below"]}
    got = {(r.destination, r.event_day): r for r in telemetry.ride_fault_days(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        worst = min(v["below"], key=lambda x: (x[0], (x[1] or "").encode()))
        r = got[k]
        assert (r.blocks_below, r.worst_block, r.open_readings) == (len(v["below"]), worst[1], v["opens"])
        assert close(r.worst_rate, worst[0])


def test_resent_messages(spark, odd):
    groups = defaultdict(list)
    for r in brute.unique_records(odd):
        if r["value"]:
            groups[(r["topic"], hashlib.sha256(r["value"].encode()).hexdigest())].append(r)
    exp = {k: v for k, v in groups.items() if len(v) >= 2}
    got = {(r.topic, r.value_hash): r for r in telemetry.resent_messages(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, rs in exp.items():
        first = min(rs, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"]))
        r = got[k]
        assert (r.copies, r.first_offset_partition, r.first_offset) == (len(rs), first["partition"], first["offset"])


def test_lap_summary(spark, odd, msgs):
    seen, per_ride = set(), defaultdict(list)
    ordered = sorted((m for m in rides(msgs) if m["destination"] is not None and m["event_ts"] is not None
                      and m["safety_harness"] is not None),
                     key=lambda m: (m["event_ts"], m["topic"], m["partition"], m["offset"], m["element"]))
    for m in ordered:
        if (m["guid"], m["event_time"]) in seen:
            continue
        seen.add((m["guid"], m["event_time"]))
        per_ride[m["destination"]].append(m)
    exp = {}
    for dest, ms in per_ride.items():
        lap = 0
        for m in ms:
            if m["block_location"] == "station":
                lap += 1
                exp[(dest, lap)] = []
            if lap:
                exp[(dest, lap)].append(m)
    got = {(r.destination, r.lap_no): r for r in telemetry.lap_summary(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, ms in exp.items():
        r = got[k]
        pcs = {m["passenger_count"] for m in ms if m["passenger_count"] is not None}
        assert r.messages == len(ms) and r.start_ts == ms[0]["event_ts"]
        assert r.passenger_count == (pcs.pop() if len(pcs) == 1 else None)
        assert r.complete == (len(ms) == 10 and [m["block_location"] for m in ms] == LAP)


def test_windowed_block_means(spark, odd, msgs):
    timed = [m for m in rides(msgs) if m["event_ts"] is not None]
    batch = lambda m: calendar.timegm(m["arrival_ts"].timetuple()) // 2
    peak = defaultdict(lambda: None)
    for m in timed:
        b = batch(m)
        peak[b] = m["event_ts"] if peak[b] is None else max(peak[b], m["event_ts"])
    marks, running = {}, None
    for b in sorted(peak):
        marks[b] = None if running is None else running - timedelta(minutes=10)
        running = peak[b] if running is None else max(running, peak[b])
    groups = defaultdict(list)
    for m in timed:
        w = marks[batch(m)]
        if w is None or m["event_ts"] >= w:
            groups[(m["event_ts"].replace(second=0, microsecond=0), m["block_location"])].append(m)
    got = {(r.window_start, r.block_location): r for r in telemetry.windowed_block_means(spark, odd).collect()}
    assert set(got) == set(groups)
    for k, ms in groups.items():
        assert got[k].messages == len(ms)


def test_contract_violations_count(spark, odd, msgs):
    got = telemetry.contract_violations(spark, odd).collect()
    by_rule = defaultdict(int)
    for r in got:
        by_rule[r.rule] += 1
    exp = defaultdict(int)
    canon = set(LAP) | {"section7", "section8"}
    for m in rides(msgs):
        b, n, mass = m["block_location"], m["passenger_count"], m["total_train_mass"]
        if b is not None and b not in canon:
            exp["block"] += 1
        if n is not None and mass is not None and not (3300 + 36 * n - 0.05 <= mass <= 3300 + 136 * n + 0.05):
            exp["mass"] += 1
        lift = b == "liftHill" or m["chain_dog"] == 1
        if lift and m["speed"] is not None and m["acceleration"] is not None and \
                not (m["speed"] == 5.0 and m["acceleration"] == 0):
            exp["lift"] += 1
        if b in canon and m["brake_engaged"] is not None and \
                m["brake_engaged"] != (1 if b in ("station", "midCourseBrake", "endBrake") else 0):
            exp["brake"] += 1
    for rule in ["block", "mass", "lift", "brake"]:
        assert by_rule[rule] == exp[rule], rule


def _raw_messages(base):
    """Raw JSON messages per unique record, as plain Python objects."""
    import json
    out = []
    for r in brute.unique_records(base):
        why, docs = brute.reason(r["value"])
        if why is None:
            for i, d in docs:
                out.append((r, i, d))
    return out


def test_payload_shapes(spark, odd):
    exp = defaultdict(list)
    for r, _, d in _raw_messages(odd):
        payload = d.get("payload") if isinstance(d.get("payload"), dict) else {}
        fmt = payload.get("format") if isinstance(payload.get("format"), str) else None
        data = payload.get("data")
        fields = tuple(sorted(data.keys(), key=lambda k: k.encode())) if isinstance(data, dict) else ()
        exp[(r["topic"], fmt, fields)].append(r["arrival_ts"])
    got = {(r.topic, r.format, tuple(r.fields)): r for r in telemetry.payload_shapes(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, ts in exp.items():
        assert got[k].messages == len(ts)


def test_block_name_audit(spark, odd, msgs):
    canon = LAP + ["section7", "section8"]
    lookup = {c.lower(): c for c in canon}
    counts = defaultdict(int)
    for m in rides(msgs):
        b = m["block_location"]
        if b is not None and b not in canon:
            counts[b] += 1
    got = {r.block_location: (r.messages, r.suggested) for r in telemetry.block_name_audit(spark, odd).collect()}
    exp = {b: (n, lookup.get(re.sub(r"[\s_]+", "", b).lower())) for b, n in counts.items()}
    assert got == exp


def test_discover_schema_paths(spark, odd):
    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "integer"
        if isinstance(v, float):
            return "number"
        if isinstance(v, str):
            return "string"
        if isinstance(v, list):
            return "array"
        return "object"

    def leaves(d, prefix=""):
        for k, v in d.items():
            path = f"{prefix}{k}"
            if isinstance(v, dict):
                yield from leaves(v, path + ".")
            else:
                yield path, kind(v)

    exp = defaultdict(lambda: [set(), set()])
    for r, i, d in _raw_messages(odd):
        payload = d.get("payload") if isinstance(d.get("payload"), dict) else {}
        fmt = payload.get("format") if isinstance(payload.get("format"), str) else None
        for path, k in leaves(d):
            e = exp[(r["topic"], fmt, path)]
            e[0].add((r["partition"], r["offset"], i))
            e[1].add(k)
    got = {(r.topic, r.format, r.path): (r.messages, r.kinds) for r in telemetry.discover_schema(spark, odd).collect()}
    assert got == {k: (len(v[0]), sorted(v[1])) for k, v in exp.items()}


def test_approx_distinct_exact_on_small_groups(spark, odd, msgs):
    exp = defaultdict(set)
    counts = defaultdict(int)
    for m in rides(msgs):
        k = (m["destination"], m["event_ts"].date() if m["event_ts"] else None)
        counts[k] += 1
        if m["guid"] is not None:
            exp[k].add(m["guid"])
    got = {(r.destination, r.event_day): (r.messages, r.distinct_guids_est)
           for r in telemetry.approx_distinct_guids(spark, odd).collect()}
    assert got == {k: (n, float(len(exp[k]))) for k, n in counts.items()}


def test_lag_quantile_ranks(spark, odd, msgs):
    lags = defaultdict(list)
    for m in msgs:
        if m["event_ts"] is not None:
            lags[m["event_ts"].date()].append(seconds(m["arrival_ts"], m["event_ts"]))
    got = {r.event_day: r for r in telemetry.lag_quantiles(spark, odd).collect()}
    assert set(got) == set(lags)
    for day, vals in lags.items():
        vals.sort()
        n, r = len(vals), got[day]
        assert r.n == n and close(r.max_lag, vals[-1])
        for q, v in [(0.5, r.p50), (0.99, r.p99), (0.999, r.p999)]:
            ranks = [i + 1 for i, x in enumerate(vals) if close(x, v)]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.001 * n + 1


def test_formatted_report(spark, odd):
    from decimal import ROUND_HALF_EVEN, Decimal

    def fmt(x, d):
        if x is None:
            return None
        q = Decimal(x).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_EVEN)
        return f"{q:,.{d}f}"

    speeds = {r.block_location: r.avg_speed for r in telemetry.speed_by_location(spark, odd).collect()}
    harness = {r.block_location: r.harness_rate for r in telemetry.harness_by_location(spark, odd).collect()}
    for r in telemetry.formatted_report(spark, odd).collect():
        assert r.avg_speed == fmt(speeds[r.block_location], 4)
        assert r.harness == fmt(harness[r.block_location], 2)


def test_ride_downtime(spark, odd, msgs):
    seen, per_ride = set(), defaultdict(list)
    ordered = sorted((m for m in rides(msgs) if m["destination"] is not None and m["event_ts"] is not None),
                     key=lambda m: (m["event_ts"], m["topic"], m["partition"], m["offset"], m["element"]))
    for m in ordered:
        if (m["guid"], m["event_time"]) not in seen:
            seen.add((m["guid"], m["event_time"]))
            per_ride[m["destination"]].append(m)
    exp = defaultdict(lambda: [0, 0, None])
    for dest, ms in per_ride.items():
        for i, m in enumerate(ms):
            e = exp[(dest, m["event_ts"].date())]
            e[0] += 1
            if i:
                gap = seconds(m["event_ts"], ms[i - 1]["event_ts"])
                e[1] += gap > 300
                e[2] = gap if e[2] is None else max(e[2], gap)
    got = {(r.destination, r.event_day): r for r in telemetry.ride_downtime(spark, odd).collect()}
    assert set(got) == set(exp)
    for k, (n, over, longest) in exp.items():
        r = got[k]
        assert (r.messages, r.gaps_over_limit) == (n, over) and close(r.longest_gap_seconds, longest)
