"""Temperature monitor, quality checks and sketches on small made-up input."""

from datetime import datetime, timedelta, timezone

import brute
from pyspark.sql import functions as F

from parkpulse.operators import messages as msg
from parkpulse.operators import temperature as temp
from parkpulse.plans import telemetry

T0 = datetime(2026, 5, 4, 9, 0, 0, tzinfo=timezone.utc)
RECORD_DDL = "topic string, partition int, offset bigint, value string, arrival_ts timestamp"


def _thermo(spark, temps):
    # Made-up thermometer records: (seconds after T0, temperature text).
    rows = [("park.thermo", 0, i,
             '{"guid": "s1", "payload": {"format": "urn:park:sensor:thermo", "data": {"temperature": %s}}}' % t,
             T0 + timedelta(seconds=s)) for i, (s, t) in enumerate(temps)]
    return spark.createDataFrame(rows, RECORD_DDL)


def test_running_max_has_no_seed(spark):
    recs = _thermo(spark, [(0, "-5.0"), (1, "-7.5"), (4, "-1"), (9, "-3.0"), (9, "100"), (9, "85.0"), (9, "85.1")])
    rd = msg.with_batch(msg.parse_messages(recs))
    mon = {r.batch_id: r for r in temp.temperature_monitor(rd).collect()}
    b = sorted(mon)
    assert [mon[x].batch_max for x in b] == [-5.0, -1.0, 100.0]
    assert [mon[x].running_max for x in b] == [-5.0, -1.0, 100.0]
    assert [mon[x].readings for x in b] == [2, 1, 4]
    assert (mon[b[2]].at_100, mon[b[2]].above_85) == (1, 2)
    top = temp.top_readings(rd, 2).where(F.col("batch_id") == b[2]).orderBy("rank").collect()
    assert [(r.rank, r.temperature) for r in top] == [(1, 100.0), (2, 85.1)]


def test_block_audit_and_sketch_bounds(spark, odd):
    audit = {r.block_location: r.suggested for r in telemetry.block_name_audit(spark, odd).collect()}
    for name, suggested in audit.items():
        folded = "".join(ch for ch in name if not ch.isspace() and ch != "_").lower()
        assert suggested is None or suggested.lower() == folded
    msgs = [m for m in brute.messages(odd) if m["format"] == brute.RIDE_FORMAT and m["speed"] is not None]
    by_block = {}
    for m in msgs:
        by_block.setdefault(m["block_location"], []).append(m["speed"])
    for r in telemetry.sensor_quantiles_by_location(spark, odd).where("metric = 'speed'").collect():
        vals = sorted(by_block[r.block_location])
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
