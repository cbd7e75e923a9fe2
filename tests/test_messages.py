"""Message parsing, quarantine, event times and encoding."""

import json
from collections import Counter

import brute
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from parkpulse.functions.times import parse_event_time
from parkpulse.operators import messages as msg
from parkpulse.plans import telemetry

KEY = ["topic", "partition", "offset", "element"]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@pytest.mark.parametrize("which", ["odd", "small"])
def test_parse_matches_plain_python(spark, which, request):
    base = request.getfixturevalue(which)
    expected = {tuple(m[k] for k in KEY): m for m in brute.messages(base)}
    got = {tuple(r[k] for k in KEY): r.asDict() for r in telemetry.parse_messages(spark, base).collect()}
    assert set(got) == set(expected)
    for k, row in got.items():
        for c, v in row.items():
            assert _close(expected[k][c], v), (k, c, expected[k][c], v)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_quarantine_matches_plain_python(spark, which, request):
    base = request.getfixturevalue(which)
    got = {(r.topic, r.partition, r.offset): r.reason for r in telemetry.quarantine_records(spark, base).collect()}
    assert got == brute.quarantine(base)


def _records(spark, values):
    rows = [Row(topic="t", partition=0, offset=i, value=v, arrival_ts=None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string, arrival_ts timestamp")


def test_odd_values(spark):
    # Made-up record values covering each parsing rule.
    values = [
        '{"guid": "a", "payload": {"format": "f", "data": {"speed": "5.0", "vibration1": NaN, "acceleration": 0}}}',
        '[{"guid": "b"}, 3, {"guid": "c"}]',
        '{"guid": "d"}{"guid": "e"}',
        '   ',
        None,
        '[1, 2]',
        '{}',
        'heartbeat 7',
        '{"guid": "cut", "payload": {',
    ]
    recs = _records(spark, values)
    parsed = {(r.offset, r.element): r for r in msg.parse_messages(recs).collect()}
    assert set(parsed) == {(0, 0), (1, 0), (1, 2), (6, 0)}
    first = parsed[(0, 0)]
    assert first.speed is None and first.vibration1 is None and first.acceleration == 0.0
    reasons = {r.offset: r.reason for r in msg.quarantine_records(recs).collect()}
    assert reasons == {2: "not_json", 3: "empty", 4: "null", 5: "not_object", 7: "not_json", 8: "not_json"}


def test_event_time_forms(spark):
    texts = ["2026-05-04T09:00:01", "2026-05-04T09:00:01.5Z", "2026-05-04T09:00:01.123456+00:00",
             "2026-02-30T09:00:00", "n/a", "", "2026-05-04 09:00:01", "2026-05-04T09:00:01.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    assert [g is not None for g in got] == [True, True, True, False, False, False, False, False]
    assert got[1].microsecond == 500000


def test_encode_round_trip(spark, small):
    rides = msg.parse_rides(telemetry._records(spark, small), keep=())
    encoded = msg.encode_messages(rides)
    back = msg.parse_messages(encoded.select("topic", "partition", "offset", "value",
                                             F.lit(None).cast("timestamp").alias("arrival_ts")), keep=())
    fields = [c for c in rides.columns if c not in KEY]
    # Re-parsed values hold one message each, so compare per record position.
    orig = Counter((r.topic, r.partition, r.offset) + tuple(r[c] for c in fields) for r in rides.collect())
    again = Counter((r.topic, r.partition, r.offset) + tuple(r[c] for c in fields) for r in back.collect())
    assert orig == again
    for r in encoded.limit(50).collect():
        assert "\n" not in r.value and isinstance(json.loads(r.value), dict)


# Made-up values: each breaks one rule of the message format.
STRICT = {
    '{"guid":"a"}] trailing words': (0, "not_json"),
    '{"guid":"a"}{"guid":"b"}': (0, "not_json"),
    '["{not a message}", 5]': (0, "not_object"),
    '["{no}", {"guid":"b"}]': (1, None),
    '{"guid": 123, "payload": {"data": {"blockLocation": 7, "speed": "Infinity"}}}': (1, None),
}


def test_strict_parsing(spark):
    import datetime

    from parkpulse.operators.messages import parse_messages, quarantine_records
    at = datetime.datetime(2026, 5, 4, 10)
    records = spark.createDataFrame([("t", 0, i, None, v, at) for i, v in enumerate(STRICT)],
                                    "topic string, partition int, offset long, key string, value string, arrival_ts timestamp")
    found = parse_messages(records).collect()
    reasons = {r["offset"]: r["reason"] for r in quarantine_records(records).collect()}
    for i, (count, reason) in enumerate(STRICT.values()):
        assert sum(r["offset"] == i for r in found) == count and reasons.get(i) == reason
    last = next(r for r in found if r["offset"] == 4)
    assert (last["guid"], last["block_location"], last["speed"]) == (None, None, None)


def test_event_time_ends_with_its_text(spark):
    from pyspark.sql import functions as F

    from parkpulse.functions.times import parse_event_time
    df = spark.createDataFrame([("2026-05-04T10:00:00Z",), ("2026-05-04T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time(F.col("t"))).collect()] == [False, True]
