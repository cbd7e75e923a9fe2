"""Line metrics, running statistics and message reassembly."""
from datetime import datetime, timezone

import brute
from pyspark.sql import Row
from pyspark.sql import functions as F

from parkpulse.operators import lines as L


def _lines(spark, rows):
    return spark.createDataFrame(
        [Row(topic="t", partition=p, offset=o, value=v, arrival_ts=None) for p, o, v in rows],
        "topic string, partition int, offset bigint, value string, arrival_ts timestamp")


def test_running_stats_by_batch_small(spark):
    # Made-up lines in batches 100, 101 and 104 (2-second batches).
    def ts(seconds):
        return datetime.fromtimestamp(seconds, timezone.utc)

    rows = [Row(topic="t", partition=0, offset=1, value='"speed": 10.0,', arrival_ts=ts(200)),
            Row(topic="t", partition=0, offset=2, value='"speed": 20.0,', arrival_ts=ts(203)),
            Row(topic="t", partition=0, offset=3, value='"vibration1": -0.5,', arrival_ts=ts(209)),
            Row(topic="t", partition=0, offset=3, value='"vibration1": -0.5,', arrival_ts=ts(209))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string, arrival_ts timestamp")
    out = {(r.batch_id, r.metric): (r.total, r["count"], r.mean)
           for r in L.running_stats_by_batch(L.extract_line_metrics(df), 100, 104).collect()}
    assert len(out) == 5 * 10
    assert out[(100, "speed")] == (10.0, 1, 10.0)
    assert out[(102, "speed")] == (30.0, 2, 15.0)
    assert out[(103, "vibration")] == (0.0, 0, None)
    assert out[(104, "vibration")] == (-0.5, 1, -0.5)
    srt = L.sorted_values(L.extract_line_metrics(df), "speed").collect()
    assert sorted((r.batch_id, r.rank) for r in srt) == [(100, 1), (101, 1)]


def test_lexical_order(spark):
    rows = [Row(topic="t", partition=0, offset=i, value=f'"ambientTemp": {v},', arrival_ts=None)
            for i, v in enumerate(["60.1", "100.0", "9.5"])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string, arrival_ts timestamp")
    vals = L.extract_line_metrics(df).withColumn("arrival_ts", F.lit(0).cast("timestamp"))
    lex = [r.value_text for r in L.sorted_values(vals, lexical=True).orderBy("rank").collect()]
    num = [r.value for r in L.sorted_values(vals).orderBy("rank").collect()]
    assert lex == ["100.0", "60.1", "9.5"] and num == [9.5, 60.1, 100.0]
