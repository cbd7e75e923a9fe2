"""Chunked running scans and ranks equal plain windows, also when
one series holds most of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from parkpulse.operators.cumulative import rank_within, running


def _skewed(spark):
    # Series 0 holds about 80% of the rows; values repeat so ties are broken
    # by the position column.
    return spark.range(0, 20000).select(
        F.when(F.col("id") % 5 == 0, F.col("id") % 7).otherwise(F.lit(0)).alias("s"),
        (F.col("id") % 97).cast("double").alias("v"), F.col("id").alias("pos"))


def test_rank_within_matches_window(spark):
    df = _skewed(spark)
    got = rank_within(df, ["s"], ["v", "pos"])
    w = Window.partitionBy("s").orderBy("v", "pos")
    expected = df.withColumn("rank", F.row_number().over(w).cast("bigint"))
    assert got.select("s", "pos", "rank").exceptAll(expected.select("s", "pos", "rank")).count() == 0
    assert got.count() == df.count()


def test_ranks_continue_across_partitions(spark):
    # One series over all partitions, several within one, null as a series, and repeated sort values.
    rows = [(None if i % 10 == 0 else "hot" if i % 10 < 8 else f"s{i % 40}", i % 13, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "s string, v int, id int").repartition(7)
    expected, seen = {}, {}
    for s, _, i in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        seen[s] = seen.get(s, 0) + 1
        expected[i] = seen[s]
    assert {r.id: r.rank for r in rank_within(df, ["s"], ["v", "id"]).collect()} == expected
    assert rank_within(df.limit(0), ["s"], ["v", "id"]).count() == 0


def test_running_matches_window(spark):
    df = _skewed(spark)
    got = running(df, ["s"], "pos", {"v": "sum", "pos": "max"}, chunk=1000)
    w = Window.partitionBy("s").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("s", "pos", F.sum("v").over(w).alias("running_v"), F.max("pos").over(w).alias("running_pos"))
    assert got.select("s", "pos", "running_v", "running_pos").exceptAll(expected).count() == 0
    earlier = running(df, ["s"], "pos", {"v": "sum"}, chunk=1000, inclusive=False)
    prev = df.select("s", "pos", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("running_v"))
    prev = prev.withColumn("running_v", F.coalesce("running_v", F.lit(0.0)))
    assert earlier.select("s", "pos", "running_v").exceptAll(prev).count() == 0
