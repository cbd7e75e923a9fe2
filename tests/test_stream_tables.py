"""Tables kept by streams: versions by period, replays, and what is left on disk."""

import os

from pyspark.sql import functions as F

from parkpulse.streaming.tables import StreamTable, read_table


def _sum(rows):
    return rows.groupBy("period", "k").agg(F.sum("n").alias("n"))


def _folders(path):
    return sorted(os.path.join(f, p) for f in os.listdir(path) if f.startswith("epoch=")
                  for p in os.listdir(os.path.join(path, f)) if p.startswith("period="))


def test_periods_are_merged_replayed_and_cleared(spark, tmp_path):
    path = str(tmp_path / "table")

    def news(*rows):
        return spark.createDataFrame(rows, "k string, n long, period int")

    def now():
        return sorted(tuple(r) for r in read_table(spark, path).select("k", "n").collect())

    table = StreamTable(spark, path)
    assert table.update(news(), 0, _sum) is None
    table.update(news(("a", 1, 1), ("b", 1, 2)), 1, _sum)
    table.update(news(("a", 2, 1)), 2, _sum)
    assert now() == [("a", 3), ("b", 1)]
    assert _folders(path) == ["epoch=1/period=1", "epoch=1/period=2", "epoch=2/period=1"]
    # A new process replays micro-batch 2 from the version before it.
    table = StreamTable(spark, path)
    table.update(news(("a", 2, 1)), 2, _sum)
    assert now() == [("a", 3), ("b", 1)]
    for epoch in range(3, 9):
        table.update(news(("a", 1, 1)), epoch, _sum)
    assert now() == [("a", 9), ("b", 1)]
    # What this process replaced is gone, but for the version that a replay would need; what the first one wrote stays.
    assert _folders(path) == ["epoch=1/period=1", "epoch=1/period=2", "epoch=7/period=1", "epoch=8/period=1"]
    table.update(news(("c", 5, 2)), 9)  # without a merge, new rows replace the period
    table.update(news(), 10, _sum, refresh=(1, 7))  # period 7 is not stored
    assert now() == [("a", 9), ("c", 5)] and "epoch=10/period=1" in _folders(path)
