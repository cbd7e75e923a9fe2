"""Tables that a stream keeps up to date, restart after restart.

A table is cut into periods, numbered by the caller (an hour of batches, a bucket of
rides).  When a micro-batch changes a period, the period is written anew, merged with
its last version, in one file under ``epoch=<micro-batch>/period=<number>``; all other
periods stay as they are.  A micro-batch replayed after a failure starts again from the
versions before it, so nothing is lost or counted twice.  Versions that this process
wrote and has replaced are removed once no replay can need them, so the number of
folders follows the number of periods, not of micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame], DataFrame]


class StreamTable:
    """The sink of one table; ``rows`` carry their ``period`` as a whole number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.versions: dict[int, int] | None = None  # newest finished version of each period
        self.written: dict[int, set[int]] = {}  # periods under each epoch folder made by this object
        self.replaced: list[tuple[int, int, int]] = []  # replacing epoch, period, old version

    def _known(self, epoch: int) -> dict[int, int]:
        if self.versions is None:
            try:
                found = (self.spark.read.parquet(self.path).where(F.col("epoch") < epoch)
                         .groupBy("period").agg(F.max("epoch").alias("epoch")).collect())
            except AnalysisException:  # no table yet
                found = []
            self.versions = {r.period: r.epoch for r in found}
        return self.versions

    def update(self, rows: DataFrame, epoch: int, merge: Merge | None = None, refresh: tuple[int, ...] = ()) -> DataFrame | None:
        """Write every period that has ``rows``, and return the periods' new rows (None without any).

        ``merge`` gets the stored and the new rows of these periods in one DataFrame; without it
        the new rows replace what the periods held.  Stored periods in ``refresh`` are merged and
        written anew even without new rows.
        """
        versions = self._known(epoch)
        self._remove_replaced(epoch)
        changed = {r.period for r in rows.select("period").distinct().collect()}
        touched = sorted(changed.union(p for p in refresh if p in versions))
        if not touched:
            return None
        if merge is not None:
            stored = [f"{self.path}/epoch={versions[p]}/period={p}" for p in touched if p in versions]
            if stored:
                rows = rows.unionByName(self.spark.read.option("basePath", self.path).parquet(*stored).drop("epoch"))
            rows = merge(rows)
        folder = f"{self.path}/epoch={epoch}"
        rows.repartition("period").write.mode("overwrite").partitionBy("period").parquet(folder)
        self.written[epoch] = set(touched)
        for period in touched:
            if period in versions:
                self.replaced.append((epoch, period, versions[period]))
            versions[period] = epoch
        return self.spark.read.parquet(folder)

    def _remove_replaced(self, epoch: int) -> None:
        """Remove versions replaced before ``epoch``, if this object wrote them."""
        for item in [r for r in self.replaced if r[0] < epoch]:
            self.replaced.remove(item)
            _, period, version = item
            mine = self.written.get(version, set())
            if period in mine:
                mine.remove(period)
                self._remove(f"{self.path}/epoch={version}" + (f"/period={period}" if mine else ""))

    def _remove(self, folder: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a :class:`StreamTable`: the newest version of each period."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(F.col("period").alias("_p")).agg(F.max("epoch").alias("_e"))
    return rows.join(F.broadcast(newest), (F.col("period") == F.col("_p")) & (F.col("epoch") == F.col("_e"))).drop(
        "_p", "_e", "epoch", "period")
