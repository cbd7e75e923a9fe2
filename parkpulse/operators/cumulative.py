"""Running totals and maxima along an ordered key, without one-task windows.

A window ordered over a whole series would put the series in one task.
Here the order column is cut into fixed-size chunks: each chunk gets the
total of all earlier chunks from a small window over one row per chunk,
and the running figure inside a chunk comes from a window partitioned by
(series, chunk).  No task ever holds more than one chunk of one series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.session import stored

CHUNK = 1 << 14

_COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
}


def _beside(rows: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``carry`` on ``keys``, where null equals null."""
    named = carry.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return rows.join(named, same, "left").drop(*[f"_k_{k}" for k in keys])


def running(df: DataFrame, series: list[str], order: str, columns: dict[str, str],
            chunk: int = CHUNK, tiebreak: list[str] = (), inclusive: bool = True) -> DataFrame:
    """Add ``running_<col>`` for each ``col -> 'sum' | 'max'`` in ``columns``:
    the figure over all rows of the same ``series`` up to and including this
    row, in order of ``order`` (a number, also cut into chunks of ``chunk``)
    and then ``tiebreak``.  The order must be total.  With ``inclusive``
    false the row itself is left out (the figure over earlier rows only).
    """
    chunk_col = F.floor(F.col(order) / F.lit(chunk)).cast("bigint")
    keyed = df.withColumn("_chunk", chunk_col).repartition(*[F.col(c) for c in series], F.col("_chunk"))
    per_chunk = keyed.groupBy(*series, "_chunk").agg(
        *[_COMBINE[how][0](F.col(c)).alias(f"_c_{c}") for c, how in columns.items()])
    before = Window.partitionBy(*series).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*series, "_chunk", *[
        _COMBINE[how][0](F.col(f"_c_{c}")).over(before).alias(f"_carry_{c}") for c, how in columns.items()])
    joined = _beside(keyed, carry, [*series, "_chunk"])
    within = (Window.partitionBy(*series, "_chunk").orderBy(order, *tiebreak)
              .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    out = joined
    for c, how in columns.items():
        agg, combine = _COMBINE[how]
        out = out.withColumn(f"running_{c}", combine(F.col(f"_carry_{c}"), agg(F.col(c)).over(within)))
    return out.drop("_chunk", *[f"_carry_{c}" for c in columns])


def last_marker(df: DataFrame, series: list[str], order: str, marker: Column, name: str,
                chunk: int = CHUNK) -> DataFrame:
    """Add ``name``: the latest non-null ``marker`` (a struct whose first
    field is the order value) at or before each row within its series.

    The same chunked scheme as :func:`running`, with ``max`` over structs.
    """
    marked = df.withColumn("_mark", marker)
    return (running(marked, series, order, {"_mark": "max"}, chunk)
            .withColumnRenamed("running__mark", name).drop("_mark"))


def rank_within(df: DataFrame, series: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``series``
    in ``order`` (which must be total), for any size of series.

    The rows are sorted once over the whole cluster and stored, each with its
    place in its partition.  A series that spans several partitions adds the
    number of its rows in earlier ones, from one small row per series and
    partition, so no task ever holds more than one partition.
    """
    placed = stored(df.orderBy(*series, *order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))  # the upper bits number the partition
    spans = placed.groupBy(*series, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*series).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = spans.select(*series, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (_beside(placed, carry, [*series, "_part"])
            .withColumn(name, F.col("_at") + F.col("_shift") + 1).drop("_at", "_part", "_shift"))
