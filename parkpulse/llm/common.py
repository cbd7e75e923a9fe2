"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.session import shared_dir

# A side of a join is broadcast only when it was counted and has at most so many narrow rows.
BROADCAST_ROWS = 50_000


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and go on from
    there, so that lost executors cost no recomputation of earlier stages."""
    shared_dir(df.sparkSession, "corpus")  # sets the checkpoint folder where none is set
    return df.checkpoint(eager=True)


def carry(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it again, for a table that a
    loop hands from one turn to the next.  After a checkpoint it would keep its
    plan's size estimate, which every join multiplies: in a few turns the mere
    digits of that number fill the driver."""
    path = shared_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_small_side(df: DataFrame, side: DataFrame, condition: Column, how: str = "left") -> DataFrame:
    """Join a table that is usually small: broadcast when its counted size
    allows it, a shuffled join (which Spark splits on skew) otherwise.  Pin
    ``side`` first, since it is counted here."""
    if side.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        side = F.broadcast(side)
    return df.join(side, condition, how)


def read_pages(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/pages.parquet")


def hash_share(*cols: Column | str, seed: int = 0) -> Column:
    """A reproducible number in (0, 1) for each value of ``cols``, with 53 random bits."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)
