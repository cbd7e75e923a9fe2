"""A mix of sources with target weights, drawn by Pareto order sampling.

Each source gets a share of all words by its weight, at most three times what
it has; what is over goes to the others by weight.  Of a source that is short
of its target every document first enters whole, as often as that fits.  The
rest is a sample without repeats: each document draws random odds, divides
them by its own odds of inclusion, and the lowest enter until the target is
reached.  Long documents have lower odds, so that the same number of words
holds more different documents.

The draws are hashes of the document id: reruns agree.

Defined results: a null text has size 0 and a null source is a source of its
own, last in order.  Rows with equal ids and texts draw alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.llm.common import hash_share, pin, with_small_side
from parkpulse.operators.cumulative import running

WEIGHTS = (5.0, 2.0, 1.0)  # by order of the sources, repeating
MOST_COPIES = 3
TYPICAL_WORDS = 500  # documents of this length have the plain odds of their source
ROWS_PER_CHUNK = 10_000
SPAN = 1 << 40


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """From ``source`` and ``source_size``, one row each, the ``target`` words
    and the ``source_no`` of every source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name)
    weight = F.get(F.array(*[F.lit(w) for w in weights]), (number - 1) % len(weights))
    rows = sizes.select("source", "source_size", number.alias("source_no"), weight.alias("weight"))
    # Filling up in the order in which sources reach their limit: the words per
    # weight rise while sources are full, so the highest is the one that holds.
    cap = F.col("source_size") * float(MOST_COPIES)
    order = Window.orderBy(cap / F.col("weight"), "source_no")
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("_level", (F.sum("source_size").over(everything) - full) / open_weight)
    level = F.max("_level").over(everything)
    return rows.select("source", "source_size", "source_no", F.least(cap, F.col("weight") * level).alias("target"))


def _position(doc_id: Column, size: Column, seed: int) -> Column:
    """Where a document stands in the sampling order of its source; equal rows stand together.

    The order is that of random odds by inclusion odds.  The part of the
    inclusion odds that all documents of a source share is left out: it would
    not change the order, but crowd the documents into few chunks.
    """
    draw = hash_share(doc_id, seed=seed)
    ratio = draw / (1 - draw) / F.sqrt(TYPICAL_WORDS / F.greatest(size, F.lit(20)))
    # The ratio in (0, infinity) becomes a whole number, whose ranges are the chunks of the running total.
    at = (ratio / (1 + ratio) * SPAN).cast("long")
    return F.struct(at.alias("at"), F.xxhash64(doc_id).alias("tie"), size.alias("size"))


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """From ``doc_id``, ``source`` and ``size``, one row for each source:
    ``source_size``, ``target``, how often each document enters ``whole``, and
    the ``mark`` up to which documents enter once more."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn(
        "part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    targets = pin(targets.withColumnRenamed("source", "_source"))
    placed = with_small_side(rows, targets, F.col("source").eqNullSafe(F.col("_source"))).where("part > 0").select(
        "source_no", "size", (F.col("part") * F.col("source_size")).alias("wanted"),
        _position(F.col("doc_id"), F.col("size"), seed).alias("position"))
    placed = placed.select("*", "position.at", "position.tie")
    chunks = max(1, rows.count() // ROWS_PER_CHUNK)
    summed = running(placed, ["source_no"], "at", {"size": "sum"}, chunk=-(-SPAN // chunks), tiebreak=["tie", "size"],
                     inclusive=False)
    # The document across the target enters when that comes nearer to it.
    enters = F.coalesce(F.col("running_size"), F.lit(0)) + F.col("size") / 2 <= F.col("wanted")
    marks = summed.where(enters).groupBy("source_no").agg(F.max("position").alias("mark"))
    return pin(targets.join(marks, "source_no", "left"))


def copies(doc_id: Column, size: Column, seed: int = 0) -> Column:
    """How often a document enters, beside the columns of its source's plan."""
    enters = (F.col("part") > 0) & (_position(doc_id, size, seed) <= F.col("mark"))
    return F.col("whole") + F.coalesce(enters, F.lit(False)).cast("long")


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, doc_id: str = "doc_id", text: str = "text",
        source: str = "source", seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken`` of every document."""
    rows = pin(documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                word_count(F.col(text)).alias("size")))
    plan = plan_mix(rows, weights, seed)
    planned = with_small_side(rows, plan, F.col("source").eqNullSafe(F.col("_source")))
    return planned.select("doc_id", "size", "source_size", "target",
                          (copies(F.col("doc_id"), F.col("size"), seed) * F.col("size")).alias("taken"))


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, doc_id: str = "doc_id", text: str = "text",
          source: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: every document with all its columns as often as it is
    taken.  Documents without words do not enter."""
    size = word_count(F.col(text))
    plan = plan_mix(pin(documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                         size.alias("size"))), weights, seed)
    plan = plan.select(F.struct("*").alias("_plan"))
    rows = documents.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), F.col(source).alias("_from"),
                            size.alias("_words")).where("_words > 0")
    rows = with_small_side(rows, plan, F.col("_from").eqNullSafe(F.col("_plan._source"))).select(
        "_row", "_id", "_words", "_plan.*")
    times = copies(F.col("_id"), F.col("_words"), seed)
    return (rows.select("_row", times.cast("int").alias("_times")).where("_times > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*"))
