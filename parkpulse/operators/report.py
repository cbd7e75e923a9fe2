"""The ride maintenance report and its per-block and per-batch tables.

All aggregates are declarative ``groupBy().agg()`` calls, so Spark runs a
partial (map-side) aggregate before the shuffle.  That keeps a hot ride or
block key cheap: each task sends one partial row per key, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkpulse.functions.messages import NUMERIC_FIELDS
from parkpulse.functions.times import hour_number, hour_start

REPORT_COLUMNS = ["messages", "avg_speed", "avg_vibration1", "avg_vibration2", "harness_rate",
                  "needs_maintenance", "avg_ambient_temp", "avg_ambient_humidity", "moisture_rate"]


def _needs_maintenance(rate: Column) -> Column:
    # Decided on the unrounded rate: 0.996 needs maintenance though it shows 1.00.
    return F.when(rate.isNotNull(), rate < 1)


def block_report(rides: DataFrame, by: list[str]) -> DataFrame:
    """One fused aggregate for the speed, vibration, harness and environment tables."""
    agg = rides.groupBy(*by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("speed").alias("avg_speed"),
        F.avg("vibration1").alias("avg_vibration1"),
        F.avg("vibration2").alias("avg_vibration2"),
        F.avg("safety_harness").alias("harness_rate"),
        F.avg("ambient_temp").alias("avg_ambient_temp"),
        F.avg("ambient_humidity").alias("avg_ambient_humidity"),
        F.avg("moisture").alias("moisture_rate"),
    )
    return agg.select(*by, *[(_needs_maintenance(F.col("harness_rate")).alias(c) if c == "needs_maintenance"
                              else F.col(c)) for c in REPORT_COLUMNS])


def maintenance_report(rides: DataFrame) -> DataFrame:
    """Per-batch report by exact block text (needs ``batch_id``)."""
    return block_report(rides, ["batch_id", "block_location"])


def speed_by_location(rides: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = (by or []) + ["block_location"]
    return rides.groupBy(*by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("speed").alias("speeds"),
        F.avg("speed").alias("avg_speed"),
    )


def vibration_by_location(rides: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = (by or []) + ["block_location"]
    return rides.groupBy(*by).agg(
        F.avg("vibration1").alias("avg_vibration1"),
        F.avg("vibration2").alias("avg_vibration2"),
    )


def harness_by_location(rides: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = (by or []) + ["block_location"]
    agg = rides.groupBy(*by).agg(
        F.count("safety_harness").alias("readings"),
        F.avg("safety_harness").alias("harness_rate"),
    )
    return agg.withColumn("needs_maintenance", _needs_maintenance(F.col("harness_rate")))


def environment_by_location(rides: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = (by or []) + ["block_location"]
    return rides.groupBy(*by).agg(
        F.avg("ambient_temp").alias("avg_ambient_temp"),
        F.avg("ambient_humidity").alias("avg_ambient_humidity"),
        F.avg("moisture").alias("moisture_rate"),
    )


def speed_by_ride_location(rides: DataFrame) -> DataFrame:
    """Per ride and block.  The hot ride is absorbed by the partial aggregate."""
    agg = rides.groupBy("destination", "block_location").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("speed").alias("avg_speed"),
        F.avg("safety_harness").alias("harness_rate"),
    )
    return agg.withColumn("needs_maintenance", _needs_maintenance(F.col("harness_rate")))


def mass_stats(rides: DataFrame, by: list[str] = ["batch_id"]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of train mass."""
    m = F.col("total_train_mass")
    return rides.groupBy(*by).agg(
        F.count(m).alias("n"),
        F.avg(m).alias("mean"),
        F.stddev_samp(m).alias("stddev"),
        F.min(m).alias("min"),
        F.max(m).alias("max"),
    )


def vibration_alert_feed(rides: DataFrame, limit: float = 0.99) -> DataFrame:
    """Messages whose channel-1 vibration is strictly above ``limit``.

    NaN readings were nulled at parse time, so they never alert (in Spark
    ``NaN > 0.99`` would be true).
    """
    return (rides.where(F.col("vibration1") > F.lit(limit))
            .select("topic", "partition", "offset", "element", "batch_id", "event_time",
                    "destination", "block_location", "vibration1", "vibration2"))


def ranked_within(df: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1.. within each group, keeping ranks up to ``k``.

    Spark plans ``row_number() <= k`` as a window group limit, applied
    before the shuffle too, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def vibration_alerts(rides: DataFrame, limit: float = 0.99, k: int = 100) -> DataFrame:
    """At most ``k`` alerts per batch, the earliest arrivals first."""
    alerts = rides.where(F.col("vibration1") > F.lit(limit))
    ranked = ranked_within(alerts, ["batch_id"],
                           [F.col("arrival_ts"), F.col("partition"), F.col("offset"), F.col("element")], k)
    return ranked.select("batch_id", "rank", "topic", "partition", "offset", "element", "event_time",
                         "vibration1", "vibration2")


def heaviest_trains(rides: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` heaviest train masses of each batch, ranked."""
    heavy = rides.where(F.col("total_train_mass").isNotNull())
    ranked = ranked_within(heavy, ["batch_id"],
                           [F.col("total_train_mass").desc(), F.col("arrival_ts"), F.col("partition"),
                            F.col("offset"), F.col("element")], k)
    return ranked.select("batch_id", "rank", "topic", "partition", "offset", "element", "destination",
                         "block_location", "passenger_count", "total_train_mass")


def distinct_guids(rides: DataFrame) -> DataFrame:
    """Exact distinct guids per batch."""
    return rides.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("guid").alias("distinct_guids"),
    )


def _stack(metrics: list[str], cols: list[str], prefix: str = "") -> str:
    """A ``stack`` expression turning one wide row per group into rows per metric."""
    parts = []
    for m in metrics:
        parts.append(f"'{m}'")
        parts.extend(f"`{c}__{m}`" for c in cols)
    return f"stack({len(metrics)}, {', '.join(parts)}) AS (metric, {', '.join(cols)})"


def describe_sensors(rides: DataFrame) -> DataFrame:
    """n, mean, sample stddev, min and max for every numeric payload field.

    Aggregates first (one wide row), then unpivots the fourteen results, so
    the rows are never multiplied by the number of metrics.
    """
    aggs = []
    for key, col in NUMERIC_FIELDS:
        x = F.col(col).cast("double")
        aggs += [F.count(x).alias(f"n__{key}"), F.avg(x).alias(f"mean__{key}"),
                 F.stddev_samp(x).alias(f"stddev__{key}"), F.min(x).alias(f"min__{key}"),
                 F.max(x).alias(f"max__{key}")]
    wide = rides.agg(*aggs)
    return wide.selectExpr(_stack([k for k, _ in NUMERIC_FIELDS], ["n", "mean", "stddev", "min", "max"]))


def sensor_means_by_location(rides: DataFrame) -> DataFrame:
    """Mean of every numeric payload field per block, in long form."""
    aggs = []
    for key, col in NUMERIC_FIELDS:
        x = F.col(col).cast("double")
        aggs += [F.count(x).alias(f"n__{key}"), F.avg(x).alias(f"mean__{key}")]
    wide = rides.groupBy("block_location").agg(*aggs)
    long = wide.selectExpr("block_location", _stack([k for k, _ in NUMERIC_FIELDS], ["n", "mean"]))
    return long.where(F.col("n") > 0)


# Decimals shown for each column of the display report.
DISPLAY_DECIMALS = {"avg_speed": 4, "avg_vibration1": 6, "avg_vibration2": 6, "harness": 2,
                    "ambient_temp": 6, "humidity": 6, "moisture": 6}


def formatted_report(rides: DataFrame) -> DataFrame:
    """The per-block report as display text (``format_number`` rounds the
    exact binary value half-to-even and groups thousands with commas)."""
    rep = block_report(rides, ["block_location"])
    src = {"avg_speed": "avg_speed", "avg_vibration1": "avg_vibration1", "avg_vibration2": "avg_vibration2",
           "harness": "harness_rate", "ambient_temp": "avg_ambient_temp", "humidity": "avg_ambient_humidity",
           "moisture": "moisture_rate"}
    cols = [F.col("block_location")]
    for name in ["avg_speed", "avg_vibration1", "avg_vibration2", "harness"]:
        cols.append(F.format_number(F.col(src[name]), DISPLAY_DECIMALS[name]).alias(name))
    cols.append(F.col("needs_maintenance"))
    for name in ["ambient_temp", "humidity", "moisture"]:
        cols.append(F.format_number(F.col(src[name]), DISPLAY_DECIMALS[name]).alias(name))
    return rep.select(*cols)


# Measures of the block report that are means: output column -> input column.
REPORT_MEANS = {"avg_speed": "speed", "avg_vibration1": "vibration1", "avg_vibration2": "vibration2",
                "harness_rate": "safety_harness", "avg_ambient_temp": "ambient_temp",
                "avg_ambient_humidity": "ambient_humidity", "moisture_rate": "moisture"}


def block_partials(rides: DataFrame, by: list[str]) -> DataFrame:
    """Mergeable sums and counts behind the block report.

    Partials of one group computed from different slices of the data (for
    example two micro-batches) add up to the partials of the whole group.
    """
    aggs = [F.count(F.lit(1)).alias("messages")]
    for out, src in REPORT_MEANS.items():
        aggs += [F.sum(F.col(src).cast("double")).alias(f"s_{out}"), F.count(src).alias(f"n_{out}")]
    return rides.groupBy(*by).agg(*aggs)


def finish_block_report(partials: DataFrame, by: list[str]) -> DataFrame:
    """Merge partials per group and turn them into the block report."""
    aggs = [F.sum("messages").cast("bigint").alias("messages")]
    for out in REPORT_MEANS:
        aggs += [F.sum(f"s_{out}").alias(f"s_{out}"), F.sum(f"n_{out}").alias(f"n_{out}")]
    merged = partials.groupBy(*by).agg(*aggs)
    means = {out: F.when(F.col(f"n_{out}") > 0, F.col(f"s_{out}") / F.col(f"n_{out}")) for out in REPORT_MEANS}
    cols = []
    for c in REPORT_COLUMNS:
        if c == "messages":
            cols.append(F.col("messages"))
        elif c == "needs_maintenance":
            cols.append(_needs_maintenance(means["harness_rate"]).alias(c))
        else:
            cols.append(means[c].alias(c))
    return merged.select(*by, *cols)


def mass_partials(rides: DataFrame, by: list[str] = ["batch_id"]) -> DataFrame:
    """Mergeable count, mean, sum of squared deviations, min and max of train mass."""
    m = F.col("total_train_mass")
    return rides.groupBy(*by).agg(F.count(m).alias("n"), F.avg(m).alias("mean"),
                                  (F.var_pop(m) * F.count(m)).alias("m2"), F.min(m).alias("min"), F.max(m).alias("max"))


def finish_mass_stats(partials: DataFrame, by: list[str] = ["batch_id"]) -> DataFrame:
    """Merge partials.  Means are taken relative to one of them, so that no
    large squares are subtracted and equal masses deviate by exactly 0."""
    base = F.min("mean").over(Window.partitionBy(*by))
    shift = F.col("mean") - F.col("_base")
    merged = partials.withColumn("_base", base).groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("n"), F.first("_base").alias("_base"), F.sum("m2").alias("m2"),
        F.sum(F.col("n") * shift).alias("s"), F.sum(F.col("n") * shift * shift).alias("ss"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    n, s = F.col("n"), F.col("s")
    var = (F.col("m2") + F.col("ss") - s * s / n) / (n - 1)
    return merged.select(*by, "n", F.when(n > 0, F.col("_base") + s / n).alias("mean"),
                         F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"), "min", "max")


BLOCK_STATE = ["event_ts", "arrival_ts", "topic", "partition", "offset", "element", "passenger_count", "total_train_mass",
               "safety_harness", "speed", "acceleration", "vibration1", "vibration2", "chain_dog", "brake_engaged"]


def latest_block_states(rides: DataFrame) -> DataFrame:
    """The latest message of each ride and block: by event time, then the first to arrive.

    Working on its own result and more messages gives the same as working on all of them at
    once, in any order, so a stream can merge each micro-batch into a stored table.
    """
    newest = F.struct((-F.unix_micros("event_ts")).alias("_age"), *BLOCK_STATE[1:], "event_ts")
    known = rides.where(F.col("destination").isNotNull() & F.col("block_location").isNotNull() & F.col("event_ts").isNotNull())
    return known.groupBy("destination", "block_location").agg(F.min(newest).alias("_m")).select(
        "destination", "block_location", *[f"_m.{c}" for c in BLOCK_STATE])


SEATS = 12  # of a train


def ridership_hourly(rides: DataFrame) -> DataFrame:
    """Trains dispatched, riders and share of seats filled per ride and hour.

    A train is dispatched when it reports from the station; a report sent again counts once.
    """
    sent = rides.where((F.col("block_location") == "station") & F.col("destination").isNotNull() & F.col("event_ts").isNotNull())
    once = sent.groupBy("destination", "guid", "event_time").agg(F.min(F.struct(
        "arrival_ts", "topic", "partition", "offset", "element", "event_ts", "passenger_count")).alias("_m"))
    riders = F.sum("_m.passenger_count")
    hours = once.groupBy("destination", hour_number(F.col("_m.event_ts")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("dispatches"), riders.alias("riders"),
        F.try_divide(riders, SEATS * F.count("_m.passenger_count")).alias("seat_use"))
    return hours.select("destination", hour_start(F.col("_hour")).alias("hour_start"), "dispatches", "riders", "seat_use")


def block_vibration_trend(rides: DataFrame) -> DataFrame:
    """Mean absolute vibration of each ride's blocks by hour, both channels pooled, and its change
    from the clock hour before; null when that hour has no reading."""
    channels = [F.abs(F.col(c)) for c in ("vibration1", "vibration2")]
    total = sum((F.coalesce(F.sum(c), F.lit(0.0)) for c in channels[1:]), F.coalesce(F.sum(channels[0]), F.lit(0.0)))
    hours = (rides.where(F.col("event_ts").isNotNull())
             .groupBy("destination", "block_location", hour_number("event_ts").alias("_hour"))
             .agg((F.count("vibration1") + F.count("vibration2")).alias("readings"), total.alias("_total"))
             .where("readings > 0").withColumn("mean_abs_vibration", F.col("_total") / F.col("readings")))
    before = Window.partitionBy("destination", "block_location").orderBy("_hour").rangeBetween(-1, -1)
    return hours.select("destination", "block_location", hour_start(F.col("_hour")).alias("hour_start"), "readings",
                        "mean_abs_vibration",
                        (F.col("mean_abs_vibration") - F.first("mean_abs_vibration").over(before)).alias("change"))
