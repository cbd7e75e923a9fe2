"""Record-log operators: parse, quarantine, land, encode and profile messages.

A record is one row of the log: ``(topic, partition, offset, value,
arrival_ts)``.  Records repeated at the same coordinates are copies of one
delivery and count once.  A value holding one JSON object is one message
(element 0); a JSON array gives one message per object element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkpulse.functions import messages as M
from parkpulse.functions.times import batch_id, parse_event_time, seconds_between

COORDINATES = ["topic", "partition", "offset"]
MESSAGE_KEY = COORDINATES + ["element"]


def distinct_records(records: DataFrame, keys: list[str] = COORDINATES) -> DataFrame:
    """Keep one row per record coordinate (redeliveries are whole-row copies)."""
    return records.dropDuplicates(keys)


def _documents(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    # A separate projection, so the JSON documents are parsed once per record.
    return records.select(*COORDINATES, *keep, F.col("value"),
                          M.documents(F.col("value")).alias("_docs"),
                          M.first_char(F.col("value")).alias("_head"))


def _items(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    docs = _documents(records, keep)
    items = docs.select(*COORDINATES, *keep, M.message_items(F.col("_docs"), F.col("_head")).alias("_items"))
    # posexplode_outer: no filter re-evaluating the items is inferred before it.
    exploded = items.select(*COORDINATES, *keep, F.posexplode_outer("_items").alias("element", "_item"))
    return exploded.where(F.col("_item").startswith("{")).withColumn("element", F.col("element").cast("int"))


def parse_messages(records: DataFrame, keep: tuple[str, ...] = ("arrival_ts",),
                   where: Column | None = None, columns: list[str] | None = None,
                   dedupe: bool = True) -> DataFrame:
    """One row per message with its coordinates, element and flattened fields.

    Parsing is narrow (no shuffle).  ``where`` and ``columns`` are applied
    before repeated coordinates are removed, so the de-duplicating shuffle
    carries only the rows and columns the caller needs.  Copies at one
    coordinate are whole-row copies, so a ``distinct`` over the projected
    columns (which include the coordinates) is the same as keeping one row
    per coordinate, and it runs as a hash aggregate with a map-side combine.

    Each element is parsed inside the array before exploding, so a filter
    on message fields cannot be pushed below the parse and run it twice.
    ``dedupe=False`` skips the de-duplication, for streams that already
    dropped repeated records with a watermark.
    """
    docs = _documents(records, keep)
    items = docs.select(*COORDINATES, *keep, M.message_items(F.col("_docs"), F.col("_head")).alias("_items"))
    msgs = items.select(*COORDINATES, *keep, F.transform(
        "_items", lambda x: F.when(x.startswith("{"), M.parse_message(x))).alias("_msgs"))
    parsed = (msgs.select(*COORDINATES, *keep, F.posexplode_outer("_msgs").alias("element", "_m"))
              .where(F.col("_m").isNotNull())
              .withColumn("element", F.col("element").cast("int")))
    flat = parsed.select(*COORDINATES, "element", *keep, *M.flatten_message(F.col("_m")))
    if where is not None:
        flat = flat.where(where)
    if columns is not None:
        flat = flat.select(*MESSAGE_KEY, *[c for c in columns if c not in MESSAGE_KEY])
    return flat.distinct() if dedupe else flat


def parse_rides(records: DataFrame, keep: tuple[str, ...] = ("arrival_ts",),
                columns: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Ride-format messages only, filtered before de-duplication."""
    return parse_messages(records, keep, where=F.col("format") == M.RIDE_FORMAT, columns=columns, dedupe=dedupe)


def ride_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload format is the ride (coaster) format."""
    return messages.where(F.col("format") == M.RIDE_FORMAT)


def with_batch(df: DataFrame, ts: str = "arrival_ts", seconds: int = 2) -> DataFrame:
    """Add ``batch_id``, the 2-second processing-time batch of arrival."""
    return df.withColumn("batch_id", batch_id(ts, seconds))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records whose value yields no message, with the reason.

    Reasons: 'null', 'empty', 'not_json' (not exactly one JSON document:
    cut short, plain text, two documents glued) and 'not_object'.
    """
    docs = _documents(records, ("arrival_ts",))
    reason = M.record_reason(F.col("value"), F.col("_docs"), F.col("_head"))
    # The outer explode keeps the filter above it, so no value is parsed a second time for the filter.
    found = docs.select(*COORDINATES, "arrival_ts", "value", F.explode_outer(F.array(reason)).alias("reason"))
    return found.where(F.col("reason").isNotNull()).select(*COORDINATES, "arrival_ts", "reason", "value").distinct()


def event_times(messages: DataFrame) -> DataFrame:
    """Event time text, its UTC timestamp and the arrival lag in seconds."""
    ts = parse_event_time(F.col("event_time"))
    return (messages
            .withColumn("event_ts", ts)
            .withColumn("lag_seconds", seconds_between(F.col("arrival_ts"), F.col("event_ts"))))


LANDED_COLUMNS = (MESSAGE_KEY + ["arrival_ts", "guid", "destination", "event_time", "event_ts", "format"]
                  + [c for _, c, _ in M.DATA_FIELDS])


def land_telemetry(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """The typed, flattened telemetry table: one row per record element."""
    msgs = event_times(parse_messages(records, dedupe=dedupe))
    return msgs.select(*LANDED_COLUMNS)


def encode_messages(rides: DataFrame) -> DataFrame:
    """Wrap ride message rows back into the envelope as compact JSON.

    ``key`` is the ride (destination).  Null fields are left out of the JSON
    (``to_json`` drops null struct fields).  One value per message, with no
    line break.
    """
    # Every superset field is written; null ones are dropped by to_json, so a
    # current-shape message carries its thirteen fields and an older shape
    # keeps its own (re-parsing gives back the same row).
    data = F.struct(*[F.col(c).alias(k) for k, c, _ in M.DATA_FIELDS])
    envelope = F.struct(
        F.col("guid").alias("guid"),
        F.col("destination").alias("destination"),
        F.col("event_time").alias("eventTime"),
        F.struct(F.col("format").alias("format"), data.alias("data")).alias("payload"),
    )
    return rides.select(*MESSAGE_KEY, F.col("destination").alias("key"), F.to_json(envelope).alias("value"))


def message_texts(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON text of every message (record coordinates and element).

    The text is the parser's compact re-serialisation of the element, in
    which a bare ``NaN`` number appears as the string ``"NaN"``.
    """
    return (_items(records, keep)
            .select(*COORDINATES, "element", *keep, F.col("_item").alias("text"))
            .distinct())


def query_messages(messages: DataFrame, sql: str, table: str = "messages") -> DataFrame:
    """Run ``sql`` against ``messages`` exposed as the temporary view ``table``.

    The statement is analysed while the view exists; the view is dropped
    right after, so it never outlives the call.  Run it inside
    ``foreachBatch`` to query each micro-batch on its own.
    """
    spark = messages.sparkSession
    messages.createOrReplaceTempView(table)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView(table)


def log_reconciliation(records: DataFrame) -> DataFrame:
    """What became of every record, per log partition: offsets that arrived, were delivered again or
    are missing, records with messages and without, and their messages.

    Each value is parsed once, to a count; copies are folded on these narrow rows.
    """
    docs = _documents(records, ())
    items = M.message_items(F.col("_docs"), F.col("_head"))
    found = F.size(F.filter(F.coalesce(items, F.array().cast("array<string>")), lambda x: x.startswith("{")))
    once = docs.select(*COORDINATES, found.alias("_n")).groupBy(*COORDINATES).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_n").alias("_n"))
    n, first, last = F.col("_n"), F.min("offset"), F.max("offset")
    return once.groupBy("topic", "partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_rows") - 1).alias("redelivered"), (last - first + 1 - F.count(F.lit(1))).alias("missing"),
        F.count_if(n > 0).alias("parsed"), F.count_if(n == 0).alias("quarantined"), F.sum(n).cast("bigint").alias("messages"))
