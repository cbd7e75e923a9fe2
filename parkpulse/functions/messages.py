"""Column expressions for the JSON message envelope.

Every producer writes the same envelope ``{guid, destination, eventTime,
payload: {format, data: {...}}}``.  The payload shapes differ by producer
version, so one nullable superset schema is declared and never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload format names.
RIDE_FORMAT = "urn:park:sensors:coaster"
THERMO_FORMAT = "urn:park:sensor:thermo"

# Payload data fields of the superset schema: (JSON key, output column, type).
DATA_FIELDS = [
    ("passengerCount", "passenger_count", "bigint"),
    ("totalTrainMass", "total_train_mass", "double"),
    ("safetyHarness", "safety_harness", "bigint"),
    ("ambientTemp", "ambient_temp", "double"),
    ("ambientHumidity", "ambient_humidity", "double"),
    ("speed", "speed", "double"),
    ("acceleration", "acceleration", "double"),
    ("vibration1", "vibration1", "double"),
    ("vibration2", "vibration2", "double"),
    ("blockLocation", "block_location", "string"),
    ("chainDog", "chain_dog", "bigint"),
    ("brakeEngaged", "brake_engaged", "bigint"),
    ("moisture", "moisture", "bigint"),
    ("temperature", "temperature", "double"),
    ("humidity", "humidity", "double"),
]

# The thirteen fields of the current ride shape, in producer order.
CURRENT_RIDE_FIELDS = [
    "passengerCount", "totalTrainMass", "safetyHarness", "ambientTemp", "ambientHumidity",
    "speed", "acceleration", "vibration1", "vibration2", "blockLocation", "chainDog",
    "brakeEngaged", "moisture",
]

# Numeric payload fields, as reported by the describe and mean operators.
NUMERIC_FIELDS = [(k, c) for k, c, t in DATA_FIELDS if t != "string"]

# Text fields are read as VARIANT, so that a number in their place can be told from a text.
MESSAGE_DDL = (
    "guid VARIANT, destination VARIANT, eventTime VARIANT, payload STRUCT<format: VARIANT, data: STRUCT<"
    + ", ".join(f"{k}: {'VARIANT' if t == 'string' else t.upper()}" for k, _, t in DATA_FIELDS)
    + ">>"
)

ENVELOPE_COLUMNS = ["guid", "destination", "event_time", "format"]
MESSAGE_COLUMNS = ENVELOPE_COLUMNS + [c for _, c, _ in DATA_FIELDS]

JSON_SPACE = "[ \\t\\r\\n]"
# Strict JSON: Spark's reader would otherwise take single-quoted strings.
JSON_OPTIONS = {"allowSingleQuotes": "false"}
END_MARK = "~end~"


def documents(value: Column) -> Column:
    """The top-level JSON documents of a text, or null when it is not JSON.

    Wrapping the text in brackets, with a mark as the last element, and
    reading it as an array makes the parser reject anything after the first
    document (two glued documents, trailing text, a closing bracket of its
    own), which a plain ``from_json`` silently ignores.
    """
    found = F.from_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')), "array<string>", JSON_OPTIONS)
    return F.when((F.size(found) > 1) & (F.element_at(found, -1) == END_MARK), F.slice(found, 1, F.size(found) - 1))


def _elements(array: Column) -> Column:
    """The elements of a JSON array that are objects, as texts; null in the place of any other."""
    kinds = F.from_json(array, "array<variant>", JSON_OPTIONS)
    return F.zip_with(F.from_json(array, "array<string>", JSON_OPTIONS), kinds, lambda text, value: F.when(
        text.startswith("{") & F.coalesce(F.schema_of_variant(value) != "STRING", F.lit(True)), text))


def first_char(value: Column) -> Column:
    """First character after JSON white space."""
    return F.regexp_extract(value, f"^{JSON_SPACE}*(.)", 1)


def record_reason(value: Column, docs: Column, head: Column) -> Column:
    """Why a record value yields no message, or null when it yields some.

    ``docs`` and ``head`` are :func:`documents` and :func:`first_char` of the
    value, computed once in an earlier projection.  Reasons: 'null',
    'empty', 'not_json' (not exactly one JSON document) or 'not_object'
    (valid JSON that is neither an object nor an array holding an object).
    """
    has_object = F.exists(_elements(docs[0]), lambda x: x.isNotNull())
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value.rlike("(?U)^\\s*$"), F.lit("empty"))
        .when(docs.isNull() | (F.size(docs) != 1), F.lit("not_json"))
        .when(head == "{", F.lit(None))
        .when((head == "[") & F.coalesce(has_object, F.lit(False)), F.lit(None))
        .otherwise(F.lit("not_object"))
    )


def message_items(docs: Column, head: Column) -> Column:
    """The JSON texts that are messages: the object, or an array's elements.

    Positions in the returned array are the element numbers; elements that
    are not objects keep their place and are dropped after exploding.  Null
    when the value is not exactly one document.
    """
    single = (F.size(docs) == 1)
    return (
        F.when(single & (head == "{"), F.array(docs[0]))
        .when(single & (head == "["), _elements(docs[0]))
    )


def _text(c: Column) -> Column:
    return F.when(F.schema_of_variant(c) == "STRING", F.variant_get(c, "$", "string"))


def _clean(c: Column, kind: str) -> Column:
    if kind == "double":
        return F.when(F.abs(c) < float("inf"), c)  # neither NaN, which is greater, nor infinite
    return _text(c) if kind == "string" else c


def flatten_message(msg: Column) -> list[Column]:
    """Envelope and every payload field of a parsed message as columns.

    Readings that are no finite number become null, as do JSON nulls, missing keys and values of
    the wrong JSON type (the parser returns null for those fields).
    """
    cols = [
        _text(msg["guid"]).alias("guid"),
        _text(msg["destination"]).alias("destination"),
        _text(msg["eventTime"]).alias("event_time"),
        _text(msg["payload"]["format"]).alias("format"),
    ]
    data = msg["payload"]["data"]
    for key, name, kind in DATA_FIELDS:
        cols.append(_clean(data[key], kind).alias(name))
    return cols


def parse_message(item: Column) -> Column:
    """Parse one message object under the superset schema."""
    return F.from_json(item, MESSAGE_DDL, JSON_OPTIONS)
