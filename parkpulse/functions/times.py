"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Event time text accepted as UTC: date 'T' time, optional 1-6 fraction
# digits, optional 'Z' or '+00:00'.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+00:00)?\z"


def _floor_div(micros: Column, step: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("bigint")


def batch_id(ts: Column | str, seconds: int = 2) -> Column:
    """Processing-time batch of a timestamp: floor(epoch seconds / seconds)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_minute(ts: Column | str) -> Column:
    """Timestamp floored to the minute (time-zone independent)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = 60 * MICROS_PER_SECOND
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), step) * F.lit(step))


def hour_number(ts: Column | str) -> Column:
    """Whole UTC hours since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _floor_div(F.unix_micros(ts), 3600 * MICROS_PER_SECOND)


def hour_start(number: Column) -> Column:
    """The timestamp at which an hour of :func:`hour_number` starts."""
    return F.timestamp_micros(number * F.lit(3600 * MICROS_PER_SECOND))


def parse_event_time(text: Column | str) -> Column:
    """Read event time text as a UTC timestamp; null when it is not valid.

    Only ``YYYY-MM-DDTHH:MM:SS[.f{1,6}][Z|+00:00]`` naming a real calendar
    time is accepted.  The core is re-suffixed with ``Z`` so the cast reads
    it as UTC regardless of the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    core = F.regexp_extract(text, EVENT_TIME_PATTERN, 1)
    return F.when(text.rlike(EVENT_TIME_PATTERN),
                  F.concat(core, F.lit("Z")).try_cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
