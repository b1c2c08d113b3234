"""Time parsing and arithmetic on instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date or date-time that starts with yyyy-MM-dd: optional time with
# optional seconds and fraction, optional 'Z' or numeric offset. \z, unlike $,
# doesn't let a line feed follow.
ISO_TIMESTAMP = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
)
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def parse_iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 text; no offset means UTC, a bare date midnight.

    Spark's own cast also accepts forms such as '2024' or '08:00:00', so the
    text must first match the ISO shape.
    """
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))


def parse_iso_date(text: Column) -> Column:
    """Date of a yyyy-MM-dd text; null for other text or impossible dates."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def as_instant(value) -> dt.datetime:
    """A UTC instant from a datetime, date or ISO text; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_day(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return as_instant(value).date()
    return value


def instant_lit(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(as_instant(value)).cast("timestamp")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
