"""Time parsing and time windows, all in UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instants as the collectors write them: date, 'T', time with an
# optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text with an explicit zone to a UTC timestamp.

    Text of any other form, an impossible date, or null gives null; nothing
    raises under ANSI mode.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the range of a timestamp.
FIRST_EPOCH_SECOND = -62135596800
LAST_EPOCH_SECOND = 253402300799


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """Epoch seconds, fractions allowed, to a timestamp (micro-second
    precision); values outside the timestamp range give null."""
    in_range = seconds.between(F.lit(FIRST_EPOCH_SECOND), F.lit(LAST_EPOCH_SECOND))
    return F.when(in_range, F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("long")))


def as_date(value: date | datetime | str) -> date:
    """Accept a date, a datetime or ISO text and return the date part."""
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def as_instant(value: date | datetime | str) -> datetime:
    """Accept a date, a datetime or ISO text; return an aware UTC datetime."""
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc) if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = str(value).replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return as_instant(parsed)


def date_window_start(as_of, days: int) -> date:
    """First UTC date kept by a window of ``days`` dates back from ``as_of``."""
    return as_date(as_of) - timedelta(days=days)


def instant_window_start(as_of, days: int) -> datetime:
    """First instant kept by a trailing window of ``days`` days before ``as_of``."""
    return as_instant(as_of) - timedelta(days=days)


def timestamp_literal(instant: datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    micros = int(instant.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
