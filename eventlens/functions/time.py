"""Event-time column expressions.

All of them are independent of the session time zone: event times are
absolute instants, and calendar fields are taken in UTC by integer arithmetic
on epoch values rather than through the session zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_seconds(c: str | Column) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(col_of(c))


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds as a timestamp, keeping millisecond precision."""
    return F.timestamp_millis(col_of(c))


def int_floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division, exact for negative values too."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_date_of_seconds(c: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(int_floor_div(col_of(c), SECONDS_PER_DAY).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    return F.date_from_unix_date(int_floor_div(F.unix_micros(col_of(ts)), micros_per_day).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros_per_hour = 3_600 * MICROS_PER_SECOND
    return F.timestamp_micros(int_floor_div(F.unix_micros(col_of(ts)), micros_per_hour) * micros_per_hour)


def utc_text(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp rendered as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(col_of(ts), F.current_timezone()), pattern)


def duration_micros(duration: str | int | float) -> int:
    """Parse ``'5 seconds'``, ``'1 hour'``, ``'10 minutes'`` or seconds as a number."""
    if isinstance(duration, (int, float)):
        return int(duration * MICROS_PER_SECOND)
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": 3_600 * MICROS_PER_SECOND,
        "day": SECONDS_PER_DAY * MICROS_PER_SECOND,
    }[unit]
    return int(float(amount) * scale)


def duration_seconds(duration: str | int | float) -> int:
    micros = duration_micros(duration)
    if micros % MICROS_PER_SECOND:
        raise ValueError(f"{duration!r} is not a whole number of seconds")
    return micros // MICROS_PER_SECOND


def utc_day_start(day: date) -> int:
    """Epoch seconds of a UTC day's midnight."""
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())
