"""Arithmetic on UTC timestamps stored as `timestamp_ntz`, independent of the session time zone.

Periods (15-minute slots, hours, days) are indexed from the start of year 1, so indices are never negative.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, trunc

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
SLOT = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SLOTS_PER_HOUR = HOUR // SLOT
SLOTS_PER_DAY = DAY // SLOT
HOURS_PER_DAY = DAY // HOUR

_ORIGIN = datetime.min


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal; `lit` alone would use the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def period_index(timestamp: Column | str, interval: timedelta = SLOT) -> Column:
    """Return the index of the period containing `timestamp`."""
    return call_function(
        "div", _to_column(timestamp) - timestamp_ntz_literal(_ORIGIN), lit(interval)
    )


def ceil_period_index(timestamp: Column | str, interval: timedelta = SLOT) -> Column:
    """Return the index of the first period that starts at or after `timestamp`."""
    return call_function(
        "div",
        _to_column(timestamp)
        - timestamp_ntz_literal(_ORIGIN)
        + lit(interval - MICROSECOND),
        lit(interval),
    )


def period_start(index: Column | str, interval: timedelta = SLOT) -> Column:
    """Return the start timestamp of the period at `index`."""
    return timestamp_ntz_literal(_ORIGIN) + lit(interval) * _to_column(index)


def floor_time(timestamp: Column | str, interval: timedelta = SLOT) -> Column:
    """Round `timestamp` down to the start of its period."""
    return period_start(period_index(timestamp, interval), interval)


def is_on_grid(timestamp: Column | str, interval: timedelta = SLOT) -> Column:
    """Return whether `timestamp` falls exactly on a period boundary."""
    return period_index(timestamp, MICROSECOND) % (interval // MICROSECOND) == 0


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, fractional duration from `start` to `end`, measured in `unit`."""
    return call_function(
        "div", _to_column(end) - _to_column(start), lit(MICROSECOND)
    ) / (unit / MICROSECOND)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing `timestamp`, as a date."""
    return trunc(_to_column(timestamp).cast("date"), "month")


def datetime_to_period_index(timestamp: datetime, interval: timedelta = SLOT) -> int:
    """Return the period index of a Python datetime, like `period_index`."""
    return (timestamp - _ORIGIN) // interval


def floor_datetime(timestamp: datetime, interval: timedelta = SLOT) -> datetime:
    """Round a Python datetime down to the start of its period, like `floor_time`."""
    return timestamp - (timestamp - _ORIGIN) % interval


def datetime_range(
    start: datetime, end: datetime, step: timedelta = SLOT
) -> list[datetime]:
    """Return the datetimes from `start` to `end` inclusive, spaced by `step`."""
    return [start + index * step for index in range((end - start) // step + 1)]
