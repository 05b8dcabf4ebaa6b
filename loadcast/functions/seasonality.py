"""Calendar, trend and Fourier features derived only from a slot's timestamp. All hours and days are UTC."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import cos, dayofweek, floor, hour, month, sin

from loadcast.functions.timegrid import HOUR, elapsed

# Calendar categories: days are numbered from Sunday = 1, and hour ranges are inclusive.
WEEKEND_DAYS = (1, 7)
BUSINESS_HOURS = (8, 18)
MORNING_HOURS = (5, 8)

# The trend increases in six-hour steps, by 1 per 365.25 steps, so the first harmonic has a quarter-year period.
TREND_STEP = 6 * HOUR
TREND_STEPS_PER_CYCLE = 365.25
HARMONICS = (1, 2)


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether `timestamp` falls on a Saturday or Sunday."""
    return dayofweek(timestamp).isin(*WEEKEND_DAYS)


def is_business_hour(timestamp: Column | str) -> Column:
    """Return whether `timestamp` falls within business hours, on any day of the week."""
    return hour(timestamp).between(*BUSINESS_HOURS)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the hour of day, day of week and month of year."""
    parts = {
        "hourofday": hour(timestamp),
        "dayinweek": dayofweek(timestamp),
        "monofyear": month(timestamp),
    }
    return {name: part.cast("tinyint") for name, part in parts.items()}


def calendar_flags(timestamp: Column | str) -> dict[str, Column]:
    """Return 0/1 indicators for weekends, business hours and mornings."""
    flags = {
        "weekend": is_weekend(timestamp),
        "businesstime": is_business_hour(timestamp),
        "ismorning": hour(timestamp).between(*MORNING_HOURS),
    }
    return {name: flag.cast("tinyint") for name, flag in flags.items()}


def trend_index(
    timestamp: Column | str, origin: Column, step: timedelta = TREND_STEP
) -> Column:
    """Return a stepwise linear trend that is 0 at `origin`. A one-day `step` would increase it by 1 per year."""
    return floor(elapsed(origin, timestamp, step)) / TREND_STEPS_PER_CYCLE


def fourier_features(
    trend: Column, weekend: Column, harmonics: Sequence[int] = HARMONICS
) -> dict[str, Column]:
    """Return cosine and sine terms of the trend, separately for weekends (`wk`) and weekdays (`wd`)."""
    day_types = {"wk": weekend, "wd": 1 - weekend}
    return {
        f"{day_type}freq{trig_fn.__name__}{harmonic}": trig_fn(
            trend * (2 * math.pi * harmonic)
        )
        * indicator
        for harmonic in harmonics
        for day_type, indicator in day_types.items()
        for trig_fn in (cos, sin)
    }
