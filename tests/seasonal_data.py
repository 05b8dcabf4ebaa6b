"""Synthetic load data with hour-of-day, weekend and temperature effects that a model can learn."""

import math
from collections.abc import Mapping
from datetime import datetime

from loadcast.functions.timegrid import DAY, HOUR, floor_datetime, datetime_range
from loadcast.schemas import REGIONS

TICK = datetime(2024, 1, 30, 12, 30)


def true_temperature(ts: datetime) -> float:
    return 10 + 8 * math.sin(2 * math.pi * ts.hour / 24) + 3 * math.sin(ts.toordinal())


def true_load(base_load: float, ts: datetime) -> float:
    seasonality = 0.2 * (8 <= ts.hour <= 18) - 0.15 * (ts.weekday() >= 5)
    return base_load * (1 + seasonality + 0.005 * true_temperature(ts))


def demand_rows(
    base_loads: Mapping[str, float],
    start: datetime = TICK - 28 * DAY,
    end: datetime = TICK,
) -> list[tuple]:
    return [
        (slot, region, true_load(base_load, slot))
        for region, base_load in base_loads.items()
        for slot in datetime_range(start, end)
    ]


def temperature_rows(
    regions, start: datetime = TICK - 28 * DAY, end: datetime = TICK + 6 * HOUR
) -> list[tuple]:
    hours = datetime_range(floor_datetime(start, HOUR), end, HOUR)
    return [
        (hour, region, true_temperature(hour), 0)
        for region in regions
        for hour in hours
    ]
