"""The time window covered by one forecast cycle."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from loadcast.functions.timegrid import (
    HOUR,
    SLOT,
    floor_datetime,
    timestamp_ntz_literal,
)
from loadcast.schemas import LAGS

HORIZON = 6 * HOUR
HORIZON_SLOTS = HORIZON // SLOT


@dataclass(frozen=True)
class ForecastWindow:
    """History from `start` through `end` (the forecast origin), followed by the horizon through `score_end`."""

    start: datetime
    end: datetime
    score_end: datetime

    def __post_init__(self) -> None:
        if not self.start <= self.end < self.score_end:
            raise ValueError(f"The times of {self} are out of order")
        if self.score_end - self.end > min(LAGS) * SLOT:
            raise ValueError(
                "The horizon is longer than the shortest lag, which would read future load"
            )

    @property
    def score_start(self) -> datetime:
        """The first slot of the horizon. It identifies the cycle in the registry and the run log."""
        return self.end + SLOT

    def is_horizon(self) -> Column:
        """Return a predicate for rows whose `utc_ts` is after the forecast origin."""
        return col("utc_ts") > timestamp_ntz_literal(self.end)


def forecast_window(
    now: datetime, lookback: timedelta | None = None, horizon: timedelta = HORIZON
) -> ForecastWindow:
    """Return the window for the cycle due at `now`. `lookback` defaults to one calendar year."""
    origin = floor_datetime(now)
    start = (
        _year_before(origin) if lookback is None else floor_datetime(origin - lookback)
    )
    return ForecastWindow(start, origin, origin + horizon)


def _year_before(ts: datetime) -> datetime:
    is_leap_day = (ts.month, ts.day) == (2, 29)
    return ts.replace(year=ts.year - 1, day=28 if is_leap_day else ts.day)
