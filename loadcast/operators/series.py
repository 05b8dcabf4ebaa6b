"""Filter, combine and time-shift readings: rows with a `region` and a `utc_ts` timestamp."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofmonth,
    lit,
    max_by,
    month,
    when,
    window,
)

from loadcast.functions.numeric import deterministic_uniform
from loadcast.functions.timegrid import (
    DAY,
    MINUTE,
    SLOT,
    floor_datetime,
    is_on_grid,
    period_index,
    datetime_to_period_index,
    period_start,
    timestamp_ntz_literal,
)
from loadcast.schemas import Series

# Bounds of the factor by which a scenario scales a reading.
NOISE_FACTOR_RANGE = (0.9499, 1.0599)
_LEAP_DAY = 229


def filter_time_range(
    readings: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the readings from `start` to `end`, inclusive. The bounds are literals, allowing predicate pushdown."""
    return readings.filter(
        col("utc_ts").between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )


def filter_on_grid(readings: DataFrame) -> DataFrame:
    """Return the readings taken exactly at the start of a slot.

    `is_on_grid` subtracts timestamps, which requires calendar arithmetic in Spark. A time window needs only a modulo.
    """
    slot_start = window("utc_ts", f"{SLOT.seconds} seconds")["start"]
    return readings.filter(slot_start == col("utc_ts")).select(*readings.columns)


def time_range(
    df: DataFrame, time_col: Column | str = "utc_ts"
) -> tuple[datetime | None, datetime | None]:
    """Return the earliest and latest timestamps in `df`, or `(None, None)` if it is empty."""
    return tuple(df.agg(F.min(time_col), F.max(time_col)).first())


def latest_timestamp(readings: DataFrame) -> datetime | None:
    """Return the latest timestamp across all regions."""
    return time_range(readings)[1]


def distinct_regions(readings: DataFrame) -> DataFrame:
    """Return the distinct regions, using exact string comparison."""
    return readings.select("region").distinct()


def non_null_loads(demand: DataFrame) -> DataFrame:
    """Return the demand rows with a non-null load, on or off the grid. The row count per region is unbounded."""
    return demand.filter(col("load_mw").isNotNull())


def slot_loads(demand: DataFrame) -> DataFrame:
    """Return the loads measured exactly on a quarter hour, with their `slot` index.

    A region has at most 96 of these per day regardless of telemetry volume, so a window over a whole region is safe.
    """
    return (
        non_null_loads(demand)
        .filter(is_on_grid("utc_ts"))
        .withColumn("slot", period_index("utc_ts"))
    )


def actual_loads(
    demand: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the loads from `start` through `end` as `actual_mw` for forecast evaluation, without imputation."""
    loads = non_null_loads(filter_time_range(demand, start, end))
    return loads.select("region", "utc_ts", col("load_mw").alias("actual_mw"))


def stack_series(series_dfs: Mapping[Series, DataFrame]) -> DataFrame:
    """Union several series into long format, with the name in `series` and the measured value in `reading`."""
    labelled_dfs = [
        df.select(lit(series.name).alias("series"), "*").withColumnRenamed(
            series.value, "reading"
        )
        for series, df in series_dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def unstack_series(stacked: DataFrame, series: Series) -> DataFrame:
    """Extract one series from the output of `stack_series` and restore the name of its value column."""
    return (
        stacked.filter(col("series") == series.name)
        .drop("series")
        .withColumnRenamed("reading", series.value)
    )


def rebase_series(readings: DataFrame, anchor: datetime) -> DataFrame:
    """Shift all readings by a whole-minute offset so that the latest falls in the same minute as `anchor`.

    All regions use the same offset, so their relative timing is preserved.
    """
    latest = latest_timestamp(readings)
    if latest is None:
        return readings
    return readings.withColumn(
        "utc_ts", col("utc_ts") + lit(anchor - floor_datetime(latest, MINUTE))
    )


def perturb_values(
    value_col: str,
    keys: Sequence[Column | str],
    seed: int,
    factor_range: tuple[float, float] = NOISE_FACTOR_RANGE,
) -> Column:
    """Scale `value_col` by a uniform random factor determined by `seed` and `keys`, and round to one decimal."""
    low, high = factor_range
    return F.round(
        col(value_col) * (low + (high - low) * deterministic_uniform(seed, *keys)), 1
    )


def calendar_profile_join(
    profile: DataFrame,
    cadence: timedelta,
    start: datetime,
    end: datetime,
    day_offset: int = 1,
) -> DataFrame:
    """Generate readings at `cadence` from `start` through `end`, using `profile` rows from the same season of any year.

    Each target timestamp matches on its time of day and on the month and day `day_offset` days later; 29 February
    matches 29 February. The latest matching year is used per region, and `source_ts` is that row's original timestamp.
    """
    value_cols = [name for name in profile.columns if name not in ("region", "utc_ts")]
    periods_per_day = DAY // cadence
    latest_profile = (
        profile.filter(is_on_grid("utc_ts", cadence))
        .groupBy(
            "region",
            _month_and_day(col("utc_ts")).alias("month_and_day"),
            (period_index("utc_ts", cadence) % periods_per_day).alias("time_of_day"),
        )
        .agg(
            F.max("utc_ts").alias("source_ts"),
            *[max_by(name, "utc_ts").alias(name) for name in value_cols],
        )
    )
    day = period_start("id", DAY)
    source_day = when(_month_and_day(day) == _LEAP_DAY, day).otherwise(
        day + lit(day_offset * DAY)
    )
    calendar_df = profile.sparkSession.range(
        datetime_to_period_index(start, DAY),
        datetime_to_period_index(end, DAY) + 1,
        numPartitions=1,
    ).select(col("id").alias("day"), _month_and_day(source_day).alias("month_and_day"))
    target_ts = period_start(col("day") * periods_per_day + col("time_of_day"), cadence)

    # Broadcast the calendar: it has one row per target day, regardless of the profile's size.
    shifted = latest_profile.join(broadcast(calendar_df), "month_and_day").withColumn(
        "utc_ts", target_ts
    )
    return filter_time_range(shifted, start, end).select(
        "region", "utc_ts", "source_ts", *value_cols
    )


def _month_and_day(ts: Column) -> Column:
    return month(ts) * 100 + dayofmonth(ts)
