"""Align 15-minute load and hourly temperature on a common time grid."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    sequence,
    when,
)

from loadcast.functions.timegrid import (
    HOUR,
    SLOT,
    SLOTS_PER_HOUR,
    floor_datetime,
    period_index,
    ceil_period_index,
    period_start,
    timestamp_ntz_literal,
)
from loadcast.operators.series import filter_time_range, filter_on_grid
from loadcast.operators.skew import partition_count
from loadcast.window import ForecastWindow

_SLOTS_PER_ARRAY = 1024


@dataclass(frozen=True)
class CycleInputs:
    """Inputs to one forecast cycle: both time series, the distinct regions to forecast and the window."""

    demand: DataFrame
    temperature: DataFrame
    regions: DataFrame
    window: ForecastWindow

    def named(self, region_names: Iterable[str]) -> "CycleInputs":
        """Filter the inputs to `region_names`. The predicate is pushed down to the file scans."""
        predicate = col("region").isin(list(region_names))
        demand_df, temperature_df, regions_df = (
            df.filter(predicate) for df in (self.demand, self.temperature, self.regions)
        )
        return CycleInputs(demand_df, temperature_df, regions_df, self.window)

    def only(self, regions_df: DataFrame) -> "CycleInputs":
        """Semi-join the inputs to a small `regions_df`, dropping other regions' readings before alignment."""
        demand_df, temperature_df = (
            df.join(regions_df, "region", "left_semi")
            for df in (self.demand, self.temperature)
        )
        return CycleInputs(demand_df, temperature_df, regions_df, self.window)


def time_spine(
    regions_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Expand each row to one row per 15-minute slot from `start` through `end`, adding `slot` and `utc_ts`."""
    first_slot = ceil_period_index(timestamp_ntz_literal(start))
    last_slot = period_index(timestamp_ntz_literal(end))

    # Generate slots in chunks so that long ranges do not exceed the array size limit.
    chunk_starts = when(
        first_slot <= last_slot, sequence(first_slot, last_slot, lit(_SLOTS_PER_ARRAY))
    )
    slots = sequence("piece", least(col("piece") + (_SLOTS_PER_ARRAY - 1), last_slot))
    return (
        regions_df.withColumn("piece", explode(chunk_starts))
        .select(*regions_df.columns, explode(slots).alias("slot"))
        .withColumn("utc_ts", period_start("slot"))
    )


def horizon_grid(regions_df: DataFrame, window: ForecastWindow) -> DataFrame:
    """Expand each row of `regions_df` to one row per slot in the forecast horizon."""
    return time_spine(regions_df, window.score_start, window.score_end)


def with_hour(readings_df: DataFrame) -> DataFrame:
    """Add each reading's `hour` index. Keying on region and hour spreads even a skewed region across partitions."""
    return readings_df.withColumn("hour", period_index("utc_ts", HOUR))


def hourly_temperature(temperature_df: DataFrame) -> DataFrame:
    """Return the row count and the earliest reading's timestamp, value and flag per region and `hour`."""
    return (
        with_hour(temperature_df)
        .groupBy("region", "hour")
        .agg(
            count("*").alias("temperature_rows"),
            F.min("utc_ts").alias("temperature_ts"),
            min_by("temperature", "utc_ts").alias("temperature"),
            min_by("flag", "utc_ts").alias("flag"),
        )
    )


def join_on_hour(demand_df: DataFrame, temperature_df: DataFrame) -> DataFrame:
    """Join demand to temperature on region and hour, keeping unmatched temperature rows with null demand.

    Demand in an hour without temperature is dropped: values are not filled from other hours.
    """
    load_df = with_hour(demand_df).withColumnRenamed("utc_ts", "demand_ts")
    weather_df = with_hour(temperature_df).withColumnRenamed("utc_ts", "temperature_ts")
    join_keys = ["region", "hour"]

    # AQE can split a skewed partition in an inner join, but not on the nullable side of an outer join.
    unmatched_df = weather_df.join(
        load_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    joined_df = load_df.join(weather_df, join_keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return joined_df.select(
        "region", "temperature_ts", "demand_ts", "load_mw", "temperature", "flag"
    )


def gap_fill_join(
    regions_df: DataFrame,
    start: datetime,
    end: datetime,
    demand_df: DataFrame,
    temperature_df: DataFrame,
) -> DataFrame:
    """Return each region's slots from `start` through `end` with load, the hour's earliest temperature and row counts.

    The three inputs are unioned and aggregated instead of joined. Once each is partitioned by region this needs no
    further shuffle, and downstream window functions and training reuse the partitioning. Off-grid demand is dropped and
    temperature is pre-aggregated by hour, so the time range bounds each region's row count. Rows are grouped by hour
    and only then exploded into slots. The regions are counted first, so that adding regions increases the number of
    tasks rather than their size.
    """
    num_partitions = partition_count(regions_df, copies=(end - start) // SLOT + 1)
    quarters = range(SLOTS_PER_HOUR)
    quarter = col("slot") % SLOTS_PER_HOUR
    hour = call_function("div", col("slot"), lit(SLOTS_PER_HOUR)).alias("hour")

    def repartition_by_region(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "region")

    def unpivot_quarter(name: str) -> Column:
        return coalesce(
            *[when(quarter == q, col(f"{name}_{q}")) for q in quarters]
        ).alias(name)

    spine_df = time_spine(
        repartition_by_region(regions_df), floor_datetime(start, HOUR), end
    ).filter(quarter == 0)
    load_df = filter_on_grid(demand_df).select(
        "region", period_index("utc_ts").alias("slot"), "load_mw"
    )
    weather_df = hourly_temperature(temperature_df).select(
        "region", "hour", "temperature", "temperature_rows"
    )

    # Without `coalesce` around this predicate, Spark would infer a null check that recomputes each reading's hour.
    is_in_range = col("slot").between(
        ceil_period_index(timestamp_ntz_literal(start)),
        period_index(timestamp_ntz_literal(end)),
    )
    return (
        spine_df.select("region", hour, lit(True).alias("is_wanted"))
        .unionByName(
            repartition_by_region(load_df).select("*", hour), allowMissingColumns=True
        )
        .unionByName(repartition_by_region(weather_df), allowMissingColumns=True)
        .groupBy("region", "hour")
        .agg(
            *[count_if(quarter == q).alias(f"demand_rows_{q}") for q in quarters],
            *[
                F.max(when(quarter == q, col("load_mw"))).alias(f"load_mw_{q}")
                for q in quarters
            ],
            *[
                F.max(name).alias(name)
                for name in ("is_wanted", "temperature", "temperature_rows")
            ],
        )
        .filter("is_wanted")
        .withColumn("quarter", explode(lit([*quarters])))
        .withColumn("slot", col("hour") * SLOTS_PER_HOUR + col("quarter"))
        .filter(coalesce(is_in_range, lit(False)))
        .select(
            "region",
            "slot",
            *map(unpivot_quarter, ("demand_rows", "load_mw")),
            "temperature",
            "temperature_rows",
        )
        .withColumn("utc_ts", period_start("slot"))
    )


def align_on_grid(inputs: CycleInputs, keep_unmatched: bool = False) -> DataFrame:
    """Return one row per region and window slot, including the horizon, with raw `load_mw` and `temperature` or null.

    By default a slot is populated only if its hour has a temperature row and the slot has a demand row or lies in
    the horizon. A region with multiple temperature rows in an hour, or multiple demand rows in a slot, cannot be
    aligned: all its rows report the reason in `fault`. With `keep_unmatched` the two series are populated
    independently, and each hour's earliest temperature is used.
    """
    window = inputs.window
    grid_df = gap_fill_join(
        inputs.regions,
        window.start,
        window.score_end,
        filter_time_range(inputs.demand, window.start, window.end),
        filter_time_range(inputs.temperature, window.start, window.score_end),
    )
    error_message = when(
        col("demand_rows") > 1, concat(lit("Several demand rows at "), "utc_ts")
    )
    is_usable = lit(True)
    if not keep_unmatched:
        duplicate_hour_message = concat(
            lit("Several temperature rows in the hour of "), "utc_ts"
        )
        error_message = error_message.when(
            col("temperature_rows") > 1, duplicate_hour_message
        )
        is_usable = (col("temperature_rows") > 0) & (
            (col("demand_rows") > 0) | window.is_horizon()
        )
    return grid_df.select(
        "region",
        "utc_ts",
        when(is_usable, col("load_mw")).alias("load_mw"),
        when(is_usable, col("temperature")).alias("temperature"),
        F.min(error_message).over(full_region_window()).alias("fault"),
    )


def get_alignment_status(grid_df: DataFrame, window: ForecastWindow) -> DataFrame:
    """Return one row per region of an aligned grid, with its alignment error or null as `error_message`."""
    return filter_time_range(grid_df, window.end, window.end).select(
        "region", col("fault").alias("error_message")
    )


def ordered_region_window() -> WindowSpec:
    """Return a window partitioned by region and ordered by time. On the gap-free grid, one row is 15 minutes."""
    return Window.partitionBy("region").orderBy("utc_ts")


def full_region_window() -> WindowSpec:
    """Return `ordered_region_window` with an unbounded frame, so both share one sort and sums are deterministic."""
    return ordered_region_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
