"""Reports on data coverage by region and slot, and on rows dropped during alignment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    when,
)

from loadcast.functions.timegrid import (
    DAY,
    HOUR,
    MINUTE,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    elapsed,
    is_on_grid,
    month_start,
    period_index,
    datetime_to_period_index,
    period_start,
    timestamp_ntz_literal,
)
from loadcast.operators.alignment import CycleInputs, hourly_temperature, with_hour
from loadcast.operators.features import build_imputed_series, drop_failed_regions
from loadcast.operators.lookups import cast_region_key
from loadcast.operators.series import (
    distinct_regions,
    filter_time_range,
    latest_timestamp,
    non_null_loads,
    slot_loads,
)

_SLOTS_PER_MASK = SLOTS_PER_DAY // 2


def build_region_roster(
    demand: DataFrame,
    temperature: DataFrame,
    forecast_regions: DataFrame,
    lookup: DataFrame,
) -> DataFrame:
    """List every region found in any input table with its name, coordinates, forecast flag and data freshness."""
    demand_stats = demand.groupBy("region").agg(
        count("*").alias("demand_rows"), F.max("utc_ts").alias("last_demand_ts")
    )
    temperature_stats = temperature.groupBy("region").agg(
        F.max("utc_ts").alias("last_temperature_ts")
    )
    minutes_behind = floor(
        elapsed(
            "last_demand_ts", timestamp_ntz_literal(latest_timestamp(demand)), MINUTE
        )
    )
    return (
        cast_region_key(lookup)
        .withColumn("is_listed", lit(True))
        .join(
            distinct_regions(forecast_regions).withColumn("is_forecast", lit(True)),
            "region",
            "full",
        )
        .join(demand_stats.join(temperature_stats, "region", "full"), "region", "full")
        .fillna({"is_listed": False, "is_forecast": False, "demand_rows": 0})
        .withColumn("minutes_behind", minutes_behind)
    )


def input_readiness(inputs: CycleInputs) -> DataFrame:
    """Report each region's cycle window, its load and temperature counts, and the horizon slots with weather data."""
    window = inputs.window
    loads_by_region = slot_loads(
        filter_time_range(inputs.demand, window.start, window.end)
    ).groupBy("region")
    hours_by_region = hourly_temperature(
        filter_time_range(inputs.temperature, window.start, window.score_end)
    ).groupBy("region")
    overlap_start = greatest(
        col("hour") * SLOTS_PER_HOUR, lit(datetime_to_period_index(window.score_start))
    )
    overlap_stop = least(
        (col("hour") + 1) * SLOTS_PER_HOUR,
        lit(datetime_to_period_index(window.score_end) + 1),
    )
    covered_horizon_slots = when(
        col("temperature").isNotNull() & (overlap_start < overlap_stop),
        overlap_stop - overlap_start,
    )
    temperature_stats = hours_by_region.agg(
        count("temperature").alias("temperature_hours"),
        count_if(col("temperature_rows") > 1).alias("crowded_hours"),
        F.sum(covered_horizon_slots).alias("announced_slots"),
    )
    bounds = {
        "train_from": window.start,
        "start_ts": window.score_start,
        "score_until": window.score_end,
    }
    return (
        inputs.regions.withColumns(
            {name: timestamp_ntz_literal(ts) for name, ts in bounds.items()}
        )
        .join(
            loads_by_region.agg(
                F.max("utc_ts").alias("last_load_ts"), count("*").alias("load_slots")
            ),
            "region",
            "left",
        )
        .join(temperature_stats, "region", "left")
        .fillna(0)
    )


def summarise_imputation(inputs: CycleInputs) -> DataFrame:
    """Return imputation means and training slot counts by value source for each successfully aligned region."""
    source_counts = [
        count_if(col(f"{series}_source") == source).alias(f"{series}_{source}_slots")
        for series in ("load", "temperature")
        for source in ("observed", "previous_day", "mean")
    ]
    return (
        drop_failed_regions(build_imputed_series(inputs))
        .filter(~inputs.window.is_horizon())
        .groupBy("region")
        .agg(
            F.max("mean_load_mw").alias("mean_load_mw"),
            F.max("mean_temperature").alias("mean_temperature"),
            *source_counts,
        )
    )


def find_duplicate_temperature_hours(
    temperature: DataFrame, demand: DataFrame
) -> DataFrame:
    """Find hours with multiple temperature rows, which fail a region's feature step, and count affected load slots."""
    duplicate_hours = (
        with_hour(temperature)
        .groupBy("region", "hour")
        .agg(
            count("*").alias("row_count"),
            F.min("utc_ts").alias("first_ts"),
            F.max("utc_ts").alias("last_ts"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .filter(col("row_count") > 1)
    )
    slot_counts = (
        with_hour(demand.filter(is_on_grid("utc_ts"))).groupBy("region", "hour").count()
    )
    return duplicate_hours.join(slot_counts, ["region", "hour"], "left").select(
        "region",
        period_start("hour", HOUR).alias("hour_ts"),
        *duplicate_hours.columns[2:],
        coalesce("count", lit(0)).alias("slots_affected"),
    )


def alignment_losses(demand: DataFrame, temperature: DataFrame) -> DataFrame:
    """Count demand rows per region and month by outcome: off-grid, null, no matching temperature row, or kept."""
    hourly_counts = (
        with_hour(demand)
        .withColumn("on_grid", is_on_grid("utc_ts"))
        .groupBy("region", "hour")
        .agg(
            count("*").alias("rows"),
            count_if("on_grid").alias("grid_rows"),
            count_if(col("on_grid") & col("load_mw").isNotNull()).alias("loads"),
        )
    )
    has_weather = col("temperature_rows").isNotNull()
    return (
        hourly_counts.join(hourly_temperature(temperature), ["region", "hour"], "left")
        .groupBy("region", month_start(period_start("hour", HOUR)).alias("month_start"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(col("rows") - col("grid_rows")).alias("off_grid_rows"),
            F.sum(col("grid_rows") - col("loads")).alias("null_load_rows"),
            F.sum(when(has_weather, 0).otherwise(col("loads"))).alias(
                "no_temperature_rows"
            ),
            F.sum(when(has_weather, col("loads")).otherwise(0)).alias("kept_rows"),
        )
        .withColumn("kept_share", col("kept_rows") / col("total_rows"))
    )


def find_outages(demand: DataFrame) -> DataFrame:
    """Find runs of 15-minute slots with no load, from a region's first load through the table's last slot.

    Gaps are derived from consecutive readings, so no time grid is generated. The window only processes on-grid rows.
    """
    last_slot = period_index(timestamp_ntz_literal(latest_timestamp(demand)))
    desc_window = Window.partitionBy("region").orderBy(desc("slot"))
    return (
        demand.filter(is_on_grid("utc_ts"))
        .select(
            "region",
            period_index("utc_ts").alias("slot"),
            col("load_mw").isNotNull().alias("has_load"),
        )
        .withColumn("rows_to_end", row_number().over(desc_window).cast("long"))
        .filter("has_load")
        .withColumns(
            {
                "gap_end": coalesce(lag("slot").over(desc_window) - 1, last_slot),
                "null_rows": col("rows_to_end")
                - lag("rows_to_end", default=0).over(desc_window)
                - 1,
            }
        )
        .filter(col("gap_end") > col("slot"))
        .select(
            "region",
            period_start(col("slot") + 1).alias("gap_start"),
            period_start("gap_end").alias("gap_end"),
            (col("gap_end") - col("slot")).alias("missing_slots"),
            "null_rows",
            (col("gap_end") == last_slot).alias("is_open"),
        )
    )


def slot_coverage(demand: DataFrame) -> DataFrame:
    """Count the distinct regions and region-slots with load data per day, per month and overall.

    Each region-day's slots fit in two bitmasks, which give exact counts at no more cost than an approximate sketch.
    """

    def count_covered_slots(mask_index: int) -> Column:
        bit = (col("slot") % SLOTS_PER_DAY - mask_index * _SLOTS_PER_MASK).cast("int")
        mask = call_function("shiftleft", lit(1).cast("long"), bit)
        return bit_count(
            bit_or(when(bit.between(0, _SLOTS_PER_MASK - 1), mask).otherwise(0))
        )

    day_start = period_start("day", DAY)
    region_days = (
        non_null_loads(demand)
        .withColumn("slot", period_index("utc_ts"))
        .groupBy("region", floor(col("slot") / SLOTS_PER_DAY).alias("day"))
        .agg(
            count("*").alias("readings"),
            (count_covered_slots(0) + count_covered_slots(1)).alias("slots"),
        )
        .withColumns({"month": month_start(day_start), "day": day_start.cast("date")})
    )
    period_totals = region_days.rollup("month", "day").agg(
        F.sum("readings").alias("reading_count"),
        count_distinct("region").alias("regions_estimate"),
        F.sum("slots").alias("slots_estimate"),
    )
    rollup_level = (
        when(col("day").isNotNull(), "day")
        .when(col("month").isNotNull(), "month")
        .otherwise("total")
    )
    return period_totals.select(
        rollup_level.alias("period_level"),
        coalesce("day", "month").alias("period_start"),
        *period_totals.columns[2:],
    )
