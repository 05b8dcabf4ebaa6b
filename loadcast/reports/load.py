"""Load reports: energy, peaks, ramps and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    grouping_id,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from loadcast.functions.seasonality import is_business_hour, is_weekend
from loadcast.functions.timegrid import (
    DAY,
    HOUR,
    MICROSECOND,
    SLOT,
    SLOTS_PER_HOUR,
    month_start,
    period_index,
    period_start,
)
from loadcast.operators.lookups import join_region_details
from loadcast.operators.order_statistics import (
    percentile_positions,
    select_order_statistics,
)
from loadcast.operators.sequences import with_next_within
from loadcast.operators.series import non_null_loads, slot_loads
from loadcast.operators.skew import repartition_for_aggregation, partition_count

# A KLL sketch of this size has a normalised rank error of at most about 0.15%.
_SKETCH_SIZE = 2000


def resample(demand: DataFrame) -> DataFrame:
    """Resample readings of any frequency to 15-minute slots per region, including off-grid telemetry."""
    slotted = demand.withColumn("slot", period_index("utc_ts"))
    readings = repartition_for_aggregation(
        slotted, partition_count(demand), "region", "slot"
    )
    slot_stats = readings.groupBy("region", "slot").agg(
        F.min("utc_ts").alias("first_ts"),
        count("*").alias("row_count"),
        count("load_mw").alias("value_count"),
        avg("load_mw").alias("mean_mw"),
        F.min("load_mw").alias("min_mw"),
        F.max("load_mw").alias("max_mw"),
        max_by("load_mw", when(col("load_mw").isNotNull(), col("utc_ts"))).alias(
            "last_mw"
        ),
    )
    slot_ts = period_start("slot")
    has_grid_row = (col("first_ts") == slot_ts).alias("has_grid_row")
    return slot_stats.select(
        "region", slot_ts.alias("slot_ts"), *slot_stats.columns[3:], has_grid_row
    )


def daily_energy(demand: DataFrame) -> DataFrame:
    """Compute energy, coverage and peak load per region and day.

    Each load is forward-filled until the next reading, for at most 15 minutes and never past midnight.
    """
    loads = non_null_loads(demand).select("region", "utc_ts", "load_mw")
    start_us = period_index("utc_ts", MICROSECOND)
    day_length_us = DAY // MICROSECOND
    gap_us = period_index("next.utc_ts", MICROSECOND) - start_us
    duration_us = least(
        gap_us, lit(SLOT // MICROSECOND), day_length_us - start_us % day_length_us
    )
    daily_stats = (
        with_next_within(loads, ["region"], "utc_ts", SLOT)
        .withColumn("held", duration_us)
        .groupBy("region", to_date("utc_ts").alias("utc_date"))
        .agg(
            (F.sum("held") / (HOUR / MICROSECOND)).alias("covered_hours"),
            (F.sum(col("load_mw") * col("held")) / (HOUR / MICROSECOND)).alias(
                "energy_mwh"
            ),
            F.max("load_mw").alias("peak_mw"),
            F.min(struct(-col("load_mw"), "utc_ts"))["utc_ts"].alias("peak_ts"),
        )
    )
    mean_mw = (col("energy_mwh") / col("covered_hours")).alias("mean_mw")
    return daily_stats.select(
        "region",
        "utc_date",
        "covered_hours",
        "energy_mwh",
        mean_mw,
        "peak_mw",
        "peak_ts",
    )


def coincident_peaks(demand: DataFrame) -> DataFrame:
    """Return each month's system peak, with each region's contribution and its own non-coincident peak."""
    loads = slot_loads(demand)
    system_peaks = (
        loads.groupBy("utc_ts")
        .agg(F.round(F.sum("load_mw"), 3).alias("system_mw"))
        .groupBy(month_start("utc_ts").alias("month_start"))
        .agg(
            F.min(struct(-col("system_mw"), "utc_ts"))["utc_ts"].alias("peak_ts"),
            F.max("system_mw").alias("system_mw"),
        )
    )
    coincident_mw = F.max(when(col("utc_ts") == col("peak_ts"), col("load_mw")))

    # The peaks are safe to broadcast: one row per calendar month, regardless of the number of regions or readings.
    return (
        loads.withColumn("month_start", month_start("utc_ts"))
        .join(broadcast(system_peaks), "month_start")
        .groupBy("month_start", "region", "peak_ts", "system_mw")
        .agg(
            coincident_mw.alias("coincident_mw"),
            try_divide(coincident_mw, col("system_mw")).alias("system_share"),
            F.max("load_mw").alias("own_peak_mw"),
        )
    )


def calendar_rollup(demand: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Aggregate energy and min/max load by region and month, by region, by month and overall."""
    energy = col("load_mw") * (SLOT / HOUR)
    aggregations = {
        "slot_count": (F.sum, lit(1)),
        "energy_mwh": (F.sum, energy),
        "business_mwh": (
            F.sum,
            when(is_business_hour("utc_ts"), energy).otherwise(0.0),
        ),
        "weekend_mwh": (F.sum, when(is_weekend("utc_ts"), energy).otherwise(0.0)),
        "min_mw": (F.min, col("load_mw")),
        "max_mw": (F.max, col("load_mw")),
    }
    # Pre-aggregate by month, because the cube expands each input row into four.
    cubed = (
        slot_loads(demand)
        .groupBy("region", month_start("utc_ts").alias("month_start"))
        .agg(
            *[
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            ]
        )
        .cube("region", "month_start")
        .agg(
            grouping_id().alias("level"),
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()],
        )
    )
    level_name = lit(["region_month", "region", "month", "total"])[col("level")]
    return join_region_details(cubed, region_lookup, "region_name").select(
        level_name.alias("rollup_level"),
        "region",
        "month_start",
        "region_name",
        *aggregations,
    )


def steepest_ramps(demand: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest ramps per region and direction, between on-grid loads one hour apart."""
    same_minute_window = Window.partitionBy(
        "region", col("slot") % SLOTS_PER_HOUR
    ).orderBy("slot")
    has_previous_hour = (
        lag("slot").over(same_minute_window) == col("slot") - SLOTS_PER_HOUR
    )
    rank_window = Window.partitionBy("region", "direction").orderBy(
        F.abs("change_mw").desc(), "slot"
    )
    return (
        slot_loads(demand)
        .select(
            "region",
            "slot",
            when(has_previous_hour, lag("load_mw").over(same_minute_window)).alias(
                "from_mw"
            ),
            col("load_mw").alias("to_mw"),
        )
        .withColumn("change_mw", F.round(col("to_mw") - col("from_mw"), 6))
        .filter(col("change_mw") != 0)
        .withColumn("direction", when(col("change_mw") > 0, "up").otherwise("down"))
        .withColumn("ramp_rank", row_number().over(rank_window))
        .filter(col("ramp_rank") <= top_n)
        .withColumn("utc_ts", period_start("slot"))
        .select(
            "region",
            "direction",
            "ramp_rank",
            "utc_ts",
            "from_mw",
            "to_mw",
            "change_mw",
        )
    )


def duration_curve(demand: DataFrame) -> DataFrame:
    """Compute each region's exact load duration curve: the load met or exceeded by 0%, 1%, ..., 100% of readings."""
    negated_load = -col("load_mw")
    curves = select_order_statistics(
        demand, ["region"], negated_load, percentile_positions(range(101))
    )
    return curves.select(
        "region", "size", posexplode("picked").alias("exceeded_percent", "value")
    ).select(
        "region",
        "exceeded_percent",
        col("size").alias("reading_count"),
        (0 - col("value")).alias("load_mw"),
    )


def monthly_percentiles(
    demand: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate monthly load percentiles per region and across all regions (rows with a null `region`).

    Each reading is added to one bounded-size KLL sketch. Regional sketches are merged to get the all-region sketch.
    """
    percentile_cols = [
        kll_sketch_get_quantile_double("sketch", lit(percent / 100)).alias(
            f"p{percent:02d}_mw"
        )
        for percent in percentiles
    ]
    return (
        non_null_loads(demand)
        .groupBy(month_start("utc_ts").alias("month_start"), "region")
        .agg(
            count("*").alias("size"),
            kll_sketch_agg_double("load_mw", _SKETCH_SIZE).alias("sketch"),
        )
        .groupingSets(
            [["region", "month_start"], ["month_start"]], "region", "month_start"
        )
        .agg(
            F.sum("size").alias("reading_count"),
            kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .select("region", "month_start", "reading_count", *percentile_cols)
    )
