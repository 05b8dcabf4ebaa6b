"""Rolling load statistics over a trailing 24-hour window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    first,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from loadcast.functions.timegrid import (
    HOURS_PER_DAY,
    SLOTS_PER_HOUR,
    is_on_grid,
    ceil_period_index,
    period_start,
)
from loadcast.operators.skew import repartition_for_aggregation, partition_count

_AGGREGATE_FUNCTIONS = {
    "size": F.sum,
    "offsets": F.sum,
    "squares": F.sum,
    "lowest": F.min,
    "highest": F.max,
}


def rolling_24h_stats(demand: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour count, mean, min, max and standard deviation of all loads at each on-grid row.

    Readings are pre-aggregated to one row per hour, with a summary of each quarter hour. A slot's window combines
    23 full hours, shared by four slots, with each quarter from either the current hour or the same hour a day earlier.
    """
    quarters = range(SLOTS_PER_HOUR)
    region_window = Window.partitionBy("region").orderBy("hour")
    unbounded_window = region_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slotted = demand.withColumns(
        {"slot": ceil_period_index("utc_ts"), "on_grid": is_on_grid("utc_ts")}
    )
    num_partitions = partition_count(demand)
    hourly_stats = (
        repartition_for_aggregation(
            slotted.withColumn("hour", floor(col("slot") / SLOTS_PER_HOUR)),
            num_partitions,
            "region",
            "hour",
        )
        .groupBy("region", "hour")
        .agg(
            avg("load_mw").alias("mean"),
            array(*map(_summarise_quarter_hour, quarters)).alias("own"),
        )
        .repartition(num_partitions, "region")
        .withColumn(
            "centre", percentile_approx("mean", 0.5, 100).over(unbounded_window)
        )
    )

    hour_agg = _merge_partial_aggregates(
        [_to_partial_aggregates(col("own")[quarter]) for quarter in quarters]
    )
    full_hours_window = region_window.rangeBetween(1 - HOURS_PER_DAY, -1)
    full_hours_agg = struct(
        *[
            agg_fn(hour_agg[name]).over(full_hours_window).alias(name)
            for name, agg_fn in _AGGREGATE_FUNCTIONS.items()
        ]
    )
    previous_day_quarters = first("own").over(
        region_window.rangeBetween(-HOURS_PER_DAY, -HOURS_PER_DAY)
    )
    windowed = hourly_stats.withColumns(
        {"between": full_hours_agg, "day_before": previous_day_quarters}
    )
    slots = windowed.select("*", posexplode("own").alias("quarter", "last"))

    boundary_quarters = [
        when(col("quarter") >= q, col("own")[q]).otherwise(col("day_before")[q])
        for q in quarters
    ]
    rolling_agg = _merge_partial_aggregates(
        [col("between"), *map(_to_partial_aggregates, boundary_quarters)]
    )
    count = col("day.size")
    offset_sum = col("day.offsets")
    sum_sq_deviations = when(
        col("day.lowest") < col("day.highest"),
        col("day.squares") - offset_sum * offset_sum / count,
    )
    return (
        slots.filter("last.has_grid_row")
        .withColumn("day", rolling_agg)
        .select(
            "region",
            period_start(col("hour") * SLOTS_PER_HOUR + col("quarter")).alias("utc_ts"),
            "last.load_mw",
            count.alias("reading_count"),
            (col("centre") + try_divide(offset_sum, count)).alias("mean_mw"),
            col("day.lowest").alias("min_mw"),
            col("day.highest").alias("max_mw"),
            when(
                count > 1, sqrt(greatest(sum_sq_deviations, lit(0.0)) / (count - 1))
            ).alias("stddev_mw"),
        )
    )


def _summarise_quarter_hour(quarter: int) -> Column:
    """Aggregate the loads in the 15 minutes ending at `quarter`, and capture the on-grid reading at that boundary."""
    in_quarter = col("slot") % SLOTS_PER_HOUR == quarter
    load = when(in_quarter, col("load_mw"))
    return struct(
        bool_or(in_quarter & col("on_grid")).alias("has_grid_row"),
        F.max(when(col("on_grid"), load)).alias("load_mw"),
        F.count(load).alias("size"),
        avg(load).alias("mean"),
        var_pop(load).alias("variance"),
        F.min(load).alias("lowest"),
        F.max(load).alias("highest"),
    )


def _to_partial_aggregates(summary: Column) -> Column:
    """Convert a summary to mergeable partial aggregates.

    Values are shifted by the region's `centre` to avoid catastrophic cancellation when the variance is small.
    """
    count = summary["size"]
    offset = summary["mean"] - col("centre")
    return struct(
        count.alias("size"),
        (count * offset).alias("offsets"),
        (count * (summary["variance"] + offset * offset)).alias("squares"),
        summary["lowest"].alias("lowest"),
        summary["highest"].alias("highest"),
    )


def _merge_partial_aggregates(partials: Sequence[Column]) -> Column:
    def null_safe_sum(*values: Column) -> Column:
        return sum(coalesce(value, lit(0)) for value in values)

    merge_fns = {F.sum: null_safe_sum, F.min: least, F.max: greatest}
    return struct(
        *[
            merge_fns[agg_fn](*[partial[name] for partial in partials]).alias(name)
            for name, agg_fn in _AGGREGATE_FUNCTIONS.items()
        ]
    )
