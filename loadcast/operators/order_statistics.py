"""Exact medians and percentiles for groups of any size.

No group is fully sorted or held in memory. Value counts are summed into narrow histogram buckets (the `band` column),
and each group's cumulative counts identify the few buckets that contain the target positions. Only those buckets are
sorted, each independently. If values are skewed into one bucket, equal-sized range partitions are used instead.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    shiftright,
    signum,
    sort_array,
    transform,
)

from loadcast.operators.skew import (
    has_hot_group,
    with_range_partition_id,
    partition_count,
    salted_join,
)
from loadcast.sources.folders import materialize

# A bucket spans about 1.6 percent of its values' magnitude. The shift makes the logarithm of every double positive.
_BUCKETS_PER_LOG_UNIT = 64
_LOG_SHIFT = 746


def percentile_positions(percents: Iterable[int]) -> Callable[[Column], Column]:
    """Return a function mapping group size n to the positions `max(ceil(percent * n / 100), 1)`, using integer math."""
    percent_array = expr(f"array({', '.join(map(str, percents))})")
    return lambda size: transform(
        percent_array,
        lambda percent: greatest(
            call_function("div", percent * size + 99, lit(100)), lit(1)
        ),
    )


def select_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    positions: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's non-null count (`size`) and an array of its values at the target positions (`picked`).

    `positions` maps a group's size to an ascending array of 1-based positions, where 1 is the lowest value.
    `at_or_below` holds the number of values less than or equal to each selected value.
    """
    values = df.select(*keys, value.alias("value")).filter(col("value").isNotNull())
    num_partitions = partition_count(df)
    frequency = count("*").alias("frequency")

    # Most values are distinct, so repartition before counting, or a task would hold its whole file split in memory.
    if has_hot_group(values, *keys, _log_bucket(col("value"))):
        counts = (
            values.repartition(num_partitions).groupBy(*keys, "value").agg(frequency)
        )
        bucketed = with_range_partition_id(
            counts, [*keys, "value"], "band", num_partitions
        ).repartition(num_partitions, *keys, "band")
    else:
        repartitioned = values.withColumn(
            "band", _log_bucket(col("value"))
        ).repartition(num_partitions, *keys, "band")
        bucketed = repartitioned.groupBy(*keys, "band", "value").agg(frequency)

    running_window = Window.partitionBy(*keys).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumns(
            {
                "size": F.sum("frequency").over(full_window),
                "reached": F.sum("frequency").over(running_window),
            }
        )
        .select(
            *keys,
            "band",
            "size",
            (col("reached") - col("frequency")).alias("below_band"),
            _positions_in_row(positions(col("size"))).alias("wanted"),
        )
        .filter(F.size("wanted") > 0)
    )
    value_window = (
        Window.partitionBy(*keys, "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(target_buckets, [*keys, "band"])
        .withColumn(
            "reached", col("below_band") + F.sum("frequency").over(value_window)
        )
        .select(
            *keys, "size", "value", "reached", explode(_positions_in_row(col("wanted")))
        )
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            sort_array(collect_list("value")).alias("picked"),
            sort_array(collect_list("reached")).alias("at_or_below"),
        )
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value: Column, name: str, spread_by: str
) -> DataFrame:
    """Add each group's exact median of `value` as column `name`. Even-sized groups average the two middle values."""

    def median_positions(size: Column) -> Column:
        return array(shiftright(size + 1, 1), shiftright(size, 1) + 1)

    order_stats = select_order_statistics(df, keys, value, median_positions)
    medians = order_stats.select(
        *keys, ((col("picked")[0] + col("picked")[1]) / 2).alias(name)
    )
    return salted_join(df, materialize(medians, "medians"), keys, spread_by)


def _log_bucket(value: Column) -> Column:
    """Return a log-scale integer bucket id that is non-decreasing in `value`."""
    magnitude = (log(F.abs(value)) + _LOG_SHIFT) * _BUCKETS_PER_LOG_UNIT
    return coalesce(floor(signum(value) * magnitude), lit(0))


def _positions_in_row(positions: Column) -> Column:
    """Filter `positions` to the row's cumulative count range, `(reached - frequency, reached]`."""
    cum_count = col("reached")
    return F.filter(
        positions,
        lambda position: (position > cum_count - col("frequency"))
        & (position <= cum_count),
    )
