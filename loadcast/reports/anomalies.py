"""Detection of stuck meters, outliers, input drift and level shifts."""

from collections.abc import Mapping
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    median,
    size,
    to_date,
    try_divide,
    zip_with,
)
from pyspark.sql.types import DateType

from loadcast.functions.numeric import array_sum
from loadcast.functions.seasonality import is_weekend
from loadcast.functions.timegrid import DAY, HOUR, MICROSECOND, SLOTS_PER_DAY
from loadcast.operators.order_statistics import (
    percentile_positions,
    select_order_statistics,
    with_median,
)
from loadcast.operators.per_region import Columns, apply_per_region
from loadcast.operators.sequences import find_runs
from loadcast.operators.series import (
    filter_time_range,
    non_null_loads,
    slot_loads,
    stack_series,
)
from loadcast.operators.skew import ROWS_PER_TASK, salted_join
from loadcast.schemas import LONG, REAL, Series, nullable_fields
from loadcast.sources.folders import materialize
from loadcast.window import ForecastWindow

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MODIFIED_Z_SCORE_FACTOR = 0.6745
OUTLIER_THRESHOLD = 3.5

_DECILES = range(10, 100, 10)
_MIN_SLOTS_PER_DAY = SLOTS_PER_DAY // 2
_MIN_SEGMENT_DAYS = 3


def find_stuck_runs(
    demand: DataFrame, min_duration: timedelta = HOUR, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find runs of at least `min_duration` in which a meter reports a constant value. Null loads do not end a run."""

    def continues_run(reading: Column, next_reading: Column) -> Column:
        is_within_max_gap = next_reading["utc_ts"] - reading["utc_ts"] <= lit(max_gap)
        return (next_reading["load_mw"] == reading["load_mw"]) & is_within_max_gap

    loads = non_null_loads(demand).select("region", "utc_ts", "load_mw")
    return (
        find_runs(loads, ["region"], ["utc_ts"], continues_run)
        .select(
            "region",
            col("first.utc_ts").alias("first_ts"),
            col("last.utc_ts").alias("last_ts"),
            col("row_count").alias("reading_count"),
            "first.load_mw",
        )
        .filter(col("last_ts") - col("first_ts") >= lit(min_duration))
    )


def detect_outliers(
    demand: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
    max_window_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Detect outliers per region, hour and day type using the median and median absolute deviation (MAD).

    Group sizes are counted first. Groups of up to `max_window_rows` rows get both statistics from window functions
    in a single shuffle. Larger groups get the same exact results with their rows distributed across tasks.
    """
    group_cols = ["hour_type", "region"]
    load = col("load_mw")
    deviation = F.abs(col("load_mw") - col("median_mw"))
    loads = non_null_loads(demand).withColumn(
        "hour_type", hour("utc_ts") * 2 + is_weekend("utc_ts").cast("int")
    )
    large_groups = materialize(
        loads.groupBy(*group_cols).count().filter(col("count") > max_window_rows),
        "large-groups",
    )

    group_window = Window.partitionBy(*group_cols)
    loads_with_stats = (
        loads.join(large_groups, group_cols, "left_anti")
        .withColumn("median_mw", median(load).over(group_window))
        .withColumn("mad_mw", median(deviation).over(group_window))
    )
    if not large_groups.isEmpty():
        large_group_loads = with_median(
            loads.join(large_groups, group_cols, "left_semi"),
            group_cols,
            load,
            "median_mw",
            spread_by="utc_ts",
        )
        loads_with_stats = loads_with_stats.unionByName(
            with_median(
                large_group_loads, group_cols, deviation, "mad_mw", spread_by="utc_ts"
            )
        )

    score = try_divide(
        _MODIFIED_Z_SCORE_FACTOR * (load - col("median_mw")), col("mad_mw")
    ).alias("score")
    return loads_with_stats.select(
        "region", "utc_ts", "load_mw", "median_mw", "mad_mw", score
    ).filter(F.abs("score") > threshold)


def input_drift(
    tables: Mapping[Series, DataFrame],
    window: ForecastWindow,
    lookback: timedelta = 7 * DAY,
) -> DataFrame:
    """Compute the population stability index `psi` of recent readings against earlier ones, per series and region.

    Bin edges are the baseline deciles. A pseudocount of 0.5 is added to each bin so that none is empty.
    """
    group_cols = ["series", "region"]
    readings = stack_series(tables).filter(col("reading").isNotNull())
    baseline = filter_time_range(readings, window.start, window.end - lookback)
    bin_edges = select_order_statistics(
        baseline, group_cols, col("reading"), percentile_positions(_DECILES)
    )
    cumulative_counts = [
        count_if(col("reading") <= col("picked")[i]) for i in range(len(_DECILES))
    ]
    histograms = (
        salted_join(
            filter_time_range(
                readings, window.end - lookback + MICROSECOND, window.end
            ),
            bin_edges,
            group_cols,
            "utc_ts",
        )
        .groupBy(*group_cols, col("size").alias("baseline_count"), "at_or_below")
        .agg(
            count("*").alias("recent_count"),
            array(*cumulative_counts).alias("recent_at_or_below"),
        )
    )

    def compute_bin_shares(cumulative_col: str, total_col: str) -> Column:
        ends = array_append(cumulative_col, col(total_col))
        starts = array_prepend(cumulative_col, lit(0).cast("long"))
        return zip_with(
            ends,
            starts,
            lambda end, start: (end - start + 0.5) / (col(total_col) + size(ends) / 2),
        )

    recent_shares = compute_bin_shares("recent_at_or_below", "recent_count")
    baseline_shares = compute_bin_shares("at_or_below", "baseline_count")
    psi_terms = zip_with(
        recent_shares,
        baseline_shares,
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return histograms.select(
        *group_cols, "baseline_count", "recent_count", array_sum(psi_terms).alias("psi")
    )


def level_segments(demand: DataFrame, min_shift: float = 0.15) -> DataFrame:
    """Split each region's history by binary segmentation where the relative shift in daily mean exceeds `min_shift`."""

    def segment_region(columns: dict[str, np.ndarray]) -> Columns:
        dates = columns["utc_date"]
        daily_means = columns["level"]
        starts, pending = [], [(0, len(daily_means))]
        while pending:
            start, stop = pending.pop()
            if change_point := _find_change_point(daily_means[start:stop], min_shift):
                pending += [(start + change_point, stop), (start, start + change_point)]
            else:
                starts.append(start)
        day_counts = np.diff([*starts, len(daily_means)])
        return {
            "first_date": dates[starts],
            "last_date": dates[day_counts.cumsum() - 1],
            "day_count": day_counts,
            "mean_mw": np.add.reduceat(daily_means, starts) / day_counts,
        }

    daily_loads = (
        slot_loads(demand)
        .groupBy("region", to_date("utc_ts").alias("utc_date"))
        .agg(avg("load_mw").alias("level"), count("*").alias("slots"))
        .filter(col("slots") >= _MIN_SLOTS_PER_DAY)
    )
    fields = (
        nullable_fields(DateType(), "first_date", "last_date")
        + nullable_fields(LONG, "day_count")
        + nullable_fields(REAL, "mean_mw")
    )
    return apply_per_region(daily_loads, "utc_date", segment_region, fields)


def _find_change_point(daily_means: np.ndarray, min_shift: float) -> int | None:
    """Return the split index that minimises squared error, or None if the series is too short or the shift too small."""
    splits = np.arange(_MIN_SEGMENT_DAYS, len(daily_means) - _MIN_SEGMENT_DAYS + 1)
    if not len(splits):
        return None
    cusum = (daily_means - daily_means.mean()).cumsum()[splits - 1]
    mean_shift = cusum * len(daily_means) / (splits * (len(daily_means) - splits))
    sse_reduction = mean_shift * cusum
    best_idx = np.isclose(
        sse_reduction, sse_reduction.max(), rtol=1e-12, atol=0
    ).argmax()
    return (
        splits[best_idx]
        if abs(mean_shift[best_idx]) > min_shift * np.abs(daily_means).mean()
        else None
    )
