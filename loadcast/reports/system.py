"""System-wide load forecast, with fallbacks for regions whose forecast failed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lit,
    max_by,
    struct,
    when,
)

from loadcast.functions.timegrid import DAY
from loadcast.operators.series import (
    distinct_regions,
    filter_time_range,
    non_null_loads,
    time_range,
)

NAIVE_LOOKBACK_DAYS = 7

_SLOT_KEY = ["region", "utc_ts"]


def system_forecast(runs: DataFrame, demand: DataFrame) -> DataFrame:
    """Sum forecasts over all forecast or metered regions per cycle and slot, and count those that used a fallback.

    Each region uses the first available of: the cycle's own prediction (`fresh`), the prediction from its latest
    earlier cycle (`carried`), or its latest load from before the cycle and one to seven whole days before the slot
    (`naive`). Otherwise it counts as `missing`. If a cycle was rerun, the latest non-null prediction is used.
    """
    region_count = distinct_regions(
        runs.select("region").union(demand.select("region"))
    ).count()
    cycle_starts = runs.groupBy("utc_ts").agg(collect_set("start_ts").alias("starts"))

    def get_latest_before_cycle(candidates_col: str) -> Column:
        return array_max(
            F.filter(
                candidates_col, lambda candidate: candidate["since"] < col("start_ts")
            )
        )["mw"]

    fresh_mw = get(
        F.filter(
            "predictions", lambda candidate: candidate["since"] == col("start_ts")
        ),
        0,
    )["mw"]
    contributions = (
        cycle_starts.join(_forecast_candidates(runs, demand), "utc_ts")
        .withColumn("start_ts", explode("starts"))
        .withColumn("fresh", fresh_mw)
        .withColumn(
            "carried",
            when(col("fresh").isNull(), get_latest_before_cycle("predictions")),
        )
        .withColumn(
            "naive",
            when(
                coalesce("fresh", "carried").isNull(), get_latest_before_cycle("loads")
            ),
        )
        .withColumn("mw", coalesce("fresh", "carried", "naive"))
    )
    return contributions.groupBy("start_ts", "utc_ts").agg(
        F.sum("mw").alias("system_mw"),
        F.sum(coalesce("carried", "naive", lit(0.0))).alias("fallback_mw"),
        *[
            count(kind).alias(f"{kind}_regions")
            for kind in ("fresh", "carried", "naive")
        ],
        (region_count - count("mw")).alias("missing_regions"),
    )


def _forecast_candidates(runs: DataFrame, demand: DataFrame) -> DataFrame:
    """Collect `predictions` (one per cycle) and up to seven historical `loads` for each region and slot."""
    valid_run_ts = when(col("load_pred").isNotNull(), col("run_ts"))
    per_cycle = runs.groupBy(*_SLOT_KEY, col("start_ts").alias("since"))
    predicted = per_cycle.agg(max_by("load_pred", valid_run_ts).alias("mw")).withColumn(
        "is_load", lit(False)
    )

    first_ts, last_ts = time_range(runs)
    recent_loads = non_null_loads(
        filter_time_range(
            demand, first_ts and first_ts - NAIVE_LOOKBACK_DAYS * DAY, last_ts
        )
    )
    target_times = array(
        *[col("utc_ts") + lit(days * DAY) for days in range(1, NAIVE_LOOKBACK_DAYS + 1)]
    )
    shifted_loads = recent_loads.select(
        "region",
        col("utc_ts").alias("since"),
        col("load_mw").alias("mw"),
        explode(target_times).alias("utc_ts"),
    )
    measured = filter_time_range(shifted_loads, first_ts, last_ts).withColumn(
        "is_load", lit(True)
    )

    def collect_candidates(condition: Column) -> Column:
        return collect_list(
            when(condition & col("mw").isNotNull(), struct("since", "mw"))
        )

    per_slot = predicted.unionByName(measured).groupBy(*_SLOT_KEY)
    return per_slot.agg(
        collect_candidates(~col("is_load")).alias("predictions"),
        collect_candidates(col("is_load")).alias("loads"),
    )
