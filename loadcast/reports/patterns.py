"""Daily load seasonality per region: profiles, autocorrelation and decomposition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    month,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from loadcast.functions.seasonality import is_weekend
from loadcast.functions.timegrid import SLOTS_PER_DAY, period_index
from loadcast.operators.series import non_null_loads, slot_loads
from loadcast.schemas import LAGS

_MIN_TREND_SLOTS = 72


def typical_daily_profile(demand: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of load per region, month, day type and 15-minute slot.

    `shape_index` is that mean divided by the region's mean absolute load.
    """
    slot_stats = (
        non_null_loads(demand)
        .groupBy(
            "region",
            month("utc_ts").alias("monofyear"),
            is_weekend("utc_ts").cast("int").alias("weekend"),
            (period_index("utc_ts") % SLOTS_PER_DAY).cast("int").alias("slot_of_day"),
        )
        .agg(
            count("*").alias("reading_count"),
            avg("load_mw").alias("mean_mw"),
            stddev_samp("load_mw").alias("stddev_mw"),
            F.sum(F.abs("load_mw")).alias("magnitude"),
        )
    )
    region_window = Window.partitionBy("region")
    mean_abs_load = F.sum("magnitude").over(region_window) / F.sum(
        "reading_count"
    ).over(region_window)
    return slot_stats.withColumn(
        "shape_index", try_divide(col("mean_mw"), mean_abs_load)
    ).drop("magnitude")


def autocorrelation(demand: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Compute the autocorrelation of measured load per region and lag, with `lags` in 15-minute slots."""
    region_window = Window.partitionBy("region").orderBy("slot")
    lagged_loads = {
        lag: F.max("load_mw").over(region_window.rangeBetween(-lag, -lag))
        for lag in lags
    }
    lag_structs = [
        struct(lit(lag).alias("lag_slots"), load.alias("earlier"))
        for lag, load in lagged_loads.items()
    ]
    pairs = (
        slot_loads(demand)
        .select("region", "load_mw", array(*lag_structs).alias("lagged"))
        .select("region", "load_mw", inline("lagged"))
        .withColumn("later", when(col("earlier").isNotNull(), col("load_mw")))
    )
    both_vary = (F.min("earlier") < F.max("earlier")) & (
        F.min("later") < F.max("later")
    )
    stddev_product = when(both_vary, stddev_pop("earlier") * stddev_pop("later"))
    return pairs.groupBy("region", "lag_slots").agg(
        count("earlier").alias("pair_count"),
        try_divide(covar_pop("earlier", "later"), stddev_product).alias("correlation"),
        avg(F.abs(col("later") - col("earlier"))).alias("mean_abs_change_mw"),
    )


def decompose(demand: DataFrame) -> DataFrame:
    """Decompose on-grid load additively into trend (centred 24-hour moving average), daily seasonality and residual."""
    half_day = SLOTS_PER_DAY // 2
    trend_window = (
        Window.partitionBy("region")
        .orderBy("slot")
        .rangeBetween(-half_day, half_day - 1)
    )
    seasonal_window = Window.partitionBy("region", col("slot") % SLOTS_PER_DAY)
    slot_count = count("*").over(trend_window)
    detrended = col("load_mw") - col("trend_mw")
    return (
        slot_loads(demand)
        .withColumn(
            "trend_mw",
            when(
                slot_count >= _MIN_TREND_SLOTS,
                F.sum("load_mw").over(trend_window) / slot_count,
            ),
        )
        .select(
            "region",
            "utc_ts",
            "load_mw",
            "trend_mw",
            avg(detrended).over(seasonal_window).alias("seasonal_mw"),
        )
        .withColumn("residual_mw", detrended - col("seasonal_mw"))
    )
