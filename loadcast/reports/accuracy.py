"""Accuracy of past forecast runs against observed load. Actuals are never imputed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    max_by,
    min_by,
    sqrt,
    to_date,
    try_divide,
    when,
)

from loadcast.functions.timegrid import DAY, HOUR, SLOT, elapsed, is_on_grid
from loadcast.operators.lookups import join_region_details
from loadcast.operators.order_statistics import (
    percentile_positions,
    select_order_statistics,
)
from loadcast.operators.sequences import with_adjacent_rows
from loadcast.operators.series import actual_loads, time_range
from loadcast.operators.upsert import latest_per_key
from loadcast.schemas import RUN_ORDER
from loadcast.sources.folders import materialize

_SLOT_KEY = ["region", "utc_ts"]
_MIN_BAND_ERRORS = 5


def published_forecasts(runs: DataFrame) -> DataFrame:
    """Return the last finished run's prediction per region and slot as `forecast_mw`, even if it is null."""
    return latest_per_key(runs, _SLOT_KEY, RUN_ORDER).select(
        *_SLOT_KEY, col("load_pred").alias("forecast_mw")
    )


def compare_forecasts_to_actuals(
    forecasts: DataFrame, demand: DataFrame, region_lookup: DataFrame
) -> DataFrame:
    """Full outer join actual and forecast load by slot, adding errors and the region's name and coordinates."""
    region_cols = ("region_name", "latitude", "longitude")
    slots = (
        demand.select(*_SLOT_KEY, col("load_mw").alias("actual_mw"))
        .join(forecasts.withColumn("is_forecast", lit(True)), _SLOT_KEY, "full")
        .filter(col("is_forecast") | is_on_grid("utc_ts"))
    )
    return join_region_details(slots, region_lookup, *region_cols).select(
        *_SLOT_KEY,
        *region_cols,
        "actual_mw",
        "forecast_mw",
        _forecast_error().alias("error_mw"),
        _absolute_percentage_error().alias("abs_pct_error"),
    )


def daily_accuracy(runs: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and MAPE of the published forecasts per region and day."""
    return (
        published_forecasts(runs)
        .join(actual_loads(demand, *time_range(runs)), _SLOT_KEY, "left")
        .groupBy("region", to_date("utc_ts").alias("utc_date"))
        .agg(
            count("*").alias("forecast_slots"),
            count(_forecast_error()).alias("scored_slots"),
            avg(_forecast_error()).alias("bias_mw"),
            avg(F.abs(_forecast_error())).alias("mae_mw"),
            sqrt(avg(_forecast_error() * _forecast_error())).alias("rmse_mw"),
            avg(_absolute_percentage_error()).alias("mape"),
        )
    )


def skill_by_lead(runs: DataFrame, demand: DataFrame) -> DataFrame:
    """Compare the MAE of all runs with a naive previous-day baseline, per region and lead slot."""
    first_ts, last_ts = time_range(runs)
    actuals = actual_loads(demand, first_ts and first_ts - DAY, last_ts)
    baseline = actuals.withColumn("utc_ts", col("utc_ts") + lit(DAY)).withColumnRenamed(
        "actual_mw", "naive_mw"
    )
    return (
        runs.filter(col("load_pred").isNotNull())
        .join(actuals, _SLOT_KEY)
        .join(baseline, _SLOT_KEY)
        .groupBy("region", _lead_period(SLOT).alias("lead_slot"))
        .agg(
            count("*").alias("scored_rows"),
            avg(F.abs(col("load_pred") - col("actual_mw"))).alias("model_mae_mw"),
            avg(F.abs(col("naive_mw") - col("actual_mw"))).alias("naive_mae_mw"),
        )
        .withColumn("skill", 1 - try_divide("model_mae_mw", "naive_mae_mw"))
    )


def revision_spread(runs: DataFrame) -> DataFrame:
    """Summarise forecast revisions between consecutive runs, per region and slot."""
    prediction = col("load_pred")
    revision = coalesce(F.abs(prediction - col("previous.load_pred")), lit(0.0))
    return (
        with_adjacent_rows(runs.filter(prediction.isNotNull()), _SLOT_KEY, RUN_ORDER)
        .groupBy(*_SLOT_KEY)
        .agg(
            count("*").alias("run_count"),
            min_by(prediction, "position").alias("first_mw"),
            max_by(prediction, "position").alias("last_mw"),
            (F.max(prediction) - F.min(prediction)).alias("range_mw"),
            F.sum(revision).alias("total_revision_mw"),
            F.max(revision).alias("max_revision_mw"),
        )
    )


def error_bands(runs: DataFrame, demand: DataFrame) -> DataFrame:
    """Return each region's latest run with an 80% prediction interval from past errors at the same lead hour."""
    group_cols = ["region", "lead_hour"]
    predictions = runs.withColumn("lead_hour", _lead_period(HOUR))
    scored = predictions.join(actual_loads(demand, *time_range(runs)), _SLOT_KEY)
    errors = materialize(
        scored.select(
            *group_cols, (col("actual_mw") - col("load_pred")).alias("error")
        ),
        "errors",
    )
    error_percentiles = select_order_statistics(
        errors, group_cols, col("error"), percentile_positions([10, 90])
    )
    latest_runs = latest_per_key(
        runs.select("region", *RUN_ORDER), ["region"], RUN_ORDER
    )
    error_bounds = when(col("size") >= _MIN_BAND_ERRORS, col("picked"))
    return (
        predictions.join(latest_runs, ["region", *RUN_ORDER], "left_semi")
        .join(error_percentiles, group_cols, "left")
        .select(
            *_SLOT_KEY,
            "lead_hour",
            "load_pred",
            coalesce("size", lit(0)).alias("error_count"),
            (col("load_pred") + error_bounds[0]).alias("lower_mw"),
            (col("load_pred") + error_bounds[1]).alias("upper_mw"),
        )
    )


def _forecast_error() -> Column:
    return col("forecast_mw") - col("actual_mw")


def _absolute_percentage_error() -> Column:
    return try_divide(100 * F.abs(_forecast_error()), F.abs("actual_mw"))


def _lead_period(unit: timedelta) -> Column:
    """Return a prediction's lead time as a 1-based index of periods of length `unit`."""
    return (floor(elapsed("start_ts", "utc_ts", unit)) + 1).cast("int")
