"""Queries that monitor the forecast accuracy and operational health of past cycles."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.plans.inputs import forecast_regions
from loadcast.reports import accuracy, operations, system
from loadcast.sources.tables import read_table, read_tables


def forecast_vs_actual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and forecast load, including each region's name and coordinates."""
    runs, demand, lookup = read_tables(
        spark, data_dir, "forecast_runs", "demand_real", "region_lookup"
    )
    return accuracy.compare_forecasts_to_actuals(
        accuracy.published_forecasts(runs), demand, lookup
    )


def system_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the regional forecasts for each cycle, using fallback values for failed regions."""
    return system.system_forecast(
        *read_tables(spark, data_dir, "forecast_runs", "demand_real")
    )


def forecast_accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts against actual load, per region and day."""
    return accuracy.daily_accuracy(
        *read_tables(spark, data_dir, "forecast_runs", "demand_real")
    )


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error with a naive previous-day baseline, by lead time."""
    return accuracy.skill_by_lead(
        *read_tables(spark, data_dir, "forecast_runs", "demand_real")
    )


def forecast_revision_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each slot's forecast was revised across successive runs."""
    return accuracy.revision_spread(read_table(spark, data_dir, "forecast_runs"))


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an 80% prediction interval for each region's latest forecast from its historical errors."""
    return accuracy.error_bands(
        *read_tables(spark, data_dir, "forecast_runs", "demand_real")
    )


def run_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, failures and overruns of the 15-minute budget, per step, region and day."""
    return operations.step_health(
        *read_tables(spark, data_dir, "run_logs", "step_lookup")
    )


def cycles_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missed, failed or unfinished cycle and the step to resume it from."""
    return operations.find_incomplete_cycles(
        read_table(spark, data_dir, "run_logs"), forecast_regions(spark, data_dir)
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive failures per step and region in the run log, with their recovery times."""
    return operations.find_failure_streaks(read_table(spark, data_dir, "run_logs"))


def lookup_run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged cycle to its archived model by exact key, keeping cycles that have no model."""
    return operations.join_cycle_models(
        *read_tables(spark, data_dir, "run_logs", "model_store")
    )


def runs_stale_from_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past cycles whose training year has since received late-arriving or corrected readings."""
    return operations.find_stale_cycles(
        *read_tables(spark, data_dir, "run_logs", "demand_feed")
    )
