"""Data quality queries on the completeness and validity of readings and feeds."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.plans.inputs import load_current_inputs, current_window
from loadcast.reports import anomalies, coverage, feeds
from loadcast.schemas import DEMAND
from loadcast.sources.tables import read_both_series, read_table, read_tables


def region_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every known region with its name, coordinates, forecast flag and data freshness."""
    tables = read_tables(
        spark,
        data_dir,
        "demand_real",
        "temperature_real",
        "demand_history",
        "region_lookup",
    )
    return coverage.build_region_roster(*tables)


def cycle_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's window, reading counts and weather forecast availability before the cycle runs."""
    return coverage.input_readiness(load_current_inputs(spark, data_dir))


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each region's training year is imputed, and the means used for imputation."""
    return coverage.summarise_imputation(load_current_inputs(spark, data_dir))


def temperature_hour_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with multiple temperature rows, which cause a region's feature step to fail."""
    return coverage.find_duplicate_temperature_hours(
        *read_tables(spark, data_dir, "temperature_real", "demand_real")
    )


def alignment_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the load readings dropped during alignment, by region, month and reason."""
    return coverage.alignment_losses(
        *read_tables(spark, data_dir, "demand_real", "temperature_real")
    )


def demand_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gap in the 15-minute load series, with its length and whether it is ongoing."""
    return coverage.find_outages(read_table(spark, data_dir, "demand_real"))


def approx_slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions and region-slots with load data per day, per month and overall."""
    return coverage.slot_coverage(read_table(spark, data_dir, "demand_real"))


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one hour in which a meter reports a constant value."""
    return anomalies.find_stuck_runs(read_table(spark, data_dir, "demand_real"))


def load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their region, hour and day type."""
    return anomalies.detect_outliers(read_table(spark, data_dir, "demand_real"))


def load_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each region's load history at persistent level shifts to identify unrepresentative older data."""
    return anomalies.level_segments(read_table(spark, data_dir, "demand_real"))


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the last week's load and temperature against the rest of the training year."""
    tables = read_both_series(spark, data_dir, "real")
    return anomalies.input_drift(tables, current_window(tables[DEMAND]))


def feed_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records that would violate the live tables' unique key or not-null constraints."""
    return feeds.find_constraint_violations(read_both_series(spark, data_dir, "feed"))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays and duplicate writes per region."""
    return feeds.summarise_lateness(read_both_series(spark, data_dir, "feed"))


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each streamed load reading with its validity interval."""
    return feeds.revision_history(read_table(spark, data_dir, "demand_feed"))


def temperature_announcement_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's initial temperature forecasts, which load forecasts rely on, with the final values."""
    return feeds.announcement_error(read_table(spark, data_dir, "temperature_feed"))
