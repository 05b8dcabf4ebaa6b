"""Queries for load statistics: totals, extremes, distributions and daily profiles."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.reports import load, patterns, rolling, shapes
from loadcast.sources.tables import read_table, read_tables


def resample_demand_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings of any frequency to 15-minute slots, so that off-grid telemetry is included."""
    return load.resample(read_table(spark, data_dir, "demand_real"))


def daily_energy_and_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy, coverage and peak load per region from irregular readings."""
    return load.daily_energy(read_table(spark, data_dir, "demand_real"))


def system_coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly system peak and each region's contribution to it."""
    return load.coincident_peaks(read_table(spark, data_dir, "demand_real"))


def calendar_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up energy and load extremes by region name and month, with subtotals and a grand total."""
    return load.calendar_rollup(
        *read_tables(spark, data_dir, "demand_real", "region_lookup")
    )


def rolling_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load level, spread and extremes over a trailing 24-hour window at every 15-minute slot."""
    return rolling.rolling_24h_stats(read_table(spark, data_dir, "demand_real"))


def steepest_load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's ten steepest upward and downward load ramps within one hour."""
    return load.steepest_ramps(read_table(spark, data_dir, "demand_real"))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact load reached or exceeded by each percentage of a region's readings."""
    return load.duration_curve(read_table(spark, data_dir, "demand_real"))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly load percentiles per region and across all regions."""
    return load.monthly_percentiles(read_table(spark, data_dir, "demand_real"))


def typical_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's typical daily load profile by month and day type, at 15-minute resolution."""
    return patterns.typical_daily_profile(read_table(spark, data_dir, "demand_real"))


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each region's observed load at the model's eleven lags."""
    return patterns.autocorrelation(read_table(spark, data_dir, "demand_real"))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's load into trend, daily seasonality and residual."""
    return patterns.decompose(read_table(spark, data_dir, "demand_real"))


def similar_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's three nearest neighbours by daily load shape, as candidates for a shared model."""
    return shapes.find_similar_regions(read_table(spark, data_dir, "demand_real"))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all region-days into six clusters by daily load shape."""
    return shapes.cluster_days(read_table(spark, data_dir, "demand_real"))
