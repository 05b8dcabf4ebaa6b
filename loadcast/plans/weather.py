"""Queries that impute missing temperatures or model their effect on load."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.reports import weather
from loadcast.sources.tables import read_table, read_tables


def temperature_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each load reading to the latest temperature, with a three-hour tolerance to cover short outages."""
    return weather.join_latest_temperature(
        *read_tables(spark, data_dir, "demand_real", "temperature_real")
    )


def interpolate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample hourly temperature to the 15-minute grid by linear interpolation."""
    return weather.interpolate(read_table(spark, data_dir, "temperature_real"))


def nearest_region_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours that have load but no temperature, imputed from the nearest region with a reading."""
    return weather.impute_temperature_from_nearest(
        *read_tables(
            spark, data_dir, "demand_real", "temperature_real", "region_lookup"
        )
    )


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's load sensitivity in MW per degree, for cold and for warm weather."""
    return weather.fit_temperature_sensitivity(
        *read_tables(spark, data_dir, "demand_real", "temperature_real")
    )


def robust_temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's load response to heat and cold with a regression that is robust to spikes and dropouts."""
    return weather.fit_robust_response(
        *read_tables(spark, data_dir, "demand_real", "temperature_real")
    )
