"""Readers for the Parquet tables in a data folder, each stored at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from loadcast import schemas
from loadcast.schemas import ALL_SERIES, DEMAND, TEMPERATURE, Series

TABLE_SCHEMAS = {
    "demand_real": DEMAND.schema,
    "demand_history": DEMAND.schema,
    "demand_feed": DEMAND.feed_schema,
    "temperature_real": TEMPERATURE.schema,
    "temperature_history": TEMPERATURE.schema,
    "temperature_feed": TEMPERATURE.feed_schema,
    "history_lines": schemas.HISTORY_LINES,
    "forecast_runs": schemas.FORECAST_RUNS,
    "run_logs": schemas.RUN_LOG,
    "model_store": schemas.MODEL_ARCHIVE,
    "region_lookup": schemas.REGION_LOOKUP,
    "step_lookup": schemas.STEP_LOOKUP,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_both_series(
    spark: SparkSession, data_dir: str, stage: str
) -> dict[Series, DataFrame]:
    """Read the demand and temperature tables for a stage: `history`, `real` or `feed`."""
    return {
        series: read_table(spark, data_dir, f"{series.name}_{stage}")
        for series in ALL_SERIES
    }
