"""Shared query helpers for loading the current cycle's inputs and initialising table stores."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadcast.jobs.ingest import copy_live_tables
from loadcast.jobs.run_log import utc_now
from loadcast.operators.alignment import CycleInputs
from loadcast.operators.series import distinct_regions, latest_timestamp
from loadcast.session import run_concurrently
from loadcast.sources.folders import new_output_path
from loadcast.sources.store import TableStore
from loadcast.sources.tables import read_both_series, read_table, read_tables
from loadcast.window import ForecastWindow, forecast_window


def current_window(demand: DataFrame) -> ForecastWindow:
    """Return the forecast window as of the latest demand reading, falling back to the current time."""
    return forecast_window(latest_timestamp(demand) or utc_now())


def forecast_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions to forecast, which are those with demand history."""
    return distinct_regions(read_table(spark, data_dir, "demand_history"))


def load_current_inputs(spark: SparkSession, data_dir: str) -> CycleInputs:
    """Load the cycle inputs as of the latest demand reading. If there are no readings, `regions` is empty."""
    demand, temperature = read_tables(
        spark, data_dir, "demand_real", "temperature_real"
    )
    latest_ts = latest_timestamp(demand)
    inputs = CycleInputs(
        demand,
        temperature,
        forecast_regions(spark, data_dir),
        forecast_window(latest_ts or utc_now()),
    )
    return inputs if latest_ts else replace(inputs, regions=inputs.regions.limit(0))


def create_empty_store(spark: SparkSession) -> TableStore:
    """Create an empty table store on shared storage."""
    return TableStore(spark, new_output_path(spark, "store"))


def create_populated_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a table store populated with the live tables and forecast regions from `data_dir`."""
    store = create_empty_store(spark)
    run_concurrently(
        spark,
        partial(copy_live_tables, store, read_both_series(spark, data_dir, "real")),
        partial(store.regions.load, forecast_regions(spark, data_dir)),
    )
    return store
