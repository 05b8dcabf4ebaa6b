"""Queries that load history, initialise the live tables and merge changes into them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcast.jobs.ingest import copy_live_tables, merge_demand
from loadcast.jobs.install import bootstrap_history, install, load_histories
from loadcast.operators.series import (
    calendar_profile_join,
    perturb_values,
    stack_series,
)
from loadcast.operators.skew import salted_join
from loadcast.plans.inputs import create_empty_store
from loadcast.schemas import DEMAND, TEMPERATURE, Series
from loadcast.sources.history_files import validate_lines
from loadcast.sources.store import TableStore
from loadcast.sources.tables import read_both_series, read_table

_READING_COLUMNS = ("series", "region", "utc_ts", "reading", "flag")


def history_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate history files before loading and return each rejected line with its reason."""
    return validate_lines(read_table(spark, data_dir, "history_lines"))


def load_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load TSV lines and return the demand history table. Invalid lines are quarantined."""
    return _load_history(spark, data_dir, DEMAND)


def load_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load TSV lines and return the temperature history table. Invalid lines are quarantined."""
    return _load_history(spark, data_dir, TEMPERATURE)


def install_from_files(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 3, 12, 12, 37)
) -> DataFrame:
    """Run the initial load from raw lines and return the live readings, flagging those in forecast regions."""
    store = create_empty_store(spark)
    install(store, read_table(spark, data_dir, "history_lines"), now)
    forecast_regions = store.regions.read().withColumn("is_forecast", lit(True))
    return salted_join(
        _read_live_readings(store), forecast_regions, ["region"], "utc_ts", "left"
    ).fillna({"is_forecast": False})


def bootstrap_live_history(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 3, 12, 20, 37)
) -> DataFrame:
    """Shift both history tables to end at `now`, upsert them into the live tables and return the live readings."""
    store = create_empty_store(spark)
    copy_live_tables(store, read_both_series(spark, data_dir, "real"))
    bootstrap_history(store, read_both_series(spark, data_dir, "history"), now)
    return _read_live_readings(store)


def merge_demand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole demand feed into the live table as one batch and return the merge outcome for each key."""
    store = create_empty_store(spark)
    copy_live_tables(store, {DEMAND: read_table(spark, data_dir, "demand_real")})
    return merge_demand(store, read_table(spark, data_dir, "demand_feed"))


def calendar_profile_backfill(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2024, 1, 1),
    last: datetime = datetime(2024, 12, 31, 23, 45),
) -> DataFrame:
    """Backfill both series from `first` through `last` using history for the same calendar day and time."""
    histories = read_both_series(spark, data_dir, "history")
    backfilled = {
        series: calendar_profile_join(df, series.cadence, first, last)
        for series, df in histories.items()
    }
    return stack_series(backfilled)


def perturb_readings_scenario(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return both history tables with a scenario value per reading, scaled by seeded per-row uniform noise."""
    readings = stack_series(read_both_series(spark, data_dir, "history")).select(
        *_READING_COLUMNS
    )
    return readings.withColumn(
        "scenario_reading",
        perturb_values("reading", ["series", "region", "utc_ts"], seed),
    )


def _load_history(spark: SparkSession, data_dir: str, series: Series) -> DataFrame:
    store = create_empty_store(spark)
    load_histories(store, read_table(spark, data_dir, "history_lines"), [series])
    return store.history[series].read().select(*series.schema.names)


def _read_live_readings(store: TableStore) -> DataFrame:
    return stack_series(
        {series: table.read() for series, table in store.live.items()}
    ).select(*_READING_COLUMNS)
