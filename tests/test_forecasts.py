"""Forecast query tests on realistic data, using holdout accuracy or a reference calculation for deterministic results."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from loadcast.models.forest import ForestSettings
from loadcast.models.pooled import pooled_forecast
from loadcast.plans.inputs import load_current_inputs
from loadcast.sources.tables import TABLE_SCHEMAS
from tests.helpers import (
    collect_sorted,
    run_sql,
    session_settings,
    to_pandas,
    write_tables,
)
from tests.seasonal_data import demand_rows, temperature_rows

KEY = ["region", "utc_ts"]

# Maximum allowed model error, relative to a baseline that predicts the training mean.
MAX_ERROR_RATIO = 0.7


def copy_data_with_overrides(output_dir, data_dir: str, **sql_overrides: str) -> str:
    """Copy a data directory, replacing each named table with the result of its SQL query over the original data."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            run_sql(data_dir, sql_overrides.get(name, f"FROM {name}")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_pooled_forest_does_not_cache_rows_and_is_independent_of_partitioning(
    spark, tmp_path, monkeypatch
):
    demand = demand_rows({"a": 100, "b": 5000})
    tables = {
        "demand_real": demand,
        "demand_history": demand,
        "temperature_real": temperature_rows("ab"),
    }
    inputs = load_current_inputs(spark, write_tables(tmp_path, tables))
    settings = ForestSettings(trees=2, max_depth=3)
    monkeypatch.setattr(
        type(inputs.demand), "persist", lambda *_: pytest.fail("Rows were cached")
    )
    predictions = collect_sorted(pooled_forecast(inputs, settings))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "53"}):
        assert collect_sorted(pooled_forecast(inputs, settings)) == predictions
    assert len(predictions) == 48
