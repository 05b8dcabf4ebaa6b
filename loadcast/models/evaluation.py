"""Backtesting, tree depth tuning and feature importances for the regional forests."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from loadcast.functions.timegrid import DAY, timestamp_ntz_literal
from loadcast.models.forest import ForestSettings, fit_forest
from loadcast.models.regional import RegionDataset, fit_on_window
from loadcast.operators.alignment import CycleInputs
from loadcast.operators.per_region import Columns
from loadcast.operators.series import actual_loads
from loadcast.schemas import (
    BOOLEAN,
    INT,
    LONG,
    PREDICTORS,
    REAL,
    TEXT,
    TIME,
    nullable_fields,
)
from loadcast.window import HORIZON, forecast_window


def backtest(
    inputs: CycleInputs,
    origins: Sequence[datetime],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the forecast from each of `origins`, along with the training mean baseline and the actual load.

    Each origin uses its own window, imputation and models, so future loads cannot leak into its predictions.
    """

    def forecast(training: RegionDataset, horizon: RegionDataset) -> Columns:
        predictions = fit_forest(training.inputs, training.load, settings).predict(
            horizon.inputs
        )
        return {
            "utc_ts": horizon.times,
            "load_pred": predictions,
            "baseline_mw": training.load.mean(),
        }

    def forecast_from_origin(origin: datetime) -> DataFrame:
        window = forecast_window(origin)
        fields = nullable_fields(TIME, "utc_ts") + nullable_fields(
            REAL, "load_pred", "baseline_mw"
        )
        forecasts = fit_on_window(
            replace(inputs, window=window), window.end, forecast, fields
        )
        return forecasts.withColumn("origin_ts", timestamp_ntz_literal(window.end))

    return (
        reduce(DataFrame.unionByName, map(forecast_from_origin, origins))
        .join(
            actual_loads(inputs.demand, min(origins), max(origins) + HORIZON),
            ["region", "utc_ts"],
            "left",
        )
        .select(
            "region", "origin_ts", "utc_ts", "load_pred", "baseline_mw", "actual_mw"
        )
    )


def search_depth(
    inputs: CycleInputs,
    depths: Sequence[int] = (4, 7, 10),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each region's MAE on the held-out last day for each of `depths`, flagging the best depth with `is_best`.

    Only the deepest forest is trained; shallower depths are evaluated by truncating its trees.
    """
    window = inputs.window
    cutoff = window.end - DAY

    def predict_at_depths(
        training: RegionDataset, validation: RegionDataset
    ) -> Columns:
        forest = fit_forest(
            training.inputs, training.load, replace(settings, max_depth=max(depths))
        )
        return {
            "utc_ts": np.tile(validation.times, len(depths)),
            "max_depth": np.repeat(depths, len(validation)),
            "fit_rows": len(training),
            "load_pred": np.concatenate(
                [forest.predict(validation.inputs, depth) for depth in depths]
            ),
            "baseline_mw": training.load.mean(),
        }

    fields = (
        nullable_fields(TIME, "utc_ts")
        + nullable_fields(INT, "max_depth")
        + nullable_fields(LONG, "fit_rows")
        + nullable_fields(REAL, "load_pred", "baseline_mw")
    )
    rank_window = Window.partitionBy("region").orderBy("valid_mae_mw", "max_depth")
    return (
        fit_on_window(inputs, cutoff, predict_at_depths, fields)
        .join(actual_loads(inputs.demand, cutoff, window.end), ["region", "utc_ts"])
        .groupBy("region", "max_depth", "fit_rows")
        .agg(
            count("*").alias("valid_rows"),
            avg(F.abs(col("load_pred") - col("actual_mw"))).alias("valid_mae_mw"),
            avg(F.abs(col("baseline_mw") - col("actual_mw"))).alias("baseline_mae_mw"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def compute_feature_importances(
    inputs: CycleInputs, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each predictor's importance (its share of the splits' squared error reduction) and rank per region."""

    def compute_region_importances(
        training: RegionDataset, _: RegionDataset
    ) -> Columns:
        gain = fit_forest(training.inputs, training.load, settings).gain
        return {
            "predictor": np.array(PREDICTORS),
            "is_constant": np.ptp(training.inputs, axis=0) == 0,
            "importance": gain / gain.sum() if gain.any() else gain,
        }

    fields = (
        nullable_fields(TEXT, "predictor")
        + nullable_fields(BOOLEAN, "is_constant")
        + nullable_fields(REAL, "importance")
    )
    rank_window = Window.partitionBy("region").orderBy(desc("importance"), "predictor")
    importances = fit_on_window(
        inputs, inputs.window.end, compute_region_importances, fields
    )
    return importances.withColumn("importance_rank", row_number().over(rank_window))
