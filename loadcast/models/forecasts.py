"""Extensions to the six-hour point forecast: temperature scenarios, day-ahead forecasts and quantile forecasts."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from loadcast.functions.timegrid import DAY, SLOT, timestamp_ntz_literal
from loadcast.models.forest import ForestSettings, fit_forest
from loadcast.models.regional import RegionDataset, fit_each_region, fit_on_window
from loadcast.operators.alignment import CycleInputs
from loadcast.operators.features import derive_features, build_imputed_series
from loadcast.operators.per_region import Columns
from loadcast.schemas import (
    INT,
    LAG_COLUMNS,
    LAGS,
    PREDICTORS,
    REAL,
    TIME,
    nullable_fields,
)

_TEMPERATURE_INDEX = PREDICTORS.index("temperature")
_SLOT_FIELD = nullable_fields(TIME, "utc_ts")


def forecast_temperature_scenarios(
    inputs: CycleInputs,
    shifts: Sequence[int] = (-10, -5, 0, 5, 10),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Forecast each region's load with the temperature shifted by each of `shifts` degrees.

    `change_mw` is the difference from the unshifted forecast.
    """

    def forecast(training: RegionDataset, horizon: RegionDataset) -> Columns:
        forest = fit_forest(training.inputs, training.load, settings)
        shift_degrees = np.repeat(shifts, len(horizon))
        scenarios = np.tile(horizon.inputs, (len(shifts), 1))
        baseline_predictions = forest.predict(scenarios)
        scenarios[:, _TEMPERATURE_INDEX] += shift_degrees
        scenario_predictions = forest.predict(scenarios)
        return {
            "utc_ts": np.tile(horizon.times, len(shifts)),
            "shift_degrees": shift_degrees,
            "temperature": scenarios[:, _TEMPERATURE_INDEX],
            "load_pred": scenario_predictions,
            "change_mw": scenario_predictions - baseline_predictions,
        }

    fields = (
        _SLOT_FIELD
        + nullable_fields(INT, "shift_degrees")
        + nullable_fields(REAL, "temperature", "load_pred", "change_mw")
    )
    return fit_on_window(inputs, inputs.window.end, forecast, fields)


def forecast_day_ahead(
    inputs: CycleInputs, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Forecast each region's next 96 slots recursively, using earlier predictions for lags that fall in the future.

    Slots beyond the end of the weather forecast reuse the temperature from 24 hours earlier.
    """
    window = inputs.window
    is_repeated = col("utc_ts").between(
        timestamp_ntz_literal(window.score_end + SLOT - DAY),
        timestamp_ntz_literal(window.end),
    )
    timestamps = when(is_repeated, array("utc_ts", col("utc_ts") + lit(DAY))).otherwise(
        array("utc_ts")
    )
    extended_series = build_imputed_series(inputs).withColumn(
        "utc_ts", explode(timestamps)
    )

    def forecast(training: RegionDataset, horizon: RegionDataset) -> Columns:
        forest = fit_forest(training.inputs, training.load, settings)
        features = horizon.inputs.copy()
        predictions = np.full(len(horizon), np.nan)

        # Slots closer together than the shortest lag do not depend on each other, so they are scored in one batch.
        for start in range(0, len(horizon), min(LAGS)):
            batch_slice = slice(start, start + min(LAGS))
            predictions[batch_slice] = forest.predict(features[batch_slice])
            for name, lag in LAG_COLUMNS.items():
                features[lag:, PREDICTORS.index(name)] = predictions[:-lag]
        output_features = {
            name: features[:, PREDICTORS.index(name)]
            for name in ("temperature", "lag24")
        }
        return {"utc_ts": horizon.times, **output_features, "load_pred": predictions}

    fields = _SLOT_FIELD + nullable_fields(REAL, "temperature", "lag24", "load_pred")
    return fit_each_region(
        derive_features(extended_series, window), window.end, forecast, fields
    )


def forecast_load_quantiles(
    inputs: CycleInputs,
    percentiles: Sequence[int] = (10, 50, 90),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Forecast load percentiles for each horizon slot with a quantile regression forest (Meinshausen, 2006).

    Estimates are percentiles of the training loads, each weighted by how often it shares a leaf with the slot.
    """
    quantile_cols = [f"p{percentile:02d}_mw" for percentile in percentiles]

    def forecast(training: RegionDataset, horizon: RegionDataset) -> Columns:
        forest = fit_forest(training.inputs, training.load, settings)
        load_order = training.load.argsort()
        training_leaves = forest.nodes(training.inputs)[:, load_order]
        estimates = []
        for leaves in forest.nodes(horizon.inputs).T:
            tree_indices, row_indices = np.nonzero(training_leaves == leaves[:, None])
            cumulative_weights = np.bincount(
                row_indices, 1 / np.bincount(tree_indices)[tree_indices]
            ).cumsum()
            quantile_indices = np.searchsorted(
                cumulative_weights, np.divide(percentiles, 100) * cumulative_weights[-1]
            )
            estimates.append(training.load[load_order[quantile_indices]])
        return {
            "utc_ts": horizon.times,
            **dict(zip(quantile_cols, np.transpose(estimates))),
        }

    fields = _SLOT_FIELD + nullable_fields(REAL, *quantile_cols)
    return fit_on_window(inputs, inputs.window.end, forecast, fields)
