"""Train one forest per region in a single Spark stage, and score with the stored models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from loadcast.functions.timegrid import SLOTS_PER_DAY, timestamp_ntz_literal
from loadcast.models.forest import Forest, ForestSettings, fit_forest, sample_tree_rows
from loadcast.operators.alignment import CycleInputs, time_spine
from loadcast.operators.features import (
    FeatureSet,
    feature_engineering,
    predictor_names,
    select_predictors,
    with_time_features,
)
from loadcast.operators.per_region import Columns, apply_per_region, to_numpy
from loadcast.schemas import FIT_FIELDS, PREDICTORS, REAL, TEXT, nullable_fields
from loadcast.window import ForecastWindow

# Number of most recent observed loads used to compute a model's `holdout_mae`.
HOLDOUT_SLOTS = 7 * SLOTS_PER_DAY

_BASE_COLUMNS = ("region", "utc_ts", "load_mw")
_ERROR_FIELD = nullable_fields(TEXT, "error_message")


@dataclass(frozen=True)
class RegionDataset:
    """One region's feature rows in time order: timestamps (`times`), predictors (`inputs`) and target (`load`)."""

    times: np.ndarray
    inputs: np.ndarray
    load: np.ndarray

    def __len__(self) -> int:
        return len(self.times)


FitTask = Callable[[RegionDataset, RegionDataset], Columns | None]


@dataclass(frozen=True)
class Repeats:
    """Redundant predictors that a task can rebuild locally, provided each region has all slots of the same window.

    `lags` maps lag predictors to their row offsets in the load. `by_slot` holds predictors shared by all regions.
    """

    lags: Mapping[str, int] = field(default_factory=dict)
    by_slot: Mapping[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        window: ForecastWindow,
        feature_set: FeatureSet = FeatureSet(),
    ) -> "Repeats":
        """Collect the redundant predictors of `derive_features`. Their size is bounded by the window length."""
        slots_df = time_spine(
            spark.range(1, numPartitions=1), window.start, window.score_end
        ).select("utc_ts")
        time_df = with_time_features(
            slots_df, timestamp_ntz_literal(window.start), feature_set
        ).drop(*feature_set.added)
        table = time_df.toArrow().sort_by("utc_ts")
        added_names = {name.lower() for name in feature_set.added}
        lags = {
            f"lag{lag}": lag
            for lag in feature_set.lags
            if f"lag{lag}" not in added_names
        }
        return cls(
            lags, {name: to_numpy(table[name]) for name in predictor_names(time_df)}
        )

    def leave_out(
        self, features_df: DataFrame, names: Sequence[str], *passthrough_cols: str
    ) -> DataFrame:
        """Apply `select_predictors` to the labelled rows, omitting the redundant predictors from `names`."""
        return select_predictors(
            features_df, *_BASE_COLUMNS, *passthrough_cols, names=self._others(names)
        )

    def restore(
        self, columns: dict[str, np.ndarray], names: Sequence[str]
    ) -> dict[str, np.ndarray]:
        """Rebuild `predictors` with all of `names`, given one region's time-ordered `columns` from `leave_out`."""
        load = columns["load_mw"]
        lagged = {
            name: np.append(np.full(lag, np.nan), load)[: len(load)]
            for name, lag in self.lags.items()
        }
        values_by_name = {
            **dict(zip(self._others(names), columns["predictors"].T)),
            **lagged,
            **self.by_slot,
        }
        return columns | {
            "predictors": np.array([values_by_name[name] for name in names], float).T
        }

    def _others(self, names: Sequence[str]) -> list[str]:
        return [
            name for name in names if name not in self.lags and name not in self.by_slot
        ]


def fit_each_region(
    features_df: DataFrame,
    cutoff: datetime,
    task: FitTask,
    fields: list[StructField],
    repeats: Repeats = Repeats(),
) -> DataFrame:
    """Call `task(training, scoring)` per region with its null-free rows through `cutoff` and all its later rows.

    Regions without training rows are skipped.
    """

    def fit_region(columns: dict[str, np.ndarray]) -> Columns | None:
        training, scoring = _split_at_cutoff(
            repeats.restore(columns, PREDICTORS), cutoff
        )
        return task(training, scoring) if len(training) else None

    return apply_per_region(
        repeats.leave_out(features_df, PREDICTORS), "utc_ts", fit_region, fields
    )


def fit_on_window(
    inputs: CycleInputs, cutoff: datetime, task: FitTask, fields: list[StructField]
) -> DataFrame:
    """Run `fit_each_region` on the standard features of `inputs`."""
    repeats = Repeats.of(inputs.demand.sparkSession, inputs.window)
    return fit_each_region(feature_engineering(inputs), cutoff, task, fields, repeats)


def train_forests(
    df: DataFrame,
    window: ForecastWindow,
    settings: ForestSettings,
    repeats: Repeats = Repeats(),
) -> DataFrame:
    """Train on all predictors in `df` and return one registry row per region, with an `error_message` on failure.

    If `df` has a boolean `is_observed` column, only observed loads count towards `holdout_mae`.
    """
    names = predictor_names(df)

    def train_region(columns: dict[str, np.ndarray]) -> Columns:
        try:
            training = _split_at_cutoff(repeats.restore(columns, names), window.end)[0]
            is_observed = columns["is_observed"][
                columns["utc_ts"].searchsorted(training.times)
            ]
            return _fit_and_evaluate(training, names, is_observed, settings)
        except Exception as error:
            return {"error_message": format_error(error)}

    flagged_df = (
        df if "is_observed" in df.columns else df.withColumn("is_observed", lit(True))
    )
    pruned_df = repeats.leave_out(flagged_df, names, "is_observed")
    models_df = apply_per_region(
        pruned_df, "utc_ts", train_region, FIT_FIELDS + _ERROR_FIELD
    )
    return models_df.withColumns(
        {
            "start_ts": timestamp_ntz_literal(window.score_start),
            "trend_origin": timestamp_ntz_literal(window.start),
        }
    )


def score(
    df: DataFrame, models_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Predict `load_pred` for each row of `df` with its region's model, matching predictors by name.

    The result also includes `region` and `passthrough_cols`. If a model is missing or corrupt, or a predictor is
    missing or null, that region's rows get an `error_message` instead. Other regions are not affected.
    """
    base_cols = ["region", *passthrough_cols]
    names = predictor_names(df)
    schema = StructType(
        df.select(*base_cols).schema.fields
        + nullable_fields(REAL, "load_pred")
        + _ERROR_FIELD
    ).toNullable()

    def score_region(group: pa.Table, model: pa.Table) -> pa.Table:
        try:
            predictions, message = _predict(group, names, model), None
        except Exception as error:
            predictions, message = pa.nulls(len(group)), format_error(error)
        columns = [
            *group.select(base_cols).columns,
            predictions,
            pa.repeat(message, len(group)),
        ]
        return pa.table(columns, schema=to_arrow_schema(schema))

    # Re-alias the columns to avoid ambiguous references when `df` is derived from `models_df`.
    blobs_df = models_df.select(
        *[col(name).alias(name) for name in ("region", "predictor_names", "model_blob")]
    )
    groups = select_predictors(df, *base_cols, names=names).groupBy("region")
    return groups.cogroup(blobs_df.groupBy("region")).applyInArrow(score_region, schema)


def filter_successful(results_df: DataFrame) -> DataFrame:
    """Return the rows from `train_forests` or `score` that have no `error_message`."""
    return results_df.where(col("error_message").isNull()).drop("error_message")


def format_error(error: Exception) -> str:
    """Format an exception for the run log."""
    return f"{type(error).__name__}: {error}"


def _split_at_cutoff(
    columns: dict[str, np.ndarray], cutoff: datetime
) -> tuple[RegionDataset, RegionDataset]:
    times = columns["utc_ts"]
    inputs = columns["predictors"]
    load = columns["load_mw"]
    is_after_cutoff = times > np.datetime64(cutoff)
    is_training = ~(is_after_cutoff | np.isnan(load) | np.isnan(inputs).any(axis=1))
    indexers = map(_as_slice, (is_training, is_after_cutoff))
    training, scoring = (
        RegionDataset(times[idx], inputs[idx], load[idx]) for idx in indexers
    )
    return training, scoring


def _as_slice(is_wanted: np.ndarray) -> slice | np.ndarray:
    """Convert a mask to indices, or to a slice if they are contiguous (nearly always), which avoids a copy."""
    idx = np.flatnonzero(is_wanted)
    return (
        slice(idx[0], idx[-1] + 1)
        if len(idx) and idx[-1] - idx[0] + 1 == len(idx)
        else idx
    )


def _fit_and_evaluate(
    training: RegionDataset,
    names: list[str],
    is_observed: np.ndarray,
    settings: ForestSettings,
) -> Columns:
    """Fit a forest and evaluate it after a serialization round trip."""
    blob = fit_forest(training.inputs, training.load, settings).to_bytes()
    forest = Forest.from_bytes(blob)

    # A row's holdout prediction is out-of-bag: it uses only the trees that were not trained on that row.
    out_of_bag = ~sample_tree_rows(len(training), settings)
    rows = np.flatnonzero(out_of_bag.any(axis=0) & is_observed)[-HOLDOUT_SLOTS:]
    oob_preds = np.nanmedian(
        np.where(out_of_bag[:, rows], forest.votes(training.inputs[rows]), np.nan),
        axis=0,
    )
    return {
        "train_rows": len(training),
        "mean_load_mw": training.load.mean(),
        "mean_temperature": (
            training.inputs[:, names.index("temperature")].mean()
            if "temperature" in names
            else None
        ),
        "baseline_rmse": training.load.std(),
        "train_rmse": np.sqrt(
            np.square(forest.predict(training.inputs) - training.load).mean()
        ),
        "holdout_mae": (
            np.abs(oob_preds - training.load[rows]).mean() if len(rows) else None
        ),
        "predictor_names": names,
        "model_blob": blob,
    }


def _predict(
    group: pa.Table, available_names: list[str], model: pa.Table
) -> np.ndarray:
    if not len(model):
        raise LookupError("No model is stored for this region and forecast start")

    # Fall back to the standard predictors if the model was stored without predictor names.
    required_names = model["predictor_names"][0].as_py() or PREDICTORS
    if missing_names := [
        name for name in required_names if name not in available_names
    ]:
        raise LookupError(
            f"The features lack the model's predictors {', '.join(missing_names)}"
        )
    inputs = to_numpy(group["predictors"])[
        :, [available_names.index(name) for name in required_names]
    ]
    if np.isnan(inputs).any():
        raise ValueError("A row to score has a null predictor")
    return Forest.from_bytes(model["model_blob"][0].as_py()).predict(inputs)
