"""Build model features from the aligned grid. No step shuffles, as the grid is already partitioned by region."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
)
from pyspark.sql.types import NumericType

from loadcast.functions.seasonality import (
    HARMONICS,
    TREND_STEP,
    calendar_flags,
    calendar_parts,
    fourier_features,
    trend_index,
)
from loadcast.functions.timegrid import SLOTS_PER_DAY, timestamp_ntz_literal
from loadcast.operators.alignment import (
    CycleInputs,
    align_on_grid,
    ordered_region_window,
    full_region_window,
)
from loadcast.schemas import LAG_COLUMNS, LAGS, PREDICTORS
from loadcast.window import HORIZON_SLOTS, ForecastWindow

# Maps each imputed column to the column that records the source of its value.
_IMPUTATION_SOURCE_COLUMNS = {
    "load_mw": "load_source",
    "temperature": "temperature_source",
}


@dataclass(frozen=True)
class FeatureSet:
    """Predictor and lookback settings for a cycle. Defaults to the standard 27 predictors and one year of history.

    `added` maps extra predictor names to numeric SQL expressions over the other predictors. See `align_on_grid` for
    `keep_unmatched`.
    """

    lags: Sequence[int] = LAGS
    harmonics: Sequence[int] = HARMONICS
    trend_step: timedelta = TREND_STEP
    added: Mapping[str, str] = field(default_factory=dict)
    lookback: timedelta | None = None
    keep_unmatched: bool = False

    def __post_init__(self) -> None:
        if any(lag < HORIZON_SLOTS for lag in self.lags):
            raise ValueError(
                f"A lag below the horizon of {HORIZON_SLOTS} slots would read future load"
            )


def drop_failed_regions(grid: DataFrame) -> DataFrame:
    """Drop the regions that failed alignment."""
    return grid.filter(col("fault").isNull()).drop("fault")


def with_series_means(grid: DataFrame) -> DataFrame:
    """Add `mean_load_mw` and `mean_temperature`, computed per region over the non-null raw values."""
    region_window = full_region_window()

    def clamped_mean(name: str) -> Column:
        # Clamp to [min, max] so that floating-point error cannot shift the mean of a constant series.
        mean, min_value, max_value = (
            agg_func(name).over(region_window) for agg_func in (avg, F.min, F.max)
        )
        return least(greatest(mean, min_value), max_value)

    return grid.withColumns(
        {f"mean_{name}": clamped_mean(name) for name in _IMPUTATION_SOURCE_COLUMNS}
    )


def seasonal_impute(grid: DataFrame, period: int = SLOTS_PER_DAY) -> DataFrame:
    """Impute load and temperature from the raw value `period` slots earlier, falling back to the means in `grid`.

    Imputed values are never used to impute others. `load_source` and `temperature_source` record the rule applied.
    """
    lagged_cols = {
        f"{name}_day_before": F.lag(name, period).over(ordered_region_window())
        for name in _IMPUTATION_SOURCE_COLUMNS
    }
    imputed_cols = {}
    for name, source_col in _IMPUTATION_SOURCE_COLUMNS.items():
        candidates = {
            "observed": name,
            "previous_day": f"{name}_day_before",
            "mean": f"mean_{name}",
        }
        source_labels = [
            when(col(column).isNotNull(), label) for label, column in candidates.items()
        ]
        imputed_cols[name] = coalesce(*candidates.values())
        imputed_cols[source_col] = coalesce(*source_labels, lit("missing"))
    return grid.withColumns(lagged_cols).withColumns(imputed_cols).drop(*lagged_cols)


def build_imputed_series(
    inputs: CycleInputs, keep_unmatched: bool = False
) -> DataFrame:
    """Align and impute load and temperature. The load in horizon slots is a placeholder, never an actual."""
    return seasonal_impute(with_series_means(align_on_grid(inputs, keep_unmatched)))


def with_lag_features(series: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add the imputed load lagged by each of `lags` slots (`lag24`, etc.); null if that precedes the grid."""
    region_window = ordered_region_window()
    return series.withColumns(
        {f"lag{lag}": F.lag("load_mw", lag).over(region_window) for lag in lags}
    )


def with_time_features(
    df: DataFrame, trend_origin: Column, feature_set: FeatureSet = FeatureSet()
) -> DataFrame:
    """Add calendar features, a linear trend starting at `trend_origin`, and Fourier terms."""
    trend = trend_index("utc_ts", trend_origin, feature_set.trend_step)
    calendar_df = df.withColumns(
        {**calendar_parts("utc_ts"), **calendar_flags("utc_ts"), "lineartrend": trend}
    )
    return calendar_df.withColumns(
        fourier_features(col("lineartrend"), col("weekend"), feature_set.harmonics)
    )


def derive_features(
    series: DataFrame,
    window: ForecastWindow,
    feature_set: FeatureSet = FeatureSet(),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Derive features from a gap-free series, returning time, region, load, `passthrough_cols` and the predictors."""
    base_df = drop_failed_regions(series).select(
        "utc_ts", "region", "load_mw", *passthrough_cols, "temperature"
    )
    features = with_time_features(
        with_lag_features(base_df, feature_set.lags),
        timestamp_ntz_literal(window.start),
        feature_set,
    )
    return features.withColumns(
        {name: expr(sql).cast("double") for name, sql in feature_set.added.items()}
    )


def feature_engineering(
    inputs: CycleInputs, feature_set: FeatureSet = FeatureSet()
) -> DataFrame:
    """Build features over `inputs.window` for all regions that can be aligned, as a single lazy plan."""
    return derive_features(
        build_imputed_series(inputs, feature_set.keep_unmatched),
        inputs.window,
        feature_set,
    )


def train_score_split(features: DataFrame, window: ForecastWindow) -> DataFrame:
    """Add `row_role` (`train` through the tick, `score` after it) and `label_mw` (null for scoring rows)."""
    is_horizon = window.is_horizon()
    return features.withColumns(
        {
            "row_role": when(is_horizon, "score").otherwise("train"),
            "label_mw": when(~is_horizon, col("load_mw")),
        }
    )


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null predictor. Only the temperature and the lags can be null."""
    return features.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("temperature", *LAG_COLUMNS))
    )


def predictor_names(features: DataFrame) -> list[str]:
    """Return the lowercase names of the available predictors: all numeric columns except `load_mw`."""
    numeric_cols = [
        column.name.lower()
        for column in features.schema
        if isinstance(column.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name != "load_mw"]


def select_predictors(
    features: DataFrame, *passthrough_cols: str, names: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Select `passthrough_cols` and assemble `names` into a `predictors` array of doubles, unscaled and unencoded."""
    return features.select(
        *passthrough_cols, array(*names).cast("array<double>").alias("predictors")
    )
