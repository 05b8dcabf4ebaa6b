"""Queries that align demand with temperature and build model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcast.jobs.cycle import build_features
from loadcast.jobs.upkeep import refresh_corrected_features
from loadcast.operators.alignment import CycleInputs, align_on_grid, join_on_hour
from loadcast.operators.features import (
    FeatureSet,
    drop_incomplete_rows,
    feature_engineering,
    build_imputed_series,
    select_predictors,
    train_score_split,
    drop_failed_regions,
)
from loadcast.operators.series import distinct_regions
from loadcast.plans.inputs import (
    load_current_inputs,
    current_window,
    create_empty_store,
)
from loadcast.sources.keyed_table import VERSION_COLUMN
from loadcast.sources.tables import read_table, read_tables


def hour_align_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join load readings to temperature by clock hour, keeping unmatched rows from both sides."""
    return join_on_hour(
        *read_tables(spark, data_dir, "demand_real", "temperature_real")
    )


def aligned_raw_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cycle's aligned time grid before imputation, including the forecast horizon."""
    return drop_failed_regions(align_on_grid(load_current_inputs(spark, data_dir)))


def imputed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed 15-minute load and temperature for every metered region, with the source of each value."""
    demand, temperature = read_tables(
        spark, data_dir, "demand_real", "temperature_real"
    )
    window = current_window(demand)
    series = drop_failed_regions(
        build_imputed_series(
            CycleInputs(demand, temperature, distinct_regions(demand), window)
        )
    )
    is_horizon = window.is_horizon().alias("is_horizon")
    return series.select(
        "region",
        "utc_ts",
        "load_mw",
        "load_source",
        "temperature",
        "temperature_source",
        is_horizon,
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run step 1 of the current cycle and return the stored features: load and 27 predictors per region and slot."""
    store = create_empty_store(spark)
    build_features(store, load_current_inputs(spark, data_dir))
    return store.features.read()


def features_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, keeping load readings that have no matching temperature and vice versa."""
    return feature_engineering(
        load_current_inputs(spark, data_dir), FeatureSet(keep_unmatched=True)
    )


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-agnostic training and scoring rows with the label and an array of the 27 predictors."""
    inputs = load_current_inputs(spark, data_dir)
    model_rows = train_score_split(
        drop_incomplete_rows(feature_engineering(inputs)), inputs.window
    )
    return select_predictors(model_rows, "region", "utc_ts", "row_role", "label_mw")


def replace_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild features only for regions with late load corrections and return the updated feature table."""
    store = create_empty_store(spark)
    inputs = load_current_inputs(spark, data_dir)
    store.features.load(feature_engineering(inputs))
    was_rebuilt = (col(VERSION_COLUMN) > store.features.version()).alias("was_rebuilt")
    refresh_corrected_features(
        store, inputs, read_table(spark, data_dir, "demand_feed")
    )
    features = store.features.read_versioned()
    return features.select(
        "region", "utc_ts", "load_mw", "temperature", "lag24", "lag96", was_rebuilt
    )
