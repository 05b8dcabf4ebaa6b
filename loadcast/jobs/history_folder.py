"""Incremental ingestion of a folder into the history tables, loading each file once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from loadcast.operators.series import stack_series
from loadcast.schemas import ALL_SERIES, READING_KEY, Series
from loadcast.session import run_concurrently
from loadcast.sources.folders import materialize
from loadcast.sources.history_files import (
    list_folder,
    parse_lines,
    read_folder,
    rejected_lines,
    select_valid_readings,
)
from loadcast.sources.store import TableStore

_FILE_KEY = ["series", "file_name"]


def ingest_folder(store: TableStore, folder: str) -> None:
    """Load the files under `folder`/demand and `folder`/temperature that are not yet in `store.loaded_files`.

    Files take precedence in name order. A line whose key is already stored, even by an earlier line, is a duplicate;
    stored readings never change. Duplicate and malformed lines are quarantined with their position.

    The ledger is written last, and every reading records its source file and line. This makes the load idempotent:
    a rerun after an interruption recognises the rows it already wrote and produces the same tables.
    """
    all_files = list_folder(store.spark, folder)
    new_files = materialize(
        all_files.join(store.loaded_files.keys(), _FILE_KEY, "left_anti"), "fresh-files"
    )

    # Collect one row per new file; Spark already holds the listing on the driver. Other files are never opened.
    if not (file_rows := new_files.collect()):
        return
    parsed = parse_lines(read_folder(store.spark, folder, file_rows))
    upserts = [
        partial(
            store.history[series].upsert, _filter_new_readings(store, parsed, series)
        )
        for series in ALL_SERIES
    ]
    loaded = dict(zip(ALL_SERIES, run_concurrently(store.spark, *upserts)))
    rejected = store.rejected_lines.upsert(
        rejected_lines(parsed, loaded, by=["file_name", "line_id"])
    )
    store.loaded_files.upsert(_ledger(new_files, stack_series(loaded), rejected))


def _filter_new_readings(
    store: TableStore, parsed: DataFrame, series: Series
) -> DataFrame:
    """Keep the first line for each new key and, for an existing key, only the line it was originally loaded from."""
    incoming = select_valid_readings(parsed, series)
    key_cols = list(READING_KEY)
    existing = store.history[series].read(
        lambda df: df.join(incoming.select(*key_cols).distinct(), key_cols, "left_semi")
    )
    candidates = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    first_line = F.min(struct("is_new", "file_name", "line_id")).alias("first")
    first_per_key = (
        candidates.groupBy(*key_cols)
        .agg(first_line)
        .select(*key_cols, "first.file_name", "first.line_id")
    )
    return incoming.join(first_per_key, first_per_key.columns, "left_semi")


def _ledger(files: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    is_duplicate = col("reason") == "duplicate"
    loaded_stats = loaded.groupBy(*_FILE_KEY).agg(
        count("*").alias("loaded_lines"),
        count_distinct("region").alias("region_count"),
        F.min("utc_ts").alias("first_ts"),
        F.max("utc_ts").alias("last_ts"),
    )
    rejected_stats = rejected.groupBy(*_FILE_KEY).agg(
        count_if(~is_duplicate).alias("malformed_lines"),
        count_if(is_duplicate).alias("duplicate_lines"),
        F.min("line_id").alias("first_rejected_line"),
    )
    return (
        files.join(loaded_stats, _FILE_KEY, "left")
        .join(rejected_stats, _FILE_KEY, "left")
        .fillna(
            0, ["loaded_lines", "malformed_lines", "duplicate_lines", "region_count"]
        )
        .withColumn(
            "line_count",
            col("loaded_lines") + col("malformed_lines") + col("duplicate_lines"),
        )
    )
