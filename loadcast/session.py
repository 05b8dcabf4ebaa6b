"""Spark session setup and helpers for partitioning, caching and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sized to hold a year of slots for one region, and all the generated code that a stream reuses in each micro-batch.
    "spark.sql.windowExec.buffer.in.memory.threshold": "40000",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Several tasks per core reduce the skew from hash partitioning a small number of regions.
TASKS_PER_CORE = 5

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_BYTE_LIMIT = 2**31 - 1


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("loadcast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that adaptive query execution should not coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for a stage that is compute-heavy relative to its input size."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def batches_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, unless the session already sets a byte limit.

    Otherwise Spark recomputes the batch size for every row it adds, which for narrow rows costs more than the copy.
    """
    is_limit_unset = spark.conf.get(BATCH_BYTES_SETTING, None) is None
    if is_limit_unset:
        spark.conf.set(BATCH_BYTES_SETTING, _NO_BYTE_LIMIT)
    try:
        yield
    finally:
        if is_limit_unset:
            spark.conf.unset(BATCH_BYTES_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
