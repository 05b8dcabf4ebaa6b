"""Detect data skew and split groups that are too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, spark_partition_id

from loadcast.session import task_count
from loadcast.sources.folders import materialize

NUM_SALTS = 16

# Largest group that a single task can comfortably process, even in memory.
ROWS_PER_TASK = 250_000

_SAMPLE_FRACTION = 0.001

# Target partition size. A task that keeps one entry per row needs 100-200 MB at this size.
PARTITION_ROWS = 500_000


def has_hot_group(df: DataFrame, *keys: Column | str) -> bool:
    """Return whether any group exceeds `ROWS_PER_TASK` rows, regardless of table or cluster size.

    Sizes are estimated from a 0.1% sample. Callers use the result only to choose between two exact plans.
    """
    sample_counts = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    return (
        sample_counts.agg(F.max("count")).first()[0] or 0
    ) > ROWS_PER_TASK * _SAMPLE_FRACTION


def partition_count(df: DataFrame, copies: int = 1) -> int:
    """Return a partition count that scales with `df`, so that each partition has at most about `PARTITION_ROWS` rows.

    `copies` is the fan-out: the number of rows each input row expands to within its partition.
    """
    return max(
        task_count(df.sparkSession), math.ceil(df.count() * copies / PARTITION_ROWS)
    )


def repartition_for_aggregation(
    df: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Repartition `df` for a high-cardinality aggregation by `keys`, with nearly as many groups as rows.

    Spark would otherwise partially aggregate each whole file split in memory, which means tens of millions of entries
    for well-compressed readings. If any group is too large for one task, the rows are distributed evenly instead.
    """
    return df.repartition(
        num_partitions, *(df.columns if has_hot_group(df, *keys) else keys)
    )


def with_range_partition_id(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Split `df` by `order_cols` into equal-sized ranges, regardless of skew, and add the partition id as `name`.

    Spark resamples the range boundaries on each execution, so the result is materialized to keep the ids stable.
    """
    partitioned = df.repartitionByRange(
        num_partitions or task_count(df.sparkSession), *order_cols
    )
    return materialize(partitioned.withColumn(name, spark_partition_id()), "ranges")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `lookup_df` (one row per group) to `df`, salting on `spread_by` to spread each group over several tasks.

    Each side has its own shuffle before the join, so adaptive query execution can split a skewed group further.
    """
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    replicated = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    return salted.join(replicated, [*keys, "salt"], how).select(
        *df.columns, *lookup_cols
    )
