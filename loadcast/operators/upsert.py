"""Key-based deduplication and upsert operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_cols` with nulls first.

    Partial aggregation leaves one row per key and task before the shuffle, however many duplicates a key has.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    return (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*order_cols, *value_cols)).alias("latest"))
        .select(
            *[name if name in key_cols else f"latest.{name}" for name in df.columns]
        )
    )


def upsert_series(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Return the result of upserting `source` into `target`. Keys must be unique in both.

    Matched rows take the source's values, including nulls; new keys are inserted; other rows are unchanged. If
    `precedence` is given, a target row is also kept when those columns are non-null and rank above the source row's.
    """
    unmatched = target.join(source.select(*key_cols), list(key_cols), "left_anti")
    if precedence:
        # Parquet statistics let this filter skip bulk-loaded rows, which have null precedence and are always replaced.
        matched = target.filter(col(precedence[-1]).isNotNull()).join(
            source.select(*key_cols), list(key_cols), "left_semi"
        )
        candidates = matched.withColumn("is_source", lit(False)).unionByName(
            source.withColumn("is_source", lit(True))
        )
        source = latest_per_key(candidates, key_cols, [*precedence, "is_source"]).drop(
            "is_source"
        )
    return unmatched.unionByName(source).select(*target.columns)
