"""Unique key and not-null constraints: report violations and enforce the constraints on write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_if,
    first,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column in `columns`, or null if all are populated."""
    return coalesce(*[when(col(name).isNull(), name) for name in columns])


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `df` with a lazy check that raises on evaluation if any of `columns` is null."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"Required field {name} is null"))
            for name in columns
        }
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return `df` with a lazy check that raises on evaluation if a key is duplicated."""
    value_exprs = [
        first(name).alias(name) for name in df.columns if name not in key_cols
    ]
    error_message = concat(lit("Repeated key "), to_json(struct(*key_cols)))
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("copies"), *value_exprs)
        .filter(assert_true(col("copies") == 1, error_message).isNull())
        .select(*df.columns)
    )


def check_constraints(
    writes_df: DataFrame, key_cols: Sequence[str], null_rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per key and violated rule, with counts of the violating rows and writes.

    `null_rules` maps each required column to its rule name; `repeated_key` is always checked. Redelivered rows are
    pre-aggregated, so neither they nor a hot key overload a single task.
    """
    non_key_cols = [name for name in null_rules if name not in key_cols]
    counts_df = writes_df.groupBy(*key_cols, "write_id", *non_key_cols).count()
    violation_conditions = {
        rule: col(name).isNull() for name, rule in null_rules.items()
    }
    violation_conditions["repeated_key"] = first_null_column(key_cols).isNull()
    rule_stats = [
        struct(
            lit(rule).alias("rule"),
            F.sum(when(condition, col("count"))).alias("row_count"),
            count_if(condition).alias("write_count"),
            F.min(when(condition, col("write_id"))).alias("first_write_id"),
        )
        for rule, condition in violation_conditions.items()
    ]
    allowed_rows = when(col("rule") == "repeated_key", 1).otherwise(0)
    return (
        counts_df.groupBy(*key_cols)
        .agg(array(*rule_stats).alias("tallies"))
        .select(*key_cols, inline("tallies"))
        .filter(col("row_count") > allowed_rows)
    )
