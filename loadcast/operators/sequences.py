"""Skew-resistant window operations on ordered sequences of any length.

A window partitioned only by key would send all rows of a hot key to one task. These operators split each key's rows
into time buckets (the `stretch` column) and evaluate the window per bucket. Context from other buckets comes either
from replicating rows near the bucket boundary or from one summary row per bucket.

For all operators, `order_cols` must start with a time column and be unique within `keys`. Neither may contain nulls.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from loadcast.functions.timegrid import HOUR, period_index
from loadcast.operators.skew import has_hot_group, with_range_partition_id

TIME_BUCKET_DURATION = 6 * HOUR

# The aggregate to apply to a column: `F.sum`, `F.min` or `F.max`.
AggregateFunction = Callable[[Column | str], Column]


def with_time_bucket(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a bucket id, `stretch`, that is non-decreasing in each key's sort order, unless the column already exists.

    Buckets normally span six hours. If a burst makes one too large, range partitions are used instead.
    """
    if "stretch" in df.columns:
        return df
    if _has_hot_bucket(df, keys, order_cols[0]):
        return with_range_partition_id(df, [*keys, *order_cols], "stretch")
    return df.withColumn("stretch", period_index(order_cols[0], TIME_BUCKET_DURATION))


def with_next_within(
    df: DataFrame, keys: Sequence[str], time: str, reach: timedelta
) -> DataFrame:
    """Add the key's `next` row as a struct, or null if none follows within `reach`."""
    length = max(TIME_BUCKET_DURATION, 4 * reach)
    if _has_hot_bucket(df, keys, time, length):
        paired = with_adjacent_rows(
            with_range_partition_id(df, [*keys, time], "stretch"), keys, [time]
        )
    else:
        row_bucket = period_index(time, length)
        earliest_bucket = period_index(col(time) - lit(reach), length)
        paired = (
            df.select(
                "*",
                posexplode(sequence(row_bucket, earliest_bucket)).alias(
                    "copy_no", "stretch"
                ),
            )
            .withColumn(
                "next",
                lead(_sortable_row_struct(df, keys, [time])).over(
                    _bucket_window(keys).orderBy(time)
                ),
            )
            .filter(col("copy_no") == 0)
        )
    within_tolerance = col("next")[time] - col(time) <= lit(reach)
    return paired.select(*df.columns, when(within_tolerance, col("next")).alias("next"))


def asof_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], time: str, reach: timedelta
) -> DataFrame:
    """Add a `state` struct with the key's latest `states` row at or before each row; null if none is within `reach`."""
    order_cols = [time, "is_row"]
    state_rows = states.select(
        *keys,
        time,
        _sortable_row_struct(states, keys, [time]).alias("state"),
        lit(False).alias("is_row"),
    )
    timeline = df.withColumn("is_row", lit(True)).unionByName(
        state_rows, allowMissingColumns=True
    )
    if _has_hot_bucket(timeline, keys, time):
        matched = cumulative_aggregates(
            with_range_partition_id(timeline, [*keys, *order_cols], "stretch"),
            keys,
            order_cols,
            {"state": F.max},
        )
    else:
        valid_until = when(col("is_row"), col(time)).otherwise(col(time) + lit(reach))
        bucket_ids = sequence(
            period_index(time, TIME_BUCKET_DURATION),
            period_index(valid_until, TIME_BUCKET_DURATION),
        )
        running_window = (
            _bucket_window(keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        replicated = timeline.withColumn("stretch", explode(bucket_ids))
        matched = replicated.withColumn(
            "state", last("state", ignorenulls=True).over(running_window)
        )
    within_tolerance = col(time) - col("state")[time] <= lit(reach)
    return matched.filter("is_row").select(
        *df.columns, when(within_tolerance, col("state")).alias("state")
    )


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` within its key and its `previous` and `next` rows, regardless of time gaps."""
    row = _sortable_row_struct(df, keys, order_cols)
    bucketed = with_time_bucket(df, keys, order_cols)
    key_window = Window.partitionBy(*keys).orderBy("stretch")
    boundaries = (
        bucketed.groupBy("stretch", *keys)
        .agg(
            F.min(row).alias("head"), F.max(row).alias("tail"), count("*").alias("size")
        )
        .select(
            *keys,
            "stretch",
            lag("tail").over(key_window).alias("row_before"),
            lead("head").over(key_window).alias("row_after"),
            (F.sum("size").over(key_window) - col("size")).alias("rows_before"),
        )
    )
    bucket_window = _bucket_window(keys).orderBy(*order_cols)
    return bucketed.join(boundaries, ["stretch", *keys]).select(
        *df.columns,
        (col("rows_before") + row_number().over(bucket_window)).alias("position"),
        coalesce(lag(row).over(bucket_window), "row_before").alias("previous"),
        coalesce(lead(row).over(bucket_window), "row_after").alias("next"),
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    continues_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per maximal run of two or more rows in which `continues_run(row, next_row)` holds throughout.

    Each run has a `row_count`, structs for its `first` and `last` rows and the row `following` it, and the id of the
    bucket it starts in (`stretch`).
    """

    def is_same_run(earlier: Column, later: Column) -> Column:
        return coalesce(continues_run(earlier, later), lit(False))

    def at_segment_end(column: str) -> Column:
        return when(col("links_on"), lead(column).over(bucket_window)).otherwise(
            col(column)
        )

    row = _sortable_row_struct(df, keys, order_cols)
    prev_row = col("previous")
    next_row = col("next")
    bucket_window = _bucket_window(keys).orderBy(*order_cols)
    segments = (
        with_time_bucket(df, keys, order_cols)
        .withColumns(
            {
                "previous": lag(row).over(bucket_window),
                "next": lead(row).over(bucket_window),
                "at": row_number().over(bucket_window),
            }
        )
        .withColumns(
            {
                "row": row,
                "links_back": is_same_run(prev_row, row),
                "links_on": is_same_run(row, next_row),
            }
        )
        .filter(
            (col("links_back") != col("links_on"))
            | prev_row.isNull()
            | next_row.isNull()
        )
        .withColumns(
            {
                "last": at_segment_end("row"),
                "following": at_segment_end("next"),
                "row_count": at_segment_end("at") - col("at") + 1,
            }
        )
        .filter(~col("links_back"))
    )

    # Only a bucket's first and last segments can be part of a longer run, so only those go into the key's shared
    # window partition (null `lane`).
    is_interior = prev_row.isNotNull() & col("following").isNotNull()
    merge_window = Window.partitionBy(*keys, "lane").orderBy(*order_cols)
    is_continuation = prev_row.isNull() & is_same_run(
        lag("last").over(merge_window), col("row")
    )
    next_segment_start = lead("row").over(merge_window)
    return (
        segments.withColumn("lane", when(is_interior, col("stretch")))
        .withColumns(
            {
                "run_no": count_if(~is_continuation).over(merge_window),
                "following": coalesce("following", next_segment_start),
            }
        )
        .groupBy(*keys, "lane", "run_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("row").alias("first"),
            F.max("last").alias("last"),
            max_by("following", "last").alias("following"),
            F.min("stretch").alias("stretch"),
        )
        .filter(col("row_count") > 1)
        .drop("lane", "run_no")
    )


def cumulative_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: Mapping[str, AggregateFunction],
    backwards: bool = False,
) -> DataFrame:
    """Replace each column in `aggs` with its aggregate over the current and all earlier rows (later if `backwards`)."""
    direction = desc_nulls_first if backwards else asc_nulls_first
    bucketed = with_time_bucket(df, keys, order_cols)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        bucketed.groupBy("stretch", *keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggs.items()])
        .select(
            *keys,
            "stretch",
            *[
                agg_func(name).over(preceding_window).alias(name)
                for name, agg_func in aggs.items()
            ],
        )
    )
    # The prefix aggregate row has a null timestamp, so it sorts first in its bucket.
    running_window = (
        _bucket_window(keys)
        .orderBy(*map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.unionByName(prefix_aggs, allowMissingColumns=True)
        .select(
            *[
                (
                    aggs[name](name).over(running_window).alias(name)
                    if name in aggs
                    else name
                )
                for name in df.columns
            ]
        )
        .filter(col(order_cols[0]).isNotNull())
    )


def _has_hot_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    length: timedelta = TIME_BUCKET_DURATION,
) -> bool:
    return has_hot_group(df, *keys, period_index(time, length))


def _bucket_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("stretch", *keys)


def _sortable_row_struct(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Pack a row's columns, excluding the keys and bucket id, into a struct that sorts by `order_cols`."""
    return struct(
        *order_cols,
        *[name for name in df.columns if name not in (*keys, *order_cols, "stretch")],
    )
