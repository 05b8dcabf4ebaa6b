"""Feed quality reports: constraint violations, revisions and ingestion latency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, struct

from loadcast.functions.timegrid import SECOND, SLOT, elapsed
from loadcast.operators.constraints import check_constraints
from loadcast.operators.order_statistics import (
    percentile_positions,
    select_order_statistics,
)
from loadcast.operators.sequences import with_time_bucket, with_adjacent_rows
from loadcast.operators.series import stack_series
from loadcast.operators.writes import valid_writes
from loadcast.schemas import (
    DEMAND,
    TEMPERATURE,
    WRITE_ORDER,
    Series,
    required_field_names,
)
from loadcast.sources.folders import materialize

_KEY = ["region", "utc_ts"]
_NULL_RULES = {"region": "null_region", "utc_ts": "null_time", "flag": "null_flag"}


def find_constraint_violations(feeds: Mapping[Series, DataFrame]) -> DataFrame:
    """Return the live table constraints that inserting the raw writes would violate, per series and key."""
    return stack_series(
        {
            series: check_constraints(
                feed,
                _KEY,
                {
                    name: _NULL_RULES[name]
                    for name in required_field_names(series.schema)
                },
            )
            for series, feed in feeds.items()
        }
    )


def revision_history(demand_feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each load reading, with one row per version and its validity interval."""
    distinct_writes = materialize(
        valid_writes(demand_feed, DEMAND).distinct(), "distinct-writes"
    )
    writes = with_time_bucket(distinct_writes, _KEY, WRITE_ORDER)
    is_new_version = col("previous").isNull() | ~col("previous.load_mw").eqNullSafe(
        col("load_mw")
    )
    versions = (
        with_adjacent_rows(writes, _KEY, WRITE_ORDER)
        .filter(is_new_version)
        .select(*writes.columns)
    )
    return with_adjacent_rows(versions, _KEY, WRITE_ORDER).select(
        *_KEY,
        col("position").cast("int").alias("version_no"),
        "write_id",
        "load_mw",
        col("received_at").alias("valid_from"),
        col("next.received_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def summarise_lateness(feeds: Mapping[Series, DataFrame]) -> DataFrame:
    """Count redeliveries, rewrites and late writes, and compute exact delay percentiles, per series and region."""
    group_cols = ["series", "region"]
    writes = materialize(
        stack_series(feeds)
        .dropna(subset=_KEY)
        .groupBy(
            *group_cols,
            "utc_ts",
            "write_id",
            elapsed("utc_ts", "received_at", SECOND).alias("delay"),
        )
        .agg(count("*").alias("deliveries")),
        "distinct-writes",
    )
    write_counts = writes.groupBy(*group_cols).agg(
        count("*").alias("write_count"),
        (F.sum("deliveries") - count("*")).alias("redeliveries"),
        (count("*") - count_distinct("utc_ts")).alias("rewrites"),
        count_if(col("delay") > SLOT / SECOND).alias("late_writes"),
    )
    percentiles = {"median_delay_s": 50, "p95_delay_s": 95, "max_delay_s": 100}
    delays = select_order_statistics(
        writes, group_cols, col("delay"), percentile_positions(percentiles.values())
    )
    percentile_cols = [
        col("picked")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return write_counts.join(delays.select(*group_cols, *percentile_cols), group_cols)


def announcement_error(temperature_feed: DataFrame) -> DataFrame:
    """Summarise revision error per region, measured as each reading's first non-null temperature minus its last."""
    write_struct = struct(*WRITE_ORDER, "temperature")
    error = col("error")
    return (
        valid_writes(temperature_feed, TEMPERATURE)
        .filter(col("temperature").isNotNull())
        .groupBy(*_KEY)
        .agg(
            (
                F.min(write_struct)["temperature"] - F.max(write_struct)["temperature"]
            ).alias("error")
        )
        .groupBy("region")
        .agg(
            count("*").alias("readings"),
            count_if(error != 0).alias("revised_readings"),
            avg(error).alias("bias_degrees"),
            avg(F.abs(error)).alias("mae_degrees"),
            F.max(F.abs(error)).alias("max_error_degrees"),
        )
    )
