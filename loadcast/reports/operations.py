"""Operational reports from the run log: service health, incidents and cycles that need a rerun."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    sha2,
    struct,
    to_date,
    try_element_at,
    when,
)

from loadcast.functions.parsing import format_whole_seconds
from loadcast.functions.timegrid import (
    SECOND,
    SLOT,
    elapsed,
    is_on_grid,
    period_index,
    ceil_period_index,
    timestamp_ntz_literal,
)
from loadcast.operators.alignment import time_spine
from loadcast.operators.sequences import (
    find_runs,
    cumulative_aggregates,
    with_adjacent_rows,
)
from loadcast.operators.series import time_range
from loadcast.schemas import FEATURE_STEP, STEPS, SUCCESS
from loadcast.session import repartition_for_compute
from loadcast.sources.folders import materialize

# Dyadic blocks of 1, 2, 4, ... slots. Sixteen sizes cover any range of up to 65,535 slots, which is more than a year.
_NUM_BLOCK_SIZES = 16


def step_health(run_log: DataFrame, step_lookup: DataFrame) -> DataFrame:
    """Summarise outcomes, latency from the cycle trigger and overruns of 15 minutes, per step, region and day."""
    success_flag = col("success_flag")
    daily_stats = (
        run_log.withColumn(
            "elapsed", elapsed(col("utc_ts") - lit(SLOT), "run_ts", SECOND)
        )
        .groupBy("step", "region", to_date("utc_ts").alias("utc_date"))
        .agg(
            count("*").alias("attempts"),
            count_distinct("utc_ts").alias("cycles"),
            count_if(success_flag == SUCCESS).alias("successes"),
            count_if(success_flag != SUCCESS).alias("failures"),
            count_if(success_flag.isNull()).alias("unknowns"),
            avg("elapsed").alias("mean_elapsed_s"),
            F.max("elapsed").alias("max_elapsed_s"),
            count_if(col("elapsed") > SLOT / SECOND).alias("overruns"),
        )
    )
    return daily_stats.join(step_lookup, "step", "left").select(
        *daily_stats.columns[:3], "step_name", *daily_stats.columns[3:]
    )


def find_incomplete_cycles(run_log: DataFrame, regions: DataFrame) -> DataFrame:
    """Find `missed`, `failed` and `unfinished` cycles in the log's time range, with the step to resume from."""
    attempts = (
        run_log.filter(col("step").isin(*STEPS))
        .groupBy("region", "utc_ts", "step")
        .agg(
            count("*").alias("attempts"),
            F.max(struct("run_ts", "success_flag", "error_message")).alias("last"),
        )
        .select(
            "region", "utc_ts", "step", struct("attempts", "last.*").alias("outcome")
        )
    )
    logged_cycles = attempts.groupBy("region", "utc_ts").agg(
        map_from_entries(collect_list(struct("step", "outcome"))).alias("steps")
    )

    def get_outcome(step: Column) -> Column:
        return try_element_at("steps", step.cast("long"))

    incomplete_steps = [
        when(~get_outcome(lit(step))["success_flag"].eqNullSafe(SUCCESS), step)
        for step in STEPS
    ]
    resume_outcome = get_outcome(col("resume_step"))
    status = when(col("steps").isNull(), "missed").when(
        resume_outcome["success_flag"].isNotNull(), "failed"
    )
    return (
        time_spine(repartition_for_compute(regions, "region"), *time_range(run_log))
        .join(logged_cycles, ["region", "utc_ts"], "left")
        .withColumn("resume_step", coalesce(*incomplete_steps).cast("long"))
        .filter(col("resume_step").isNotNull())
        .select(
            "region",
            col("utc_ts").alias("start_ts"),
            "resume_step",
            status.otherwise("unfinished").alias("cycle_status"),
            coalesce(resume_outcome["attempts"], lit(0)).alias("attempts"),
            resume_outcome["error_message"].alias("error_message"),
        )
    )


def find_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive failures per region and step, with the time of the next success."""

    def both_failed(entry: Column, next_entry: Column) -> Column:
        return (entry["success_flag"] != SUCCESS) & (
            next_entry["success_flag"] != SUCCESS
        )

    group_cols = ["region", "step"]
    known_outcomes = run_log.filter(col("success_flag").isNotNull())
    streaks = find_runs(
        known_outcomes, group_cols, ["run_ts", "utc_ts"], both_failed
    ).select(
        *group_cols,
        "stretch",
        "first.utc_ts",
        col("first.run_ts").alias("first_run_ts"),
        col("last.run_ts").alias("last_run_ts"),
        col("row_count").alias("failures"),
        col("first.error_message").alias("first_message"),
        col("following.run_ts").alias("recovered_ts"),
    )
    numbered = with_adjacent_rows(streaks, group_cols, ["first_run_ts", "utc_ts"])
    return numbered.select(
        *group_cols,
        col("position").cast("int").alias("streak_no"),
        *streaks.columns[4:],
    )


def join_cycle_models(run_log: DataFrame, archive: DataFrame) -> DataFrame:
    """Left join each logged cycle to the size and digest of the archived model with exactly the same key."""
    cycles = run_log.select("region", col("utc_ts").alias("start_ts")).distinct()

    # Compute digests at scan time to avoid shuffling the model blobs.
    digests = archive.select(
        "region",
        "start_time",
        octet_length("model_blob").cast("long").alias("model_bytes"),
        sha2("model_blob", 256).alias("model_sha256"),
    )
    return (
        cycles.withColumn("start_time", format_whole_seconds(col("start_ts")))
        .join(digests, ["region", "start_time"], "left")
        .select(
            "region",
            "start_ts",
            isnotnull("model_bytes").alias("has_model"),
            "model_bytes",
            "model_sha256",
        )
    )


def find_stale_cycles(run_log: DataFrame, demand_feed: DataFrame) -> DataFrame:
    """Find cycles whose training year received writes after the feature build, and count those writes and slots.

    Joining each cycle to every write in its region would be quadratic. Instead, each write is assigned to the dyadic
    block of each size that contains its slot, and each training year is split into a minimal set of such blocks.
    A reverse-chronological cumulative aggregate per block then gives the writes received after each feature build.
    """
    cycles = (
        run_log.filter((col("step") == FEATURE_STEP) & (col("success_flag") == SUCCESS))
        .groupBy("region", col("utc_ts").alias("start_ts"))
        .agg(F.max("run_ts").alias("at"))
    )
    max_start_ts, max_run_ts = run_log.agg(F.max("utc_ts"), F.max("run_ts")).first()

    # Drop readings later than every cycle at scan time, and clamp arrivals after the last run to one timestamp.
    arrivals = (
        demand_feed.filter(
            col("region").isNotNull()
            & (col("utc_ts") < timestamp_ntz_literal(max_start_ts))
        )
        .filter(is_on_grid("utc_ts"))
        .withColumn(
            "at", least("received_at", timestamp_ntz_literal(max_run_ts) + lit(SECOND))
        )
        .groupBy("region", period_index("utc_ts").alias("slot"), "at")
        .agg(
            count_distinct("write_id").alias("late_writes"),
            F.min("received_at").alias("stale_since"),
        )
    )
    last_arrivals = arrivals.groupBy("region", "slot").agg(
        F.max("at").alias("at"), lit(1).alias("slots_changed")
    )
    arrival_blocks = _explode_block_sizes(
        arrivals.unionByName(last_arrivals, allowMissingColumns=True)
    ).withColumns({"block": _block_index(col("slot")), "is_cycle": lit(False)})

    aggregations = {"late_writes": F.sum, "slots_changed": F.sum, "stale_since": F.min}
    cycle_blocks = _split_training_years_into_blocks(cycles).withColumn(
        "is_cycle", lit(True)
    )
    timeline = materialize(
        cycle_blocks.unionByName(arrival_blocks, allowMissingColumns=True), "timeline"
    )
    return (
        cumulative_aggregates(
            timeline,
            ["region", "size", "block"],
            ["at", "is_cycle"],
            aggregations,
            backwards=True,
        )
        .filter(col("is_cycle") & (col("late_writes") > 0))
        .groupBy("region", "start_ts", col("at").alias("built_ts"))
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()])
    )


def _split_training_years_into_blocks(cycles: DataFrame) -> DataFrame:
    """Split each training year into a minimal set of dyadic blocks, with one row per cycle, `size` and `block`."""
    trigger_ts = col("start_ts") - lit(SLOT)
    training_start = trigger_ts - expr("INTERVAL 1 YEAR")
    training_ranges = cycles.withColumns(
        {"first": ceil_period_index(training_start), "last": period_index(trigger_ts)}
    )
    first_block = _block_index(col("first") - 1) + 1
    last_block = _block_index(col("last") + 1) - 1

    # Keep only boundary blocks whose sibling is outside the range. The next size up covers all the others.
    boundary_blocks = array(
        when(first_block % 2 == 1, first_block), when(last_block % 2 == 0, last_block)
    )
    blocks = _explode_block_sizes(training_ranges).withColumn(
        "block", explode(boundary_blocks)
    )
    return blocks.filter(col("block").between(first_block, last_block)).select(
        *cycles.columns, "size", "block"
    )


def _explode_block_sizes(df: DataFrame) -> DataFrame:
    return df.withColumn("size", explode(sequence(lit(0), lit(_NUM_BLOCK_SIZES - 1))))


def _block_index(slot: Column) -> Column:
    return call_function("shiftright", slot, col("size"))
