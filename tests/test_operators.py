"""Tests comparing operators that split large groups with brute-force results over whole groups."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loadcast.functions.timegrid import HOUR, MICROSECOND, MINUTE, timestamp_ntz_literal
from loadcast.operators import hashed_search, neighbours, order_statistics
from loadcast.operators import sequences as sequence_operators
from loadcast.operators.hashed_search import find_approximate_neighbours
from loadcast.operators.neighbours import nearest_neighbours
from loadcast.operators.order_statistics import (
    percentile_positions,
    select_order_statistics,
)
from loadcast.operators.sequences import (
    asof_join,
    find_runs,
    cumulative_aggregates,
    with_adjacent_rows,
    with_next_within,
)
from loadcast.operators.skew import ROWS_PER_TASK, has_hot_group, salted_join
from loadcast.plans.catalog import named_queries, sql_definition
from tests.helpers import (
    assert_same_rows,
    parse_ts,
    make_df,
    collect_sorted,
    run_sql,
    to_pandas,
)

EVENTS_SCHEMA = "key string, time timestamp_ntz, value long"


def simulate_skew(monkeypatch) -> None:
    for module in (order_statistics, sequence_operators):
        monkeypatch.setattr(module, "has_hot_group", lambda *_: True)


@pytest.fixture(params=["fixed", "by range"])
def either_cut(request, monkeypatch) -> None:
    if request.param == "by range":
        simulate_skew(monkeypatch)


def generate_sequences(seed: int) -> dict[str, list[tuple]]:
    """Generate time-ordered `(time, value)` rows per key, covering bucket boundaries and empty time buckets."""
    rng = random.Random(seed)
    gaps = [
        MICROSECOND,
        HOUR - MICROSECOND,
        20 * MINUTE,
        40 * MINUTE,
        HOUR,
        HOUR,
        3 * HOUR,
        6 * HOUR,
        50 * HOUR,
    ]
    specs = {
        "busy": (400, gaps, 2),
        "hourly": (60, [HOUR], 2),
        "constant": (40, gaps, 1),
        "lone": (1, gaps, 2),
    }
    return {
        key: [
            (parse_ts("2024-03-09") + offset, rng.randrange(cardinality))
            for offset in itertools.accumulate(rng.choices(steps, k=length))
        ]
        for key, (length, steps, cardinality) in specs.items()
    }


def make_events_df(spark, rows_by_key):
    return make_df(
        spark,
        [(key, *row) for key, rows in rows_by_key.items() for row in reversed(rows)],
        EVENTS_SCHEMA,
    )


def test_with_adjacent_rows_adds_previous_and_next_row(spark, either_cut):
    rows_by_key = generate_sequences(1)
    expected = [
        (key, *row, position, prev_row, next_row)
        for key, rows in sorted(rows_by_key.items())
        for position, (prev_row, row, next_row) in enumerate(
            zip([None, *rows], rows, [*rows[1:], None]), start=1
        )
    ]
    assert (
        collect_sorted(
            with_adjacent_rows(make_events_df(spark, rows_by_key), ["key"], ["time"])
        )
        == expected
    )


@pytest.mark.parametrize("reach", [HOUR, 6 * HOUR, 50 * HOUR])
def test_next_row_and_asof_join_respect_tolerance(spark, either_cut, reach):
    rows_by_key = generate_sequences(2)
    states = generate_sequences(3)
    expected_next, expected_asof = [], []
    for key, rows in sorted(rows_by_key.items()):
        for time, value in rows:
            next_rows = [row for row in rows if time < row[0] <= time + reach]
            recent_states = [
                state for state in states[key] if time - reach <= state[0] <= time
            ]
            expected_next.append((key, time, value, min(next_rows, default=None)))
            expected_asof.append((key, time, value, max(recent_states, default=None)))
    assert (
        collect_sorted(
            with_next_within(make_events_df(spark, rows_by_key), ["key"], "time", reach)
        )
        == expected_next
    )
    assert (
        collect_sorted(
            asof_join(
                make_events_df(spark, rows_by_key),
                make_events_df(spark, states),
                ["key"],
                "time",
                reach,
            )
        )
        == expected_asof
    )


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_find_runs_across_time_buckets(spark, either_cut, seed):
    rows_by_key = generate_sequences(seed)
    expected = []
    for key, rows in rows_by_key.items():
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[1])]
        next_rows = [run[0] for run in runs[1:]] + [None]
        expected += [
            (key, len(run), run[0], run[-1], next_row)
            for run, next_row in zip(runs, next_rows)
            if len(run) > 1
        ]
    actual = find_runs(
        make_events_df(spark, rows_by_key),
        ["key"],
        ["time"],
        lambda row, next_row: row["value"] == next_row["value"],
    )
    assert collect_sorted(actual.drop("stretch")) == sorted(expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals(spark, either_cut, backwards):
    rows_by_key = generate_sequences(7)
    expected = [
        (
            key,
            time,
            sum(
                value
                for _, value in (rows[position:] if backwards else rows[: position + 1])
            ),
        )
        for key, rows in sorted(rows_by_key.items())
        for position, (time, _) in enumerate(rows)
    ]
    assert (
        collect_sorted(
            cumulative_aggregates(
                make_events_df(spark, rows_by_key),
                ["key"],
                ["time"],
                {"value": F.sum},
                backwards,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "name", ["reading_revision_history", "failure_streaks", "runs_stale_from_late_data"]
)
def test_skew_handling_does_not_change_query_results(
    spark, awkward_dir, monkeypatch, name
):
    simulate_skew(monkeypatch)
    assert_same_rows(
        named_queries()[name](spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, sql_definition(name)),
    )


def test_hot_group_detection_uses_absolute_row_count(spark):
    skewed_key = when(col("id") % 3 > 0, col("id"))
    assert has_hot_group(spark.range(6 * ROWS_PER_TASK), skewed_key)
    assert not has_hot_group(spark.range(ROWS_PER_TASK), skewed_key)
    assert has_hot_group(spark.range(40 * ROWS_PER_TASK), col("id") % 20)


def test_hot_time_bucket_is_split(spark):
    time = (
        timestamp_ntz_literal(parse_ts("2024-03-09")) + col("id") * lit(MICROSECOND)
    ).alias("time")
    skewed_df = spark.range(2 * ROWS_PER_TASK).select(lit("busy").alias("key"), time)
    bucket_sizes = dict(
        sequence_operators.with_time_bucket(skewed_df, ["key"], ["time"])
        .groupBy("stretch")
        .count()
        .collect()
    )
    assert (
        sum(bucket_sizes.values()) == 2 * ROWS_PER_TASK
        and max(bucket_sizes.values()) < ROWS_PER_TASK
    )


def test_order_statistics_are_exact_at_any_magnitude(spark, either_cut):
    rng = random.Random(8)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308) for _ in range(300)]
        + [0.0, -0.0, 5e-324],
        "narrow": [1000 + rng.random() * 1e-9 for _ in range(100)],
        "ties": [float(rng.randint(-1, 1)) for _ in range(200)],
        "lone": [3.5],
    }
    df = make_df(
        spark,
        [(key, x) for key, values in groups.items() for x in [*values, None]],
        "key string, x double",
    )
    expected = []
    for key, values in sorted(groups.items()):
        percentiles = [
            sorted(values)[max(1, math.ceil(percent * len(values) / 100)) - 1]
            for percent in range(101)
        ]
        expected.append(
            (
                key,
                len(values),
                percentiles,
                [sum(x <= threshold for x in values) for threshold in percentiles],
            )
        )
    assert (
        collect_sorted(
            select_order_statistics(
                df, ["key"], col("x"), percentile_positions(range(101))
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    events_df = make_events_df(spark, generate_sequences(9))
    lookup_df = make_df(spark, [("busy", 1), ("absent", 2)], "key string, fact long")
    assert collect_sorted(
        salted_join(events_df, lookup_df, ["key"], "time", how)
    ) == collect_sorted(events_df.join(lookup_df, "key", how))


def make_points_df(spark, vectors):
    return make_df(spark, enumerate(vectors.tolist()), "id long, vector array<double>")


def clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate unit vectors with a tight cluster, a loose cluster, exact duplicates and scattered points."""
    rng = np.random.default_rng(dimensions)
    clusters = [
        rng.normal(rng.normal(size=dimensions), stddev, (75, dimensions))
        for stddev in (1e-4, 0.1, 0, 10)
    ]
    vectors = rng.permutation(np.vstack(clusters))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [3, 24])
def test_nearest_neighbours_are_exact_when_cells_span_several_blocks(
    spark, monkeypatch, dimensions
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 6)
    monkeypatch.setattr(neighbours, "STRIP_DISTANCES", 50)
    vectors = clustered_vectors(dimensions)
    distances = np.linalg.norm(vectors[:, None] - vectors[:200], axis=2)
    np.fill_diagonal(distances, np.inf)
    nearest_ids = distances.argsort(axis=1, kind="stable")[:, :3]
    expected = [
        (query_id, rank + 1, neighbour_id)
        for (query_id, rank), neighbour_id in np.ndenumerate(nearest_ids)
    ]
    actual = nearest_neighbours(
        make_points_df(spark, vectors), make_points_df(spark, vectors[:200]), 3
    )
    assert collect_sorted(actual, "id", "rank", "neighbour") == expected


@pytest.mark.parametrize(
    ("size", "noise"), [(2_000, 0.02), (20_000, 0.02), (20_000, 0.05)]
)
def test_approximate_search_has_high_recall_on_clustered_points(spark, size, noise):
    rng = np.random.default_rng(size)
    centroids = (
        np.sin(np.arange(24) * np.pi / 12 + rng.normal(0, 0.3, (20, 1))) / 12**0.5
    )
    vectors = rng.normal(centroids[np.arange(size) % 20], noise)
    vectors[: size // 10] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = to_pandas(find_approximate_neighbours(make_points_df(spark, vectors), 3))
    assert (
        len(actual[actual.id != actual.neighbour].drop_duplicates(["id", "neighbour"]))
        == len(actual)
        == 3 * size
    )
    np.testing.assert_allclose(
        actual.cosine, (vectors[actual.id] * vectors[actual.neighbour]).sum(axis=1)
    )

    third_best = np.partition(vectors[-500:] @ vectors.T, -4)[:, -4]
    sample = actual[actual.id >= size - 500]
    assert (sample.cosine >= third_best[sample.id - size] - 0.001).mean() >= 0.95


@pytest.mark.parametrize("dimensions", [12, 24])
def test_approximate_search_has_high_recall_on_scattered_points(spark, dimensions):
    size = 30_000
    vectors = np.random.default_rng(size).normal(size=(size, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = to_pandas(find_approximate_neighbours(make_points_df(spark, vectors), 3))
    assert (
        len(actual[actual.id != actual.neighbour].drop_duplicates(["id", "neighbour"]))
        == len(actual)
        == 3 * size
    )

    third_best = np.partition(vectors[:1000] @ vectors.T, -4)[:, -4]
    sample = actual[actual.id < 1000]
    assert (sample.cosine >= third_best[sample.id] - 0.001).mean() >= 0.95


def test_approximate_search_is_exact_when_brute_force_costs_no_more(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = to_pandas(
        find_approximate_neighbours(make_points_df(spark, vectors), 3)
    ).sort_values(["id", "rank"])
    np.testing.assert_allclose(
        actual.cosine, np.sort(vectors @ vectors.T)[:, -2:-5:-1].ravel()
    )
    assert [
        collect_sorted(
            find_approximate_neighbours(make_points_df(spark, vectors[:size]), 3)
        )
        for size in (0, 1)
    ] == [[], []]


def test_approximate_search_is_exact_within_one_block(spark):
    vectors = clustered_vectors(24)[: hashed_search.BLOCK_ROWS]
    actual = to_pandas(
        find_approximate_neighbours(make_points_df(spark, vectors), 3)
    ).sort_values(["id", "rank"])
    np.testing.assert_allclose(
        actual.cosine, np.sort(vectors @ vectors.T)[:, -2:-5:-1].ravel()
    )
    assert collect_sorted(
        find_approximate_neighbours(make_points_df(spark, np.eye(2)), 3)
    ) == [(0, 1, 0, 1), (1, 0, 0, 1)]


def test_nearest_neighbours_with_fewer_than_k_candidates(spark):
    actual = nearest_neighbours(
        make_points_df(spark, np.eye(3)), make_points_df(spark, np.eye(3)[:2]), 3
    )
    assert collect_sorted(actual, "id", "neighbour") == [(0, 1), (1, 0), (2, 0), (2, 1)]
