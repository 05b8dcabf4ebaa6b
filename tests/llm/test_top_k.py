import math

import numpy as np
import pytest

from loadcast.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from loadcast.llm.top_k import top_k_search
from tests.helpers import assert_same_rows, make_df, collect_sorted
from tests.llm.corpora import run_sql_on_table, with_conflicting_columns


def make_embeddings_df(spark, rows, element_type: str = "long"):
    return with_conflicting_columns(
        make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql_on_table(sample_dir, "embeddings", NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(nearest_embeddings(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("number", ["long", "double"])
def test_tiled_search_with_ties_matches_brute_force(spark, number):
    matrix = np.random.default_rng(1).integers(-2, 3, (300, 3))
    matrix[::3] = 2
    rows = list(enumerate(matrix.tolist()))
    scores = matrix @ matrix.T
    expected = [
        (query_id, rank, candidate_id, scores[query_id, candidate_id])
        for query_id in range(40)
        for rank, candidate_id in enumerate(
            sorted(
                set(range(300)) - {query_id}, key=lambda c: (-scores[query_id, c], c)
            )[:5],
            1,
        )
    ]
    queries = make_embeddings_df(spark, rows[:40], number)
    candidates = make_embeddings_df(spark, rows, number)
    assert (
        collect_sorted(
            top_k_search(queries, candidates, 5, block_rows=15, shard_rows=30, fan_in=3)
        )
        == expected
    )


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1, None]),
        (7, [math.nan, 1]),
        (8, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    df = make_embeddings_df(
        spark, [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), *invalid_rows], "float"
    )
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert collect_sorted(top_k_search(df, df, 20)) == expected
    assert collect_sorted(top_k_search(df, df, 1, exclude_own_id=False)) == [
        (1, 1, 1, 5),
        (2, 1, 2, 9),
        (3, 1, 1, 0),
    ]


def test_large_integers_do_not_lose_precision(spark):
    candidates = make_embeddings_df(
        spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [-(2**62), 0])]
    )
    actual = top_k_search(make_embeddings_df(spark, [(0, [2**30, 1])]), candidates, 3)
    assert collect_sorted(actual) == [
        (0, 1, 2, 2**60 + 1),
        (0, 2, 1, 2**60),
        (0, 3, 3, 1 - 2**63),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_embeddings_df(spark, [(1, [1])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        collect_sorted(top_k_search(non_empty_df, empty_df, 3))
        == collect_sorted(top_k_search(empty_df, non_empty_df, 3))
        == []
    )
