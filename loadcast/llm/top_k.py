"""Exact top-k maximum inner product search.

Queries are partitioned into blocks and candidates into shards, so neither side has to fit in memory. Each task
multiplies one block by one shard and keeps the top k candidates per query. A tree aggregation merges these results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    posexplode,
    sequence,
    sort_array,
)
from pyspark.sql.types import IntegralType

from loadcast.llm.batches import expand_counts
from loadcast.llm.groups import lane
from loadcast.session import repartition_for_compute

# Number of scores per tile held in memory at a time.
_SCORES_PER_BATCH = 1 << 21

_EXACT_IN_DOUBLE, _LARGEST_LONG = 2**53, 2**63 - 1


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(
        forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_rows: int = 8192,
    shard_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top `k` candidates per query, or all if fewer, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Ties are broken by ascending `vec_id`. If both have integer embeddings,
    scores are exact longs, clamped to that type's range; otherwise they are doubles. Rows without an id or a finite
    vector are ignored, duplicate rows count once, and shorter vectors are zero-padded.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    tiled_queries = _partition_and_replicate(
        queries, numeric_type, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", lit(True))
    tiled_candidates = _partition_and_replicate(
        candidates, numeric_type, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", lit(False))

    # Fetch one extra candidate so that k remain after the self-match is excluded.
    def search_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_top_k(tile, k + exclude_own_id)

    tiles = repartition_for_compute(
        tiled_queries.unionByName(tiled_candidates), "block", "shard"
    ).groupBy("block", "shard")
    tile_results = tiles.applyInArrow(
        search_tile,
        f"query_id long, shard int, vec_id array<long>, negated array<{numeric_type}>",
    )
    hits = arrays_zip("negated", "vec_id")
    if exclude_own_id:
        hits = F.filter(hits, lambda hit: hit["vec_id"] != col("query_id"))
    merged_hits = _tree_merge(
        tile_results.select("query_id", "shard", hits.alias("hits")),
        num_shards,
        k,
        fan_in,
    )
    return merged_hits.select("query_id", posexplode("hits")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - col("col.negated")).alias("score"),
    )


def _partition_and_replicate(
    df: DataFrame,
    numeric_type: str,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each valid row to one partition and replicate it for every partition of the other input."""
    return df.filter(col("vec_id").isNotNull() & is_finite("embedding")).select(
        col("vec_id").cast("long"),
        col("embedding").cast(f"array<{numeric_type}>"),
        lane("vec_id", num_partitions).alias(partition_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _tree_merge(
    shard_hits: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while True:
        shard_hits = shard_hits.groupBy(
            "query_id", floor(col("shard") / fan_in).alias("shard")
        ).agg(top_hits)
        num_shards = math.ceil(num_shards / fan_in)
        if num_shards == 1:
            return shard_hits


def _to_matrix(table: pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a zero-padded matrix of their vectors."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    vectors = table["embedding"].take(first_indices).combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), dimension), components.dtype)
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = components
    return ids, matrix


def _compute_tile_top_k(tile: pa.Table, k: int) -> pa.Table:
    dimension = pc.max(pc.list_value_length(tile["embedding"])).as_py()
    query_ids, queries = _to_matrix(tile.filter(tile["is_query"]), dimension)
    vec_ids, candidates = _to_matrix(
        tile.filter(pc.invert(tile["is_query"])), dimension
    )
    k = min(k, len(vec_ids))
    top_ids = np.zeros((len(query_ids), k), np.int64)
    top_scores = np.zeros((len(query_ids), k), queries.dtype)

    # Matrix multiplication is fastest with doubles, and exact for integers as long as no sum can exceed 2 ** 53.
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    score_bound = np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0)
    needs_big_integers = queries.dtype.kind == "i" and score_bound >= _EXACT_IN_DOUBLE
    if needs_big_integers:
        left = queries.astype(object)
        right = candidates.astype(object)

    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(vec_ids)))
    for start in range(0, len(query_ids) if k else 0, batch_size):
        products = left[start : start + batch_size] @ right.T
        if needs_big_integers:
            products = products.clip(-_LARGEST_LONG, _LARGEST_LONG).astype(np.int64)
        top_indices = _top_k_indices(products, k)
        top_ids[start : start + batch_size] = vec_ids[top_indices]
        top_scores[start : start + batch_size] = np.take_along_axis(
            products, top_indices, axis=1
        )

    offsets = np.arange(len(query_ids) + 1) * k
    return pa.table(
        {
            "query_id": query_ids,
            "shard": pa.repeat(tile["shard"][0], len(query_ids)),
            "vec_id": pa.ListArray.from_arrays(offsets, top_ids.ravel()),
            "negated": pa.ListArray.from_arrays(offsets, -top_scores.ravel()),
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, not sorted by score. Ties go to the lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= threshold
    for row in np.flatnonzero(np.count_nonzero(is_selected, axis=1) != k):
        candidate_indices = np.flatnonzero(~(scores[row] < threshold[row]))
        is_selected[row] = False
        is_selected[
            row,
            candidate_indices[
                np.argsort(-scores[row, candidate_indices], kind="stable")[:k]
            ],
        ] = True
    return np.nonzero(is_selected)[1].reshape(-1, k)
