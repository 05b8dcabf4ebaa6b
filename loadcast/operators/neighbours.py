"""Exact nearest neighbour search for low-dimensional data, such as locations, without an all-pairs comparison.

The n candidates are assigned to Voronoi cells around `sqrt(n)` pivots, and each cell is split into blocks of limited
size. Each query first searches one block of its own cell to get an upper bound on its search radius. It then searches
only the cells that this bound cannot prune. Each block search returns only its top k members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    pandas_udf,
    rint,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from loadcast.functions.numeric import euclidean_distance
from loadcast.sources.folders import materialize

BLOCK_ROWS = 512

# Number of vector-to-pivot distances a task holds in memory at a time.
STRIP_DISTANCES = 1 << 20

# Distances that are equal at this resolution are ties, broken by the lower id.
_DISTANCE_RESOLUTION = 1e-12

# Tolerance for floating-point error in distances computed from dot products.
_DISTANCE_MARGIN = 1e-6


@dataclass(frozen=True)
class _PivotIndex:
    """Index of each cell's pivot, radius (distance to its farthest candidate) and block count.

    Distances to the pivots are computed in chunks of `strip_rows` vectors.
    """

    pivots: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray
    strip_rows: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest cell."""
        return np.concatenate(
            [
                _pivot_distances(chunk, self.pivots).argmin(axis=1)
                for chunk in self._strips(vectors)
            ]
        )

    def block_of(self, vectors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each vector by hash to a block of its nearest cell."""
        cell = self.nearest(vectors)
        return self._first_blocks()[cell] + hashes % self.blocks[cell]

    def blocks_within(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each vector, yield the blocks of all cells that may hold a candidate within its search radius `reach`."""
        for chunk, search_radii in zip(self._strips(vectors), self._strips(reach)):
            pivot_dist = _pivot_distances(chunk, self.pivots)
            spacing = (
                _pivot_distances(self.pivots[pivot_dist.argmin(axis=1)], self.pivots)
                + _DISTANCE_MARGIN
            )
            boundary_dist = (
                pivot_dist**2 - pivot_dist.min(axis=1, keepdims=True) ** 2
            ) / (2 * spacing)
            in_range = (
                np.maximum(boundary_dist, pivot_dist - self.radii)
                <= search_radii[:, None] + _DISTANCE_MARGIN
            )
            yield from (
                np.flatnonzero(np.repeat(cell_mask, self.blocks))
                for cell_mask in in_range
            )

    def _strips(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.split(rows, range(self.strip_rows, len(rows), self.strip_rows))

    def _first_blocks(self) -> np.ndarray:
        return np.cumsum(self.blocks) - self.blocks


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest candidates for each query `id`, excluding itself: `neighbour`, `distance` and `rank`.

    Both inputs must have a unique `id` and a unit-length `vector`. `candidates` is read several times, so it should be
    materialized.
    """
    index = _build_pivot_index(candidates)

    @pandas_udf("long")
    def assign_block(vectors: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series(index.block_of(np.stack(vectors), hashes.to_numpy()))

    @pandas_udf("array<long>")
    def find_blocks_within(vectors: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series(list(index.blocks_within(np.stack(vectors), reach.to_numpy())))

    if not len(index.pivots):
        queries = queries.limit(0)
    block_id = assign_block("vector", xxhash64("id")).alias("block")
    blocks = materialize(
        candidates.select("id", "vector", block_id)
        .groupBy("block")
        .agg(collect_list(struct("id", "vector")).alias("members")),
        "neighbour-blocks",
    )

    search_radius = coalesce(get(_top_k_members(k), k - 1)["distance"], lit(math.inf))
    query_blocks = (
        queries.repartition(max(1, int(index.blocks.sum())), "id")
        .select("id", "vector", block_id)
        .join(blocks, "block", "left")
        .select("id", "vector", "block", search_radius.alias("reach"))
        .withColumn(
            "block",
            explode(array_union(array("block"), find_blocks_within("vector", "reach"))),
        )
    )
    return (
        query_blocks.join(blocks, "block")
        .select("id", inline(_top_k_members(k)))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("id").orderBy("steps", "neighbour")),
        )
        .where(col("rank") <= k)
        .select("id", "neighbour", "distance", "rank")
    )


def _build_pivot_index(candidates: DataFrame) -> _PivotIndex:
    """Sample pivots and compute each cell's radius and block count. The index is about 1 MB for a billion locations."""
    sample = (
        candidates.orderBy(xxhash64("id"))
        .limit(math.isqrt(candidates.count()) + 1)
        .toArrow()
    )
    pivots = np.unique(sample["vector"].to_pylist(), axis=0)
    radii = np.zeros(len(pivots))
    block_counts = np.ones(len(pivots), dtype=np.int64)
    initial_index = _PivotIndex(
        pivots,
        radii.copy(),
        block_counts.copy(),
        math.ceil(STRIP_DISTANCES / max(1, len(pivots))),
    )

    @pandas_udf("cell long, offset double")
    def assign_cell(vectors: pd.Series) -> pd.DataFrame:
        points = np.stack(vectors)
        cell = initial_index.nearest(points)
        return pd.DataFrame(
            {"cell": cell, "offset": np.linalg.norm(points - pivots[cell], axis=1)}
        )

    assignments = candidates.select(assign_cell("vector").alias("place")).select(
        "place.*"
    )
    for cell, size, radius in (
        assignments.groupBy("cell").agg(count("*"), F.max("offset")).collect()
    ):
        radii[cell], block_counts[cell] = radius, math.ceil(size / BLOCK_ROWS)
    return replace(initial_index, radii=radii, blocks=block_counts)


def _top_k_members(k: int) -> Column:
    """Return the `k` entries of `members` nearest to `vector`, excluding the row's own `id`."""

    def compute_distance(member: Column) -> Column:
        distance = euclidean_distance(col("vector"), member["vector"])
        return struct(member["id"].alias("neighbour"), distance.alias("distance"))

    def add_sort_key(candidate: Column) -> Column:
        quantized = rint(candidate["distance"] / _DISTANCE_RESOLUTION).alias("steps")
        return struct(
            quantized,
            candidate["neighbour"].alias("neighbour"),
            candidate["distance"].alias("distance"),
        )

    other_members = F.filter("members", lambda member: member["id"] != col("id"))
    return F.slice(
        sort_array(transform(transform(other_members, compute_distance), add_sort_key)),
        1,
        k,
    )


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))
