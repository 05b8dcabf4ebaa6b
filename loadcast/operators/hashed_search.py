"""High-dimensional approximate nearest neighbour search, with recall measured on the input data.

Each of several locality-sensitive hashing (LSH) tables sorts the points by a Z-order code: the interleaved bits of
randomly rotated and shifted coordinates. Points with a common prefix share a bucket, and longer prefixes subdivide
dense buckets, so blocks of consecutive points form neighbourhoods at any density. Each point is compared exactly with
its own block and the two adjacent blocks.

The number of tables needed depends on the size and distribution of the data, so recall is estimated against a
brute-force search for a sample of probe points. The number of tables doubles until the probes reach the target recall,
or until an all-pairs search would take no more comparisons.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    xxhash64,
)

from loadcast.operators.per_region import to_numpy
from loadcast.session import repartition_for_compute, task_count
from loadcast.sources.folders import materialize

NUM_HASH_TABLES = 16
BLOCK_ROWS = 128

# At least `TARGET_RECALL` of the neighbours must have a cosine within `TOLERANCE` of the true k-th neighbour's.
TARGET_RECALL = 0.95
TOLERANCE = 0.001
NUM_PROBES = 2000

# The estimated recall must exceed `TARGET_RECALL` by this many standard errors.
_SAFETY_FACTOR = 3

_TILE_ROWS = 1024
_CODE_BITS = 10

# Blocks do not cross partition boundaries, so each partition should hold many blocks.
_MIN_PARTITION_ROWS = 64 * BLOCK_ROWS

_log = logging.getLogger(__name__)


def find_approximate_neighbours(
    points: DataFrame, k: int, num_tables: int = NUM_HASH_TABLES
) -> DataFrame:
    """Return the approximate top `k` neighbours of each `id` by cosine similarity: `neighbour`, `cosine` and `rank`.

    `points` must be materialized, with a unique `id` and a unit-length `vector`. The search starts with `num_tables`
    hash tables and adds more until it reaches `TARGET_RECALL`. It falls back to exact search when that takes no more
    comparisons.
    """
    points, num_points = points.select("id", "vector"), points.count()
    neighbours = None
    thresholds = None
    num_searched = 0
    while 3 * BLOCK_ROWS * num_tables < num_points:
        matches = _find_hash_matches(
            points, num_points, k, range(num_searched, num_tables)
        )
        if neighbours is None:
            thresholds = materialize(
                _compute_probe_thresholds(points, k), "probe-floors"
            )
        else:
            matches = matches.union(neighbours.drop("rank"))
        neighbours = materialize(_rank_matches(matches, k), "likely-neighbours")
        recall, std_error = _estimate_recall(neighbours, thresholds)
        _log.info(
            "%d points, %d tables: %.4f of the probes' neighbours are close enough",
            num_points,
            num_tables,
            recall,
        )
        if recall - _SAFETY_FACTOR * std_error >= TARGET_RECALL:
            return neighbours
        num_searched = num_tables
        num_tables = 2 * num_tables
    return _rank_matches(_find_exact_neighbours(points, num_points, k), k)


def _match_schema(points: DataFrame) -> str:
    id_type = points.schema["id"].dataType.simpleString()
    return f"id {id_type}, neighbour {id_type}, cosine double"


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(desc("cosine"), "neighbour")
    return (
        matches.repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.max("cosine").alias("cosine"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )


def _compute_probe_thresholds(points: DataFrame, k: int) -> DataFrame:
    """Return the neighbour count (`wanted`) and cosine threshold (`floor`) for the `NUM_PROBES` lowest-hash ids."""
    probes = materialize(
        points.orderBy(xxhash64("id"), "id").limit(NUM_PROBES), "probes"
    ).toArrow()
    ids = probes["id"].combine_chunks()
    vectors = to_numpy(probes["vector"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keep `k + 1` results, as each probe also matches itself.
        top_cosines = np.full((len(ids), k + 1), -np.inf)
        for tile in _slice_batches(batches, _TILE_ROWS):
            cosines = np.hstack([top_cosines, vectors @ to_numpy(tile["vector"]).T])
            top_cosines = np.partition(cosines, len(tile))[:, len(tile) :]
        row_idx, col_idx = np.nonzero(np.isfinite(top_cosines))
        yield pa.record_batch(
            {"id": ids.take(row_idx), "cosine": top_cosines[row_idx, col_idx]}
        )

    return (
        points.mapInArrow(
            scan_partition, f"{points.select('id').schema.toDDL()}, cosine double"
        )
        .withColumn(
            "rank", row_number().over(Window.partitionBy("id").orderBy(desc("cosine")))
        )
        .filter(col("rank").between(2, k + 1))
        .groupBy("id")
        .agg(count("*").alias("wanted"), (F.min("cosine") - TOLERANCE).alias("floor"))
    )


def _estimate_recall(
    neighbours: DataFrame, thresholds: DataFrame
) -> tuple[float, float]:
    """Return the mean recall over the probes and its standard error. Missing neighbours count against recall."""
    recall = count_if(col("cosine") >= col("floor")) / F.max("wanted")
    probe_matches = neighbours.join(broadcast(thresholds), "id", "left_semi")
    probe_recalls = (
        thresholds.join(probe_matches, "id", "left")
        .groupBy("id")
        .agg(recall.alias("share"))
    )
    return tuple(
        probe_recalls.agg(avg("share"), stddev_pop("share") / sqrt(count("*"))).first()
    )


def _find_exact_neighbours(points: DataFrame, num_points: int, k: int) -> DataFrame:
    """Run a brute-force search by hashing the points into tiles and comparing each pair of tiles once."""
    num_tiles = max(1, math.ceil(num_points / _TILE_ROWS))

    def search_tile_pair(pair: pa.Table) -> pa.Table:
        batch = pa.concat_batches(pair.to_batches())
        return pa.Table.from_batches(
            [
                _top_k_matches(block, batch, k)
                for block in _slice_batches([batch], _TILE_ROWS)
            ]
        )

    tile_id = pmod(xxhash64("id"), lit(num_tiles))
    replicated = points.withColumn(
        "other", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    pairs = replicated.select(
        "id",
        "vector",
        (least(tile_id, "other") * num_tiles + greatest(tile_id, "other")).alias(
            "pair"
        ),
    )
    return (
        repartition_for_compute(pairs, "pair")
        .groupBy("pair")
        .applyInArrow(search_tile_pair, _match_schema(points))
    )


def _find_hash_matches(
    points: DataFrame, num_points: int, k: int, table_ids: range
) -> DataFrame:
    """Return each point's top `k` matches in each of the given hash tables."""

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_numpy(batch["vector"])
            yield from (
                batch.append_column("code", _z_order_codes(vectors, table_id))
                for table_id in table_ids
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, current = [], []
        for following in chain(
            ([block] for block in _slice_batches(batches, BLOCK_ROWS)), [[]]
        ):
            if current:
                yield _top_k_matches(
                    current[0], pa.concat_batches(previous + current + following), k
                )
            previous, current = current, following

    num_partitions = min(
        task_count(points.sparkSession),
        len(table_ids) * num_points // _MIN_PARTITION_ROWS + 2,
    )
    return (
        points.mapInArrow(add_codes, f"{points.schema.toDDL()}, code binary")
        .repartitionByRange(num_partitions, "code", "id")
        .sortWithinPartitions("code", "id")
        .mapInArrow(search_partition, _match_schema(points))
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _z_order_codes(vectors: np.ndarray, table_id: int) -> pa.Array:
    """Encode each vector as `table_id` followed by its interleaved coordinate bits, most significant first."""
    rng = np.random.default_rng(table_id)
    num_dims = vectors.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims))).Q
    quantized = (
        (vectors @ rotation + rng.uniform(1, 3, num_dims)) * 2 ** (_CODE_BITS - 2)
    ).astype(np.uint16)
    bits = np.hstack(
        [(quantized >> shift) & 1 for shift in reversed(range(_CODE_BITS))]
    )
    return pa.array(
        [table_id.to_bytes(4) + code.tobytes() for code in np.packbits(bits, axis=1)]
    )


def _top_k_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    # Deduplicate the candidates: a point can appear twice at the boundary between two hash tables.
    encoded_ids = (
        pa.concat_arrays([candidates["id"], queries["id"]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    deduped = candidates.take(
        np.unique(encoded_ids[: len(candidates)], return_index=True)[1]
    )
    cosines = to_numpy(queries["vector"]) @ to_numpy(deduped["vector"]).T
    cosines[np.arange(len(queries)), encoded_ids[len(candidates) :]] = -np.inf

    limit = min(k, len(deduped) - 1)
    row_idx = np.repeat(np.arange(len(queries)), limit)
    col_idx = np.argpartition(-cosines, limit)[:, :limit].ravel()
    top_cosines = cosines[row_idx, col_idx].clip(-1, 1)
    return pa.record_batch(
        {
            "id": queries["id"].take(row_idx),
            "neighbour": deduped["id"].take(col_idx),
            "cosine": top_cosines,
        }
    )
