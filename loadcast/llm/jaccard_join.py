"""Jaccard similarity join on word n-grams, and near-duplicate clustering.

1. Texts with the same word sequence are represented by their smallest `doc_id`, so duplicates add no further work.
2. Representatives that share a MinHash band go into the same bucket. Large buckets are split into blocks, and each
   pair of blocks forms a tile, so a task never needs to hold more than one tile.
3. Within each tile, a Bayesian test prunes pairs using only their signatures. The remaining candidates are emitted
   as one bitmap per document.
4. Texts are fetched for candidate documents only, and each pair is verified against the actual words.

Words are split on ASCII whitespace and lowercased. A text shorter than the shingle size forms a single shingle.
Null texts and texts without words match nothing. Duplicate rows count as one document, and rows with a null id are
ignored.

Large groups of near duplicates avoid all-pairs comparison. Documents already known to be related form a *cluster*,
and only cross-cluster pairs are compared. For `assign_class_ids`, a cluster only needs to be connected. For counting
links (pairs that meet the threshold), it must be a clique, which takes one comparison per member to establish. Texts
that are not similar enough to join a clique are still compared with all the others.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from loadcast.llm.batches import (
    unflatten_bytes,
    counts_to_offsets,
    expand_counts,
    flatten_bytes,
    find_group_offsets,
    split_by_weight,
    split_batches,
    rebatch_by_group,
)
from loadcast.llm.bucket_tiles import (
    BLOCK_DOCS,
    IS_LARGE_BUCKET,
    TILE_KEY,
    build_block_tiles,
    assign_buckets,
    build_hub_tiles,
    build_cross_cluster_tiles,
)
from loadcast.llm.groups import (
    broadcast_if_small,
    connected_components,
    select_texts_with_id,
    salted_left_join,
    with_group_leader,
    exclude_doc_ids,
)
from loadcast.llm.minhash import (
    VALUE_TYPE,
    SimilaritySettings,
    filter_candidate_pairs,
    shingle_ranges,
    compute_signatures,
)
from loadcast.llm.words import split_words
from loadcast.session import repartition_for_compute
from loadcast.sources.folders import materialize

# Limits on the number of pairs and document-by-shingle matrix cells a task holds in memory at once.
_PAIRS_PER_BATCH = 1 << 17
_CELLS_PER_BATCH = 1 << 22

# Above this many pairs per document, one matrix product is cheaper than pairwise set intersections.
_DENSE_PAIRS_PER_DOC = 4

# Prevents floating-point rounding from admitting a document to a clique.
_EPSILON = 1e-9

_PRUNING_COLUMNS = ["block", "cluster", "signature"]


class _VerifiedPairs(NamedTuple):
    """Row indices and Jaccard similarities of the verified pairs in a batch."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def find_similarity_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` and `n_links`, the number of others it matches at the threshold.

    `class_id` is the smallest id in the connected component. Links are counted within tiles, never emitted as rows.
    """
    members, sketches = _select_representatives(docs, similarity)
    links = _count_links(
        docs, assign_buckets(sketches, similarity, block_docs), sketches, similarity
    )
    node_stats = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(_find_component_roots(links), "node", "left")
    )

    # Materialize so that adaptive query execution can split the skewed join when one text has many duplicates.
    node_stats = materialize(node_stats, "linked")
    return members.join(node_stats, col("leader_id") == col("node"), "left").select(
        "doc_id",
        coalesce("parent", "leader_id").alias("class_id"),
        (coalesce("n_links", lit(0)) + col("group_size") - 1).alias("n_links"),
    )


def assign_class_ids(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return `doc_id` and `class_id` as in `find_similarity_classes`, skipping pairs that cannot change a class.

    Each block is first compared only with itself and its two neighbours, which connects large groups of near
    duplicates. In buckets with more blocks, only documents left outside the largest class are then compared with all
    the others.
    """
    members, sketches = _select_representatives(docs, similarity)
    buckets = assign_buckets(sketches, similarity, block_docs)
    roots = _find_component_roots(
        _find_tile_links(
            docs, build_block_tiles(buckets, reach=1), sketches, similarity
        )
    )
    if not (large_buckets := buckets.filter(IS_LARGE_BUCKET)).isEmpty():
        cross_links = _find_tile_links(
            docs,
            build_cross_cluster_tiles(_assign_clusters(large_buckets, roots)),
            _assign_clusters(sketches, roots),
            similarity,
        )
        roots = _find_component_roots(
            roots.unionByName(cross_links.select(*roots.columns))
        )
    classes = members.join(roots, col("leader_id") == col("node"), "left")
    return classes.select("doc_id", coalesce("parent", "leader_id").alias("class_id"))


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return similar pairs as `left_id`, a larger `right_id`, `jaccard` and `is_copy`.

    There is one row per linked pair of representatives, and one pairing each duplicate with its representative.
    """

    def to_id_pairs(rows: pa.RecordBatch, links: _VerifiedPairs) -> pa.RecordBatch:
        left, right = np.sort(
            rows["doc_id"].to_numpy()[np.stack([links.left, links.right])], axis=0
        )
        return pa.record_batch(
            {"left_id": left, "right_id": right, "jaccard": links.jaccard}
        )

    members, sketches = _select_representatives(docs, similarity)
    tiles = build_block_tiles(assign_buckets(sketches, similarity, block_docs))
    pairs = _verify(
        docs,
        tiles,
        sketches,
        similarity,
        to_id_pairs,
        "left_id long, right_id long, jaccard double",
    )
    duplicate_pairs = members.filter("doc_id != leader_id").select(
        "leader_id", "doc_id", lit(1.0), lit(True)
    )
    return pairs.withColumn("is_copy", lit(False)).union(duplicate_pairs)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each class. Rows with a null id are kept."""
    return exclude_doc_ids(
        docs, assign_class_ids(docs, similarity).filter("doc_id != class_id")
    )


def _select_representatives(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `leader_id` and `group_size`, and the signatures of leaders with at least one word.

    Each leader starts in its own `cluster`.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            hashes, n_words = words.hashes(), np.diff(words.edges)
            signatures = compute_signatures(hashes, np.unique(words.edges), similarity)
            n_bytes = (n_words > 0) * signatures.shape[1] * VALUE_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes[start:end])
                        for start, end in pairwise(words.edges)
                    ],
                    "n_words": n_words,
                    "signature": unflatten_bytes(
                        signatures.ravel().view(np.uint8),
                        counts_to_offsets(n_bytes),
                        pa.binary(),
                    ),
                }
            )

    schema = "doc_id long, digest binary, n_words long, signature binary"
    sketches = materialize(
        select_texts_with_id(docs)
        .mapInArrow(compute_sketches, schema)
        .dropDuplicates(["doc_id"]),
        "sketches",
    )
    empty_doc_key = when(col("n_words") > 0, 0).otherwise(col("doc_id")).alias("apart")
    members = with_group_leader(
        sketches.select("doc_id", "digest", empty_doc_key),
        ["digest", "apart"],
        "doc_id",
        F.min,
    )
    members = materialize(
        members.select("doc_id", "leader_id", "group_size"), "members"
    )
    leaders = members.filter("doc_id = leader_id").select(
        "doc_id", "group_size", col("doc_id").alias("cluster")
    )
    return members, sketches.filter("n_words > 0").drop("digest").join(
        leaders, "doc_id"
    )


def _count_links(
    docs: DataFrame,
    buckets: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return rows of `node`, a connected `parent` and a partial `n_links`. The counts sum to each node's total."""
    large_buckets = buckets.filter(IS_LARGE_BUCKET)
    if large_buckets.isEmpty():
        return _find_tile_links(docs, build_block_tiles(buckets), sketches, similarity)
    cliques = _find_cliques(docs, large_buckets, sketches, similarity)
    tiles = build_block_tiles(buckets.filter(f"NOT {IS_LARGE_BUCKET}")).unionByName(
        build_cross_cluster_tiles(_assign_clusters(large_buckets, cliques))
    )
    return _find_tile_links(
        docs, tiles, _assign_clusters(sketches, cliques), similarity
    ).unionByName(cliques)


def _find_cliques(
    docs: DataFrame,
    buckets: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Find disjoint cliques. Return each `node`, its clique's smallest id as `parent`, and its in-clique `n_links`.

    Jaccard distance satisfies the triangle inequality, so all documents within half the maximum distance of the same
    hub are linked to each other.
    """

    def select_clique_members(
        rows: pa.RecordBatch, links: _VerifiedPairs
    ) -> pa.RecordBatch:
        is_within_radius = links.jaccard >= (1 + similarity.threshold) / 2 + _EPSILON
        hubs = links.left[is_within_radius]
        neighbours = links.right[is_within_radius]
        members = rows.select(["doc_id", "group_size"]).take(
            np.append(neighbours, np.unique(hubs))
        )
        return members.append_column(
            "hub", rows["doc_id"].take(np.append(hubs, np.unique(hubs)))
        )

    schema = "doc_id long, group_size long, hub long"
    hub_matches = _verify(
        docs,
        build_hub_tiles(buckets),
        sketches,
        similarity,
        select_clique_members,
        schema,
    )
    members = materialize(
        hub_matches.groupBy("doc_id", "group_size").agg(F.min("hub").alias("hub")),
        "clique-members",
    )
    clique_stats = members.groupBy("hub").agg(
        F.min("doc_id").alias("parent"), F.sum("group_size").alias("clique_size")
    )
    n_links = (col("clique_size") - col("group_size")).alias("n_links")
    cliques = salted_left_join(members, clique_stats, "hub", "doc_id")
    return materialize(
        cliques.select(col("doc_id").alias("node"), "parent", n_links), "cliques"
    )


def _assign_clusters(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Set `cluster` to each document's `parent` in `roots`, defaulting to its own id."""
    joined = rows.join(
        roots.select(col("node").alias("doc_id"), "parent"), "doc_id", "left"
    )
    return joined.withColumn("cluster", coalesce("parent", "doc_id")).drop("parent")


def _find_tile_links(
    docs: DataFrame,
    tiles: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    summaries = _verify(
        docs,
        tiles,
        sketches,
        similarity,
        _summarise_links,
        "node long, parent long, n_links long",
    )
    return materialize(summaries, "tile-links")


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.filter("node != parent").select("node", "parent"))


def _verify(
    docs: DataFrame,
    tiles: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
    report: Callable[[pa.RecordBatch, _VerifiedPairs], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Prune and verify the pairs in `tiles`, then apply `report` to the verified pairs to build the output rows."""
    min_matches = similarity.least_matches()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _prune_candidates(rows, similarity, min_matches)
            for rows in rebatch_by_group(batches, TILE_KEY)
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(split_batches(batches), TILE_KEY):
            distinct_rows = rows.take(
                find_group_offsets(rows, [*TILE_KEY, "seat"])[:-1]
            )
            yield report(distinct_rows, _verify_candidates(distinct_rows, similarity))

    tiles = repartition_for_compute(
        tiles.join(sketches.drop("n_words"), "doc_id"), *TILE_KEY
    )
    tiles = tiles.sortWithinPartitions(*TILE_KEY, "block", "doc_id")
    passthrough_ddl = tiles.drop(*_PRUNING_COLUMNS).schema.toDDL()
    candidates = materialize(
        tiles.mapInArrow(prune, f"{passthrough_ddl}, seat long, partners binary"),
        "survivors",
    )
    candidate_ids = broadcast_if_small(
        materialize(candidates.select("doc_id").distinct(), "wanted")
    )
    texts = (
        select_texts_with_id(docs)
        .join(candidate_ids, "doc_id", "left_semi")
        .join(candidates, "doc_id")
    )
    return (
        repartition_for_compute(texts, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "seat")
        .mapInArrow(verify, schema)
    )


def _prune_candidates(
    rows: pa.RecordBatch, similarity: SimilaritySettings, min_matches: list[int]
) -> pa.RecordBatch:
    """Keep rows in a candidate pair, adding `seat` (index in the tile) and `partners` (bitmap of later paired rows)."""
    tile_offsets = find_group_offsets(rows, TILE_KEY)
    block_offsets = find_group_offsets(rows, [*TILE_KEY, "block"])
    tile_indices, positions = expand_counts(np.diff(tile_offsets))
    signatures = (
        flatten_bytes(rows["signature"])[0]
        .view(VALUE_TYPE)
        .reshape(len(rows), similarity.bands, -1)
    )
    signatures = np.ascontiguousarray(signatures.transpose(1, 2, 0))
    bands = rows["band"].to_numpy()
    clusters = rows["cluster"].to_numpy()

    # Pair each row with all later rows in a single-block tile, or with the next block's rows in a two-block tile.
    is_single_block = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
    right_starts = np.where(
        is_single_block,
        np.arange(len(rows)) + 1,
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    pair_counts = tile_offsets[tile_indices + 1] - right_starts

    bitmap_offsets = counts_to_offsets((np.diff(tile_offsets)[tile_indices] + 7) // 8)
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    is_paired = np.zeros(len(rows), bool)
    for start, stop in split_by_weight(pair_counts, _PAIRS_PER_BATCH):
        row_indices, pair_indices = expand_counts(pair_counts[start:stop])
        left = start + row_indices
        right = right_starts[start + row_indices] + pair_indices
        is_cross_cluster = clusters[left] != clusters[right]
        left, right = filter_candidate_pairs(
            signatures,
            bands,
            left[is_cross_cluster],
            right[is_cross_cluster],
            min_matches,
        )
        bits[8 * bitmap_offsets[left] + positions[right]] = is_paired[left] = is_paired[
            right
        ] = True
    bitmaps = unflatten_bytes(np.packbits(bits), bitmap_offsets, pa.binary())
    indexed_rows = rows.drop_columns(_PRUNING_COLUMNS).append_column(
        "seat", pa.array(positions)
    )
    return indexed_rows.append_column("partners", bitmaps).filter(is_paired)


def _verify_candidates(
    rows: pa.RecordBatch, similarity: SimilaritySettings
) -> _VerifiedPairs:
    shingle_sets = _build_shingle_sets(rows["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    positions = rows["seat"].to_numpy()
    bitmaps, bitmap_offsets = flatten_bytes(rows["partners"])
    verified = []
    for start, stop in pairwise(find_group_offsets(rows, TILE_KEY).tolist()):
        bits = np.unpackbits(
            bitmaps[bitmap_offsets[start] : bitmap_offsets[stop]]
        ).reshape(stop - start, -1)
        left, right = np.nonzero(bits[:, positions[start:stop]])
        n_shared = _count_shared_shingles(shingle_sets[start:stop], left, right)
        left = (start + left).astype(np.int32)
        right = (start + right).astype(np.int32)
        jaccard = n_shared / np.maximum(sizes[left] + sizes[right] - n_shared, 1)
        meets_threshold = jaccard >= similarity.threshold
        verified.append(
            (left[meets_threshold], right[meets_threshold], jaccard[meets_threshold])
        )
    return _VerifiedPairs(*map(np.concatenate, zip(*verified)))


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle ids, dictionary-encoded one word at a time so that ids cannot collide."""

    def dictionary_encode(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy().astype(np.int64)

    words = split_words(texts)
    doc_indices, starts, stops = shingle_ranges(words.edges, shingle_words)
    word_ids = np.append(dictionary_encode(words.lowered) + 1, 0)
    shingles = np.zeros(len(starts), np.int64)
    for offset in range(shingle_words):
        shingles = (
            shingles << 32
            | word_ids[np.where(starts + offset < stops, starts + offset, -1)]
        )
        shingles = dictionary_encode(pa.array(shingles)) if offset else shingles
    packed_keys = np.sort(doc_indices << 32 | shingles)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return np.split(
        packed_keys.astype(np.uint32),
        np.searchsorted(packed_keys, np.arange(1, len(texts)) << 32),
    )


def _count_shared_shingles(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of shingle sets."""
    if len(left) <= _DENSE_PAIRS_PER_DOC * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
    doc_indices = expand_counts(np.array([len(shingles) for shingles in sets]))[0]
    cells = np.sort(np.concatenate(sets).astype(np.int64) << 32 | doc_indices)
    is_boundary = np.diff(cells >> 32, prepend=-1, append=-1) != 0
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    doc_indices = cells[is_shared].astype(np.uint32)
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    n_shared = np.zeros(len(left), np.int64)
    columns_per_batch = max(1, _CELLS_PER_BATCH // len(sets))
    for first_column in range(0, columns.max(initial=-1) + 1, columns_per_batch):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + columns_per_batch]
        )
        matrix = np.zeros((len(sets), columns[stop - 1] - first_column + 1), np.float32)
        matrix[doc_indices[start:stop], columns[start:stop] - first_column] = 1
        n_shared += (matrix @ matrix.T)[left, right].astype(np.int64)
    return n_shared


def _summarise_links(rows: pa.RecordBatch, links: _VerifiedPairs) -> pa.RecordBatch:
    """Return each linked row's link count, including duplicates, and the smallest id in its tile-local component."""
    ids = rows["doc_id"].to_numpy()
    group_sizes = rows["group_size"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    np.add.at(n_links, links.left, group_sizes[links.right])
    np.add.at(n_links, links.right, group_sizes[links.left])

    roots = np.arange(len(rows), dtype=np.int32)
    left = links.left
    right = links.right
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        needs_merge = roots[left] != roots[right]
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.record_batch(
        {"node": ids, "parent": min_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)
