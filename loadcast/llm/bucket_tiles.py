"""Partition the pairwise comparisons within MinHash buckets so that no task holds more than two blocks of documents.

A *membership* assigns a document to a bucket that contains at least one other document. Each bucket is split into
*blocks* of bounded size, and a *tile* pairs a block with itself or with another block. Each tiling strategy returns
one row per membership and tile: the `TILE_KEY` columns, the document's own `block`, and `doc_id`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from loadcast.llm.groups import lane
from loadcast.llm.minhash import VALUE_TYPE, SimilaritySettings
from loadcast.sources.folders import materialize

# Approximate block size limits, in documents and in words. Whichever is reached first applies.
BLOCK_DOCS = 768
_BLOCK_WORDS = 400_000

# With at most two blocks, processing all tiles of a bucket costs no more than selecting a subset.
IS_LARGE_BUCKET = "blocks > 2"

_BUCKET_KEY = ["band", "bucket"]
TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]


def assign_buckets(
    signatures: DataFrame, similarity: SimilaritySettings, block_docs: int
) -> DataFrame:
    """Return each document's bucket memberships with the bucket's number of `blocks`, excluding singleton buckets."""
    band_bytes = similarity.band_rows * VALUE_TYPE.itemsize
    band_hashes = array(
        *[
            xxhash64(substring("signature", band * band_bytes + 1, band_bytes))
            for band in range(similarity.bands)
        ]
    )
    memberships = signatures.select(
        "doc_id", "n_words", posexplode(band_hashes).alias(*_BUCKET_KEY)
    )
    blocks_by_words = F.sum(least("n_words", lit(_BLOCK_WORDS))) / _BLOCK_WORDS
    num_blocks = (
        ceil(greatest(count("*") / block_docs, blocks_by_words))
        .cast("int")
        .alias("blocks")
    )
    shared_buckets = (
        memberships.groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("docs"), num_blocks)
        .filter("docs > 1")
        .drop("docs")
    )

    # Materialize the aggregate so that adaptive query execution can split skewed buckets in this join.
    return materialize(
        memberships.drop("n_words").join(
            materialize(shared_buckets, "buckets"), _BUCKET_KEY
        ),
        "seats",
    )


def build_block_tiles(memberships: DataFrame, reach: int | None = None) -> DataFrame:
    """Pair each block with the blocks at most `reach` positions away, or by default with all blocks in its bucket."""
    block = lane("doc_id", col("blocks"))
    max_offset = col("blocks") if reach is None else lit(reach)
    return _explode_to_tiles(
        memberships,
        block,
        greatest(block - max_offset, lit(0)),
        least(block + max_offset, col("blocks") - 1),
    )


def build_hub_tiles(memberships: DataFrame) -> DataFrame:
    """Pair each document only with its hub, which is the sole document in block 0.

    Of all documents that share a bucket with it, the hub is the one that belongs to the most and largest buckets,
    and so has the most representative signature.
    """
    doc_window = Window.partitionBy("doc_id")
    weighted = memberships.withColumn(
        "hub", struct(F.sum("blocks").over(doc_window).alias("weight"), "doc_id")
    )
    hubs = materialize(
        weighted.groupBy(*_BUCKET_KEY).agg(F.max("hub").alias("hub")), "hubs"
    )
    candidates = memberships.join(hubs, _BUCKET_KEY).withColumn(
        "best_hub", F.max("hub").over(doc_window)
    )

    is_hub = col("doc_id") == col("hub.doc_id")
    selected = candidates.filter(is_hub | (col("hub") == col("best_hub")))
    block = when(is_hub, 0).otherwise(1 + lane("doc_id", col("blocks")))
    return _explode_to_tiles(
        selected, block, is_hub.cast("int"), when(is_hub, col("blocks")).otherwise(0)
    )


def build_cross_cluster_tiles(memberships: DataFrame) -> DataFrame:
    """Cover all pairs in a bucket except those within its largest `cluster`. Other clusters fill the first blocks."""

    def get_block_count(doc_count: Column) -> Column:
        return ceil(col("blocks") * doc_count / F.sum("count")).cast("int")

    largest_clusters = (
        memberships.groupBy(*_BUCKET_KEY, "blocks", "cluster")
        .count()
        .groupBy(*_BUCKET_KEY, "blocks")
        .agg(
            F.max(struct("count", "cluster"))["cluster"].alias("largest"),
            get_block_count(F.max("count")).alias("cluster_blocks"),
            get_block_count(F.sum("count") - F.max("count")).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    is_outside_largest = col("cluster") != col("largest")
    outside_blocks = col("stray_blocks")
    cluster_blocks = col("cluster_blocks")
    block = when(is_outside_largest, lane("doc_id", outside_blocks)).otherwise(
        outside_blocks + lane("doc_id", cluster_blocks)
    )
    last_paired_block = (
        when(is_outside_largest, outside_blocks + cluster_blocks).otherwise(
            outside_blocks
        )
        - 1
    )
    return _explode_to_tiles(
        memberships.join(
            materialize(largest_clusters.drop("blocks"), "largest"), _BUCKET_KEY
        ),
        block,
        lit(0),
        last_paired_block,
    )


def _explode_to_tiles(
    memberships: DataFrame,
    block: Column,
    first_paired_block: Column,
    last_paired_block: Column,
) -> DataFrame:
    return (
        memberships.withColumn("block", block)
        .withColumn("other", explode(sequence(first_paired_block, last_paired_block)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*TILE_KEY, "block", "doc_id")
    )
