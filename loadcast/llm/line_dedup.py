"""Remove lines that recur in many documents, such as menus and licence notices. No Python runs on the executors.

Only hashes are sorted, and the result is a run-length encoded keep bitmap per document: `flips` lists the zero-based
line numbers at which the bit changes, starting from "keep". For example, `[2, 5]` drops lines 2, 3 and 4.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    dense_rank,
    desc,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from loadcast.llm.groups import select_texts_with_id, lane
from loadcast.session import task_count
from loadcast.sources.folders import materialize

# A line with more occurrences than this is a hot key, and is salted across range partitions to avoid skew.
HOT_LINE_ROWS = 1000

# Caps the broadcast size. A line beyond the cap is not salted, but has under 1 / MAX_HOT_LINES of all occurrences.
MAX_HOT_LINES = 100_000

_HASH_COLUMNS = ["hash_high", "hash_low"]


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return `doc_id` and `flips` for each document with lines to drop; all other documents keep every line.

    Text is split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased.
    A key of at least `min_length` code points found in at least `min_docs` documents is kept only in the one with the
    largest `doc_id`, which retains all its occurrences. Keys are compared by a 128-bit hash. Duplicate rows count as
    one document, and rows with a null id are ignored.
    """
    line_hashes = materialize(_hash_lines(docs, min_length), "line-hashes")
    salt = when(
        col("crowd_docs").isNotNull(), lane("doc_id", task_count(docs.sparkSession))
    ).otherwise(0)
    sorted_lines = (
        line_hashes.join(
            broadcast(_aggregate_hot_lines(line_hashes)), _HASH_COLUMNS, "left"
        )
        .withColumn("shard", salt)
        .repartitionByRange(*_HASH_COLUMNS, "shard")
        .sortWithinPartitions(*_HASH_COLUMNS, "shard", desc("doc_id"), "position")
    )

    # The rows are already partitioned and sorted by the window keys, so these windows need no additional shuffle.
    key_window = Window.partitionBy(*_HASH_COLUMNS, "shard").orderBy(desc("doc_id"))
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_canonical = coalesce(
        col("doc_id") == col("crowd_keeper"), col("doc_number") == 1
    )
    dropped_lines = (
        sorted_lines.withColumn("doc_number", dense_rank().over(key_window))
        .withColumn(
            "n_docs", coalesce("crowd_docs", F.max("doc_number").over(unbounded_window))
        )
        .filter((col("n_docs") >= min_docs) & ~is_canonical)
    )

    # The two flips between consecutive dropped lines cancel out, so take the symmetric difference.
    starts = col("positions")
    ends = transform("positions", lambda position: position + 1)
    flips = sort_array(concat(array_except(starts, ends), array_except(ends, starts)))
    positions_by_doc = dropped_lines.groupBy("doc_id").agg(
        collect_list("position").alias("positions")
    )
    return positions_by_doc.select("doc_id", flips.alias("flips"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `doc_id`, the kept lines as `text`, the original `n_lines`, and `n_dropped` for each row with an id.

    A null or empty text counts as one empty line. If every line is dropped, the text becomes an empty string.
    """
    boundaries = concat(array(lit(0)), coalesce("flips", array()), array(size("lines")))
    joined = (
        select_texts_with_id(docs)
        .join(bitmaps, "doc_id", "left")
        .withColumn("lines", split("text", "\n"))
    )

    def slice_kept_run(index: Column) -> Column:
        start = col("edges")[index]
        end = col("edges")[index + 1]
        return F.slice("lines", start + 1, greatest(end - start, lit(0)))

    kept_runs = transform(sequence(lit(0), size("edges") - 2, lit(2)), slice_kept_run)
    return (
        joined.withColumn("edges", boundaries)
        .withColumn("kept", flatten(kept_runs))
        .select(
            "doc_id",
            array_join("kept", "\n").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        )
    )


def drop_common_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """Deduplicate lines across `docs` by applying the bitmaps from `build_keep_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_docs))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = length("line") == octet_length("line")
    key = when(is_ascii, lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    return (
        select_texts_with_id(docs)
        .select("doc_id", posexplode(split("text", "\n")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_length)
        .withColumn("key", key)
        .select(
            *[xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS],
            "doc_id",
            "position",
        )
    )


def _aggregate_hot_lines(line_hashes: DataFrame) -> DataFrame:
    """Compute each hot line's global document count and largest `doc_id`, since salting splits it across partitions."""
    counts = (
        line_hashes.groupBy(*_HASH_COLUMNS).count().filter(col("count") > HOT_LINE_ROWS)
    )
    hot_keys = counts.orderBy(desc("count"), *_HASH_COLUMNS).limit(MAX_HOT_LINES)
    aggs = count_distinct("doc_id").alias("crowd_docs"), F.max("doc_id").alias(
        "crowd_keeper"
    )
    return materialize(
        line_hashes.join(broadcast(hot_keys), _HASH_COLUMNS, "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(*aggs),
        "crowded",
    )
