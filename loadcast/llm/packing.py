"""Pack tokenised documents into training sequences with little padding and no unnecessary splits.

A document is split only if it exceeds the sequence capacity. Packing patterns are planned from the histogram of piece
lengths, and each piece is assigned a slot in the plan by its rank among the pieces of its length. Token ids are stored
as little-endian unsigned 32-bit integers in a binary column.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer, pre_tokenizers

from loadcast.llm.batches import (
    unflatten_bytes,
    counts_to_offsets,
    expand_counts,
    flatten_bytes,
    release_unused_memory,
    split_batches,
    slice_by_text_bytes,
)
from loadcast.llm.cutting_stock import Pattern, plan_patterns
from loadcast.llm.groups import select_texts_with_id, lane
from loadcast.llm.words import WordTokenCache, is_whitespace
from loadcast.session import task_count
from loadcast.sources.folders import materialize

ID_BYTES = 4

# The UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split the result into pieces of at most `capacity` ids.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and `ids`. A null text
    is treated as empty and yields only `eos_id`. Special token strings in a text are encoded as ordinary text.
    Duplicate rows each produce their own pieces, and rows with a null id are ignored. The `tokenizers` file is read
    only on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _WordCachingTokenizer(tokenizer_json)
        for batch in split_batches(batches):
            ids, text_offsets = tokenizer.ids(batch["text"])
            ids = np.insert(ids, text_offsets[1:], eos_id)
            doc_tokens = np.diff(text_offsets).astype(np.int64) + 1
            doc_indices, piece_indices = expand_counts(-(-doc_tokens // capacity))
            lengths = np.minimum(
                doc_tokens[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": unflatten_bytes(
                        ids.astype("<u4").view(np.uint8),
                        ID_BYTES * counts_to_offsets(lengths),
                        pa.binary(),
                    ),
                }
            )
        del tokenizer
        release_unused_memory()

    return select_texts_with_id(docs).mapInArrow(
        tokenise_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, length_classes: int = 256
) -> DataFrame:
    """Add `sequence_id` and `offset`, both zero-based and contiguous, to rows with a `doc_id`, `start` and `length`.

    Existing columns with these two names are replaced; all others pass through. For planning, lengths are rounded up
    to at most `length_classes` sizes, which bounds the linear program and the broadcast plan. Pieces of the same size
    are ranked by a hash of `doc_id`, then by `doc_id` and `start`. A length outside 1 to `capacity` raises ValueError.
    """
    # The pieces may hold every token in the corpus, so compute the layout by row id and shuffle the payload only once.
    piece = struct("*").alias("piece")
    row_id = monotonically_increasing_id().alias("number")
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(piece, row_id), "pieces"
    )
    layout = _compute_layout(
        indexed_pieces.select("number", "piece.doc_id", "piece.start", "piece.length"),
        capacity,
        length_classes,
    )
    return indexed_pieces.join(layout, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with its `ids`, `n_tokens` before padding, and its pieces' `doc_ids` and `offsets`.

    A sequence is padded to `capacity`, unless its length is a power of two and it can be batched as is.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = call_function(
        "rpad",
        token_ids,
        padded_length * ID_BYTES,
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    lineage_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", *lineage_cols
    )


def _compute_layout(pieces: DataFrame, capacity: int, length_classes: int) -> DataFrame:
    spark = pieces.sparkSession
    tokens_per_unit = math.ceil(capacity / length_classes)
    max_units = capacity // tokens_per_unit
    size = when(
        col("length").between(1, capacity),
        least(ceil(col("length") / tokens_per_unit), lit(max_units)),
    )
    salted = pieces.withColumns(
        {"size": size, "share": lane("doc_id", task_count(spark))}
    )

    # Sizes may be heavily skewed, so rank within salt buckets and take a running total over only the bucket counts.
    bucket_counts = materialize(salted.groupBy("size", "share").count(), "piece-counts")
    histogram = dict(bucket_counts.groupBy("size").agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    bucket_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("share")
    ) - col("count")
    local_rank = (
        row_number().over(
            Window.partitionBy("size", "share").orderBy("doc_id", "start", "number")
        )
        - 1
    )
    ranked = salted.join(
        bucket_counts.withColumn("earlier", bucket_offset), ["size", "share"]
    )
    ranked = ranked.withColumn("rank", col("earlier") + local_rank)

    placements = broadcast(
        spark.createDataFrame(
            _build_placement_table(plan_patterns(histogram, max_units))
        )
    )
    assigned = ranked.join(placements, "size").filter(
        "rank >= first_rank AND rank < stop_rank"
    )
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    return assigned.select(
        "number", "sequence_id", (cumulative_length - col("length")).alias("offset")
    )


def _build_placement_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a lookup table with the rank range and target sequences for each size in each pattern."""
    rows = []
    next_rank_by_size = {}
    first_sequence = 0
    for pattern, n_sequences in plan:
        for size, per_sequence in pattern.items():
            first_rank = next_rank_by_size.get(size, 0)
            next_rank_by_size[size] = first_rank + per_sequence * n_sequences
            rows.append(
                (
                    size,
                    first_rank,
                    next_rank_by_size[size],
                    first_sequence,
                    per_sequence,
                )
            )
        first_sequence += n_sequences
    column_names = ["size", "first_rank", "stop_rank", "first_sequence", "per_sequence"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


class _WordCachingTokenizer:
    """Produces the same ids as `tokenizers`, but for a byte-level vocabulary encodes only words not yet cached."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_at_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._memo = WordTokenCache(lambda words: _encode_each_word(tokenizer, words))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data), bool)
        if self._splits_at_words:
            is_word_start[1:] = _build_word_boundary_table().take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            is_word_start[:-1] |= (
                data[:-1] == ord(" ")
            ) & _build_non_space_lead_table().take(data[1:])
        return self._memo.ids(data, text_offsets, is_word_start)


def _encode_each_word(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids, counts = [], []
    for rows in slice_by_text_bytes(words, 1 << 13):
        encoding = tokenizer.encode(
            words[rows].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=rows.stop - rows.start
            )
        )
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.concatenate(counts)), np.concatenate(ids)
    )


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that the byte-level pre-tokenizer splits regardless of context.

    It splits between a visible ASCII character and whitespace, and between an ASCII letter or digit and punctuation.
    """
    byte_values = np.arange(256)
    is_alphanumeric = np.array([bytes([value]).isalnum() for value in range(256)])
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    return np.outer(is_visible, is_whitespace(byte_values)) | np.outer(
        is_alphanumeric, is_visible & ~is_alphanumeric
    )


def _build_non_space_lead_table() -> np.ndarray:
    """Build a lookup table of bytes that cannot begin a whitespace character. A space before one starts a word."""
    return np.array(
        [
            value > 0x20 and value not in _MULTIBYTE_SPACE_LEAD_BYTES
            for value in range(256)
        ]
    )
