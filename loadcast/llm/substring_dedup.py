"""Substring deduplication: normalise text units, group them by digest and keep only the first occurrence.

Units are lines or paragraphs. These alone would miss a passage pasted into the middle of a line, so every word n-gram
of passage length is also a unit. To avoid shuffling one row per word, each n-gram selects a shorter n-gram within it,
its minimizer, as its seed (winnowing, Schleimer et al., 2003), and consecutive n-grams that share a seed are shuffled
as a single span. Identical n-grams select identical seeds, so n-grams only need to be compared individually where the
spans around a seed differ.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    first,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadcast.llm.batches import expand_counts, flatten_bytes, split_batches
from loadcast.llm.groups import broadcast_if_small, select_texts_with_id, lane
from loadcast.llm.words import MIX_FIRST, MIX_SECOND, Words, hash_spans, split_words
from loadcast.session import task_count
from loadcast.sources.folders import materialize

_LINE_FEEDS_BETWEEN = {"line": 1, "paragraph": 2}

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "removed": pa.list_(_SPAN_TYPE),
        "removed_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class UnitSettings:
    """Settings for the text units to deduplicate. Matching ignores case and normalises ASCII whitespace between words.

    `kind` is `line`, or `paragraph` for text between blank lines. Lines or paragraphs shorter than `min_bytes` after
    normalisation are skipped, as they may repeat by chance. Any duplicate passage of at least `passage_words` words is
    removed in full regardless of its position, and a shorter text counts as one passage; None disables passage
    matching. `stretch_words` is the minimizer length, which affects performance but not the result.
    """

    kind: str = "line"
    min_bytes: int = 20
    passage_words: int | None = 50
    stretch_words: int = 32

    def __post_init__(self) -> None:
        if self.kind not in _LINE_FEEDS_BETWEEN:
            raise ValueError(f"kind must be one of {', '.join(_LINE_FEEDS_BETWEEN)}")
        if (
            self.passage_words is not None
            and not 0 < self.stretch_words <= self.passage_words
        ):
            raise ValueError("stretch_words must lie between 1 and passage_words")


def find_duplicate_spans(
    docs: DataFrame, settings: UnitSettings = UnitSettings(), rank: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `start` and `end` (in code points) of spans that cover exactly the duplicate units.

    Occurrences are ordered by `rank` (nulls last), then `doc_id`, then position, and all but the first are duplicates,
    even within one document. Identical input rows are not treated as duplicates of each other, and rows with a null id
    are ignored. Spans may overlap.
    """
    rank_cols = [] if rank is None else [rank.alias("rank")]
    texts = select_texts_with_id(docs, *rank_cols)
    passthrough_schema = texts.drop("text").schema
    span_schema = (
        f"{passthrough_schema.toDDL()}, start int, end int, seed long, digest long"
    )
    order_cols = [
        asc_nulls_last(name) for name in [*reversed(passthrough_schema.names), "start"]
    ]

    def hash_unit_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_hash_units(batch, settings) for batch in split_batches(batches))

    def hash_ngram_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _hash_ngrams(batch, settings.passage_words)
            for batch in split_batches(batches)
        )

    hashed_spans = texts.mapInArrow(hash_unit_batches, span_schema)
    if settings.passage_words is None:
        return _find_later_occurrences(hashed_spans, order_cols)

    matched_spans = materialize(
        _find_matching_spans(hashed_spans, order_cols), "matched-spans"
    )
    candidate_spans = _group_spans_by_document(matched_spans.where(~col("is_copy")))
    candidate_texts = texts.join(
        broadcast_if_small(candidate_spans.select("doc_id")), "doc_id", "left_semi"
    )
    ngrams = candidate_texts.join(candidate_spans.hint("merge"), "doc_id").mapInArrow(
        hash_ngram_batches, span_schema
    )
    return (
        matched_spans.where("is_copy")
        .drop("is_copy")
        .union(_find_later_occurrences(ngrams, order_cols))
    )


def remove_duplicate_spans(
    docs: DataFrame, settings: UnitSettings = UnitSettings(), rank: Column | None = None
) -> DataFrame:
    """Remove the spans reported by `find_duplicate_spans` from each row with a non-null id.

    Returns `doc_id`, the cleaned `text`, `removed` and `removed_chars`. `removed` lists the removed spans by their
    original offsets, end exclusive. Units that overlap or are separated only by whitespace are merged into one span.
    Null text becomes an empty string.
    """
    duplicate_spans = _group_spans_by_document(
        find_duplicate_spans(docs, settings, rank)
    )

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [_remove_spans(**row) for row in batch.to_pylist()], _CLEANED_SCHEMA
            )

    return (
        select_texts_with_id(docs)
        .join(duplicate_spans, "doc_id", "left")
        .mapInArrow(clean_batches, from_arrow_schema(_CLEANED_SCHEMA))
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _find_later_occurrences(
    hashed_spans: DataFrame, order_cols: list[Column]
) -> DataFrame:
    """Return the positions of spans that duplicate an earlier span."""

    # Rank in two stages to avoid skew on frequent units: only the first row of each salt bucket is ranked globally.
    def is_earliest(bucket: Column) -> Column:
        return (
            F.rank().over(
                Window.partitionBy("seed", "digest", bucket).orderBy(*order_cols)
            )
            == 1
        )

    salt = lane("doc_id", task_count(hashed_spans.sparkSession))
    return (
        hashed_spans.withColumn("won_heat", is_earliest(salt))
        .withColumn("won_final", is_earliest(when(~col("won_heat"), salt)))
        .where(~(col("won_heat") & col("won_final")))
        .select("doc_id", "start", "end")
    )


def _find_matching_spans(
    hashed_spans: DataFrame, order_cols: list[Column]
) -> DataFrame:
    """Return spans that either duplicate an earlier span (`is_copy`) or share a seed with a different span.

    The first occurrence of an n-gram is never inside a duplicate span, so n-grams in the remaining spans only need to
    be compared with each other. Seeds use the same two-stage salted ranking as in `_find_later_occurrences`.
    """
    is_first_in_bucket = col("won_heat")
    is_copy = col("is_copy")
    is_mixed = col("is_mixed")
    ordered_window = Window.partitionBy("seed", "share").orderBy(*order_cols)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.rank().over(ordered_window) == 1
    duplicates_first = ~is_first & (
        col("digest") == first("digest").over(unbounded_window)
    )
    digests_differ = F.min("digest").over(unbounded_window) != F.max("digest").over(
        unbounded_window
    )
    return (
        hashed_spans.withColumn(
            "share", lane("doc_id", task_count(hashed_spans.sparkSession))
        )
        .withColumns(
            {
                "won_heat": is_first,
                "is_copy": duplicates_first,
                "is_mixed": digests_differ,
            }
        )
        .withColumn("share", when(~is_first_in_bucket, col("share")))
        .withColumns(
            {
                "is_copy": is_copy | duplicates_first,
                "is_mixed": F.max(is_mixed).over(unbounded_window) | digests_differ,
            }
        )
        .where(is_copy | is_mixed)
        .select("doc_id", "start", "end", "is_copy")
    )


def _hash_units(batch: pa.RecordBatch, settings: UnitSettings) -> pa.RecordBatch:
    """Hash lines or paragraphs and short texts, each of which is its own seed, and the spans around minimizers."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    starts, ends = _find_unit_ranges(flatten_bytes(batch["text"])[0], words, settings)
    span_groups = [(starts, ends, hash_spans(hashes, starts, ends, MIX_FIRST))]
    if settings.passage_words is not None:
        span_groups += [
            _find_short_text_ranges(hashes, words.edges, settings),
            _find_minimizer_spans(hashes, words.edges, settings),
        ]
    return _build_span_batch(
        batch, words, hashes, *map(np.concatenate, zip(*span_groups))
    )


def _hash_ngrams(batch: pa.RecordBatch, ngram_size: int) -> pa.RecordBatch:
    """Hash every n-gram of `ngram_size` words within the `spans` of each text."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    to_code_points = _build_code_point_mapper(batch["text"])
    row_indices = expand_counts(batch["spans"].value_lengths().to_numpy())[0]
    spans = batch["spans"].flatten()
    text_starts = to_code_points(flatten_bytes(batch["text"])[1])[row_indices]
    word_starts = to_code_points(words.byte_starts)
    span_starts, span_ends = (
        np.searchsorted(word_starts, text_starts + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    span_indices, ngram_offsets = expand_counts(
        np.maximum(
            np.minimum(span_ends, words.edges[row_indices + 1])
            - span_starts
            - ngram_size
            + 1,
            0,
        )
    )
    starts = span_starts[span_indices] + ngram_offsets
    seeds = hash_spans(hashes, starts, starts + ngram_size, MIX_FIRST)
    return _build_span_batch(
        batch.drop_columns("spans"), words, hashes, starts, starts + ngram_size, seeds
    )


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    seeds: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.edges, starts, side="right") - 1
    to_code_points = _build_code_point_mapper(batch["text"])
    text_starts = to_code_points(flatten_bytes(batch["text"])[1])[row_indices]
    columns = {
        name: batch[name].take(row_indices)
        for name in batch.schema.names
        if name != "text"
    }
    columns["start"] = (to_code_points(words.byte_starts[starts]) - text_starts).astype(
        np.int32
    )
    columns["end"] = (to_code_points(words.byte_ends[ends - 1]) - text_starts).astype(
        np.int32
    )
    columns["seed"] = seeds.astype(np.int64)
    columns["digest"] = hash_spans(hashes, starts, ends).astype(np.int64)
    return pa.record_batch(columns)


def _build_code_point_mapper(texts: pa.Array) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps byte offsets to code point offsets, both relative to the concatenated texts."""
    continuation_bytes = np.flatnonzero((flatten_bytes(texts)[0] & 0xC0) == 0x80)
    return lambda byte_offsets: byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )


def _find_unit_ranges(
    data: np.ndarray, words: Words, settings: UnitSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of lines or paragraphs with at least `min_bytes` after normalisation."""
    line_numbers = np.searchsorted(np.flatnonzero(data == ord("\n")), words.byte_starts)
    breaks = (
        np.flatnonzero(np.diff(line_numbers) >= _LINE_FEEDS_BETWEEN[settings.kind]) + 1
    )
    offsets = np.union1d(breaks, words.edges)
    meets_min_bytes = (
        np.diff(flatten_bytes(words.lowered)[1][offsets] + offsets) - 1
        >= settings.min_bytes
    )
    return offsets[:-1][meets_min_bytes], offsets[1:][meets_min_bytes]


def _find_short_text_ranges(
    hashes: np.ndarray, text_offsets: np.ndarray, settings: UnitSettings
) -> tuple[np.ndarray, ...]:
    """Return word ranges and seeds for texts shorter than `passage_words`. Each seed type uses its own hash base."""
    word_counts = np.diff(text_offsets)
    is_short = (word_counts > 0) & (word_counts < settings.passage_words)
    starts = text_offsets[:-1][is_short]
    ends = text_offsets[1:][is_short]
    return starts, ends, hash_spans(hashes, starts, ends)


def _find_minimizer_spans(
    hashes: np.ndarray, text_offsets: np.ndarray, settings: UnitSettings
) -> tuple[np.ndarray, ...]:
    """Return word ranges and seeds for spans of consecutive n-grams that share a minimizer.

    The minimizer of a `passage_words` n-gram is the `stretch_words` n-gram within it that has the smallest hash.
    """
    text_ends = np.repeat(text_offsets[1:], np.diff(text_offsets))
    passage_starts = np.flatnonzero(
        np.arange(len(hashes)) + settings.passage_words <= text_ends
    )
    if not len(passage_starts):
        return passage_starts, passage_starts, hashes[:0]
    starts = np.arange(len(hashes) - settings.stretch_words + 1)

    # Pack the position into the low bits so that the sliding-window minimum also gives the argmin.
    packed = hash_spans(
        hashes, starts, starts + settings.stretch_words
    ) << 32 | starts.astype(np.uint64)
    window_min = packed[: passage_starts[-1] + 1].copy()
    for shift in range(1, settings.passage_words - settings.stretch_words + 1):
        np.minimum(window_min, packed[shift : shift + len(window_min)], out=window_min)
    minimizer_starts = (window_min[passage_starts] & 0xFFFFFFFF).astype(np.int64)
    is_span_start = np.diff(minimizer_starts, prepend=-1) != 0
    is_span_end = np.diff(minimizer_starts, append=-1) != 0
    seeds = hash_spans(
        hashes,
        minimizer_starts[is_span_start],
        minimizer_starts[is_span_start] + settings.stretch_words,
        MIX_SECOND,
    )
    return (
        passage_starts[is_span_start],
        passage_starts[is_span_end] + settings.passage_words,
        seeds,
    )


def _remove_spans(doc_id: int, text: str, spans: list[dict] | None) -> dict:
    removed_spans, retained_parts, cursor = [], [], 0
    for span in spans or []:
        gap = text[cursor : span["start"]]
        if gap.strip() or not removed_spans:
            retained_parts.append(gap)
            removed_spans.append(span)
        cursor = removed_spans[-1]["end"] = max(cursor, span["end"])
    cleaned_text = "".join([*retained_parts, text[cursor:]])
    return {
        "doc_id": doc_id,
        "text": cleaned_text,
        "removed": removed_spans,
        "removed_chars": len(text) - len(cleaned_text),
    }
