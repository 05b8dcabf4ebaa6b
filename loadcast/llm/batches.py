"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

MEGABYTE = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already has a limit configured.

    The JVM and Python both hold several off-heap copies of a batch, and retain that memory for later tasks.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * MEGABYTE)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and `len(values) + 1` offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Rebuild a `pa.string()` or `pa.binary()` array from the output of `flatten_bytes`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within that group, where group i has `counts[i]` items."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterable[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding the last item, is below `target_weight`."""
    chunk_ids = counts_to_offsets(weights)[:-1] // target_weight
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = 2 * MEGABYTE
) -> Iterator[slice]:
    """Return slices covering roughly `target_bytes` of text each. Oversized texts are never split."""
    return (
        slice(start, stop)
        for start, stop in split_by_weight(
            np.diff(flatten_bytes(texts)[1]), target_bytes
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 * MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly `target_bytes` of `text`."""
    release_unused_memory()
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes)
    )
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused memory from the Arrow and system pools, so a reused worker does not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_group_offsets(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal values in the numeric `key_cols`, followed by the row count."""
    key_changed = np.any(
        [np.diff(batch[key_col].to_numpy()) != 0 for key_col in key_cols], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key_cols` so that no group spans two batches. Groups must be of bounded size."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_offsets(combined, key_cols)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from (remainder for remainder in pending if len(remainder))
