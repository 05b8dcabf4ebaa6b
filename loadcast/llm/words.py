"""Vectorised word splitting, hashing and token encoding for batches of texts."""

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcast.llm.batches import unflatten_bytes, counts_to_offsets, flatten_bytes

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


class Words(NamedTuple):
    """The lowercased words of a batch of texts. The words of text i are `lowered[edges[i]:edges[i + 1]]`."""

    lowered: pa.Array
    edges: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        data, offsets = flatten_bytes(self.lowered)
        return hash_spans(data + np.uint8(1), offsets[:-1], offsets[1:])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Byte offsets are relative to the concatenated texts, as in `flatten_bytes`."""
    data, text_offsets = flatten_bytes(texts)
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = unflatten_bytes(
        data[in_word], counts_to_offsets(ends - starts), pa.string()
    )
    return Words(
        pc.utf8_lower(words), np.searchsorted(starts, text_offsets), starts, ends
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(MIX_SECOND)
    return values ^ (values >> 31)


def hash_spans(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each `values[start:end]`, using prefix sums to avoid rehashing overlaps."""

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(factor), len(values) + 1))

    prefix_sums = compute_powers(base)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * compute_powers(pow(base, -1, 1 << 64))[starts]
    )


class WordTokenCache:
    """Cache of token ids for texts whose words can be encoded independently. Each distinct word is encoded only once.

    `encode` maps an array of words to an array of token id lists. The cache is cleared when it exceeds `max_bytes`.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 32 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def ids(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, given a mask of the bytes that start a word."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = unflatten_bytes(
            data, word_offsets, pa.string()
        ).dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct `words`, encoding and caching any misses.

        Cached words are looked up in `words`, not the reverse, so that the hash table does not grow with the cache.
        """
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        if len(uncached_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
