"""MinHash signatures and Bayesian pruning of candidate pairs (BayesLSH; Satuluri and Parthasarathy, 2012)."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np

from loadcast.llm.batches import counts_to_offsets, expand_counts, split_by_weight
from loadcast.llm.words import mix64, hash_spans

# A signature stores 16 bits of each minimum. Collisions can only make pruning keep more pairs.
VALUE_TYPE = np.dtype("<u2")

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class SimilaritySettings:
    """LSH settings. Two texts match if their `shingle_words`-word shingle sets reach a Jaccard index of `threshold`.

    A pair is a candidate if it agrees on all `band_rows` values in any of the `bands` bands. It is pruned once the
    probability that it reaches the threshold falls below `tolerance`. With the defaults, about 2 in a million pairs
    exactly at the threshold are missed, and far fewer above it. A lower threshold needs more or shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 28
    band_rows: int = 4
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching values a pair needs after each band to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior, whose mass above the
        threshold equals the probability of at most m successes in n + 1 trials with p = threshold.
        """
        p, min_matches = self.threshold, []
        for trials in range(
            self.band_rows + 1, self.bands * self.band_rows + 2, self.band_rows
        ):
            posteriors = accumulate(
                comb(trials, m) * p**m * (1 - p) ** (trials - m) for m in range(trials)
            )
            min_matches.append(
                next(
                    (m for m, mass in enumerate(posteriors) if mass >= self.tolerance),
                    trials - 1,
                )
            )
        return min_matches


def shingle_ranges(
    word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's text index, start word index and exclusive end word index.

    A text of fewer than `width` words yields one shingle, or none if it is empty.
    """
    word_counts = np.diff(word_offsets)
    text_indices, positions = expand_counts(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    starts = word_offsets[text_indices] + positions
    return (
        text_indices,
        starts,
        np.minimum(starts + width, word_offsets[text_indices + 1]),
    )


def compute_signatures(
    word_hashes: np.ndarray, word_offsets: np.ndarray, settings: SimilaritySettings
) -> np.ndarray:
    """Compute one row of MinHash values per text. Every text must be non-empty."""
    text_indices, starts, stops = shingle_ranges(word_offsets, settings.shingle_words)
    shingle_hashes = hash_spans(word_hashes, starts, stops).astype(np.uint32)
    shingle_counts = np.bincount(text_indices, minlength=len(word_offsets) - 1)
    offsets = counts_to_offsets(shingle_counts)
    multipliers = mix64(
        np.arange(1, settings.bands * settings.band_rows + 1, dtype=np.uint64)
    )
    min_hashes = np.zeros((len(multipliers), len(shingle_counts)), np.uint32)
    for start, stop in split_by_weight(shingle_counts, _CACHED_SHINGLES):
        chunk = shingle_hashes[offsets[start] : offsets[stop]]
        chunk_offsets = offsets[start:stop] - offsets[start]
        for row, multiplier in zip(min_hashes, multipliers.astype(np.uint32) | 1):
            np.minimum.reduceat(chunk * multiplier, chunk_offsets, out=row[start:stop])
    return np.ascontiguousarray(min_hashes.T, VALUE_TYPE)


def filter_candidate_pairs(
    signatures: np.ndarray,
    bucket_bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare candidate pairs of rows one band at a time, and return those that are not pruned.

    `signatures` is indexed by band, position in the band and row; `bucket_bands` is the band of each row's bucket. A
    pair collides in every band on which it agrees, but is kept only in the first, so it is verified and counted once.
    """
    matches = np.zeros(len(left), np.int16)
    pair_bands = bucket_bands[left]
    for band, required_matches in enumerate(min_matches):
        band_matches = sum(
            (column[left] == column[right]).astype(np.int16)
            for column in signatures[band]
        )
        matches += band_matches
        is_first_collision = (pair_bands < band) | (
            (band_matches == len(signatures[band])) == (pair_bands == band)
        )
        if not (keep_mask := is_first_collision & (matches >= required_matches)).all():
            left, right, matches, pair_bands = (
                left[keep_mask],
                right[keep_mask],
                matches[keep_mask],
                pair_bands[keep_mask],
            )
    return left, right
