from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm.batches import flatten_bytes
from loadcast.llm.words import WordTokenCache
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words


@pytest.mark.parametrize("max_bytes, forgets", [(1 << 20, False), (500, True)])
def test_cache_preserves_ids_and_reencodes_only_after_eviction(max_bytes, forgets):
    encode_counts = Counter()

    def encode_as_bytes(words: pa.Array) -> pa.ListArray:
        encode_counts.update(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordTokenCache(encode_as_bytes, max_bytes)
    words = random_words(1, 60)
    overlapping_batches = [
        [" ".join(words[start : start + 30] * 2)] for start in (20, 0, 30, 20)
    ]
    for texts in [
        [None],
        *overlapping_batches,
        EDGE_CASE_TEXTS,
        [""],
        *overlapping_batches,
    ]:
        data, text_offsets = flatten_bytes(pa.array(texts, pa.string()))
        ids, id_offsets = cache.ids(data, text_offsets, data == ord(" "))
        assert np.array_equal(ids, data) and np.array_equal(id_offsets, text_offsets)
    assert (max(encode_counts.values()) > 1) == forgets
