import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadcast.llm.cutting_stock import solve_knapsack, plan_patterns
from loadcast.llm.packing import assemble_sequences, tokenise_into_pieces, pack_pieces
from loadcast.llm.queries import PACKING_TOKENIZER, packing_layout
from loadcast.llm.words import get_tokenizer_path
from tests.helpers import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_texts


def reference_token_ids(
    texts, tokenizer_name: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        e.ids + [0]
        for e in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def packed_padding_ratio(pieces: list, capacity: int) -> float:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


def test_sample_layout_covers_each_token_once_with_low_padding(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    ids = dict(zip(texts, reference_token_ids(texts.values())))
    next_offsets = Counter()
    pieces = sorted(packing_layout(spark, sample_dir).collect())
    for doc_id, start, length, ids_crc32, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (next_offsets[doc_id], len(ids[doc_id]))
        assert ids_crc32 == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
        next_offsets[doc_id] += length
    assert next_offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert packed_padding_ratio(pieces, 1024) < 0.01


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_tokenisation_matches_reference(spark, name):
    rng = random.Random(1)
    fragments = [
        *" " * 5,
        *"\n\t\r\x0b\x1c\x85\xa0 　'.,1é漢🙂—£",
        "'s",
        "'ll",
        "the",
        "A",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(5000)],
    ]
    ids_by_doc = defaultdict(list)
    for piece in sorted(
        tokenise_into_pieces(
            make_documents_df(spark, enumerate(texts)), get_tokenizer_path(name), 16
        ).collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == reference_token_ids(texts, name)


def test_sequences_preserve_ids_and_are_padded_unless_length_is_power_of_two(spark):
    def build_sequences(rows):
        pieces = tokenise_into_pieces(
            make_documents_df(spark, rows), get_tokenizer_path(PACKING_TOKENIZER), 8
        )
        packed = assemble_sequences(pack_pieces(pieces, 8), 8, pad_id=7).collect()
        return sorted(
            (row.doc_ids, np.frombuffer(row.ids, "<u4").tolist()) for row in packed
        )

    long_ids, short_ids = reference_token_ids(["a b c d e f g h i j k", "a b"])
    assert build_sequences([(1, "a b c d e f g h i j k")]) == sorted(
        [([1], long_ids[:8]), ([1], long_ids[8:])]
    )
    assert build_sequences([(1, "a b"), (1, "a b"), (2, None), (None, "a")]) == [
        ([1, 1, 2], short_ids + short_ids + [0, 7])
    ]
    assert build_sequences([]) == []


def test_packing_handles_skewed_lengths_and_preserves_extra_columns(spark):
    lengths = [333] * 3000 + [1001, 1000, 1] + list(range(1, 1002))
    rows = [(doc_id, 0, length, "own", "old") for doc_id, length in enumerate(lengths)]
    pieces = make_df(
        spark, rows, "doc_id long, start long, length long, size string, offset string"
    )
    packed = pack_pieces(pieces, capacity=1001, length_classes=400).collect()
    assert sorted(row[:4] for row in packed) == [row[:4] for row in rows]
    assert packed_padding_ratio(packed, 1001) < 0.01
    with pytest.raises(ValueError, match="between 1 and 1000"):
        pack_pieces(pieces, capacity=1000)


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 4, 7, 11])
    feasible_patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if sizes @ counts <= 23]
    )
    for prices in rng.uniform(-0.3, 1, (50, 4)):
        value, pattern = solve_knapsack(sizes, prices, 23)
        assert (
            sizes @ pattern <= 23
            and value
            == pytest.approx(prices @ pattern)
            == (feasible_patterns @ prices).max()
        )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_plan_is_optimal_where_first_fit_decreasing_is_not(scale):
    # First-fit decreasing needs 11 sequences for every 9 in the optimal plan.
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    plan = plan_patterns(histogram, 100)
    assert sum(count for _, count in plan) == 9 * scale
    assert {
        size: sum(pattern.get(size, 0) * count for pattern, count in plan)
        for size in histogram
    } == histogram
