import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loadcast.llm.queries import PIECE_MODEL, sentence_piece_ids
from loadcast.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    load_piece_model,
)
from loadcast.llm.words import get_tokenizer_path
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_texts


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(PIECE_MODEL))


def random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def write_unigram_model(output_dir, piece_scores: dict[str, float]) -> str:
    """Write a unigram model with the given piece scores and no byte fallback, and return its path."""
    proto = ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in piece_scores.items():
        proto.pieces.add(piece=piece, score=score)
    (output_dir / "unigram.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "unigram.model")


def assert_ids_match_reference(spark, model, texts: list[str | None]) -> None:
    reference = SentencePieceProcessor(model_proto=model.serialized)
    encoded = encode_documents(make_documents_df(spark, enumerate(texts)), model)
    expected = reference.encode([text or "" for text in texts], num_threads=1)
    assert collect_sorted(encoded, "doc_id", "ids") == list(enumerate(expected))
    assert collect_sorted(decode_documents(encoded, model)) == [
        (doc_id, reference.decode(ids)) for doc_id, ids in enumerate(expected)
    ]


def test_sample_matches_reference_ids_and_round_trips(spark, sample_dir, model):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    texts = sorted(read_sample_texts(sample_dir).items())
    expected = [
        (doc_id, ids := reference.encode(text), len(ids), True)
        for doc_id, text in texts
    ]
    assert collect_sorted(sentence_piece_ids(spark, sample_dir)) == expected


def test_bpe_matches_reference_on_edge_case_texts(spark, model):
    fragments = [
        " ",
        "    ",
        "\n",
        "\t",
        "the",
        "ing",
        "a",
        "aa",
        "é",
        "漢",
        "🙂",
        "𐍈",
        "▁",
        "<s>",
        "12",
        "==",
        "-",
        "\x00",
    ]
    assert_ids_match_reference(
        spark, model, [*EDGE_CASE_TEXTS, " " * 100, *random_texts(fragments, 2000)]
    )


def test_unigram_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(2)
    stems = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    piece_scores = {
        piece: -rng.randint(1, 9)
        for piece in ["▁", *stems, *[f"▁{stem}" for stem in stems[::2]]]
    }
    unigram = load_piece_model(write_unigram_model(tmp_path, piece_scores))
    assert_ids_match_reference(spark, unigram, random_texts(list("aaabbbccc z"), 1000))


def test_edge_case_rows_and_token_ids(spark, model):
    encoded = encode_documents(
        make_documents_df(spark, [(None, "a"), (1, "a▁b"), (1, "a▁b"), (2, None)]),
        model,
    )
    assert collect_sorted(encoded.drop("ids")) == [
        (None, 1, True),
        (1, 2, False),
        (1, 2, False),
        (2, 0, True),
    ]
    rows = [
        (1, None),
        (2, [1, model.ids["▁a"], 2]),
        (3, [None, -5, 10**6]),
        (4, [model.byte_ids[0xFF]]),
    ]
    decoded = decode_documents(
        make_df(spark, rows, "doc_id long, ids array<int>"), model
    )
    assert collect_sorted(decoded) == [(1, ""), (2, "a"), (3, " ⁇ " * 3), (4, "�")]
    assert (
        collect_sorted(
            decode_documents(
                encode_documents(make_documents_df(spark, []), model), model
            )
        )
        == []
    )


def test_rejects_pieces_spanning_word_boundaries(tmp_path):
    with pytest.raises(ValueError, match="across"):
        load_piece_model(write_unigram_model(tmp_path, {"a▁b": -1}))
