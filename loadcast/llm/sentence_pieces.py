"""Encode and decode with a SentencePiece model, using a Viterbi search that shares work across common prefixes.

No piece spans a word boundary marker, so each task encodes only its distinct words. Visiting them in sorted order is
a depth-first traversal of their trie, so the forward pass over a prefix runs once for all words that share it.

A unigram model takes the highest-scoring path. A BPE model's scores are merge priorities, so their sum is meaningless;
instead, a path is valid only if merging would leave every pair of adjacent pieces unchanged, which holds for exactly
one path. Both model types therefore produce the same ids as the SentencePiece library.
"""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loadcast.llm.batches import (
    MEGABYTE,
    flatten_bytes,
    split_by_weight,
    split_batches,
    slice_by_text_bytes,
)
from loadcast.llm.words import WordTokenCache

WORD_MARK = "▁"

# Penalty for an out-of-vocabulary character, subtracted from the lowest piece score of a unigram model.
_UNKNOWN_PENALTY = 10.0

_CACHE_ENTRIES = 200_000


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model: the `ids` and `scores` of normal pieces, and the surface bytes of each id."""

    serialized: bytes
    is_bpe: bool
    has_dummy_prefix: bool
    ids: dict[str, int]
    scores: dict[str, float]
    unknown_id: int
    byte_ids: dict[int, int]
    surfaces: pa.Array

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        """Yield the decoded text for each range of `ids` delimited by `offsets`."""
        for start_row, stop_row in split_by_weight(np.diff(offsets), MEGABYTE // 4):
            data, piece_offsets = flatten_bytes(
                self.surfaces.take(ids[offsets[start_row] : offsets[stop_row]])
            )
            for start, end in pairwise(
                piece_offsets[
                    offsets[start_row : stop_row + 1] - offsets[start_row]
                ].tolist()
            ):
                raw_text = data[start:end].tobytes().decode(errors="replace")
                yield (
                    raw_text.removeprefix(WORD_MARK)
                    if self.has_dummy_prefix
                    else raw_text
                ).replace(WORD_MARK, " ")


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model. The driver ships it to tasks, so executors do not need access to the file."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    spec = proto.trainer_spec
    pieces = list(enumerate(proto.pieces))
    ids = {
        entry.piece: piece_id
        for piece_id, entry in pieces
        if entry.type == piece_types.NORMAL
    }
    if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if any(
        entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for entry in proto.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    if spec.treat_whitespace_as_suffix or any(
        WORD_MARK in piece.lstrip(WORD_MARK) for piece in ids
    ):
        raise ValueError(
            "Models whose pieces reach across the start of a word are not supported"
        )

    unknown_id = next(
        piece_id for piece_id, entry in pieces if entry.type == piece_types.UNKNOWN
    )
    byte_ids = {
        int(entry.piece[1:-1], 16): piece_id
        for piece_id, entry in pieces
        if entry.type == piece_types.BYTE
    }
    surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()} | {
        unknown_id: spec.unk_surface.encode()
    }
    return PieceModel(
        serialized=serialized,
        is_bpe=spec.model_type == TrainerSpec.BPE,
        has_dummy_prefix=proto.normalizer_spec.add_dummy_prefix,
        ids=ids,
        scores={piece: proto.pieces[piece_id].score for piece, piece_id in ids.items()},
        unknown_id=unknown_id,
        byte_ids=byte_ids,
        surfaces=pa.array(
            [surfaces.get(piece_id, b"") for piece_id, _ in pieces], pa.binary()
        ),
    )


class _TrieViterbi:
    """Segments distinct words. A trie node holds its best path's last piece and, for a unigram model, its score."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._prefixes = {
            piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._arcs = lru_cache(_CACHE_ENTRIES)(self._find_arcs)
        self._stay_apart = lru_cache(_CACHE_ENTRIES)(self._merge_to_themselves)

    def encode(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        word_iter = (
            word
            for rows in slice_by_text_bytes(sorted_words, MEGABYTE // 4)
            for word in sorted_words[rows].to_pylist()
        )
        ids, offsets = array("i"), array("i", [0])
        for last_pieces in self._forward(word_iter):
            ids.extend(self._trace_back(last_pieces))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )

    def _forward(self, words: Iterator[str]) -> Iterator[list[str]]:
        """For each of the sorted words, yield the last piece of the best path to each of its prefixes."""
        get_arcs = self._arcs
        is_stable_pair = self._stay_apart
        is_bpe = self._model.is_bpe
        prev_word = ""
        suffixes = [""]
        last_pieces = [""]
        scores = [0.0]
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del (
                suffixes[prefix_length + 1 :],
                last_pieces[prefix_length + 1 :],
                scores[prefix_length + 1 :],
            )
            for next_char in word[prefix_length:]:
                suffix, arcs = get_arcs(suffixes[-1] + next_char)
                if is_bpe:
                    for piece, back_index, _ in arcs:
                        if is_stable_pair(last_pieces[back_index], piece):
                            break
                else:
                    score, _, piece = max(
                        (scores[back_index] + arc_score, -back_index, piece)
                        for piece, back_index, arc_score in arcs
                    )
                    scores.append(score)
                suffixes.append(suffix)
                last_pieces.append(piece)
            prev_word = word
            yield last_pieces

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        model = self._model
        ids = []
        end = len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
        return ids[::-1]

    def _find_arcs(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix of `text` that is a piece prefix, and the arcs for pieces that end `text`.

        Arcs are ordered longest first. Each holds the piece, its length as a negative index, and its score. The last
        character always has an arc, even if it is out of vocabulary.
        """
        suffixes = [text[start:] for start in range(len(text))]
        scores = self._model.scores
        arcs = [
            (s, -len(s), scores.get(s, self._unknown_score))
            for s in suffixes
            if s in scores or len(s) == 1
        ]
        return (
            next((suffix for suffix in suffixes if suffix in self._prefixes), ""),
            arcs,
        )

    def _merge_to_themselves(self, left: str, right: str) -> bool:
        """Check whether running BPE on the characters of two pieces reproduces exactly those pieces."""
        symbols = list(left + right)
        scores = self._model.scores
        while priorities := [
            scores.get(first + second, -math.inf) for first, second in pairwise(symbols)
        ]:
            if (max_priority := max(priorities)) == -math.inf:
                break
            merge_index = priorities.index(max_priority)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens` and `is_lossless` for every row, including duplicates and null ids.

    `is_lossless` is true if the ids decode back to the original text; normalisation, unknown characters and a literal
    word boundary marker can prevent that. A null text is treated as empty and yields no ids. Ties between paths are
    broken in favour of the longer last piece. No shuffle is required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = SentencePieceProcessor(model_proto=model.serialized).normalize
        token_cache = WordTokenCache(_TrieViterbi(model).encode)
        for batch in split_batches(batches, 4 * MEGABYTE):
            texts = batch["text"].to_pylist()
            data, text_offsets = flatten_bytes(
                pa.array([normalise(text) for text in texts], pa.string())
            )
            ids, offsets = token_cache.ids(data, text_offsets, _find_word_starts(data))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "is_lossless": [
                        decoded == text
                        for decoded, text in zip(model.decode(ids, offsets), texts)
                    ],
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, n_tokens long, is_lossless boolean",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`.

    Null arrays and control ids decode to an empty string. A null or out-of-range id decodes to the unknown piece, and
    invalid UTF-8 to the replacement character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id
            )
            texts = pa.array(
                model.decode(ids, batch["ids"].offsets.to_numpy()), pa.string()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = coalesce(col("ids").cast("array<int>"), F.array()).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a run of word boundary markers."""
    first, second, third = WORD_MARK.encode()
    is_marker = np.zeros(len(data) + 3, bool)
    is_marker[3:-2] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return is_marker[3:] & ~is_marker[:-3]
