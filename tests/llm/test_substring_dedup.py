import random
import re

import pytest
from pyspark.sql.functions import col

from loadcast.llm.queries import read_documents, substring_dedup
from loadcast.llm.substring_dedup import (
    UnitSettings,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_texts,
)


def words_in_repeats(texts: dict[int, str], ngram_size: int) -> set[tuple[int, int]]:
    """Return (doc_id, offset) for each word in a previously seen word n-gram, computed by brute force."""
    seen, duplicates = set(), set()
    for doc_id, text in sorted(texts.items()):
        starts, words = [
            match.start() for match in re.finditer(r"\S+", text)
        ], text.lower().split()
        for i in range(len(words) - ngram_size + 1):
            if (ngram_hash := hash(tuple(words[i : i + ngram_size]))) in seen:
                duplicates.update(
                    (doc_id, start) for start in starts[i : i + ngram_size]
                )
            seen.add(ngram_hash)
    return duplicates


def repeated_lines(texts: dict[int, str], min_bytes: int) -> list[tuple[int, int, int]]:
    seen, duplicates = set(), []
    for doc_id, text in sorted(texts.items()):
        for line in re.finditer(r"\S(?:[^\n]*\S)?", text):
            key = " ".join(line[0].lower().split())
            if key in seen and len(key.encode()) >= min_bytes:
                duplicates.append((doc_id, *line.span()))
            seen.add(key)
    return duplicates


@pytest.mark.parametrize("min_bytes", [30, UnitSettings.min_bytes])
def test_duplicate_lines_match_brute_force(spark, sample_dir, min_bytes):
    spans = find_duplicate_spans(
        read_documents(spark, sample_dir),
        UnitSettings(min_bytes=min_bytes, passage_words=None),
    )
    assert collect_sorted(spans) == repeated_lines(
        read_sample_texts(sample_dir), min_bytes
    )


def test_removes_only_duplicates_and_reports_original_offsets(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    removed_words = set()

    def get_word_offsets(doc_id: int, start: int, end: int) -> set[tuple[int, int]]:
        return {
            (doc_id, match.start())
            for match in re.compile(r"\S+").finditer(texts[doc_id], start, end)
        }

    for doc_id, text, removed_spans, removed_chars in substring_dedup(
        spark, sample_dir
    ).collect():
        expected_text = texts[doc_id]
        for start, end in reversed(removed_spans):
            expected_text = expected_text[:start] + expected_text[end:]
            removed_words |= get_word_offsets(doc_id, start, end)
        assert text == expected_text and removed_chars == len(texts[doc_id]) - len(text)

    duplicate_line_words = set().union(
        *[
            get_word_offsets(*line)
            for line in repeated_lines(texts, UnitSettings.min_bytes)
        ]
    )
    duplicate_passage_words = words_in_repeats(texts, UnitSettings.passage_words)
    first_id_by_text = {}
    duplicate_ids = [
        n
        for n, text in sorted(texts.items())
        if first_id_by_text.setdefault(tuple(text.lower().split()), n) != n
    ]
    duplicate_doc_words = set().union(
        *[get_word_offsets(doc_id, 0, len(texts[doc_id])) for doc_id in duplicate_ids]
    )
    assert (
        removed_words
        == duplicate_line_words | duplicate_passage_words | duplicate_doc_words
    )


def test_inline_duplicate_passage_is_kept_only_in_first_document(spark):
    passage = random_words(0, 50)
    texts = [
        " ".join(random_words(n, n % 40) + passage + random_words(1000 + n, 7))
        for n in range(1, 300)
    ]
    actual = collect_sorted(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert actual[0] == (0, texts[0])
    for doc_id, text in actual[1:]:
        removed_words = set(texts[doc_id].split()) - set(text.split())
        assert removed_words == set(passage)


@pytest.mark.parametrize(("width", "stretch"), [(50, 32), (12, 3), (12, 12)])
def test_overlapping_excerpts_and_periodic_text_match_brute_force(
    spark, width, stretch
):
    rng = random.Random(width)
    source = random_words(0, 3000)
    texts = {}
    for doc_id in range(120):
        excerpts = [
            source[(offset := rng.randrange(3000)) : offset + rng.randint(5, 90)]
            for _ in range(2)
        ]
        periodic = source[: rng.randint(1, 4)] * rng.randint(0, 30)
        texts[doc_id] = " ".join(
            excerpts[0] + random_words(1 + doc_id, 2) + excerpts[1] + periodic
        )
    deduplicated = remove_duplicate_spans(
        make_documents_df(spark, texts.items()),
        UnitSettings(passage_words=width, stretch_words=stretch),
    )
    removed_words = {
        (doc_id, word.start())
        for doc_id, removed_spans in collect_sorted(deduplicated, "doc_id", "removed")
        for start, end in removed_spans
        for word in re.compile(r"\S+").finditer(texts[doc_id], start, end)
    }
    assert removed_words == words_in_repeats(texts, width)


def test_removes_short_duplicate_lines_and_documents(spark):
    texts = [
        "Hello\nthere",
        "hello\nTHERE",
        "Hello\nAll rights reserved.",
        "there\nAll rights reserved.",
    ]
    actual = collect_sorted(
        remove_duplicate_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert actual == list(enumerate([texts[0], "", texts[2], "there\n"]))


def test_paragraph_dedup_ignores_case_and_whitespace_and_respects_rank(spark):
    rows = [
        (1, "𝄞 own\n\nSame  words\nhere\n \nend", None),
        (2, "SAME words here", 9),
        (3, "same\twords here", 5),
    ]
    docs = make_documents_df(spark, rows, ", age int")
    actual = collect_sorted(
        remove_duplicate_spans(docs, UnitSettings("paragraph", 10, None), col("age")),
        "doc_id",
        "text",
        "removed",
    )
    assert actual == [
        (1, "𝄞 own\n\n\n \nend", [(7, 23)]),
        (2, "", [(0, 15)]),
        (3, rows[2][1], []),
    ]


def test_edge_case_rows_and_invalid_unit(spark):
    text = " ".join(random_words(1, 100))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (20, text),
        (20, text),
        (21, text),
    ]
    expected = [
        (doc_id, edge_case or "") for doc_id, edge_case in enumerate(EDGE_CASE_TEXTS)
    ] + [(20, text), (20, text), (21, "")]
    assert (
        collect_sorted(
            remove_duplicate_spans(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == expected
    )
    assert collect_sorted(
        remove_duplicate_spans(make_documents_df(spark, [(1, None)]))
    ) == [(1, "", [], 0)]
    assert collect_sorted(remove_duplicate_spans(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        UnitSettings("sentence")
