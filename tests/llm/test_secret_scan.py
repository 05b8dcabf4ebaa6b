"""All credentials here are made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from math import log10

import pytest

from loadcast.llm.guess_cost import (
    CONCATENATION_COST,
    GuessCostEstimator,
    alphabet_size,
)
from loadcast.llm.queries import secret_scan
from loadcast.llm.secret_scan import find_secrets, find_frequent_words, redact_secrets
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    write_documents,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def assert_matches_reference_scan(spark, data_dir: str) -> None:
    texts = read_sample_texts(data_dir)
    rows = secret_scan(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in pattern.finditer(texts[row.doc_id] or "")
            if len(match[group]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(SECRET_PATTERNS))
        ] == expected_spans


def test_sample_matches_reference_scan(spark, sample_dir):
    assert_matches_reference_scan(spark, sample_dir)


def test_edge_case_texts_match_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "toKen",
        "PassWd",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "𝄞",
        "AKIA",
        "ABCD2345",
        "0123456789ab",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=" + "q7Zx" * 5000,
        *["".join(rng.choices(fragments, k=20)) for _ in range(1000)],
    ]
    assert_matches_reference_scan(spark, write_documents(tmp_path, texts))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # The keys are fake. In the second text, the last hex digit is also the first character of the key name.
    texts = [f'𝄞 Token = "{"ab12" * 6}"', f"{'0' * 23}apikey=abcdef"]
    expected_spans = ["assign:2:35,hex:11:35", "hex:0:24,assign:23:36"]
    actual = collect_sorted(
        secret_scan(spark, write_documents(tmp_path, texts)), "spans", "base_sha256"
    )
    assert actual == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected_spans
    ]


def test_rates_contextual_secrets_and_ignores_non_secrets(spark):
    cases = {
        "my password is Summer2024!": [("weak", "Summer2024!")],
        "𝄞 pwd='k#9 Lq@2vZ!x7'": [("strong", "k#9 Lq@2vZ!x7")],
        "see db://root:qwerty123@host/x or --password letmein.": [
            ("weak", "qwerty123"),
            ("weak", "letmein"),
        ],
        "secret: abcdef$9Zk!pW": [("assign", "abcdef"), ("strong", "abcdef$9Zk!pW")],
        "a password is required. pwd=${DB_PASS} pin: ******** spin = 0.123456": [],
    }
    actual = collect_sorted(
        find_secrets(make_documents_df(spark, enumerate(cases)), ["required"])
    )
    for (_, findings), (text, expected) in zip(actual, cases.items(), strict=True):
        assert [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ] == expected


@pytest.mark.parametrize("copies", [1, 20])
def test_alphabetic_password_is_redacted_regardless_of_frequency(spark, copies):
    # The passwords are fake.
    cases = {
        "pwd: XkqzvBwmTr": "pwd: <SECRET>",
        "the password is jqvxwmzrtk.": "the password is <SECRET>.",
        "a password is required, as required by law": "a password is required, as required by law",
    }
    docs = make_documents_df(spark, enumerate([*cases] * copies))
    words = find_frequent_words(docs)
    assert not {"xkqzvbwmtr", "jqvxwmzrtk"} & set(words)
    assert collect_sorted(redact_secrets(docs, words), "doc_id", "text") == list(
        enumerate([*cases.values()] * copies)
    )


def test_dictionary_word_is_flagged_as_weak_except_in_prose(spark):
    # The passwords are fake.
    leaks = [
        "pwd: meadow",
        "--password meadow",
        "db://me:meadow@host",
        "pin is: meadow",
        "pin is 'meadow'",
    ]
    texts = [*leaks, "pin is meaDow", "pin is meadow"]
    actual = collect_sorted(
        find_secrets(make_documents_df(spark, enumerate(texts)), ["meadow"])
    )
    assert [[finding.kind for finding in findings] for _, findings in actual] == [
        ["weak"]
    ] * 6 + [[]]


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd1987", ["common", "date"]),
        ("horse24.12.1999", ["word", "date"]),
        ("zxcvbnm8k8k8k8k", ["walk", "repeat"]),
        ("horse#Tq%9vabcdefg", ["word", "brute", "walk"]),
    ],
)
def test_segmentation(value, kinds):
    assert [
        segment.kind for segment in GuessCostEstimator(["horse"]).cheapest(value)[1]
    ] == kinds


def test_cost_is_minimum_over_all_segmentations():
    estimator = GuessCostEstimator(["horse", "hors", "set"])
    rng = random.Random(1)

    def compute_min_cost(value: str, start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, (end - start) * log10(alphabet_size(value))) for end in ends
        ]
        candidates += [
            (segment.end, segment.cost)
            for segment in estimator.patterns_at(value, start)
        ]
        return min(
            (
                CONCATENATION_COST + cost + compute_min_cost(value, end)
                for end, cost in candidates
            ),
            default=-CONCATENATION_COST,
        )

    for _ in range(60):
        value = "".join(
            rng.choices(["horse", "t", "1999", "aaa", "qwer", "Z", "7", "pass"], k=4)
        )[:10]
        assert estimator.cheapest(value)[0] == pytest.approx(compute_min_cost(value, 0))
    assert estimator.cheapest("") == (0, [])


def test_long_value_is_fully_segmented_with_low_memory_overhead():
    estimator = GuessCostEstimator()
    value = random.Random(1).randbytes(5000).hex() + "iloveyou"
    tracemalloc.start()
    try:
        segments = estimator.cheapest(value)[1]
        result_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        "".join(value[segment.start : segment.end] for segment in segments) == value
        and segments[-1].kind == "common"
    )
    assert peak_bytes < 2 * result_bytes


def test_redaction_merges_overlaps_and_changes_nothing_else(spark):
    leak = f'é token = "{"ab12" * 10}" and AKIA{"X7" * 8}.'
    docs = make_documents_df(
        spark, [(None, leak), (1, leak), (1, leak), (2, None), (3, "a clean token")]
    )
    redacted = redact_secrets(docs)
    masked_text = 'é token = "<SECRET>" and <SECRET>.'
    assert redacted.columns == docs.columns
    expected = [
        (None, masked_text),
        (1, masked_text),
        (1, masked_text),
        (2, None),
        (3, "a clean token"),
    ]
    assert collect_sorted(redacted, "doc_id", "text") == expected
    assert collect_sorted(find_secrets(redacted), "findings") == [([],)] * 5


def test_frequent_words_and_empty_input(spark):
    docs = make_documents_df(
        spark, [(1, "Two, two one (three) three THREE a1b to"), (2, None), (3, "ein")]
    )
    assert find_frequent_words(docs, 3) == ["three", "two", "ein"]
    assert (
        find_frequent_words(make_documents_df(spark, []))
        == collect_sorted(find_secrets(make_documents_df(spark, [])))
        == []
    )
