"""Detect and redact credentials in text.

Three kinds are detected by pattern: `assign` is a value of 6 or more characters assigned to a key like "token",
`access` is a cloud access key id, and `hex` is 24 or more hexadecimal digits. In addition, any value of 6 or more
characters in a credential context is segmented by `guess_cost`. Masked values and variable references are ignored, as
are ordinary words in prose such as "a password is required"; anything else is a `weak` or a `strong` password.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, desc, length
from pyspark.sql.pandas.types import from_arrow_type

from loadcast.llm.batches import split_batches, slice_by_text_bytes
from loadcast.llm.guess_cost import GuessCostEstimator
from loadcast.llm.words import split_words
from loadcast.sources.folders import materialize

# Maps each kind to its regex, whose last group captures the secret, and the secret's minimum length.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*PATTERN_KINDS, "weak", "strong")

# Credential contexts: after a key name followed by ":", "=" or "is", after a command-line option, and in a URL.
_CREDENTIAL_NAME = r"(?:pass(?:word|wd|phrase|code)|secret|token|api[_-]?key|credentials?|(?<![a-z])(?:pwd|pass|pin))"
_CREDENTIAL_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_SEPARATOR = r"(?: *[:=] *| is: |(?P<prose> is ))"
_CREDENTIAL_CONTEXT = re.compile(
    rf"""(?ai)(?:{_CREDENTIAL_NAME}["']?{_SEPARATOR}|--{_CREDENTIAL_NAME} +){_CREDENTIAL_VALUE}|://[^\s/:@]+:([^\s/@]+)@"""
)
_PLACEHOLDER = re.compile(r"\$\{.*\}|\$[A-Z_]+|\{\{.*\}\}|<.*>|\[.*\]|[*xX#._-]+")
_MIN_PASSWORD_LENGTH = 6

# Every text with a finding matches this prefilter, which Arrow evaluates far faster than the patterns above.
_PREFILTER_PATTERN = (
    r"(?i:pass|pwd|pin|secret|token|api[_-]?key|credential)|://|AKIA|[0-9a-f]{24}"
)

# A password that needs 10 ** 10 guesses withstands an offline attack on a slow hash.
STRONG_COST = 10.0

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "log10_guesses": pa.float64(),
        "match_start": pa.int32(),
    }
)


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    log10_guesses: float | None
    match_start: int


def find_frequent_words(docs: DataFrame, max_words: int = 30_000) -> list[str]:
    """Return the `max_words` most frequent words of 3 to 20 letters, as a dictionary for `GuessCostEstimator`.

    Ties are broken lexicographically. Values in a credential context are excluded, so a password does not become a
    dictionary word however often it is duplicated.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lowercase_words = split_words(_mask_credentials(batch["text"])).lowered
            words, counts = pc.value_counts(
                pc.ascii_trim(lowercase_words, punctuation)
            ).flatten()
            yield pa.record_batch({"word": words, "uses": counts}).filter(
                pc.utf8_is_alpha(words)
            )

    partial_counts = (
        docs.select("text")
        .mapInArrow(count_words, "word string, uses long")
        .where(length("word").between(3, 20))
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))

    # Materialize first: a direct collect would send every partition's top words to the driver to be merged.
    top_words = materialize(
        word_counts.orderBy(desc("uses"), "word").limit(max_words), "frequent-words"
    )
    return [
        word
        for _, word in sorted((-count, word) for word, count in top_words.collect())
    ]


def find_secrets(docs: DataFrame, words: Sequence[str] = ()) -> DataFrame:
    """Return `doc_id` and `findings` for every row, including duplicates and null ids. A null text has no findings.

    A finding has a `kind`, a `start` and an exclusive `end` in code points, and `log10_guesses` if it is in a
    credential context. Findings of different kinds may overlap; they are sorted by start, then in `KINDS` order.
    `words` is a dictionary such as the one returned by `find_frequent_words`.

    `start` is the offset of the secret itself. An `assign` match includes the key name, so it begins earlier, at
    `match_start`; for all other kinds the two are equal.
    """
    findings = _scan(
        "text",
        words,
        lambda text, text_findings: text_findings,
        pa.list_(_FINDING_TYPE),
    )
    return docs.select("doc_id", coalesce(findings, array()).alias("findings"))


def redact_secrets(
    docs: DataFrame, words: Sequence[str] = (), mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in `text` with `mask`. Null texts and texts without secrets are unchanged."""

    def redact(text: str, findings: list[_Finding]) -> str:
        parts, cursor = [], 0
        for finding in findings:
            if finding.start >= cursor:
                parts += [text[cursor : finding.start], mask]
            cursor = max(cursor, finding.end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn(
        "text", coalesce(_scan("text", words, redact, pa.string()), "text")
    )


def _mask_credentials(texts: pa.Array) -> pa.Array:
    """Replace each potential password with a digit, so that it is not counted as a word."""

    def mask_value(match: re.Match) -> str:
        start, end = match.span(match.lastindex)
        if end - start < _MIN_PASSWORD_LENGTH:
            return match[0]
        return (
            f"{match.string[match.start() : start]}0{match.string[end : match.end()]}"
        )

    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    candidates = texts.filter(is_candidate).to_pylist()
    masked = [
        re.sub(
            _SECRET_PATTERNS["assign"][0],
            mask_value,
            _CREDENTIAL_CONTEXT.sub(mask_value, text),
        )
        for text in candidates
    ]
    return pc.replace_with_mask(texts, is_candidate, pa.array(masked, texts.type))


def _scan(
    text_col: str,
    words: Sequence[str],
    result_fn: Callable[[str, list], object],
    result_type: pa.DataType,
) -> Column:
    """Return a column of `result_fn(text, findings)` for each text, or null where there are no findings."""

    @arrow_udf(from_arrow_type(result_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = GuessCostEstimator(words)
        for texts in (
            batch[rows] for batch in batches for rows in slice_by_text_bytes(batch)
        ):
            results = [None] * len(texts)
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
            ):
                text = texts[row].as_py()
                if findings := _scan_text(text, estimator):
                    results[row] = result_fn(text, findings)
            yield pa.array(results, result_type)

    return scan(text_col)


def _scan_text(text: str, estimator: GuessCostEstimator) -> list[_Finding]:
    findings = []
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(value := match[match.lastindex]) >= min_length:
                cost = estimator.cheapest(value)[0] if kind == "assign" else None
                findings.append(
                    _Finding(kind, *match.span(match.lastindex), cost, match.start())
                )

    pattern_spans = {(finding.start, finding.end) for finding in findings}
    for match in _CREDENTIAL_CONTEXT.finditer(text):
        value = match[match.lastindex]
        span = match.span(match.lastindex)
        if (
            span in pattern_spans
            or len(value) < _MIN_PASSWORD_LENGTH
            or _PLACEHOLDER.fullmatch(value)
        ):
            continue
        cost, segments = estimator.cheapest(value)
        if not (
            _is_prose(match) and [segment.kind for segment in segments] == ["word"]
        ):
            findings.append(
                _Finding(
                    "strong" if cost >= STRONG_COST else "weak", *span, cost, span[0]
                )
            )
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _is_prose(match: re.Match) -> bool:
    """Check whether the value directly follows "is", is unquoted and alphabetic, and has ordinary word casing."""
    value = match[match.lastindex]
    has_word_casing = value in (value.lower(), value.capitalize(), value.upper())
    return (
        match.end("prose") == match.start(match.lastindex)
        and value.isalpha()
        and has_word_casing
    )
