from loadcast.llm import groups
from loadcast.llm.exact_dedup import (
    POLYNOMIALS,
    drop_exact_duplicates,
    find_duplicate_groups,
    compute_fingerprints,
)
from loadcast.llm.queries import EXACT_DEDUP_SQL, exact_dedup
from tests.helpers import assert_same_rows, collect_sorted, session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    run_sql_on_table,
    write_documents,
)


def assert_matches_sql(spark, data_dir: str) -> None:
    assert_same_rows(
        exact_dedup(spark, data_dir).toArrow(),
        run_sql_on_table(data_dir, "documents", EXACT_DEDUP_SQL),
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


def test_long_texts_and_large_group_match_sql_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    long_text = " ".join(random_words(1, 40_000))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text,
        long_text[:-1] + "!",
        "Copy",
        "copy ",
        *["copy"] * 500,
    ]
    monkeypatch.setattr(groups, "MAX_BROADCAST_IDS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(spark, write_documents(tmp_path, texts))


def test_chunked_fingerprint_matches_polynomial_hash_of_full_text(spark):
    text, expected = " ".join(random_words(2, 50)), 0
    for base, prime in POLYNOMIALS:
        expected = (
            expected * prime
            + sum(byte * base**power for power, byte in enumerate(text.encode()))
            % prime
        )
    for chunk_bytes in (7, 4096):
        assert collect_sorted(
            compute_fingerprints(make_documents_df(spark, [(1, text)]), chunk_bytes)
        ) == [(1, len(text.encode()), expected)]


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    # With a base of 1, all anagrams collide.
    docs = make_documents_df(
        spark, enumerate(["xxabc", "xxcab", "xxabc", "xxbca", "xxcab", "xxabc"])
    )
    actual = find_duplicate_groups(docs, chunk_bytes=2, polynomials=[(1, 251)])
    assert collect_sorted(actual.drop("kept")) == [
        (0, 5, 3),
        (1, 4, 2),
        (2, 5, 3),
        (3, 3, 1),
        (4, 4, 2),
        (5, 5, 3),
    ]


def test_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, None), (4, "")]
    )
    assert collect_sorted(find_duplicate_groups(docs)) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted(
        deduplicated, "doc_id"
    ) == [(None,), (2,), (4,)]


def test_empty_input(spark):
    assert collect_sorted(find_duplicate_groups(make_documents_df(spark, []))) == []
