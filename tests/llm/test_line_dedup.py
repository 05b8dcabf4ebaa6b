import random

from loadcast.llm.line_dedup import HOT_LINE_ROWS, drop_common_lines, build_keep_bitmaps
from loadcast.llm.queries import LINE_DEDUP_SQL, line_dedup
from tests.helpers import assert_same_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_sql_on_table,
    write_documents,
)

NOTICE = "All rights are reserved here"


def assert_matches_sql(spark, data_dir: str) -> None:
    assert_same_rows(
        line_dedup(spark, data_dir).toArrow(),
        run_sql_on_table(data_dir, "documents", LINE_DEDUP_SQL),
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


def test_edge_case_and_skewed_lines_match_sql(spark, tmp_path):
    rng = random.Random(1)
    notice_variants = [
        NOTICE,
        f" \t{NOTICE.upper()}\x0b\x0c\r",
        f" {NOTICE}",
        f"\x1f{NOTICE}",
    ]
    lines = [
        *notice_variants,
        "É" * 20,
        "é" * 20,
        "é" * 19,
        "𝄞" * 10,
        "É Is In A Mixed Line",
        "É is in a mixed line",
        "",
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 9)))
        for _ in range(2 * HOT_LINE_ROWS)
    ]
    hot_line_texts = [
        "\n".join(["very frequent in just two documents"] * 3 * HOT_LINE_ROWS)
    ] * 2
    assert_matches_sql(
        spark, write_documents(tmp_path, EDGE_CASE_TEXTS * 3 + texts + hot_line_texts)
    )


def test_bitmaps_are_run_length_encoded(spark):
    rows = [
        (1, "\n".join(["a", "b", NOTICE, NOTICE, NOTICE, "c", NOTICE])),
        (2, NOTICE),
        (3, f"{NOTICE}\n{NOTICE}"),
    ]
    assert collect_sorted(build_keep_bitmaps(make_documents_df(spark, rows))) == [
        (1, [2, 5, 6, 7]),
        (2, [0, 1]),
    ]


def test_duplicate_rows_count_once_and_null_ids_are_ignored(spark):
    rows = [(1, NOTICE), (1, NOTICE), (2, NOTICE), (None, NOTICE), (3, None)]
    assert (
        collect_sorted(drop_common_lines(make_documents_df(spark, rows)), "n_dropped")
        == [(0,)] * 4
    )
    expected = [(1, "", 1, 1), (1, "", 1, 1), (2, NOTICE, 1, 0), (3, "", 1, 0)]
    assert (
        collect_sorted(drop_common_lines(make_documents_df(spark, rows), min_docs=2))
        == expected
    )


def test_plan_range_partitions_hashes_without_python_udfs_or_text_column(spark, capsys):
    build_keep_bitmaps(make_documents_df(spark, [(1, NOTICE)])).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange rangepartitioning")
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "text#"))


def test_empty_input(spark):
    assert collect_sorted(drop_common_lines(make_documents_df(spark, []))) == []
