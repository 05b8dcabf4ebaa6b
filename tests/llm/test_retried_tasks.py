"""Tests that operators that write files or number rows inside tasks are idempotent under task retries."""

from datetime import datetime

from pyspark import TaskContext
from pyspark.sql import DataFrame

from loadcast.llm.packing import pack_pieces
from loadcast.llm.warc import mark_revisits, write_archives
from tests.helpers import make_df, collect_sorted, session_settings
from tests.llm.corpora import random_words


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields its last batch."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_retries_leave_no_partial_or_duplicate_archives(spark, tmp_path):
    rows = [
        (page_id, None, " ".join(random_words(page_id % 150, 500)))
        for page_id in range(200)
    ]
    captures = mark_revisits(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    captures = captures.repartition(2, "page_id").sortWithinPartitions("page_id")

    def write_and_read_back(dir_name: str, df: DataFrame) -> tuple[list, dict]:
        report = write_archives(df, str(tmp_path / dir_name), datetime(2024, 5, 6))
        return collect_sorted(report), {
            file.name: file.read_bytes() for file in (tmp_path / dir_name).glob("[!.]*")
        }

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        report, files = write_and_read_back(
            "retried", fail_first_task_attempt(captures)
        )
        assert (report, files) == write_and_read_back("calm", captures)
    assert len(files) == 2 and sum(record_count for _, record_count in report) == len(
        rows
    )


def test_retries_do_not_change_packing_layout(spark):
    rows = [(doc_id, 0, 1 + doc_id * 7 % 64) for doc_id in range(300)]
    pieces = make_df(spark, rows, "doc_id long, start long, length long").repartition(2)
    assert collect_sorted(
        pack_pieces(fail_first_task_attempt(pieces), 64)
    ) == collect_sorted(pack_pieces(pieces, 64))
