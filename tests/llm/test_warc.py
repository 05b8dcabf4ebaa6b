import gzip
import hashlib
import zlib
from datetime import datetime

import pytest

from loadcast.llm.warc import (
    mark_revisits,
    normalise_archives,
    read_archives,
    read_index,
    write_archives,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, with_conflicting_columns

NOW = datetime(2024, 5, 6, 7, 8, 9)


def make_warc_record(record_number: int, block: bytes) -> bytes:
    """Build a synthetic record as another crawler might write it, with a folded header and lowercase field names."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_number}>\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip(spark, output_dir, rows):
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string").repartition(2)
    )
    write_archives(mark_revisits(pages), f"{output_dir}/one stream", NOW)
    normalise_archives(spark, f"{output_dir}/one stream", f"{output_dir}/members")
    return read_archives(spark, f"{output_dir}/members", split_bytes=1000)


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    duplicate_text = "é" * 50
    warc_like_text = make_warc_record(0, b"inner").decode() * 2
    texts = [
        *EDGE_CASE_TEXTS,
        warc_like_text,
        "s" * 99,
        "s" * 99,
        duplicate_text,
        duplicate_text,
        duplicate_text,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    edge_case_rows = [
        (-1, None, "x"),
        (-1, None, "x"),
        (-2, "http://a/\r\nWARC-Type: é", "y"),
        (None, "http://b", duplicate_text),
    ]
    records = round_trip(spark, tmp_path, rows + edge_case_rows).collect()
    records_by_id = {int(row.record_id[10:-1]): row for row in records}
    assert len(records) == len(rows) + 3
    assert (records_by_id[-1].target_uri, records_by_id[-2].target_uri) == (
        "urn:page:-1",
        "http://a/%0D%0AWARC-Type:%20%C3%A9",
    )

    original_id = texts.index(duplicate_text)
    for page_id, url, text in rows:
        record = records_by_id[page_id]
        payload = (text or "").encode()
        assert (record.target_uri, record.date) == (url, "2024-05-06T07:08:09Z")
        assert record.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected = (
            ("revisit", f"<urn:page:{original_id}>", b"")
            if page_id > original_id
            else ("response", None, payload)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected


def test_each_index_entry_spans_one_gzip_member_with_original_bytes(spark, tmp_path):
    records = [
        make_warc_record(i, " ".join(random_words(i, 10**i)).encode()) for i in range(6)
    ] + [make_warc_record(6, b"")]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    assert collect_sorted(
        normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
    ) == [("crawl.warc.gz", 7, None)]

    archive = (tmp_path / "out" / "crawl.warc.gz").read_bytes()
    next_offset = 0
    index = collect_sorted(
        read_index(spark, f"{tmp_path}/out"), "offset", "length", "record_id"
    )
    for i, (offset, length, record_id) in enumerate(index):
        decompressor = zlib.decompressobj(31)
        assert decompressor.decompress(archive[offset : offset + length]) == records[i]
        assert (
            decompressor.eof
            and not decompressor.unused_data
            and (offset, record_id) == (next_offset, f"<urn:x:{i}>")
        )
        next_offset += length
    assert next_offset == len(archive)


def test_corrupt_archives_are_reported_and_complete_records_recovered(spark, tmp_path):
    # Deliberately corrupted for the test.
    valid_record = make_warc_record(1, b"fine")
    large_record = make_warc_record(2, " ".join(random_words(1, 50_000)).encode())
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record + large_record, 1)[:-5000]
    )
    (tmp_path / "junk.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(b"junk\r\n" + valid_record)
    )
    (tmp_path / "plain.warc.gz").write_bytes(valid_record)
    report = normalise_archives(spark, str(tmp_path), f"{tmp_path}/out").filter(
        "damage IS NOT NULL"
    )
    assert collect_sorted(report, "archive", "records") == [
        ("cut.warc.gz", 1),
        ("junk.warc.gz", 1),
        ("plain.warc.gz", 0),
    ]
    assert (
        collect_sorted(
            read_archives(spark, f"{tmp_path}/out"), "payload", "http_headers"
        )
        == [(b"fine", None)] * 2
    )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path), str(tmp_path))


def test_empty_input_round_trips(spark, tmp_path):
    assert collect_sorted(round_trip(spark, tmp_path, [])) == []
