"""Write, normalise and read gzip-compressed WARC archives.

An archive compressed as a single stream is not splittable: one task must read it from the start. `normalise_archives`
decompresses it once, writes each record as a separate gzip member, and indexes the members in a JSON Lines sidecar
file. This allows random access to records and lets `read_archives` split a large archive across many tasks.

Tasks stream the files through Arrow's file systems (shared mounts, HDFS, S3, GCS). A file is renamed to its final name
only when complete, and a retried task uses the same name, so a lost executor leaves no partial or duplicate archive.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, sha2, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from loadcast.llm.batches import MEGABYTE
from loadcast.llm.groups import broadcast_if_small, with_group_leader
from loadcast.session import repartition_for_compute
from loadcast.sources.folders import create_empty_folder, qualified_uri, materialize

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"
COMPRESSION_LEVEL = 3

# WARC 1.1 constants, and the characters that need no escaping in a URI.
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, target_uri string"
_REPORT_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "damage": pa.string()}
)

# Maps each output column to the WARC header field it is read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["archive", *_HEADER_FIELDS, "http_headers"], pa.string()),
        "payload": pa.binary(),
    }
)


class _Record(NamedTuple):
    head: bytes
    fields: dict[str, str]
    block: bytes


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return `page_id`, `url`, `payload` (the UTF-8 encoded `html`) and `refers_to` for each page with a non-null id.

    Among identical payloads of at least `min_bytes`, the page with the smallest `page_id` has a null `refers_to` and
    the others refer to it. Null html is treated as empty, and duplicate rows are preserved.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(col("page_id").cast("long"), "url", payload).where(
        col("page_id").isNotNull()
    )
    digests = captures.where(F.length("payload") >= min_bytes).select(
        "page_id", sha2("payload", 256).alias("digest")
    )
    grouped = with_group_leader(
        materialize(digests, "digests"), ["digest"], "page_id", F.min
    )
    revisits = (
        grouped.where("page_id != leader_id")
        .groupBy("page_id")
        .agg(F.min("leader_id").alias("refers_to"))
    )
    return captures.join(
        broadcast_if_small(materialize(revisits, "revisits")), "page_id", "left"
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    captured_at: datetime,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write each partition of `mark_revisits` output to the empty `folder` as a single-stream gzip archive.

    Record ids have the form `<urn:page:ID>`, and that URN is also the fallback for a missing url. Revisit records
    contain only the HTTP headers. `captured_at` is in UTC. Returns each `archive` with its number of `records`.
    """
    target_uri = create_empty_folder(captures.sparkSession, folder)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        record_count = 0
        with (
            _open_atomic_output(target_uri, name) as file,
            gzip.GzipFile("", "wb", compression_level, file, mtime=0) as stream,
        ):
            for row in chain([first_row], rows):
                stream.write(_format_record(date=date, **row))
                record_count += 1
        yield pa.RecordBatch.from_pylist(
            [{"archive": name, "records": record_count}], _REPORT_SCHEMA
        )

    records = captures.select(
        "page_id", "url", "payload", "refers_to", sha2("payload", 256).alias("digest")
    )
    return materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_REPORT_SCHEMA)),
        "written",
    ).drop("damage")


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Rewrite and index the archives in `source` into the empty folder `target`, with one gzip member per record.

    Record bytes are preserved, and each task holds one record in memory at a time. Input may have any number of
    members. Returns each `archive` with its number of `records`. For a truncated or corrupt archive, the records before
    the error are kept and the error is reported in `damage`.
    """
    source_uri = qualified_uri(spark, source)
    target_uri = create_empty_folder(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source_uri, target_uri, name, compression_level)
                for name in batch["archive"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    files = spark.read.format("binaryFile").load(
        source, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    archive_names = repartition_for_compute(
        files.select(substring_index("path", "/", -1).alias("archive")), "archive"
    )
    return materialize(
        archive_names.mapInArrow(
            normalise_partition, from_arrow_schema(_REPORT_SCHEMA)
        ),
        "normalised",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each gzip member's `archive`, `offset`, `length`, record id, type and URI."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Read the records of a normalised folder in splits of about `split_bytes`, aligned to gzip members by the index.

    Returns the main header fields, `http_headers` (null unless the block is an HTTP message) and `payload`.
    """
    uri = qualified_uri(spark, folder)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{split['archive']}") as file:
                members = file.read_at(split["end"] - split["start"], split["start"])
            records = _iter_records(gzip.GzipFile(fileobj=io.BytesIO(members)))
            yield pa.RecordBatch.from_pylist(
                [_record_to_row(split["archive"], record) for record in records],
                _RECORD_SCHEMA,
            )

    split_bounds = F.min("offset").alias("start"), F.max(
        col("offset") + col("length")
    ).alias("end")
    splits = read_index(spark, folder).groupBy(
        "archive", floor(col("offset") / split_bytes).alias("split")
    )
    return repartition_for_compute(
        splits.agg(*split_bounds), "archive", "start"
    ).mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=MEGABYTE
    ) as file:
        yield file
    file_system.move(temp_path, f"{path}/{name}")


def _format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    digest: str,
    date: str,
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = (
        http_headers.encode() + _BLANK_LINE + (payload if refers_to is None else b"")
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=_URI_SAFE_CHARACTERS) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
        }
    warc_header = "\r\n".join(
        [_VERSION, *[f"{name}: {value}" for name, value in fields.items()]]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _iter_records(stream: BinaryIO) -> Iterator[_Record]:
    """Yield records from decompressed WARC data. They are length-delimited, so a payload may look like a record."""
    while line := stream.readline(MEGABYTE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version line")
        header_lines, fields, name = [line], {}, ""
        while (line := stream.readline(MEGABYTE)).strip():
            header_lines.append(line)
            text = line.decode(errors="replace")
            if text[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
            else:
                raw_name, _, value = text.partition(":")
                name = raw_name.lower()
                fields[name] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        yield _Record(
            b"".join([*header_lines, line]),
            fields,
            _read_block(stream, int(fields["content-length"])),
        )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so that a corrupt length cannot allocate more memory than the file has data."""
    chunks = []
    while length and (chunk := stream.read(min(length, MEGABYTE))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is shorter than its Content-Length")
    return b"".join(chunks)


def _normalise_archive(
    source_uri: str, target_uri: str, name: str, compression_level: int
) -> dict:
    file_system, path = FileSystem.from_uri(source_uri)
    report = {"archive": name, "records": 0}
    offset = 0
    with (
        file_system.open_input_stream(
            f"{path}/{name}", compression=None
        ) as compressed_stream,
        _open_atomic_output(target_uri, name + INDEX_SUFFIX) as index,
        _open_atomic_output(target_uri, name) as archive,
    ):
        try:
            for record in _iter_records(
                gzip.GzipFile(fileobj=compressed_stream, mode="rb")
            ):
                length = archive.write(
                    gzip.compress(
                        record.head + record.block + _BLANK_LINE,
                        compression_level,
                        mtime=0,
                    )
                )
                metadata = {
                    key: record.fields.get(_HEADER_FIELDS[key])
                    for key in ("record_id", "record_type", "target_uri")
                }
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                    **metadata,
                }
                index.write(json.dumps(entry).encode() + b"\n")
                report["records"] += 1
                offset += length
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def _record_to_row(archive: str, record: _Record) -> dict:
    row = {
        "archive": archive,
        "payload": record.block,
        **{key: record.fields.get(field) for key, field in _HEADER_FIELDS.items()},
    }
    if record.fields.get("content-type", "").startswith("application/http"):
        headers, _, row["payload"] = record.block.partition(_BLANK_LINE)
        row["http_headers"] = headers.decode("latin-1")
    return row
