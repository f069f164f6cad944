"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tagloom.llm import queries, warc, warc_format
from tagloom.sources.storage import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_df, with_conflicting_columns
from tests.support import assert_same_rows, utc_datetime, load, sorted_rows

EMBEDDED_WARC_HEADER_HTML = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "original_page_id",
)


def make_pages_df(spark, rows, url="https://a.example/x y\r\né"):
    pages = [(page_id, url if page_id != 2 else None, html) for page_id, html in rows]
    return make_df(spark, "page_id long, url string, html string", pages).coalesce(2)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_report(rows, min_revisit_bytes=0) -> list[tuple]:
    report = []
    for page_id, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        original_id = min(matching_ids, default=None)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        report.append((page_id, len(payload), sha1_base32(payload), *record_fields))
    return report


def round_trip(chunks_df, output_dir, **options):
    return warc.read_archives(warc.write_archives(chunks_df, output_dir, **options))


def test_sample_pages_match_reference(spark, small_dir):
    expected = reference_report(
        sorted_rows(load(small_dir, "pages"), "page_id", "html")
    )
    assert sorted_rows(queries.archive_pages(spark, small_dir)) == expected


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_edge_case_and_duplicate_rows_round_trip(spark, output_dir, min_revisit_bytes):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, EMBEDDED_WARC_HEADER_HTML) for n in (31, 30, 32, 32, None)),
        (40, "One"),
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows))
    chunks_df = warc.chunk_pages(
        pages_df, chunk_bytes=50_000, min_revisit_bytes=min_revisit_bytes
    )
    records_df = warc.resolve_revisits(
        round_trip(chunks_df, output_dir, archive_bytes=1_000)
    )
    assert_same_rows(
        sorted_rows(records_df, *REPORT_COLUMNS),
        reference_report(rows, min_revisit_bytes),
    )


def test_chunks_have_running_digests_and_round_trip_after_shuffle(spark, output_dir):
    pages_df = make_pages_df(
        spark,
        [(1, EMBEDDED_WARC_HEADER_HTML), (3, EMBEDDED_WARC_HEADER_HTML), (4, None)],
        url="https://a.example/",
    )
    chunks_df = materialize(
        warc.chunk_pages(pages_df, chunk_bytes=7).repartition(3), "chunks"
    )
    payload = EMBEDDED_WARC_HEADER_HTML.encode()
    assert sorted_rows(
        chunks_df.filter("page_id = 1"), "chunk_number", "data", "digest"
    ) == [
        (n, payload[7 * n : 7 * n + 7], sha1_base32(payload[: 7 * n + 7]))
        for n in range(6)
    ]
    archives_df = warc.write_archives(
        warc.sort_and_deduplicate_chunks(chunks_df), output_dir
    )
    assert sorted_rows(warc.read_archives(archives_df, chunk_bytes=7)) == sorted_rows(
        chunks_df
    )


def test_archives_contain_one_standard_record_per_gzip_member(spark, output_dir):
    chunks_df = warc.chunk_pages(
        make_pages_df(
            spark, [(1, EMBEDDED_WARC_HEADER_HTML), (3, EMBEDDED_WARC_HEADER_HTML)]
        ),
        captured_at=utc_datetime(),
    )
    ((uri, n_records),) = sorted_rows(
        warc.write_archives(chunks_df.coalesce(1), output_dir)
    )
    remaining = Path(uri.removeprefix("file:")).read_bytes()
    records = {}
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        assert fields["WARC-Target-URI"] == "https://a.example/x%20y%0D%0A%C3%A9"
        assert fields["WARC-Date"] == "2024-01-01T00:00:00Z"
        records[fields["WARC-Type"]] = fields | {
            "payload": block.partition(b"\r\n\r\n")[2][:-4]
        }
    assert n_records == 2
    assert (records["response"]["payload"], records["revisit"]["payload"]) == (
        EMBEDDED_WARC_HEADER_HTML.encode(),
        b"",
    )
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]


def test_large_record_streams_with_bounded_memory():
    size = 200 * 2**20
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {size}\r\n\r\n".encode()
    )
    compressed = (
        gzip.compress(header)
        + gzip.compress(bytes(2**20)) * 200
        + gzip.compress(b"\r\n\r\n")
    )
    chunks = warc_format.read_records(
        gzip.GzipFile(fileobj=io.BytesIO(compressed)), 2**18
    )
    tracemalloc.start()
    warc_format.write_record(next(chunks), chunks, buffer := io.BytesIO())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < size / 20
    buffer.seek(0)
    reread_chunks = warc_format.read_records(gzip.GzipFile(fileobj=buffer), 2**20)
    assert sum(len(chunk.data) for chunk in reread_chunks) == size


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", "cut off"),
        (b"WARC/1.1\r\nContent-Length: x\r\n\r\n", "Content-Length"),
        (b"WARC/1.1\r\nContent-Length: 1\r\n\r\nabc", "begins with"),
        (
            b"WARC/1.1\nContent-Length: 0\nWARC-Payload-Digest: sha1:%s\n\n"
            % (b"A" * 32),
            "digest",
        ),
    ],
)
def test_corrupt_archives_raise(damaged, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(warc_format.read_records(io.BytesIO(damaged), 2))


def test_missing_chunk_raises_and_writes_no_archive(spark, output_dir):
    chunks_df = warc.chunk_pages(
        make_pages_df(spark, [(1, EMBEDDED_WARC_HEADER_HTML)]), chunk_bytes=7
    )
    with pytest.raises(PythonException, match="not whole"):
        warc.write_archives(chunks_df.filter("chunk_number != 2"), output_dir)
    assert not list(Path(output_dir).rglob("*.warc.gz"))


def test_ignores_files_from_failed_task_attempts(spark, output_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    rows = [(n, f"page {n}") for n in range(10, 20)]
    chunks_df = warc.chunk_pages(make_pages_df(spark, rows))
    flaky_df = chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema)
    records_df = warc.resolve_revisits(
        round_trip(flaky_df, output_dir, archive_bytes=1)
    )
    assert sorted_rows(records_df, *REPORT_COLUMNS) == reference_report(rows)


def test_empty_table(spark, output_dir):
    chunks_df = warc.chunk_pages(make_pages_df(spark, []))
    assert sorted_rows(warc.resolve_revisits(round_trip(chunks_df, output_dir))) == []
