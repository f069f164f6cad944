"""Read and write WARC archives through an intermediate chunk table.

A chunk table has one row per ``record_id`` and ``chunk_number``, with the record's header fields,
a slice of its payload as ``data``, and the running ``digest`` of the payload through that slice.
This lets records of any size stream through rows, batches and files in bounded-size chunks.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.llm import batches, warc_format
from tagloom.llm.warc_format import REVISIT, Chunk
from tagloom.sources import storage
from tagloom.tasks import Batches, map_batches, repartition_small_input

# Spark reads stored tables in batches of 4,096 rows, which is 128 MB at this chunk size.
CHUNK_BYTES = 32 * 1024
ARCHIVE_BYTES = 128 * 1024 * 1024

_CHUNK_SCHEMA = """
    record_id string, record_type string, page_id long, url string, captured_at string,
    refers_to string, http_header string, payload_bytes long, payload_digest string,
    chunk_number int, is_last boolean, digest string, data binary"""
_ROW_BYTES = 512
_BUFFER_BYTES = 1024 * 1024
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _build_chunk_table(
    df: DataFrame, generate_chunks: Callable[[Batches], Iterable[Chunk]]
) -> DataFrame:
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    build_batch = batches.make_batch_builder(schema)

    def batch_chunks(record_batches: Batches) -> Batches:
        buffer, n_bytes = [], 0
        for chunk in generate_chunks(record_batches):
            buffer.append(chunk)
            n_bytes += len(chunk.data) + _ROW_BYTES
            if n_bytes >= batches.SLICE_BYTES:
                yield build_batch(list(zip(*buffer)))
                buffer, n_bytes = [], 0
        if buffer:
            yield build_batch(list(zip(*buffer)))

    return map_batches(df, batch_chunks, schema)


def _record_id(*columns: str) -> Column:
    """Derive a deterministic UUID (version 8) from columns, so task retries give the same id."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_format = "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    return F.regexp_replace(digest, *uuid_format)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with ``record_id``, ``payload`` and, for duplicate payloads, ``refers_to``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _record_id("page_id", "url", "content"))
    dedup_keys = records.filter(F.length("payload") >= min_revisit_bytes)
    dedup_keys = storage.materialize(
        dedup_keys.select("content", "page_id", "record_id"), "payloads"
    )
    precedence = F.struct(F.isnull("page_id"), "page_id", "record_id")
    originals = (
        dedup_keys.groupBy("content")
        .agg(F.min(precedence)["record_id"].alias("refers_to"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    revisits = dedup_keys.join(storage.materialize(originals, "originals"), "content")
    revisits = (
        revisits.filter("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )
    return records.join(storage.materialize(revisits, "revisits"), "record_id", "left")


def _split_payload(
    payload: memoryview, chunk_bytes: int
) -> list[tuple[str, memoryview]]:
    """Split a payload into zero-copy slices, each paired with the running digest."""
    sha1, parts = hashlib.sha1(), []
    for start in range(0, len(payload) or 1, chunk_bytes):
        sha1.update(part := payload[start : start + chunk_bytes])
        parts.append((warc_format.base32(sha1), part))
    return parts


def chunk_pages(
    pages: DataFrame,
    *,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build a chunk table with one record per page (``page_id``, ``url``, ``html``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest page_id
    becomes a ``response``, and the others become ``revisit`` records that store its digest but no
    payload. Duplicates are detected by SHA-256, so the aggregation shuffles hashes, not payloads.

    ``captured_at`` defaults to the current time. Null html is treated as an empty payload, which
    produces one empty chunk. Null page ids sort last, and ties are broken by record_id. A duplicate
    row is archived again under the same record_id. An empty input gives an empty result, and other
    columns are ignored.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def generate_chunks(record_batches: Batches) -> Iterator[Chunk]:
        for batch in record_batches:
            *fields, payloads = batch.columns
            rows = zip(*(column.to_pylist() for column in fields), payloads)
            for record_id, page_id, url, refers_to, payload in rows:
                body = memoryview(payload.as_buffer())
                http_header = _HTTP_HEADER.format(len(body))
                parts = _split_payload(body, chunk_bytes)
                record_type = "response"
                payload_digest = parts[-1][0]
                if refers_to:
                    record_type, body, parts = (
                        REVISIT,
                        body[:0],
                        _split_payload(body[:0], 1),
                    )
                record_fields = (
                    record_id,
                    record_type,
                    page_id,
                    url,
                    warc_date,
                    refers_to,
                    http_header,
                )
                for chunk_number, (running_digest, data) in enumerate(parts):
                    is_last = chunk_number + 1 == len(parts)
                    yield Chunk(
                        *record_fields,
                        len(body),
                        payload_digest,
                        chunk_number,
                        is_last,
                        running_digest,
                        bytes(data),
                    )

    records = _with_revisit_targets(repartition_small_input(pages), min_revisit_bytes)
    columns = "record_id", "page_id", "url", "refers_to", "payload"
    return _build_chunk_table(records.select(*columns), generate_chunks)


def sort_and_deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Partition chunks by record and restore their order after a table was stored or shuffled.

    Duplicate records are dropped.
    """
    keys = ["record_id", "chunk_number"]
    return (
        chunks.repartition("record_id").dropDuplicates(keys).sortWithinPartitions(keys)
    )


def _write_archive(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk], uri: str, archive_bytes: int
) -> int:
    """Write records until the archive is full or the input ends, and return the record count."""
    filesystem, path = storage.resolve_filesystem(uri)
    n_records = 0
    with filesystem.open_output_stream(f"{path}.open", None, _BUFFER_BYTES) as stream:
        while first_chunk:
            warc_format.write_record(first_chunk, remaining_chunks, stream)
            n_records += 1
            first_chunk = (
                next(remaining_chunks, None) if stream.tell() < archive_bytes else None
            )
    filesystem.move(f"{path}.open", path)
    return n_records


def write_archives(
    chunks: DataFrame, folder: str, *, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files, and return their ``path`` and ``n_records``.

    Each record's chunks must be contiguous and in order, as returned by `chunk_pages`,
    `read_archives` and `sort_and_deduplicate_chunks`. Each call creates a new subdirectory of
    ``folder`` with the files and a ``manifest`` table listing them. The manifest is the source of
    truth, since failed tasks may leave orphaned files. An empty input produces no archives.
    """
    spark = chunks.sparkSession
    output_dir = storage.qualify_uri(spark, f"{folder}/crawl-{uuid.uuid4().hex}")
    storage.make_folder(spark, output_dir)

    def write_partition(record_batches: Batches) -> Batches:
        slices = batches.slice_batches(record_batches, "data")
        row_batches = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in slices
        )
        chunk_iter = (Chunk(*row) for rows in row_batches for row in rows)
        for first_chunk in chunk_iter:
            uri = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            n_records = _write_archive(first_chunk, chunk_iter, uri, archive_bytes)
            yield pa.record_batch({"path": [uri], "n_records": [n_records]})

    manifest = map_batches(
        chunks.select(*Chunk._fields), write_partition, "path string, n_records long"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/manifest")


def read_archives(archives: DataFrame, *, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files listed in the ``path`` column into a chunk table.

    Each task streams a file and verifies payloads against their digests; a corrupt file raises an
    error. Null paths are skipped. URLs are returned with whitespace, control and non-ASCII
    characters percent-encoded, and empty URLs are returned as null.
    """

    def generate_chunks(record_batches: Batches) -> Iterator[Chunk]:
        for uri in (uri for batch in record_batches for uri in batch[0].to_pylist()):
            filesystem, path = storage.resolve_filesystem(uri)
            with io.BufferedReader(
                filesystem.open_input_stream(path, None), _BUFFER_BYTES
            ) as stream:
                is_gzipped = stream.peek(2)[:2] == b"\x1f\x8b"
                uncompressed = gzip.GzipFile(fileobj=stream) if is_gzipped else stream
                yield from warc_format.read_records(uncompressed, chunk_bytes)

    paths = archives.select("path").dropna()
    return _build_chunk_table(paths.repartition(max(paths.count(), 1)), generate_chunks)


def resolve_revisits(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the size and digest of its payload as read.

    A revisit takes both from the record it refers to, along with that record's page id as
    ``original_page_id``. All three are null if the referenced record is not in the table.
    """
    fields = "record_id", "record_type", "page_id", "url"
    last_chunks = chunks.filter("is_last").select(
        *fields, "refers_to", "payload_bytes", "digest"
    )
    last_chunks = storage.materialize(
        last_chunks.withColumnRenamed("digest", "payload_digest"), "records"
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    non_revisits = last_chunks.filter(~is_revisit).drop("refers_to")
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page_id"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = last_chunks.filter(is_revisit).select(*fields, "refers_to")
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).distinct()
    revisits = revisits.join(
        storage.materialize(referenced, "referents"), "refers_to", "left"
    )
    return non_revisits.unionByName(
        revisits.drop("refers_to"), allowMissingColumns=True
    )
