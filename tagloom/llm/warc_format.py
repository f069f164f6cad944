"""Streaming reader and writer for WARC 1.1 records. Payloads are processed one chunk at a time."""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT = "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "X-Page-ID"
_PLACEHOLDER_URI = "about:invalid"
_SHA1 = re.compile("sha1:([A-Z2-7]{32})")
_MAX_LINE_BYTES = 16 * 1024 * 1024
_GZIP_LEVEL = 3
_GZIP_WBITS = 31


class Chunk(NamedTuple):
    """A slice of a record's payload. ``digest`` is the running SHA-1 through this chunk."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    captured_at: str
    refers_to: str | None
    http_header: str | None
    payload_bytes: int
    payload_digest: str | None
    chunk_number: int
    is_last: bool
    digest: str
    data: bytes


def base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _build_record_header(chunk: Chunk) -> bytes:
    is_revisit = chunk.record_type == REVISIT
    http_header = (chunk.http_header or "").encode("latin-1")
    message_type = "request" if chunk.record_type == "request" else "response"
    fields = {
        "WARC-Type": chunk.record_type,
        "WARC-Record-ID": chunk.record_id,
        "WARC-Date": chunk.captured_at,
        "WARC-Target-URI": quote(
            chunk.url or _PLACEHOLDER_URI, safe=string.punctuation
        ),
        "WARC-Payload-Digest": chunk.payload_digest and f"sha1:{chunk.payload_digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": chunk.refers_to,
        _PAGE_ID_HEADER: chunk.page_id,
        "Content-Type": (
            f"application/http; msgtype={message_type}" if http_header else None
        ),
        "Content-Length": len(http_header) + (0 if is_revisit else chunk.payload_bytes),
    }
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_header


def write_record(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk], stream: BinaryIO
) -> None:
    """Write a record as one gzip member, consuming its other chunks from ``remaining_chunks``.

    Verifies running digests and raises ValueError on a missing, out-of-order or corrupt chunk.
    """
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    sha1 = hashlib.sha1()
    stream.write(compressor.compress(_build_record_header(first_chunk)))
    chunk = first_chunk
    while True:
        sha1.update(chunk.data if chunk else b"")
        if (
            not chunk
            or chunk.record_id != first_chunk.record_id
            or chunk.digest != base32(sha1)
        ):
            raise ValueError(
                f"the chunks of record {first_chunk.record_id} are not whole and in order"
            )
        stream.write(compressor.compress(chunk.data))
        if chunk.is_last:
            break
        chunk = next(remaining_chunks, None)
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines through the first blank line, up to ``max_bytes`` in total."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    fields = _fields(_read_header(stream, _MAX_LINE_BYTES))
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    record_id = fields.get("warc-record-id")
    record_type = fields.get("warc-type")
    remaining_bytes = int(fields["content-length"])
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header = _read_header(stream, min(remaining_bytes, _MAX_LINE_BYTES))
        remaining_bytes -= len(http_header)
    declared_digest = _SHA1.fullmatch(fields.get("warc-payload-digest", ""))
    page_id = fields.get(_PAGE_ID_HEADER.lower())
    url = fields.get("warc-target-uri")
    record_fields = (
        record_id,
        record_type,
        int(page_id) if page_id else None,
        None if url == _PLACEHOLDER_URI else url,
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        http_header.decode("latin-1") or None,
        remaining_bytes,
        declared_digest and declared_digest[1],
    )
    sha1 = hashlib.sha1()
    for chunk_number in range(max(-(-remaining_bytes // chunk_bytes), 1)):
        data = stream.read(min(remaining_bytes, chunk_bytes))
        if len(data) < min(remaining_bytes, chunk_bytes):
            raise ValueError(f"record {record_id} is cut off")
        remaining_bytes -= len(data)
        sha1.update(data)
        digest = base32(sha1)
        if (
            not remaining_bytes
            and declared_digest
            and record_type != REVISIT
            and declared_digest[1] != digest
        ):
            raise ValueError(
                f"the payload of record {record_id} does not have its digest"
            )
        yield Chunk(*record_fields, chunk_number, not remaining_bytes, digest, data)


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream, raising on a corrupt record."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise ValueError(f"a record begins with {line[:20]!r}")
