"""Streaming reader and writer for WARC 1.1 (ISO 28500) that process payloads in chunks."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa

Chunk = Mapping[str, Any]

# A record spans one or more rows. Each row repeats the record's fields, and `running_digest` is
# the SHA-1 of the payload up to the end of that row's `data`. `payload_bytes` is the size stored
# in this record, while `payload_digest` covers the full payload, even for revisit records.
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "content_type": pa.string(),
        "http_headers": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "running_digest": pa.string(),
    }
)

# Maps plain-text fields to WARC header names. X-Page-ID is an extension specific to this library.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "page_id": "X-Page-ID",
    "content_type": "Content-Type",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(0x20, 0x7F)))
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 24


def write_record(
    sink: BinaryIO, first: Chunk, remaining: Iterator[Chunk], level: int
) -> None:
    """Write one record as a gzip member, consuming its subsequent chunks from ``remaining``.

    Raises:
        ValueError: The chunks do not match the payload declared by the record.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    digest = hashlib.sha1()
    sink.write(
        compressor.compress(_serialize_header(first) + (first["http_headers"] or b""))
    )
    chunk, written = first, 0
    while chunk and chunk["record_id"] == first["record_id"]:
        digest.update(chunk["data"])
        written += len(chunk["data"])
        sink.write(compressor.compress(chunk["data"]))
        chunk = None if chunk["is_last"] else next(remaining, None)
    if (
        chunk
        or written != first["payload_bytes"]
        or not _digest_matches(first, digest.hexdigest())
    ):
        raise ValueError(
            f"Record {first['record_id']} has missing, altered or misplaced chunks"
        )
    sink.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's chunks from a plain or gzipped archive.

    A record with an empty payload yields a single chunk.

    Raises:
        ValueError: A record is malformed, is truncated or does not match its digest.
    """
    stream = io.BufferedReader(source)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"))
    while version := stream.readline(_MAX_HEADER_BYTES):
        if version.strip():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"Expected a record but found {version[:40]!r}")
            yield from _read_payload(stream, _read_fields(stream), chunk_bytes)


def _serialize_header(record: Chunk) -> bytes:
    headers = {name: record[field] for field, name in _HEADERS.items()}
    if record["url"]:
        headers[_HEADERS["url"]] = record["url"].replace(" ", "%20")
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE
    if record["payload_digest"]:
        digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
        headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    headers["Content-Length"] = (
        len(record["http_headers"] or b"") + record["payload_bytes"]
    )
    # Percent-encode values so that an embedded line break cannot inject another header.
    lines = (
        f"{name}: {quote(str(v), _PRINTABLE)}"
        for name, v in headers.items()
        if v is not None
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _read_fields(stream: BinaryIO) -> dict[str, Any]:
    """Parse a record's header fields, leaving the stream at the start of the payload."""
    headers = dict(_parse_headers(_read_header_lines(stream, _MAX_HEADER_BYTES)))
    if not headers.get("content-length", "").isdigit():
        raise ValueError("A record has no valid Content-Length")
    record = {field: headers.get(name.lower()) for field, name in _HEADERS.items()}
    length = int(headers["content-length"])
    http_headers = b""
    if (record["content_type"] or "").lower().startswith("application/http"):
        http_headers = b"".join(
            _read_header_lines(stream, min(length, _MAX_HEADER_BYTES))
        )
    return record | {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "http_headers": http_headers,
        "payload_bytes": length - len(http_headers),
        "payload_digest": _parse_sha1(headers.get("warc-payload-digest", "")),
    }


def _read_payload(
    stream: BinaryIO, record: dict[str, Any], chunk_bytes: int
) -> Iterator[Chunk]:
    size = record["payload_bytes"]
    digest = hashlib.sha1()
    for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
        read_size = min(chunk_bytes, size - offset)
        is_last = offset + chunk_bytes >= size
        data = stream.read(read_size)
        digest.update(data)
        if (
            len(data) < read_size
            or is_last
            and not _digest_matches(record, digest.hexdigest())
        ):
            raise ValueError(
                f"Record {record['record_id']} is cut off or differs from its digest"
            )
        yield record | {
            "chunk_no": chunk_no,
            "is_last": is_last,
            "data": data,
            "running_digest": digest.hexdigest(),
        }


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most ``limit`` bytes."""
    while line := stream.readline(limit):
        yield line
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            return


def _parse_headers(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    headers: list[tuple[str, str]] = []
    for line in (line.decode(errors="replace") for line in lines):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}".strip()))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip().lower(), value.strip()))
    return headers


def _parse_sha1(header_value: str) -> str | None:
    algorithm, _, digest = header_value.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        digest.lower()
        if len(digest) == 40
        else base64.b32decode(digest, casefold=True).hex()
    )


def _digest_matches(record: Chunk, digest: str) -> bool:
    return record["record_type"] == "revisit" or record["payload_digest"] in (
        None,
        digest,
    )
