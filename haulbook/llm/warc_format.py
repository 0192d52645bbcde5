"""Streaming compression and parsing of WARC records (ISO 28500), one payload chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class MalformedArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the running payload size and base32 SHA-1 including this chunk."""

    record_id: str | None
    chunk_number: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    headers: dict[str, str]
    http_head: bytes


def compress_records(
    chunks: Iterable[tuple[int, bool, bytes]], compression_level: int
) -> Iterator[tuple[bytes, bool]]:
    """Compress each record as one gzip member, given ordered ``(chunk_number, is_last, data)`` tuples.

    Yields compressed bytes, and whether they end a record.
    """
    expected_number = 0
    for chunk_number, is_last, data in chunks:
        if chunk_number != expected_number:
            raise ValueError(
                "the chunks of a record must follow each other in one partition"
            )
        if chunk_number == 0:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
        yield compressor.compress(data) + (
            compressor.compress(RECORD_END) + compressor.flush() if is_last else b""
        ), is_last
        expected_number = 0 if is_last else chunk_number + 1
    if expected_number:
        raise ValueError("a record lacks its last chunk")


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of each record in an uncompressed stream. An empty payload yields one empty chunk."""
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(f"a record starts with {version[:20]!r}")
        headers = _parse_header_fields(_read_header(stream, MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise MalformedArchiveError("a record has no valid Content-Length")
        size = int(headers["content-length"])
        http_head = b""
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = _read_header(stream, min(size, MAX_HEADER_BYTES))
            size -= len(http_head)

        hasher = hashlib.sha1(usedforsecurity=False)
        bytes_read = 0
        for chunk_number in count():
            data = stream.read(read_size := min(chunk_bytes, size - bytes_read))
            if len(data) < read_size:
                raise MalformedArchiveError("the archive ends inside a record")
            hasher.update(data)
            bytes_read += len(data)
            digest = base64.b32encode(hasher.digest()).decode()
            yield Chunk(
                headers.get("warc-record-id"),
                chunk_number,
                bytes_read == size,
                data,
                bytes_read,
                digest,
                headers,
                http_head,
            )
            if bytes_read == size:
                break


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n") if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
