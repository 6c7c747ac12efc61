"""Streaming, chunk-based reader and writer for WARC 1.1 (ISO 28500)."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
LINE_END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**20
_GZIP_WINDOW_BITS = 31


class Chunk(NamedTuple):
    """A payload chunk, with the payload's running size and base32 SHA-1 including this chunk."""

    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool


def read_payload(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[Chunk]:
    """Read the next `length` bytes in chunks. An empty payload yields one empty chunk."""
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError("The archive ends within a record")
        digest.update(data)
        yield Chunk(
            chunk_no, data, end, b32encode(digest.digest()).decode(), end == length
        )


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield each payload chunk with its record's header fields, keyed by lowercase name."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {line[:40]!r}")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record has no valid Content-Length")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _skip_http_headers(stream, length)
        for chunk in read_payload(stream, length, chunk_bytes):
            yield fields, chunk


def write_record(stream: BinaryIO, chunks: Iterable[bytes], level: int) -> None:
    """Write a record's header and payload chunks as one gzip member, so readers can seek to it."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def _skip_http_headers(stream: BinaryIO, length: int) -> int:
    """Skip the HTTP status line and headers in a `length`-byte block and return their size."""
    skipped_bytes = 0
    while line := stream.readline(min(length - skipped_bytes, _MAX_LINE_BYTES)):
        skipped_bytes += len(line)
        if line in (b"\r\n", b"\n"):
            break
    return skipped_bytes
