"""Convert between a stream of WARC records (ISO 28500) and rows of bounded size.

Neither the reader nor the writer holds more than one payload chunk in memory.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

from firmtree.errors import InputError

# Field names are case-insensitive. Those this package reads are normalized to canonical casing.
_FIELDS = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Target-URI",
    "WARC-Payload-Digest",
    "WARC-Refers-To",
    "WARC-Page-ID",
    "Content-Type",
    "Content-Length",
)
_CANONICAL_FIELD_NAMES = {name.lower(): name for name in _FIELDS}
_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class ArchiveError(InputError):
    """Raised when an archive is corrupt or chunks do not form a valid record."""


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one or more chunks per record, each with the cumulative payload size and SHA-1."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise ArchiveError(f"A record starts with {line[:40]!r}.")


def write_record(
    stream: BinaryIO, first_chunk: dict, chunks: Iterator[dict], level: int
) -> None:
    """Write the record that starts with ``first_chunk`` as a single gzip member.

    Its remaining chunks are consumed from ``chunks``, where they must come next and in order.
    """
    record_id = first_chunk["record_id"]
    headers = dict(first_chunk["headers"])
    fields = [f"{name}: {value}".encode() for name, value in headers.items()]
    if any(b"\r" in field or b"\n" in field for field in fields):
        raise ArchiveError(f"A header of {record_id} holds a line break.")
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    http_head = first_chunk["http_head"] or b""
    stream.write(
        compressor.compress(_LINE_END.join([b"WARC/1.1", *fields, b"", http_head]))
    )
    chunk, size = first_chunk, len(http_head)
    for chunk_no in count():
        if chunk is None or (chunk["record_id"], chunk["chunk_no"]) != (
            record_id,
            chunk_no,
        ):
            raise ArchiveError(
                f"Chunk {chunk_no} of {record_id} is missing or out of order."
            )
        stream.write(compressor.compress(chunk["data"]))
        size += len(chunk["data"])
        if chunk["is_last"]:
            break
        chunk = next(chunks, None)
    if size != _content_length(headers):
        raise ArchiveError(
            f"The chunks of {record_id} do not add up to its Content-Length."
        )
    stream.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_fields(_read_header(stream, _MAX_HEADER_BYTES))
    remaining_bytes = _content_length(headers)
    http_head = None
    if headers.get("Content-Type", "").lower().startswith("application/http"):
        http_head = _read_header(stream, min(remaining_bytes, _MAX_HEADER_BYTES))
        remaining_bytes -= len(http_head)
    digest = hashlib.sha1(usedforsecurity=False)
    total_bytes = remaining_bytes
    for chunk_no in count():
        data = stream.read(min(remaining_bytes, chunk_bytes))
        if remaining_bytes and not data:
            raise ArchiveError(
                f"The archive ends inside {headers.get('WARC-Record-ID')}."
            )
        remaining_bytes -= len(data)
        digest.update(data)
        yield {
            "record_id": headers.get("WARC-Record-ID"),
            "chunk_no": chunk_no,
            "is_last": remaining_bytes == 0,
            "headers": headers,
            "http_head": http_head,
            "data": data,
            "payload_bytes": total_bytes - remaining_bytes,
            "payload_digest": base64.b32encode(digest.digest()).decode(),
        }
        if remaining_bytes == 0:
            return


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, or at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (_LINE_END, b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining repeated fields with commas."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] = f"{fields[name]} {line.strip()}"
        elif line.strip():
            name, _, value = map(str.strip, line.partition(":"))
            name = _CANONICAL_FIELD_NAMES.get(name.lower(), name)
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _content_length(headers: dict[str, str]) -> int:
    length = headers.get("Content-Length", "")
    if not length.isdecimal():
        raise ArchiveError(
            f"{headers.get('WARC-Record-ID')} has no valid Content-Length."
        )
    return int(length)
