"""Serialize WARC 1.1 records, one per gzip member, and read the records that start in a byte range of a file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
READ_BYTES = 16 * 1024

# Deflate may store a payload uncompressed, and that payload may itself be an archive. A stored block holds at most
# this many bytes, so a longer run of contiguous members cannot be nested inside another member.
MAX_STORED_BLOCK_BYTES = 65535


class Record(NamedTuple):
    """A WARC record with lowercase header names. ``start`` and ``end`` are the file offsets of its gzip member."""

    headers: dict[str, str]
    block: bytes
    start: int
    end: int


class CorruptArchiveError(ValueError):
    """Raised when a file contains anything other than complete, gzipped WARC records."""


def gzip_member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, level, GZIP_WBITS
    )


def iter_records(file: pa.NativeFile, start: int, end: int) -> Iterator[Record]:
    """Yield the records whose gzip members start in ``[start, end)``. The last one may extend well past ``end``.

    Ranges that partition a file yield each record exactly once. Corruption always raises in at least one range.
    """
    position = (
        0
        if start == 0
        else next(
            (
                offset
                for offset in _find_magic_offsets(file, start, end)
                if _starts_record_chain(file, offset)
            ),
            end,
        )
    )
    if position >= end:
        return
    while position < end:
        record = _read_record_at(file, position)
        if record is None:
            raise CorruptArchiveError(f"No WARC record at byte {position}")
        yield record
        position = record.end
    if not _starts_record_chain(file, position):
        raise CorruptArchiveError(
            f"The records that follow byte {position} are not whole"
        )


def _find_magic_offsets(file: pa.NativeFile, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, READ_BYTES):
        chunk = file.read_at(
            min(READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1, chunk_start
        )
        yield from (
            chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
        )


def _starts_record_chain(file: pa.NativeFile, position: int) -> bool:
    """Return whether contiguous valid records run from ``position`` to EOF or past the maximum stored block size."""
    limit = min(position + MAX_STORED_BLOCK_BYTES + 1, file.size())
    while position < limit and (record := _read_record_at(file, position)):
        position = record.end
    return position >= limit


def _read_record_at(file: pa.NativeFile, start: int) -> Record | None:
    """Read the record at ``start``. Return None unless its gzip checksum, WARC headers and content length are valid."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = bytearray()
    position = start
    while not decompressor.eof:
        compressed = file.read_at(READ_BYTES, position)
        position += len(compressed)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not b"WARC/".startswith(content[:5]):
            return None
    raw_headers, _, body = bytes(content).partition(BLANK_LINE)
    if not VERSION_PATTERN.match(raw_headers):
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
        return None
    return Record(
        headers, body[: int(length)], start, position - len(decompressor.unused_data)
    )
