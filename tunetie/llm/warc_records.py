"""Encode and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes that start a record in uncompressed and compressed archives.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
HTTP_RESPONSE = "application/http; msgtype=response"

_RECORD_TERMINATOR = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"(?:([!-9;-~]+):|[ \t])(.*)\r\n")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 20


class Record(NamedTuple):
    """A record's header `fields` keyed by lowercase name, its content `block`, and end offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def digest(content: bytes) -> str:
    """Return the SHA-1 of `content` in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize one record, compressing it unless `gzip_level` is None.

    Header values must not contain line breaks.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def read_record(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool, skim: bool = False
) -> Record | None:
    """Read the record at `offset`, or return None if no well-formed record starts there.

    Set `skim` when only the successor offset is needed; the block may then be omitted.
    """
    stream.seek(offset)
    if compressed:
        return _read_gzip_member(stream)
    fields = _read_header(stream)
    if not fields:
        return None
    start = stream.tell()
    length = int(fields["content-length"])
    if start + length > file_size:
        return None
    block = b"" if skim else stream.read(length)
    stream.seek(start + length)
    return (
        Record(fields, block, stream.tell())
        if stream.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        else None
    )


def split_http(record: Record) -> tuple[bytes, bytes]:
    """Split a record's block into HTTP header and payload; non-HTTP blocks have an empty header."""
    if not record.fields.get("content-type", "").startswith("application/http"):
        return b"", record.block
    header, _, payload = record.block.partition(_RECORD_TERMINATOR)
    return header, payload


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    if stream.readline(10) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        field = _HEADER_FIELD_PATTERN.fullmatch(line.decode(errors="replace"))
        if field and field[1]:
            name = field[1].lower()
            fields[name] = field[2].strip()
        elif field and name:
            fields[name] += f" {field[2].strip()}"
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _read_gzip_member(stream: BinaryIO) -> Record | None:
    member = _GzipMemberReader(stream)
    reader = io.BufferedReader(member)
    try:
        fields = _read_header(reader)
        if not fields:
            return None
        expected_bytes, body = (
            int(fields["content-length"]) + len(_RECORD_TERMINATOR),
            bytearray(),
        )
        while chunk := reader.read(min(_READ_BYTES, expected_bytes + 1 - len(body))):
            body += chunk
    except (zlib.error, EOFError):
        return None
    if len(body) != expected_bytes or not body.endswith(_RECORD_TERMINATOR):
        return None
    return Record(fields, bytes(body[: -len(_RECORD_TERMINATOR)]), member.end())


class _GzipMemberReader(io.RawIOBase):
    """A reader that decompresses the single gzip member at a stream's current position."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed_chunk = self._inflater.unconsumed_tail or self._stream.read1(
                io.DEFAULT_BUFFER_SIZE
            )
            if content := self._inflater.decompress(compressed_chunk, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if not compressed_chunk:
                raise EOFError
        return 0

    def end(self) -> int:
        return self._stream.tell() - len(self._inflater.unused_data)
