"""Encode and scan WARC records (ISO 28500) in plain or gzip-compressed files, reading content blocks lazily."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes so readers can skip it.
_SIZED_MEMBER_HEADER = struct.Struct("<4s6x6sII")
_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)(?:;[^\n]*| *\r?)\n")
_MAX_HEADER_BYTES = 1 << 26


def encode_record(headers: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialise one WARC record, omitting null headers and percent-encoding control characters in header values."""
    fields = (
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(_percent_encode, str(value))}\r\n"
        for name, value in headers
        if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(fields)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member with its size in the header."""
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _SIZED_MEMBER_HEADER.pack(
            _WITH_EXTRA,
            _SKIP_LENGTHS,
            _SIZED_MEMBER_HEADER.size + len(body),
            len(record),
        )
        + body
    )


def scan_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lower-case name, and a function that reads its block.

    Call the function before advancing the iterator. Unrequested blocks are not decoded: they are skipped in plain
    files and in gzip members with a size header, and read and discarded in other gzip data. A corrupt file raises
    ``ValueError``, ``EOFError`` or a decompression error.
    """
    while prefix := file.read(_SIZED_MEMBER_HEADER.size):
        magic, extra, member_size, _ = _SIZED_MEMBER_HEADER.unpack(
            prefix.ljust(_SIZED_MEMBER_HEADER.size)
        )
        if (magic, extra) == (_WITH_EXTRA, _SKIP_LENGTHS):
            yield _open_member(prefix + _read_exactly(file, member_size - len(prefix)))
        else:
            file.seek(-len(prefix), io.SEEK_CUR)
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file, mode="rb")
                if prefix.startswith(_GZIP_MAGIC)
                else file
            )


def split_http(headers: Headers, block: bytes) -> tuple[int | None, bytes]:
    """Return a block's HTTP status, if any, and its payload: the de-chunked body, or the whole block if not HTTP."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    status = _HTTP_STATUS_PATTERN.match(block)
    header_end = _HEADER_END_PATTERN.search(block)
    body = block[header_end.end() :] if header_end else b""
    return status and int(status[1]), (
        _decode_chunked(body)
        if header_end and _CHUNKED_ENCODING_PATTERN.search(block, 0, header_end.end())
        else body
    )


def _percent_encode(match: re.Match) -> str:
    return quote(match[0])


def _parse_headers(raw_headers: bytes) -> Headers:
    version, *fields = (
        _HEADER_FOLD_PATTERN.sub(" ", raw_headers.decode(errors="replace"))
        .strip("\r\n")
        .split("\n")
    )
    headers = {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (field.partition(":") for field in fields)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no WARC record starts with {raw_headers[:40]!r}")
    return headers


def _open_member(member: bytes) -> tuple[Headers, Callable[[], bytes]]:
    decompressor = zlib.decompressobj(wbits=31)
    buffer = decompressor.decompress(member, 1024)
    while not (header_end := _HEADER_END_PATTERN.search(buffer)):
        if not (
            chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
        ):
            raise EOFError("a record ends inside its headers")
        buffer += chunk
    headers = _parse_headers(buffer[: header_end.start()])

    def read_block() -> bytes:
        content = buffer[header_end.end() :] + decompressor.decompress(
            decompressor.unconsumed_tail
        )
        if len(content) < int(headers["content-length"]):
            raise EOFError("a record is shorter than it says")
        return content[: int(headers["content-length"])]

    return headers, read_block


def _scan_stream(stream: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    raw_headers = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(raw_headers)):
        if line.strip(b"\r\n"):
            raw_headers += line
        elif raw_headers:
            headers = _parse_headers(bytes(raw_headers))
            raw_headers = bytearray()
            block_start = stream.tell()
            block_length = int(headers["content-length"])
            yield headers, partial(_read_exactly, stream, block_length)
            stream.seek(block_start + block_length)
            _read_exactly(stream, 1)
    if raw_headers:
        raise EOFError("a record's headers have no end")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) != size:
        raise EOFError("the file ends inside a record")
    return content


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Some crawlers decode it but keep the header; such a body is returned unchanged."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and int(
        size_match[1], 16
    ):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body
