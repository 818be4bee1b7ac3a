"""Encode and parse WARC records (ISO 28500): a version line, named headers and a block of declared length."""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_RECORD_END = 2 * _LINE_END
_MAX_LINE_BYTES = 1 << 20
_INFLATE_STEP = 1 << 10
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the conventional `sl` extra field, which holds the member's compressed and uncompressed sizes.
_SIZED_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_MEMBER_SIZES_STRUCT = struct.Struct("<II")


class CorruptArchiveError(ValueError):
    """Raised when a file violates the WARC format or is truncated mid-record."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header cannot hold a line break")
    return "\r\n".join(lines).encode() + _RECORD_END + block + _RECORD_END


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, which readers can skip without decompressing."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    member_size = (
        len(_SIZED_MEMBER_HEADER)
        + _MEMBER_SIZES_STRUCT.size
        + len(deflated)
        + _MEMBER_SIZES_STRUCT.size
    )
    return (
        _SIZED_MEMBER_HEADER
        + _MEMBER_SIZES_STRUCT.pack(member_size, len(record))
        + deflated
        + _MEMBER_SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    )


class _PlainStream(io.BufferedReader):
    def skip(self, num_bytes: int) -> None:
        self.seek(num_bytes - 1, io.SEEK_CUR)
        if not self.read(1):
            raise CorruptArchiveError("a record is cut short")


class _GzipStream:
    """A stream that lazily decompresses concatenated gzip members."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = None
        self._ready = b""
        self._member_end = self._left_in_member = 0

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(len(_SIZED_MEMBER_HEADER) + _MEMBER_SIZES_STRUCT.size)
        self._file.seek(start)
        has_sizes = (
            header[10 : -_MEMBER_SIZES_STRUCT.size] == _SIZED_MEMBER_HEADER[10:]
            and header[3] & _SIZED_MEMBER_HEADER[3]
        )
        member_size, self._left_in_member = (
            _MEMBER_SIZES_STRUCT.unpack(header[-_MEMBER_SIZES_STRUCT.size :])
            if has_sizes
            else (0, -1)
        )
        self._member_end, self._inflater = start + member_size, (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        )
        return bool(header)

    def _inflate(self, max_bytes: int) -> bytes:
        """Return up to `max_bytes` more decompressed bytes. The result is empty only at EOF."""
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(max_bytes, _MAX_LINE_BYTES) + _INFLATE_STEP
            )
            content = self._inflater.decompress(compressed, max_bytes)
            self._left_in_member -= len(content)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not compressed and not content:
                raise CorruptArchiveError("a gzip member is cut short")
            if content:
                return content
        return b""

    def readline(self, limit: int) -> bytes:
        while (
            b"\n" not in self._ready
            and len(self._ready) < limit
            and (chunk := self._inflate(_INFLATE_STEP))
        ):
            self._ready += chunk
        line, newline, self._ready = self._ready.partition(b"\n")
        return line + newline

    def read(self, num_bytes: int) -> bytes:
        content, self._ready = (
            bytearray(self._ready[:num_bytes]),
            self._ready[num_bytes:],
        )
        while len(content) < num_bytes and (
            chunk := self._inflate(num_bytes - len(content))
        ):
            content += chunk
        return bytes(content)

    def skip(self, num_bytes: int) -> None:
        if self._inflater and 0 <= self._left_in_member == num_bytes - len(self._ready):
            self._file.seek(self._member_end - 1)
            self._inflater, self._ready, num_bytes = (
                None,
                b"",
                1 - len(self._file.read(1)),
            )
        while num_bytes:
            if not (skipped := self.read(min(num_bytes, _MAX_LINE_BYTES))):
                raise CorruptArchiveError("a record is cut short")
            num_bytes -= len(skipped)


class RecordReader:
    """Iterates over the record headers of a plain or gzipped file, skipping any block that is not requested."""

    def __init__(self, file: BinaryIO):
        plain_stream = _PlainStream(file, 1 << 20)
        self._stream = (
            _GzipStream(plain_stream)
            if plain_stream.peek(2).startswith(_GZIP_MAGIC)
            else plain_stream
        )
        self._unread = 0

    def _line(self) -> str | None:
        line = self._stream.readline(_MAX_LINE_BYTES)
        return line.decode(errors="replace").rstrip("\r\n") if line else None

    def _headers(self) -> dict[str, str]:
        """Parse a record's headers, lowercasing names and joining the values of repeated headers with commas."""
        headers, name = {}, None
        while line := self._line():
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name, value = name.lower(), value.strip(" \t")
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        if line is None or not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(
                "a record's headers are cut short or state no length"
            )
        return headers

    def __iter__(self) -> Iterator[dict[str, str]]:
        while (line := self._line()) is not None:
            if line.startswith("WARC/"):
                headers = self._headers()
                self._unread = int(headers["content-length"]) + len(_RECORD_END)
                yield headers
                if self._unread:
                    self._stream.skip(self._unread)
            elif line:
                raise CorruptArchiveError(f"a record begins with {line[:40]!r}")

    def block(self) -> bytes:
        """Read the content block of the current record."""
        content = self._stream.read(self._unread)
        if len(content) < self._unread:
            raise CorruptArchiveError("a record is cut short")
        self._unread = 0
        return content[: -len(_RECORD_END)]


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw, undecoded body."""
    head, _, body = block.partition(_RECORD_END)
    return head.decode(errors="replace"), body


def join_http(head: str | None, body: bytes | None) -> bytes:
    return (b"" if head is None else head.encode() + _RECORD_END) + (body or b"")
