"""Encode and parse WARC (ISO 28500) records, uncompressed or gzipped, with lazy decoding of record blocks.

Unread blocks are skipped with a seek in uncompressed files, and in gzipped files whose members store their length in
the conventional ``sl`` extra field, as those written here do. Otherwise they are decompressed in chunks and discarded.
"""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with no timestamp and a single extra field, ``sl``: the member's compressed and uncompressed lengths.
_SIZED_GZIP_HEADER = struct.Struct("<4s6x6sII")
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_GZIP_TRAILER = struct.Struct("<II")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_HEADER_CHUNK_BYTES = 512
_BLOCK_CHUNK_BYTES = 1 << 20
_COMPRESSED_CHUNK_BYTES = 8 << 10
_MAX_HEADER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, corrupt or not in WARC format."""


class Record(NamedTuple):
    """A WARC record with a parsed header and a lazily read block.

    Attributes:
        offset: Byte offset of the record, or of the gzip member in which it starts.
        headers: Header fields keyed by lowercase name. For duplicate fields, the last value is kept.
        read_block: Decodes the block. Call it at most once, before advancing to the next record.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record and set its ``Content-Length``, optionally compressing it as a separate gzip member."""
    fields = [
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    if any("\n" in field or "\r" in field for field in fields):
        raise ValueError(f"a header must not hold a line break: {fields}")
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *fields, "", ""]).encode(), block, b"\r\n\r\n"]
    )
    if not compress:
        return record
    deflated = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    member_size = _SIZED_GZIP_HEADER.size + len(deflated) + _GZIP_TRAILER.size
    gzip_header = _SIZED_GZIP_HEADER.pack(
        _WITH_EXTRA_FIELD, _SKIP_LENGTHS, member_size, len(record)
    )
    return b"".join(
        [gzip_header, deflated, _GZIP_TRAILER.pack(zlib.crc32(record), len(record))]
    )


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records that start in the byte range ``[start, end)``. ``start`` must be a record boundary."""
    file.seek(start)
    stream = (
        _GzipStream(file, start)
        if file.read(2) == _GZIP_MAGIC
        else _UncompressedStream(file, start)
    )
    while (offset := stream.next_record(end)) is not None:
        headers = _parse_header(stream.read_header(), offset)
        stream.unread = int(headers["content-length"])
        yield Record(offset, headers, stream.read_block)
        stream.skip_block()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the terminating blank line) and its body."""
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _parse_header(header: bytes, offset: int) -> dict[str, str]:
    version, *lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\n")
    pairs = (line.partition(":") for line in lines)
    fields = {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }
    if not version.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise CorruptArchiveError(f"no WARC header with a length at byte {offset}")
    return fields


class _UncompressedStream:
    """Buffered reader for an uncompressed file. ``unread`` is the number of bytes remaining in the current block."""

    def __init__(self, file: BinaryIO, start: int) -> None:
        self._file = file
        self._size = file.seek(0, 2)
        self._buffer = b""
        self.unread = 0
        file.seek(start)

    def next_record(self, end: int) -> int | None:
        """Skip newlines between records and return the next record's offset, or None if none starts before ``end``."""
        while not (remaining := self._buffer.lstrip(b"\r\n")):
            self._buffer = self._more(_HEADER_CHUNK_BYTES, end)
            if not self._buffer:
                return None
        self._buffer = remaining
        return offset if (offset := self._offset()) < end else None

    def read_header(self) -> bytes:
        while not (separator := _BLANK_LINE.search(self._buffer)):
            if len(self._buffer) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError(
                    f"the header at byte {self._offset()} has no end"
                )
            self._buffer += self._needed(
                max(_HEADER_CHUNK_BYTES, len(self._buffer) // 2)
            )
        header, self._buffer = (
            self._buffer[: separator.start()],
            self._buffer[separator.end() :],
        )
        return header

    def read_block(self) -> bytes:
        return b"".join(self._block_pieces())

    def skip_block(self) -> None:
        self._from_buffer()
        if self._file.seek(self.unread, 1) > self._size:
            raise CorruptArchiveError("the file ends inside a record")

    def _block_pieces(self) -> Iterator[bytes]:
        yield self._from_buffer()
        while self.unread:
            chunk = self._needed(min(self.unread, _BLOCK_CHUNK_BYTES))
            self.unread -= len(chunk)
            yield chunk

    def _from_buffer(self) -> bytes:
        chunk, self._buffer = self._buffer[: self.unread], self._buffer[self.unread :]
        self.unread -= len(chunk)
        return chunk

    def _needed(self, max_bytes: int) -> bytes:
        if not (chunk := self._more(max_bytes, self._size)):
            raise CorruptArchiveError("the file ends inside a record")
        return chunk

    def _more(self, max_bytes: int, end: int) -> bytes:
        return self._file.read(max_bytes) if self._file.tell() < end else b""

    def _offset(self) -> int:
        return self._file.tell() - len(self._buffer)


class _GzipStream(_UncompressedStream):
    """Buffered reader for concatenated gzip members, each of which usually contains one record."""

    def __init__(self, file: BinaryIO, start: int) -> None:
        super().__init__(file, start)
        self._inflater = None
        self._member_start = start
        self._member_end = None
        self._left_in_member = 0

    def read_block(self) -> bytes:
        block = super().read_block()
        # Read to the end of the member so that its checksum is verified before the block is used.
        while self._inflater and len(self._buffer) < _HEADER_CHUNK_BYTES:
            self._buffer += self._more(_HEADER_CHUNK_BYTES, end=0)
        return block

    def skip_block(self) -> None:
        self._from_buffer()
        if (
            self._inflater
            and self._member_end
            and 0 <= self._left_in_member - self.unread <= len(b"\r\n\r\n")
        ):
            if self._file.seek(self._member_end) > self._size:
                raise CorruptArchiveError("the file ends inside a record")
            self._inflater = None
        else:
            for _ in self._block_pieces():
                pass

    def _more(self, max_bytes: int, end: int) -> bytes:
        while self._inflater or self._open_member(end):
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _COMPRESSED_CHUNK_BYTES
            )
            try:
                chunk = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"damaged gzip member at byte {self._member_start}: {error}"
                ) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not chunk:
                raise CorruptArchiveError("the file ends inside a record")
            if chunk:
                self._left_in_member -= len(chunk)
                return chunk
        return b""

    def _open_member(self, end: int) -> bool:
        if (start := self._file.tell()) >= min(end, self._size):
            return False
        header = self._file.read(_SIZED_GZIP_HEADER.size).ljust(_SIZED_GZIP_HEADER.size)
        prefix, extra_field, member_size, uncompressed_size = _SIZED_GZIP_HEADER.unpack(
            header
        )
        self._member_end = (
            start + member_size
            if (prefix, extra_field) == (_WITH_EXTRA_FIELD, _SKIP_LENGTHS)
            and member_size
            else None
        )
        self._member_start, self._left_in_member = (
            self._file.seek(start),
            uncompressed_size,
        )
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        return True

    def _offset(self) -> int:
        return self._member_start
