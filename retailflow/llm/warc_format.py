"""Encode WARC records (ISO 28500) as gzip members and read them back by byte range."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 8 * 1024
_WINDOW_BYTES = 1024 * 1024
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A decoded WARC record: headers keyed by lowercase name, content block and end offset."""

    headers: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


class ArchiveReader:
    """Random-access reader for the gzip members of an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window_start, self._window = 0, b""

    def records(self, start: int, end: int) -> Iterator[tuple[int, Record | None]]:
        """Yield (offset, record) for each member starting in the range, with None if corrupt.

        Each record is returned by exactly one range, regardless of how the file is split.
        """
        offset = self._find_member(start, end) if start else 0
        # The next split cannot confirm records just before corrupt data, so read past `end` for them.
        while offset < self._size and (offset < end or not self._is_confirmed(offset)):
            record = self._decode(offset)
            yield offset, record
            offset = record.end if record else self._find_member(offset + 1, end)

    def _find_member(self, start: int, end: int) -> int:
        """Return the offset of the first confirmed member in the range, or the file size if none."""
        for chunk_start in range(start, min(end, self._size), _READ_CHUNK_BYTES):
            data = self._read(
                chunk_start,
                min(_READ_CHUNK_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            magic_index = -1
            while (magic_index := data.find(_GZIP_MAGIC, magic_index + 1)) >= 0:
                if self._is_confirmed(chunk_start + magic_index):
                    return chunk_start + magic_index
        return self._size

    def _is_confirmed(self, offset: int) -> bool:
        """Check that valid members run from the offset for more than one stored block, or to EOF.

        This rules out false boundaries. An archive nested in a payload is incompressible, so its
        members appear verbatim in the file, but only up to the end of a stored block.
        """
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            record = self._decode(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _decode(self, offset: int) -> Record | None:
        """Decode the record at the offset. Return None on a bad checksum, version line or length."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _READ_CHUNK_BYTES)
            offset += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(data[:5]):
                return None
        header_bytes, _, body = bytes(data).partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or len(body) < int(length)
            or body[int(length) :].strip()
        ):
            return None
        return Record(
            headers, body[: int(length)], offset - len(decompressor.unused_data)
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        start = offset - self._window_start
        if start < 0 or start + num_bytes > len(self._window):
            self._window = self._file.read_at(
                min(_WINDOW_BYTES, self._size - offset), offset
            )
            self._window_start, start = offset, 0
        return self._window[start : start + num_bytes]
