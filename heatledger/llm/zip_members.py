"""Locate the members of a ZIP or ZIP64 archive using range reads, following PKWARE's APPNOTE.TXT."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_WINDOW, DEFLATE_WINDOW = 31, -15

# Signature and struct format of each record type. Unused fields are skipped as padding.
_EOCD = (b"PK\x05\x06", "<4sH4xHIIH")
_ZIP64_LOCATOR = (b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_EOCD = (b"PK\x06\x06", "<4s12xI12xQQQ")
_CENTRAL_DIRECTORY_HEADER = (b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = (b"PK\x03\x04", "<4s22xHH")

_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature incompatible with range reads."""


@dataclass(frozen=True)
class Member:
    """A ZIP archive entry: ``size`` bytes starting at ``offset``, compressed with ``method``."""

    name: str
    method: int
    offset: int
    size: int

    def content(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the uncompressed content in chunks of bounded size."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(f"{self.name} uses compression method {self.method}")
        starts = range(0, self.size, _CHUNK_BYTES)
        chunks = (
            file.read_at(min(_CHUNK_BYTES, self.size - start), self.offset + start)
            for start in starts
        )
        return (
            chunks
            if self.method == STORED
            else decompress_chunks(chunks, DEFLATE_WINDOW)
        )


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits)
                if decompressor is None or decompressor.eof
                else decompressor
            )
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ArchiveError("compressed data ends early")


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory, reading only the directory and the local headers."""
    entry_count, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(entry_count):
        fields, pos = _unpack_record(_CENTRAL_DIRECTORY_HEADER, directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = fields
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset), extra
        )
        # The local header's name and extra fields may differ in length from those in the central directory.
        local_lengths, header_size = _unpack_record(
            _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + header_size + sum(local_lengths),
            compressed_size,
        )
        pos += name_len + extra_len + comment_len


def _record_size(record_type: tuple[bytes, str]) -> int:
    return struct.calcsize(record_type[1])


def _unpack_record(
    record_type: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[tuple[int, ...], int]:
    """Return a record's fields and its end offset."""
    signature, struct_format = record_type
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_type
    ):
        raise ArchiveError(f"expected the ZIP record {signature!r}")
    return struct.unpack_from(struct_format, data, offset)[1:], offset + _record_size(
        record_type
    )


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(), _record_size(_ZIP64_LOCATOR) + _record_size(_EOCD) + 0xFFFF
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in a comment. The real EOCD record is the one whose comment ends at EOF.
    pos = max(len(tail) - _record_size(_EOCD) + 1, -3)
    while (pos := tail.rfind(_EOCD[0], 0, pos + 3)) >= 0:
        (disk_number, *directory_info, comment_len), end = _unpack_record(
            _EOCD, tail, pos
        )
        if end + comment_len == len(tail):
            break
    else:
        raise ArchiveError("no ZIP directory found")
    locator_pos = pos - _record_size(_ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (offset,), _ = _unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
        (disk_number, *directory_info), _ = _unpack_record(
            _ZIP64_EOCD, file.read_at(_record_size(_ZIP64_EOCD), offset)
        )
    if disk_number:
        raise ArchiveError("the archive spans several files")
    return tuple(directory_info)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace each 0xFFFFFFFF sentinel with the next 64-bit value from the ZIP64 extra field."""
    if _SEE_ZIP64 not in values:
        return values
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        extra = extra[4 + size :]
    raise ArchiveError("a ZIP64 extra field is missing")
