"""Locate ZIP archive members with a few range reads, following the public ZIP specification (APPNOTE 6.3)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

from tillhouse.errors import DataQualityError

STORED, DEFLATED = 0, 8

# ZIP record types as (signature, layout) pairs. Each layout unpacks only the fields this module needs.
_EOCD = (b"PK\x05\x06", struct.Struct("<10xHIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = (b"PK\x06\x06", struct.Struct("<32xQQQ"))
_CENTRAL_HEADER = (b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<26xHH"))

_MAX_COMMENT_LENGTH = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 0x0001
_ENCRYPTED_FLAG, _UTF8_FLAG = 1 << 0, 1 << 11
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ZipMember:
    """An archive member's ``name``, compression ``method``, content ``crc`` and location in the archive."""

    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Compute the data offset from the local header, whose extra fields may differ from the central header's."""
        header = file.read_at(_LOCAL_HEADER[1].size, self.header_offset)
        return (
            self.header_offset
            + len(header)
            + sum(_unpack_record(_LOCAL_HEADER, header, 0))
        )

    def content(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the uncompressed content in chunks. A CRC mismatch raises an error after the last chunk."""
        start = self.data_offset(file)
        end = start + self.stored_size
        chunks = (
            file.read_at(min(_CHUNK_BYTES, end - offset), offset)
            for offset in range(start, end, _CHUNK_BYTES)
        )
        if self.method not in (STORED, DEFLATED):
            raise DataQualityError(
                f"{self.name} has the unknown compression method {self.method}"
            )
        crc = 0
        for chunk in (
            chunks
            if self.method == STORED
            else decompress_chunks(chunks, -zlib.MAX_WBITS)
        ):
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise DataQualityError(f"{self.name} doesn't match its checksum")


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    members = []
    for _ in range(count):
        header = _unpack_record(_CENTRAL_HEADER, directory, position)
        flags, method, crc, stored_size, uncompressed_size, *lengths, header_offset = (
            header
        )
        name_start = position + _CENTRAL_HEADER[1].size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise DataQualityError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        members.append(
            ZipMember(
                name,
                method,
                crc,
                *_apply_zip64_extra(
                    [uncompressed_size, stored_size, header_offset], extra
                )[1:],
            )
        )
        position = name_start + sum(lengths)
    return members


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in the format selected by zlib's ``wbits`` argument.

    Output chunks stay small regardless of the compression ratio. A corrupt or truncated stream raises an error.
    """
    decompressor = zlib.decompressobj(wbits)
    try:
        for chunk in chunks:
            while chunk:
                if decompressor.eof:
                    decompressor = zlib.decompressobj(wbits)
                yield decompressor.decompress(chunk, _CHUNK_BYTES)
                chunk = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
        yield decompressor.flush()
    except zlib.error as error:
        raise DataQualityError(f"compressed content is damaged: {error}") from error
    if not decompressor.eof:
        raise DataQualityError("compressed content is cut off")


def _unpack_record(
    record_type: tuple[bytes, struct.Struct], data: bytes, position: int
) -> tuple[int, ...]:
    signature, layout = record_type
    if not data.startswith(signature, position) or position + layout.size > len(data):
        raise DataQualityError(f"a ZIP record {signature!r} isn't where it should be")
    return layout.unpack_from(data, position)


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's member count, size and offset."""
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    position = len(tail)
    while (position := tail.rfind(_EOCD[0], 0, position)) >= 0:
        # The signature can also appear in the archive comment. Only the real EOCD record's comment ends at EOF.
        comment_size = len(tail) - position - eocd_size
        if (
            comment_size >= 0
            and _unpack_record(_EOCD, tail, position)[-1] == comment_size
        ):
            break
    else:
        raise DataQualityError("there is no ZIP directory at the end of the file")
    if position >= locator_size and tail.startswith(
        _ZIP64_LOCATOR[0], position - locator_size
    ):
        (offset,) = _unpack_record(_ZIP64_LOCATOR, tail, position - locator_size)
        return _unpack_record(_ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, offset), 0)
    return _unpack_record(_EOCD, tail, position)[:-1]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which lists only overflowed values."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    position = 0
    while overflow_count and position + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, position)
        if field_id == _ZIP64_EXTRA_FIELD_ID and size >= 8 * overflow_count:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += 4 + size
    return values
