"""Locate the members of a ZIP file using a few range reads. Struct layouts follow the ZIP specification."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_END = struct.Struct("<4s8xIIH")
_END_SIGNATURE = b"PK\x05\x06"
_ZIP64_LOCATOR = struct.Struct("<4s4xQ4x")
_ZIP64_LOCATOR_SIGNATURE = b"PK\x06\x07"
_ZIP64_END = struct.Struct("<4s36xQQ")
_ZIP64_END_SIGNATURE = b"PK\x06\x06"
_CENTRAL_HEADER = struct.Struct("<4s4xHH8xIIHHH8xI")
_CENTRAL_SIGNATURE = b"PK\x01\x02"
_LOCAL_HEADER = struct.Struct("<4s22xHH")
_LOCAL_SIGNATURE = b"PK\x03\x04"
_EXTRA_HEADER = struct.Struct("<HH")
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_UTF8_FLAG = 0x800

_READ_BLOCK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when a package or record is corrupt or does not support range reads."""


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive, occupying ``size`` bytes starting at ``offset`` and compressed with ``method``."""

    name: str
    method: int
    offset: int
    size: int


def _fields(
    layout: struct.Struct, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) - offset < layout.size or not data.startswith(signature, offset):
        raise ArchiveError(
            f"a ZIP header with the signature {signature!r} is missing or cut off"
        )
    return layout.unpack_from(data, offset)[1:]


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    search_end = max(len(tail) - _END.size + len(_END_SIGNATURE), 0)
    while (position := tail.rfind(_END_SIGNATURE, 0, search_end)) >= 0:
        size, offset, comment_size = _fields(_END, _END_SIGNATURE, tail, position)
        # The signature can also appear inside the archive comment. The real record's comment ends exactly at EOF.
        if position + _END.size + comment_size == len(tail):
            locator = tail[max(position - _ZIP64_LOCATOR.size, 0) : position]
            if not locator.startswith(_ZIP64_LOCATOR_SIGNATURE):
                return size, offset
            (zip64_end_offset,) = _fields(
                _ZIP64_LOCATOR, _ZIP64_LOCATOR_SIGNATURE, locator
            )
            return _fields(
                _ZIP64_END,
                _ZIP64_END_SIGNATURE,
                file.read_at(_ZIP64_END.size, zip64_end_offset),
            )
        search_end = position
    raise ArchiveError("there is no ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only the overflowed ones."""
    while len(extra) >= _EXTRA_HEADER.size:
        header_id, size = _EXTRA_HEADER.unpack_from(extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(
                    f"<{values.count(_ZIP64_SENTINEL)}Q", extra, _EXTRA_HEADER.size
                )
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[_EXTRA_HEADER.size + size :]
    return values


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory, reading only the directory and their local headers."""
    directory = file.read_at(*_locate_central_directory(file))
    position = 0
    while position < len(directory):
        entry = _fields(_CENTRAL_HEADER, _CENTRAL_SIGNATURE, directory, position)
        flags, method, size, uncompressed_size, *lengths, header_offset = entry
        name_start = position + _CENTRAL_HEADER.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset],
            directory[extra_start : extra_start + lengths[1]],
        )
        local_lengths = _fields(
            _LOCAL_HEADER,
            _LOCAL_SIGNATURE,
            file.read_at(_LOCAL_HEADER.size, header_offset),
        )
        yield ZipMember(
            name, method, header_offset + _LOCAL_HEADER.size + sum(local_lengths), size
        )
        position = name_start + sum(lengths)


def _inflate(blocks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's non-empty lines, reading one block at a time. ``.gz`` members are decompressed on the fly."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    end = member.offset + member.size
    blocks = (
        file.read_at(min(_READ_BLOCK_BYTES, end - start), start)
        for start in range(member.offset, end, _READ_BLOCK_BYTES)
    )
    if member.method == DEFLATED:
        blocks = _inflate(blocks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        blocks = _inflate(blocks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from filter(None, lines)
    yield from filter(None, [partial_line])
