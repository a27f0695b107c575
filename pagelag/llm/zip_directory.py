"""List and read the members of a ZIP or ZIP64 file using only byte-range reads."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and struct layouts of the ZIP records. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<4sHH2xHIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<4s12xII8xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

READ_BUFFER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class ZipMember(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_bytes: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory."""
    n_members, n_bytes, offset = _locate_directory(file)
    directory = open_range(file, offset, n_bytes)
    for _ in range(n_members):
        (
            flags,
            method,
            stored_bytes,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack(directory, _CENTRAL_HEADER)
        name = directory.read(name_len).decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, stored_bytes, header_offset = _apply_zip64_extra(
            [size, stored_bytes, header_offset], directory.read(extra_len)
        )
        directory.read(comment_len)
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        yield ZipMember(name, method, header_offset, stored_bytes)


def open_member(
    file: pa.NativeFile, member: ZipMember, offset: int = 0, length: int | None = None
) -> io.BufferedReader:
    """Stream a whole member, or ``length`` bytes from ``offset`` of an uncompressed member."""
    length = member.stored_bytes if length is None else length
    if not 0 <= offset <= offset + length <= member.stored_bytes:
        raise CorruptArchiveError(
            f"{length} bytes at {offset} lie outside {member.name}"
        )
    header_bytes = _record_size(_LOCAL_HEADER)
    name_len, extra_len = _unpack(
        open_range(file, member.header_offset, header_bytes), _LOCAL_HEADER
    )
    stream = open_range(
        file,
        member.header_offset + header_bytes + name_len + extra_len + offset,
        length,
    )
    if member.method == STORED:
        return stream
    if member.method == DEFLATED and length == member.stored_bytes:
        return io.BufferedReader(_ChunkStream(_inflate(stream)))
    raise CorruptArchiveError(
        f"{member.name} is compressed with method {member.method}, which cannot be read in ranges"
    )


def open_range(file: pa.NativeFile, offset: int, length: int) -> io.BufferedReader:
    starts = range(offset, offset + length, READ_BUFFER_BYTES)
    return io.BufferedReader(
        _ChunkStream(
            file.read_at(min(READ_BUFFER_BYTES, starts.stop - start), start)
            for start in starts
        )
    )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's member count, size and offset, using the ZIP64 EOCD record if present."""
    signature, layout = _EOCD
    locator_bytes = _record_size(_ZIP64_EOCD_LOCATOR)
    tail_len = min(
        file.size(), locator_bytes + _record_size(_EOCD) + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    # The archive comment may also contain the signature. The real EOCD's comment length matches the remaining bytes.
    eocd_pos = tail.rfind(
        signature, 0, max(0, tail_len - _record_size(_EOCD) + len(signature))
    )
    while (
        eocd_pos >= 0
        and eocd_pos
        + _record_size(_EOCD)
        + struct.unpack_from(layout, tail, eocd_pos)[-1]
        != tail_len
    ):
        eocd_pos = tail.rfind(signature, 0, eocd_pos)
    if eocd_pos < 0:
        raise CorruptArchiveError("it has no ZIP directory")
    _, disk, first_disk, *directory, _ = struct.unpack_from(layout, tail, eocd_pos)
    if eocd_pos >= locator_bytes and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], eocd_pos - locator_bytes
    ):
        (eocd64_offset,) = _unpack(
            io.BytesIO(tail[eocd_pos - locator_bytes : eocd_pos]), _ZIP64_EOCD_LOCATOR
        )
        disk, first_disk, *directory = _unpack(
            open_range(file, eocd64_offset, _record_size(_ZIP64_EOCD)), _ZIP64_EOCD
        )
    if disk or first_disk:
        raise CorruptArchiveError("it spans several disks")
    return tuple(directory)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit fields, in order, with their 64-bit values from the ZIP64 extra field."""
    values64, position = [], 0
    while position + 4 <= len(extra):
        header_id, n_bytes = struct.unpack_from("<HH", extra, position)
        if header_id == _ZIP64_EXTRA:
            values64 = list(
                struct.unpack_from(
                    f"<{min(n_bytes, len(extra) - position - 4) // 8}Q",
                    extra,
                    position + 4,
                )
            )
        position += 4 + n_bytes
    if len(values64) < values.count(_SEE_ZIP64):
        raise CorruptArchiveError("a ZIP64 field is missing")
    return [values64.pop(0) if value == _SEE_ZIP64 else value for value in values]


def _record_size(record: tuple[bytes, str]) -> int:
    return struct.calcsize(record[1])


def _unpack(stream: io.BufferedIOBase, record: tuple[bytes, str]) -> tuple:
    signature, layout = record
    data = stream.read(_record_size(record))
    if len(data) < _record_size(record) or not data.startswith(signature):
        raise CorruptArchiveError(f"expected the ZIP record {signature!r}")
    return struct.unpack(layout, data)[1:]


def _inflate(stream: io.BufferedReader) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    while not decompressor.eof:
        data = decompressor.unconsumed_tail or stream.read(READ_BUFFER_BYTES)
        chunk = decompressor.decompress(data, READ_BUFFER_BYTES)
        if not (data or chunk or decompressor.eof):
            raise CorruptArchiveError("a deflated member is cut short")
        yield chunk


class _ChunkStream(io.RawIOBase):
    """A readable stream backed by a lazy iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._current = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._current = self._current or memoryview(next(self._pieces, b""))
        n = min(len(buffer), len(self._current))
        buffer[:n], self._current = self._current[:n], self._current[n:]
        return n
