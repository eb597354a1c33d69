"""List the members of a ZIP or ZIP64 file using a few range reads."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, position: int = 0) -> tuple:
        if not data.startswith(self.signature, position) or position + self.size > len(
            data
        ):
            raise ValueError(f"a ZIP record {self.signature!r} is damaged or missing")
        return struct.unpack_from(self.fields, data, position)


# Record layouts from the ZIP spec (APPNOTE): signature and struct format of the fields used here.
_END = _RecordLayout(b"PK\x05\x06", "<10xHLLH")
_END64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_END64 = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xLLHHH8xL")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_EXTRA_FIELD = _RecordLayout(b"", "<HH")
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive, with its compression method, data offset and compressed size."""

    name: str
    method: int
    offset: int
    size: int

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Read the member in bounded chunks and yield its decompressed content."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is compressed by the unsupported method {self.method}"
            )
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        end = self.offset + self.size
        for start in range(self.offset, end, _CHUNK_BYTES):
            chunk = read_range(file, start, min(_CHUNK_BYTES, end - start))
            yield chunk if self.method == STORED else decompressor.decompress(chunk)


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes at `offset`. Raise ValueError if the range is out of bounds."""
    if offset < 0 or offset + size > file.size():
        raise ValueError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory's members. Raise ValueError for a corrupt or encrypted file."""
    num_entries, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    position = 0
    for _ in range(num_entries):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, position)
        )
        name_start = position + _DIRECTORY_ENTRY.size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        # Read the local header, because its extra field may differ from the central directory's.
        fixed_size = _LOCAL_HEADER.size
        variable_size = sum(
            _LOCAL_HEADER.unpack(read_range(file, header_offset, fixed_size))
        )
        yield Member(
            name, method, header_offset + fixed_size + variable_size, compressed_size
        )
        position = name_start + sum(lengths)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    locator_size = _END64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    eocd_pos = len(tail) - _END.size + 1
    # The end of central directory (EOCD) signature can also occur in the archive comment, so only
    # accept a record whose comment ends at EOF.
    while (
        eocd_pos := tail.rfind(
            _END.signature, 0, max(eocd_pos + len(_END.signature) - 1, 0)
        )
    ) >= 0:
        *directory_info, comment_length = _END.unpack(tail, eocd_pos)
        if eocd_pos + _END.size + comment_length != len(tail):
            continue
        if eocd_pos < locator_size or not tail.startswith(
            _END64_LOCATOR.signature, eocd_pos - locator_size
        ):
            return tuple(directory_info)
        (offset,) = _END64_LOCATOR.unpack(tail, eocd_pos - locator_size)
        return _END64.unpack(read_range(file, offset, _END64.size))
    raise ValueError("no ZIP directory at the end of the file")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field, in order."""
    position = 0
    while _SEE_ZIP64 in values and position + _EXTRA_FIELD.size <= len(extra):
        header_id, size = _EXTRA_FIELD.unpack(extra, position)
        position += _EXTRA_FIELD.size
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, position)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        position += size
    return values
