"""Read and decompress an archive file, or a byte range of it, using bounded buffers."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

BLOCK_BYTES = 4 * 2**20
READ_BYTES = 2**13
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Hadoop URI schemes that have a different name in Arrow.
SCHEME_ALIASES = {"s3a": "s3"}


class DecompressedFile:
    """Expose a plain or gzipped file as a sequence of streams, split at corrupt gzip members.

    Splitting stops a truncated record from consuming the records after it. Once the file is fully
    read, `size` is the decompressed byte count and `breaks_off` is true if EOF fell inside a member.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self.size = 0
        self.breaks_off = False

    def __iter__(self) -> Iterator[BinaryIO]:
        groups = groupby(self._counted(), lambda chunk: chunk is None)
        return (
            io.BufferedReader(_ChunkReader(chunks), 2**16)
            for is_corrupt, chunks in groups
            if not is_corrupt
        )

    def _counted(self) -> Iterator[bytes | None]:
        raw_chunks = iter(partial(self._file.read, BLOCK_BYTES), b"")
        for chunk in self._inflated() if is_gzipped(self._file) else raw_chunks:
            self.size += len(chunk or b"")
            yield chunk

    def _inflated(self) -> Iterator[bytes | None]:
        """Yield decompressed chunks. On a corrupt member, yield None and resume at the next one."""
        while (start := _seek_next_member(self._file)) is not None:
            decompressor = zlib.decompressobj(GZIP_WBITS)
            with suppress(zlib.error):
                while not decompressor.eof and (
                    compressed := self._file.read(READ_BYTES)
                ):
                    yield decompressor.decompress(compressed)
                self.breaks_off |= not decompressor.eof
            if decompressor.eof:
                self._file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
            else:
                yield None
                self._file.seek(start + 1)


def can_open(path: str) -> bool:
    """Return whether Arrow can access a Hadoop path, which tasks require for range reads."""
    try:
        fs, fs_path = _resolve_path(path)
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


@contextmanager
def open_range(path: str, start: int, end: int) -> Iterator[BinaryIO]:
    """Open the byte range `[start, end)` as a standalone file object."""
    fs, fs_path = _resolve_path(path)
    with fs.open_input_file(fs_path) as file:
        yield io.BufferedReader(_RangeReader(file, start, end), BLOCK_BYTES)


def is_gzipped(file: BinaryIO) -> bool:
    """Return whether a file starts with the gzip magic bytes. It must be positioned at offset 0."""
    magic = file.read(len(GZIP_MAGIC))
    file.seek(0)
    return magic == GZIP_MAGIC


def iter_candidate_offsets(
    file: BinaryIO, gzipped: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield each offset at which reading could start, with the first decompressed line there."""
    if not gzipped:
        while file.readline(BLOCK_BYTES):
            start = file.tell()
            yield start, file.readline(READ_BYTES)
            file.seek(start)
    while gzipped and (start := _seek_next_member(file)) is not None:
        with suppress(zlib.error):
            prefix = zlib.decompressobj(GZIP_WBITS).decompress(
                file.read(READ_BYTES), READ_BYTES
            )
            yield start, io.BytesIO(prefix).readline()
        file.seek(start + 1)


def read_block(stream: BinaryIO, size: int) -> bytes:
    """Read up to `size` bytes without preallocating, since a declared size may be wrong."""
    chunks = []
    while size and (chunk := stream.read(min(size, BLOCK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def iter_lines(stream: BinaryIO) -> Iterator[bytes]:
    """Yield lines, splitting any longer than `BLOCK_BYTES` into chunks."""
    return iter(partial(stream.readline, BLOCK_BYTES), b"")


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    scheme, host, file_path = re.fullmatch(r"([^:]+):(?://([^/]*))?(/.*)", path).groups(
        ""
    )
    return FileSystem.from_uri(
        f"{SCHEME_ALIASES.get(scheme, scheme)}://{host}{quote(file_path)}"
    )


def _seek_next_member(file: BinaryIO) -> int | None:
    """Seek to the next occurrence of the gzip magic bytes and return its offset, or None at EOF."""
    while len(chunk := file.read(READ_BYTES)) >= len(GZIP_MAGIC):
        if (index := chunk.find(GZIP_MAGIC)) >= 0:
            return file.seek(index - len(chunk), io.SEEK_CUR)
        file.seek(1 - len(GZIP_MAGIC), io.SEEK_CUR)
    return None


class _RangeReader(io.RawIOBase):
    """A seekable stream over a byte range of a file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._size = end - start
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = (0, self._place, self._size)[whence] + offset
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        size = min(len(buffer), self._size - self._place)
        data = self._file.read_at(size, self._start + self._place) if size > 0 else b""
        buffer[: len(data)], self._place = data, self._place + len(data)
        return len(data)


class _ChunkReader(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size
