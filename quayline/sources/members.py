"""Executor-side helpers for streaming the members of a single archive."""

import codecs
import gzip
import hashlib
import io
import itertools
import lzma
import re
import struct
import sys
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions the standard library raises for invalid archives. `MemoryError` and `StorageError` are
# excluded because they must fail the task rather than mark the download as corrupt.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

BLOCK_BYTES = 32 * 1024
_READ_BYTES = 1024 * 1024
_FETCH_BYTES = 8 * 1024 * 1024
_FIRST_NON_EMPTY_LINE = re.compile(rb"(?:\r?\n)*+([^\n]*?)(?:\r?\n|\Z)")


class StorageError(Exception):
    """Raised when a storage read fails. Does not imply that the archive is corrupt."""


class Block(NamedTuple):
    """A line-aligned block of an archive member.

    Concatenating blocks in `block_no` order reproduces the member's bytes exactly. Only the last
    block has `byte_count` and `sha256`, which describe the entire member.
    """

    member_name: str
    block_no: int
    first_line_no: int
    header_line: str | None
    holds_header: bool
    content: bytes
    byte_count: int | None = None
    sha256: str | None = None


def open_archive(content: bytes | None, stored_at: str | None = None) -> IO[bytes]:
    """Open a seekable stream over the `stored_at` URI if given, otherwise over `content`."""
    if stored_at is None:
        return io.BytesIO(content)
    # Hadoop URIs leave accented characters unescaped and use the `s3a` scheme for S3.
    uri = re.sub("^s3a:", "s3:", quote(stored_at, safe=":/@%"))
    filesystem, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(
        _StorageFileWrapper(filesystem.open_input_file(path)), _FETCH_BYTES
    )


class _StorageFileWrapper(io.RawIOBase):
    """Wraps read failures in `StorageError` to distinguish them from decompression `OSError`s."""

    def __init__(self, file: IO[bytes]):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def verify(archive: IO[bytes], kind: str) -> dict[str, int]:
    """Read the entire archive and return the size of each regular file by name.

    Duplicate names use the last entry. Raises one of `ARCHIVE_ERRORS` if the archive is truncated,
    has the wrong format or fails a checksum.
    """
    return {name: _drain(stream) for name, stream in _iter_entries(archive, kind)}


def iter_blocks(
    archive: IO[bytes],
    kind: str,
    target_member: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Block]:
    """Split members into blocks, validating them as `verify` does.

    An empty member yields one block. If `target_member` is set, each other member yields only a
    final block with no content.
    """
    last_index_by_name = {
        name: index for index, (name, _) in enumerate(_iter_entries(archive, kind))
    }
    for index, (name, stream) in enumerate(_iter_entries(archive, kind)):
        if last_index_by_name[name] != index:
            _drain(stream)
        elif target_member in (None, name):
            yield from _cut(name, stream, block_bytes)
        else:
            yield Block(name, 0, 1, None, False, b"", _drain(stream))


def success_summary(member_sizes: dict[str, int]) -> dict:
    return {
        "member_count": len(member_sizes),
        "unpacked_bytes": sum(member_sizes.values()),
    }


def error_summary(error: Exception) -> dict:
    return {"fault": f"{type(error).__name__}: {error}"}


def _drain(stream: IO[bytes]) -> int:
    return sum(map(len, iter(lambda: stream.read(_READ_BYTES), b"")))


def _read_block(stream: IO[bytes], block_bytes: int) -> bytes:
    """Read a line-aligned block, extending it if it ends inside a quoted field.

    The extension is capped at roughly `block_bytes` because a quote may never be closed.
    """
    lines = [stream.read(block_bytes) + stream.readline()]
    quote_count, extra_bytes = lines[0].count(b'"'), 0
    while quote_count % 2 and extra_bytes < block_bytes and (line := stream.readline()):
        lines.append(line)
        quote_count = quote_count + line.count(b'"')
        extra_bytes = extra_bytes + len(line)
    return b"".join(lines)


def _cut(name: str, stream: IO[bytes], block_bytes: int) -> Iterator[Block]:
    digest = hashlib.sha256()
    byte_count = 0
    line_no = 1
    header = None
    next_content = _read_block(stream, block_bytes)
    for block_no in itertools.count():
        content = next_content
        next_content = _read_block(stream, block_bytes)
        digest.update(content)
        byte_count += len(content)
        holds_header = False
        if header is None:
            text = content.removeprefix(codecs.BOM_UTF8) if line_no == 1 else content
            header = (
                _FIRST_NON_EMPTY_LINE.match(text)[1].decode(errors="replace") or None
            )
            holds_header = header is not None
        block = Block(name, block_no, line_no, header, holds_header, content)
        if not next_content:
            yield block._replace(byte_count=byte_count, sha256=digest.hexdigest())
            return
        yield block
        line_no += content.count(b"\n")


def _iter_entries(fileobj: IO[bytes], kind: str) -> Iterator[tuple[str, IO[bytes]]]:
    fileobj.seek(0)
    if kind == "zip":
        return _iter_zip_entries(fileobj)
    return _iter_tar_entries(
        gzip.GzipFile(fileobj=fileobj) if kind == "tar.gz" else fileobj
    )


def _iter_zip_entries(fileobj: IO[bytes]) -> Iterator[tuple[str, IO[bytes]]]:
    with zipfile.ZipFile(fileobj) as archive:
        for entry in archive.infolist():
            if not entry.is_dir():
                with archive.open(entry) as stream:
                    yield entry.filename, stream


def _iter_tar_entries(fileobj: IO[bytes]) -> Iterator[tuple[str, IO[bytes]]]:
    with tarfile.open(
        fileobj=fileobj, mode="r:", encoding="utf-8", errors="replace"
    ) as archive:
        for entry in archive:
            if entry.isfile():
                yield entry.name, archive.extractfile(entry)
        # `tarfile` stops silently at a truncated or corrupt header, so check for the end marker.
        fileobj.seek(archive.offset)
    if fileobj.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("no end-of-archive marker")
    # Gzip only verifies its checksum at EOF.
    while fileobj.read(_READ_BYTES):
        pass
