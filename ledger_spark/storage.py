"""File-level I/O helpers for shared storage.

Functions that take a SparkSession use the Hadoop FileSystem API and are meant for small control
files. The others use Arrow, run on executors, and expect locations from ``qualify_path``.
"""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_TEMP_SUFFIX = ".unfinished"
# Files are read in chunks of this size, so smaller files need only one request.
READ_AT_ONCE = 8 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location with a scheme and absolute path, so every node resolves it alike."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small directory, or an empty list if it is missing."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)


def read_file(spark: SparkSession, location: str) -> bytes:
    """Return the contents of a small file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file, which must not already exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}{_TEMP_SUFFIX}")
    stream = filesystem.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"{location} was created by another writer")


@cache
def _get_remote_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return a qualified location's filesystem and path; ``?``, ``#`` and ``%`` are literal."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, prefix = _get_remote_filesystem(scheme, authority)
    return filesystem, f"{prefix.rstrip('/')}/{path}"


def is_temp_file(name: str) -> bool:
    """Return whether the name denotes a temp file from an in-progress write or a failed task."""
    return name.startswith(".") and name.endswith(_TEMP_SUFFIX)


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List a directory's direct children, excluding temp files; empty if it is missing."""
    filesystem, path = resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [entry for entry in entries if not is_temp_file(entry.base_name)]


def exists_on_executor(location: str) -> bool:
    """Return whether the location exists. Executor-side equivalent of ``exists``."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    """Return the contents of a file."""
    with open_file(location) as stream:
        return stream.read()


class StorageReadError(Exception):
    """Raised when storage fails mid-read; does not imply that the file is corrupt."""


class _RangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._size}[
            whence
        ]
        self._place = min(max(origin + offset, 0), self._size)
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(
                min(len(buffer), self._size - self._place), self._place
            )
        except OSError as error:
            raise StorageReadError from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


@contextmanager
def seekable_file(location: str) -> Iterator[BinaryIO]:
    """Open a file of any size for random access; the stream raises only ``StorageReadError``."""
    with open_file(location) as file:
        if file.size() <= READ_AT_ONCE:
            yield io.BytesIO(file.read())
        else:
            yield io.BufferedReader(_RangeReader(file), READ_AT_ONCE)


@contextmanager
def new_draft(location: str) -> Iterator[tuple[pa.NativeFile, str]]:
    """Create a hidden temp file next to ``location`` and yield its output stream and location."""
    temp_location = f"{posixpath.dirname(location)}/.{uuid.uuid4().hex}{_TEMP_SUFFIX}"
    filesystem, path = resolve_filesystem(temp_location)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as stream:
        yield stream, temp_location


def commit_file(draft: str, location: str) -> None:
    """Atomically rename a completed temp file to its final location. Idempotent."""
    filesystem, path = resolve_filesystem(location)
    try:
        filesystem.move(resolve_filesystem(draft)[1], path)
    except OSError:
        if exists_on_executor(draft) or not exists_on_executor(location):
            raise


@contextmanager
def whole_file(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream for an atomic write, so a failed task never publishes a partial file."""
    with new_draft(location) as (stream, temp_location):
        yield stream
    commit_file(temp_location, location)
