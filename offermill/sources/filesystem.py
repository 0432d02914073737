"""File operations that have no Spark source or sink. All of them can run inside tasks."""

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cached_property
from typing import Self
from urllib.parse import quote

from pyarrow import fs

from offermill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_REQUESTS_PER_TASK = 16

# File name, size, and modification time in microseconds since the epoch.
FileEntry = tuple[str, int | None, int | None]


def is_mounted(location: str) -> bool:
    """Return whether a qualified location is on a file system mounted on every node."""
    return location.startswith("file:")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a location from `workspace.qualify_path`."""
    if is_mounted(location):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


class FileStore:
    """Files addressed by name in a flat or sharded folder, on HDFS or an object store.

    Instances are serialized to executors and connect lazily there.
    """

    def __init__(self, location: str, shard_digits: int = 0):
        self.location = location
        self.shard_digits = shard_digits
        self.is_own = False
        """Whether `make_folder` created the folder. Files are never deleted otherwise."""

    def make_folder(self) -> Self:
        """Create the folder, which must not exist yet."""
        filesystem, path = resolve(self.location)
        if filesystem.get_file_info(path).type != fs.FileType.NotFound:
            raise FileExistsError(self.location)
        filesystem.create_dir(path)
        self.is_own = True
        return self

    def each(self, func: Callable, *iterables: Iterable) -> list:
        """Apply `func` like `map`, running the calls concurrently."""
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            return list(pool.map(func, *iterables))

    def write(self, name: str, content: bytes, mtime_us: int | None = None) -> int:
        """Create or atomically replace a file and return its size."""
        filesystem = self._connection[0]
        path = self._path(name)
        # Object store writes are atomic. Elsewhere, write to a temporary file and rename it.
        write_path = (
            path
            if filesystem.type_name in ("s3", "gcs", "abfs")
            else _make_temp_path(path)
        )
        with filesystem.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != path:
            filesystem.move(write_path, path)
        return len(content)

    def checksum(self, name: str) -> str | None:
        """Return a file's MD5 digest, or None if the file does not exist."""
        filesystem = self._connection[0]
        path = self._path(name)
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                return hashlib.md5(stream.read()).hexdigest()
        except FileNotFoundError:
            return None

    def scan(self, shard: int) -> Iterator[FileEntry]:
        """List a shard's files non-recursively, with size and mtime if the listing has them."""
        # Shards are created lazily, but a missing unsharded folder should raise an error.
        selector = fs.FileSelector(
            self._shard_path(shard), allow_not_found=self.shard_digits > 0
        )
        for entry in self._connection[0].get_file_info(selector):
            if entry.is_file:
                yield entry.base_name, entry.size, entry.mtime_ns // 1000

    def complete(self, name: str, size: int | None, mtime_us: int | None) -> FileEntry:
        """Fill in the metadata that `scan` omitted. It stays None if the file is not found."""
        return name, size, mtime_us

    def remove(self, name: str) -> bool:
        """Delete a file. Return True on success or if it is already missing, as on a retry."""
        self.require_own()
        try:
            with suppress(FileNotFoundError):
                self._connection[0].delete_file(self._path(name))
        except (OSError, ValueError):
            return False
        return True

    def require_own(self) -> None:
        """Raise `PermissionError` unless deleting from this folder is allowed."""
        if not self.is_own:
            raise PermissionError(
                f"not deleting from {self.location}, which this run did not make"
            )

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        return resolve(self.location)

    def _shard_path(self, shard: int) -> str:
        root = self._connection[1]
        return f"{root}/{shard:0{self.shard_digits}x}" if self.shard_digits else root

    def _path(self, name: str) -> str:
        if name in ("", ".", "..") or "/" in name or "\0" in name:
            raise ValueError(f"not a file name: {name!r}")
        shard = int(hashlib.md5(name.encode()).hexdigest(), 16) % 16**self.shard_digits
        return f"{self._shard_path(shard)}/{name}"


class MountedFileStore(FileStore):
    """A `FileStore` on a mounted file system, with settable mtimes and streamed listings."""

    def each(self, func: Callable, *iterables: Iterable) -> list:
        return list(map(func, *iterables))

    def write(self, name: str, content: bytes, mtime_us: int | None = None) -> int:
        path = self._path(name)
        if not os.path.isdir(os.path.dirname(path)):
            os.makedirs(os.path.dirname(path), exist_ok=True)
        try:
            _write_exclusive(path, content)
        except FileExistsError:
            temp_path = _make_temp_path(path)
            _write_exclusive(temp_path, content)
            os.replace(temp_path, path)
        if mtime_us is not None:
            os.utime(path, ns=(mtime_us * 1000, mtime_us * 1000))
        return len(content)

    def scan(self, shard: int) -> Iterator[FileEntry]:
        folder = self._shard_path(shard)
        if self.shard_digits and not os.path.isdir(folder):
            return
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, None, None) for entry in entries if entry.is_file()
            )

    def complete(self, name: str, size: int | None, mtime_us: int | None) -> FileEntry:
        try:
            file_stat = os.stat(self._path(name))
        except FileNotFoundError:
            return name, None, None
        return name, file_stat.st_size, file_stat.st_mtime_ns // 1000


def _make_temp_path(path: str) -> str:
    return f"{os.path.dirname(path)}/.{uuid.uuid4().hex}.part"


def _write_exclusive(path: str, content: bytes) -> None:
    with open(path, "xb") as file:
        file.write(content)
