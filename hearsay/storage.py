"""File system access for the driver and for Python tasks.

The driver moves and lists folders through the Hadoop API, so it supports every file system that Spark does.
Python tasks have no JVM access and stream file content through Arrow instead. They always receive
locations qualified by `Folder`, so both APIs resolve to the same file.
"""

from __future__ import annotations

import copy
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Matches the folders that hold staged output and superseded versions. Spark and `list_folder` skip them.
HIDDEN_FOLDER_PATTERN = re.compile(r"_(staging|superseded)-[0-9a-f]{32}")
CHUNK_BYTES = 4 << 20

_URI_PATTERN = re.compile(r"([a-zA-Z][\w+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


class Folder:
    """A folder on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._java_class = partial(getattr, sc._jvm)
        self._to_path = self._java_class("org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.location: str = self._path.toString().rstrip("/")

    def child(self, name: str) -> Folder:
        child = copy.copy(self)
        child._path, child.location = (
            self._to_path(self._path, name),
            f"{self.location}/{name}",
        )
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        # Fetch all paths as a single string, `{path,path}`, to avoid three JVM calls per entry.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        joined_paths = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.location}/")[1:])

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._system.createNewFile(self._to_path(self._path, name))

    def write(self, name: str, content: bytes) -> None:
        """Write `content` to a new file. Intended for small files."""
        with closing(
            self._system.create(self._to_path(self._path, name), False)
        ) as file:
            file.write(content)

    def adopt(self, location: str, name: str) -> None:
        """Rename `location` to the new entry `name`, so that its contents become visible atomically."""
        target = self._to_path(self._path, name)
        if "/" in name:
            self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._to_path(location), target
        ):
            raise OSError(f"cannot rename {location} to {self.location}/{name}")

    def supersede(self, location: str, name: str) -> None:
        """Like `adopt`, but first move any existing entry `name` to a hidden folder, where it is retained."""
        if self.child(name).exists():
            self.adopt(f"{self.location}/{name}", f"_superseded-{uuid.uuid4().hex}")
        self.adopt(location, name)

    def reserve_until_exit(self, prefix: str) -> str:
        """Return an unused location in a new temporary subfolder that is deleted on application exit."""
        subfolder = self._to_path(self._path, f"{prefix}{uuid.uuid4().hex}")
        self._system.mkdirs(subfolder)
        self._system.deleteOnExit(subfolder)
        return f"{subfolder.toString()}/data"

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new hidden staging location in this folder, and delete anything left there on exit."""
        location = f"{self.location}/_staging-{uuid.uuid4().hex}"
        try:
            yield location
        finally:
            self._system.delete(self._to_path(location), True)


def qualify_path(path: str) -> str:
    """Qualify a path without a Spark session. A path with no scheme is treated as local."""
    return (
        path if _URI_PATTERN.fullmatch(path) else f"file:{os.path.abspath(path)}"
    ).rstrip("/")


def resolve(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location. Locations are not URL-encoded."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
    filesystem, root = _filesystem_cache[root_uri]
    return filesystem, root.rstrip("/") + path


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing raw bytes, creating its parent folder if needed."""
    filesystem, path = resolve(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def move_file(location: str, target: str) -> None:
    """Rename a file within one file system, overwriting the target."""
    filesystem, path = resolve(target)
    filesystem.create_dir(path.rpartition("/")[0])
    filesystem.move(resolve(location)[1], path)


def read_chunks(
    source: bytes | str, start: int = 0, length: int | None = None
) -> Iterator[bytes]:
    """Stream a byte range of `source`, which is either in-memory content or a file location."""
    if isinstance(source, str):
        filesystem, path = resolve(source)
        stream = filesystem.open_input_file(path)
    else:
        stream = pa.BufferReader(source)
    with stream:
        remaining = stream.size() - start if length is None else length
        stream.seek(start)
        while remaining:
            chunk = stream.read(min(remaining, CHUNK_BYTES))
            if not chunk:
                raise OSError(f"the file ends {remaining} bytes earlier than listed")
            remaining -= len(chunk)
            yield chunk
