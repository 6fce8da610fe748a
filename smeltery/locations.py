"""File and directory access on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

# Writer options. On a local file system, Hadoop otherwise writes a hidden checksum file next to every
# output file, doubling the file count. HDFS and object stores are not affected.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Location:
    """A path such as ``gs://bucket/Bronze``, ``hdfs:///lake`` or ``/data/lake``.

    Use this for metadata only: directory listings, config and progress files. Table data goes through Spark.
    """

    def __init__(
        self, spark: SparkSession, uri: str, ancestor: Location | None = None
    ) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._ancestor = ancestor

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}", self)

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.uri.rpartition("/")[2]

    def absolute_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the fully qualified, unencoded path, as Spark's file sources report it."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def children(self) -> list[Location]:
        """List the directory's entries sorted by name, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file."""
        parent_dir, separator, _ = self.uri.rpartition("/")
        temp_file = Location(
            self.spark,
            f"{parent_dir}{separator}.draft-{uuid.uuid4().hex}",
            self._ancestor,
        )
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory without overwriting. The target's parent directory must exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    @contextmanager
    def staging_folder(self, outlives_failure: bool = False) -> Iterator[Location]:
        """Yield a new hidden staging subdirectory and delete it recursively on exit.

        With ``outlives_failure``, it is kept if the block fails or is interrupted, so a later run can resume from it.
        """
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        keep_staging = outlives_failure
        if outlives_failure:
            staging_dir.make_folder()
        else:
            staging_dir.make_temporary_folder()
        try:
            yield staging_dir
            keep_staging = False
        finally:
            if not keep_staging:
                self._file_system.delete(staging_dir._path, True)
                self._file_system.cancelDeleteOnExit(staging_dir._path)

    @cached_property
    def _path(self) -> Any:
        return _path_class(self.spark._jvm)(self.uri)

    @cached_property
    def _file_system(self) -> Any:
        if self._ancestor is not None:
            return self._ancestor._file_system
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def open_store(uri: str) -> fs.FileSystem:
    """Open a PyArrow file system rooted at a :meth:`Location.absolute_uri`, as Python workers cannot use Hadoop."""
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(path, file_system)


@cache
def _path_class(jvm: Any) -> Any:
    return getattr(jvm, "org.apache.hadoop.fs.Path")
