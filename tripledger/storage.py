"""File and folder operations on any Hadoop-compatible file system. Does not read or write DataFrames."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike
from pathlib import Path

from pyspark.sql import SparkSession


class Location:
    """A fully qualified path to a file or folder that may or may not exist."""

    def __init__(self, spark: SparkSession, path: Folder):
        self.spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._file_system.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        return child

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers do not treat it as a pattern."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    @property
    def mounted_path(self) -> Path | None:
        """The local file system path, or None if the URI scheme is not ``file``."""
        scheme, _, path = self._text.partition(":")
        return Path(path) if scheme == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists. File system errors are raised rather than reported as False."""
        return self._file_system.exists(self._as_path(self._text))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._file_system.isFile(self._as_path(self._text))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._as_path(self._text))
        return sorted(entry.getPath().getName() for entry in entries)

    def file_names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the regular files in the folder that match the glob pattern."""
        entries = (
            self._file_system.globStatus(self._as_path(f"{self.literal}/{pattern}"))
            or ()
        )
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches the glob pattern."""
        return bool(
            self._file_system.globStatus(self._as_path(f"{self.literal}/{pattern}"))
        )

    def touch(self) -> None:
        """Create an empty file. Fails if the file already exists."""
        self.write_bytes(b"")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file with the given content. Fails if the file already exists."""
        stream = self._file_system.create(self._as_path(self._text), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._as_path(self._text))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def copy_to(self, destination: Location) -> None:
        """Copy a file, possibly across file systems. The destination must not exist."""
        src = self._as_path(self._text)
        dst = self._as_path(str(destination))
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        conf = self._file_system.getConf()
        file_util.copy(
            self._file_system, src, destination._file_system, dst, False, False, conf
        )

    def remove_file(self) -> None:
        """Delete a single file. Callers must only delete files they wrote."""
        self._file_system.delete(self._as_path(self._text), False)

    def move_to(self, destination: Location) -> None:
        """Rename to ``destination``, creating its parent if needed. The destination must not exist."""
        path = self._as_path(str(destination))
        if self._file_system.exists(path):
            raise FileExistsError(f"cannot move {self}: {destination} exists")
        self._file_system.mkdirs(path.getParent())
        if not self._file_system.rename(self._as_path(self._text), path):
            raise OSError(f"cannot move {self} to {destination}")

    def make_temporary_folder(self, name: str) -> Location:
        """Create a subfolder that is deleted when the application exits. Fails if it already exists."""
        folder = self / name
        path = self._as_path(str(folder))
        if self._file_system.exists(path) or not self._file_system.mkdirs(path):
            raise OSError(f"cannot create {folder} as a new folder")
        self._file_system.deleteOnExit(path)
        return folder

    @contextmanager
    def working_folder(self) -> Iterator[Location]:
        """Yield a uniquely named temporary subfolder and delete it when the context exits."""
        folder = self.make_temporary_folder(f"tripledger-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            self._file_system.delete(self._as_path(str(folder)), True)


Folder = str | PathLike | Location
