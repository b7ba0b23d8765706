"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and path for use in a Python task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


class Folder:
    """A directory on any Hadoop file system. Names are relative to it. Usable on the driver only."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, such as ``*/2025-*``."""
        names = [""] if self.exists("") else []
        for component in pattern.split("/"):
            entries = (
                (name, status.getPath().getName())
                for name in filter(self.is_folder, names)
                for status in self._fs.listStatus(self._path(name))
            )
            names = [
                posixpath.join(*entry)
                for entry in entries
                if fnmatchcase(entry[1], component)
            ]
        return names

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._path(name)).isDirectory()

    def file_versions(self, name: str) -> dict[str, str]:
        """Return the size and mtime of a file, or of each file Spark would read in a subdirectory."""
        versions, pending = {}, [self._path(name)]
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                path = status.getPath()
                if path.getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending.append(path)
                else:
                    versions[path.toString()] = (
                        f"{status.getLen()}@{status.getModificationTime()}"
                    )
        return versions

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._path(""), "fs.capability.paths.concat")

    def concatenate(self, name: str, parts: Sequence[str]) -> None:
        """Concatenate sibling files into a new file. HDFS relinks their blocks without copying."""
        sources = self._gateway.new_array(self._path_class, len(parts))
        for i, part in enumerate(parts):
            sources[i] = self._path(part)
        self._fs.create(self._path(name), False).close()
        self._fs.concat(self._path(name), sources)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        tmp_path = self._path(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(tmp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(tmp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")
