"""Small-file utilities built on the Hadoop FileSystem API, for any path Spark can write to."""

from __future__ import annotations

import uuid
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class File(NamedTuple):
    """File metadata: relative path, full path, URL, size in bytes and modification time in ms."""

    name: str
    path: str
    url: str
    size: int
    modified: int


class Folder:
    """A directory on any Hadoop file system. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(path)
        self._fs = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def plain_path(self) -> str:
        """The absolute path, without scheme and host."""
        return self._fs.makeQualified(self._root).toUri().getPath()

    def files(self) -> list[File]:
        """List all files recursively, including hidden ones, sorted by name.

        If the root path is a file, list only that file.
        """
        files, stack = [], [("", self._root)]
        while stack:
            prefix, directory = stack.pop()
            for status in self._fs.listStatus(directory):
                path = status.getPath()
                name = prefix + path.getName()
                if status.isDirectory():
                    stack.append((f"{name}/", path))
                else:
                    path_fields = name, path.toString(), path.toUri().toString()
                    files.append(
                        File(
                            *path_fields, status.getLen(), status.getModificationTime()
                        )
                    )
        return sorted(files)

    def names(self, pattern: str) -> list[str]:
        """Return the base names of paths matching a glob pattern, in path order."""
        matches = self._fs.globStatus(self._path(self._root, pattern)) or []
        return [status.getPath().getName() for status in matches]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self._root, name))

    def size(self) -> int:
        """Return the total size in bytes of the directory or file at the root path."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._path(self._root, name)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def make(self, name: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(self._root, name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        source = self._path(self._root, name)
        target = self._path(self._root, new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(target.toString())


def files_exceed(df: DataFrame, max_bytes: int) -> bool:
    """Check whether the input files of `df` total more than `max_bytes`, stopping early if so."""
    sizes = (Folder(df.sparkSession, unquote(uri)).size() for uri in df.inputFiles())
    return any(total_bytes > max_bytes for total_bytes in accumulate(sizes))
