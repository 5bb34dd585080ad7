"""File utilities and a metadata journal built on Spark's Hadoop file system."""

from __future__ import annotations

import json
from collections.abc import Callable
from threading import Lock
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

JournalEntry = dict[str, Any]


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, path = hadoop_path(spark, location)
    fs.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the folder's sorted entry names, excluding hidden ones (prefixed ``_`` or ``.``)."""
    fs, path = hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. ``target`` must not already exist."""
    fs, path = hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(path, hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs and retries."""
    return f"{prefix}-{uuid4().hex[:16]}"


class Journal:
    """An append-only log of small JSON entries, each stored in a numbered file.

    Supports a single writer at a time: concurrent writes are reliably detected only on HDFS.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files, self._folder = hadoop_path(spark, folder)
        self._lock = Lock()
        self._seen = 0

    def entries(self) -> list[JournalEntry]:
        """Return all entries, oldest first."""
        return [self._read(index) for index in range(self._length())]

    def last(self) -> JournalEntry:
        """Return the latest entry, or an empty dict if there is none."""
        return self._read(self._length() - 1)

    def append(self, entry: JournalEntry) -> None:
        """Append an entry."""
        self.advance(lambda _: entry)

    def advance(self, update_fn: Callable[[JournalEntry], JournalEntry]) -> None:
        """Apply ``update_fn`` to the latest entry and append the result atomically via a rename."""
        with self._lock:
            index = self._length()
            temp_path = self._folder.suffix(f"/{unique_name('pending')}")
            stream = self._files.create(temp_path, False)
            try:
                stream.write(json.dumps(update_fn(self._read(index - 1))).encode())
            finally:
                stream.close()
            target_path = self._path(index)
            if self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise OSError(
                    f"Another job wrote to {self._folder} at the same moment."
                )

    def _path(self, index: int) -> JavaObject:
        return self._folder.suffix(f"/{index:08d}.json")

    def _length(self) -> int:
        """Count the entries. The folder is listed once; later calls only probe for newer files."""
        length = self._seen or len(
            self._files.globStatus(self._folder.suffix("/*.json")) or ()
        )
        while self._files.exists(self._path(length)):
            length += 1
        self._seen = length
        return length

    def _read(self, index: int) -> JournalEntry:
        if index < 0:
            return {}
        stream = self._files.open(self._path(index))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
