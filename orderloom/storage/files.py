"""File operations missing from the DataFrame API, built on the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderloom.session import TASK_BYTES

# Hex keys dominate the size of keyed tables. Unlike Snappy (Spark's default), zstd halves them.
COMPRESSION = "zstd"

# Row groups cannot be split across tasks, and a default-sized one holds millions of events.
ROW_GROUP_OPTIONS = {"parquet.block.size": str(TASK_BYTES)}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _entries(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names matching a glob in a small folder, or ``[]`` if the folder is missing."""
    return [status.getPath().getName() for status in _entries(spark, folder, pattern)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under a path or glob, or 0 if there are none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder of ``parent`` and delete only that subfolder on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make the new folder {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def next_number_blocked(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily prevent the next sequentially numbered file in ``folder`` from being written.

    An empty placeholder folder occupies the file's path. Only the placeholder is deleted on exit.
    """
    numbers = [int(name) for name in list_names(spark, folder) if name.isdigit()]
    fs, placeholder = _get_filesystem_and_path(
        spark, f"{folder}/{max(numbers, default=-1) + 1}"
    )
    if fs.exists(placeholder) or not fs.mkdirs(placeholder):
        raise FileExistsError(f"another job is writing to {folder}")
    try:
        yield
    finally:
        fs.delete(placeholder, False)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime")


@dataclass(frozen=True)
class Journal:
    """A single-writer log of JSON records, numbered from 1 and stored in a dedicated folder."""

    spark: SparkSession
    folder: str

    def last(self) -> int:
        """Return the latest record number, or 0 if the journal is empty."""
        return len(_entries(self.spark, self.folder, "*.json"))

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [self.read(number + 1) for number in range(self.last())]

    def read(self, number: int) -> dict:
        """Read the record with the given number."""
        if number < 1:
            raise FileNotFoundError(f"nothing has been recorded in {self.folder} yet")
        return json.loads(read_text(self.spark, self._file(number)))

    def write(self, number: int, record: dict) -> None:
        """Append a record. Raise ``FileExistsError`` if its number is already in use."""
        create_file(self.spark, self._file(number), json.dumps(record).encode())

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"
