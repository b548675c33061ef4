"""File writes and byte-range reads inside Spark tasks, on any Arrow-supported filesystem.

A task may run more than once, and each attempt writes its own files. Tasks therefore write to a
staging directory and return the file names. Spark keeps the output rows of only one attempt, so
only that attempt's files are published.
"""

import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, partial

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from lotwash.llm.tasks import Batches, Columns, batches_to_rows, map_batches
from lotwash.session import SHUFFLE_PARTITIONS
from lotwash.sources.files import Folder

_GZIP = zlib.MAX_WBITS | 16
_GZIP_LEVEL = 4
_OPEN_FILES = 8


def repartition_reads(reads_df: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition read requests explicitly, since Spark would otherwise coalesce the tiny rows."""
    return reads_df.repartition(
        int(reads_df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *by
    )


def publish(file_names_df: DataFrame, staging: Folder, destination: Folder) -> None:
    """Move the staged files listed in the single-column ``file_names_df``, using idempotent tasks."""
    move_files = partial(_move_files, staging.address, destination.address)
    n_tasks = file_names_df.sparkSession.sparkContext.defaultParallelism
    map_batches(
        file_names_df.distinct().repartition(n_tasks), move_files, "file string"
    ).count()


def _move_files(source: str, destination: str, batches: Batches) -> Iterator[Columns]:
    staging = TaskFolder(source)
    target = TaskFolder(destination)
    for (name,) in batches_to_rows(batches):
        target.take_over(staging, name)
        yield {"file": [name]}


class GzipMemberWriter:
    """Appends gzip members to a file. Members can be read individually or as a single stream."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self.name = name
        self.size = 0
        self._stream = stream

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Append a member and return its file name, offset and length."""
        length = self._stream.write(zlib.compress(content, _GZIP_LEVEL, _GZIP))
        self.size += length
        return self.name, self.size - length, length


class TaskFolder:
    """A directory of gzip files, identified by its fully qualified URI."""

    def __init__(self, uri: str):
        self._system, self._path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        self._open = lru_cache(_OPEN_FILES)(self._system.open_input_file)

    @contextmanager
    def new_file(self, suffix: str) -> Iterator[GzipMemberWriter]:
        """Open a new file for writing, with a name that is unique across task attempts."""
        name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
        path = posixpath.join(self._path, name)
        self._system.create_dir(self._path)
        with self._system.open_output_stream(path, None, 1 << 20) as stream:
            yield GzipMemberWriter(name, stream)

    def take_over(self, source: "TaskFolder", name: str) -> None:
        """Move a file here from ``source`` on the same filesystem, unless a prior attempt did."""
        path = posixpath.join(self._path, name)
        if self._system.get_file_info(path).type == FileType.NotFound:
            self._system.create_dir(self._path)
            self._system.move(posixpath.join(source._path, name), path)

    def read_member(self, name: str, offset: int, length: int) -> bytes:
        """Fetch one gzip member with a range read and return its decompressed content."""
        file = self._open(posixpath.join(self._path, name))
        return zlib.decompress(file.read_at(length, offset), _GZIP)
