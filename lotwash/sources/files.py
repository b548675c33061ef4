"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Self
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

_COPY_BUFFER_BYTES = 1024 * 1024
_GLOB_ESCAPES = str.maketrans({character: "\\" + character for character in "\\*?[]{}"})

# Spark reads partition directories such as ``_day=1`` despite the leading underscore.
_PARTITION_DIR_REGEX = r"(^|/)_[^/]*=[^/]*$"


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in ``path``."""
    return path.translate(_GLOB_ESCAPES)


class Folder:
    """A directory that may not exist yet. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._spark = spark
        self._gateway = context._gateway
        self._configuration = context._jsc.hadoopConfiguration()
        self._path_class = self._hadoop("fs.Path")
        self._system = self._path_class(path).getFileSystem(self._configuration)
        self.path = path.rstrip("/")

    def find(self, pattern: str) -> list[str]:
        """Recursively list the sorted names of matching files, including empty files."""
        uris = self._binary_files(pattern).inputFiles()
        return sorted(unquote(urlsplit(uri).path)[len(self._prefix) :] for uri in uris)

    def contents(self, pattern: str) -> DataFrame:
        """Return ``file_name`` and binary ``content`` for each non-empty matching file."""
        file_name_sql = f"{self.relative_name()} AS file_name"
        return self._binary_files(pattern).selectExpr(file_name_sql, "content")

    def hidden(self) -> list[str]:
        """Recursively list the files and directories ignored by Spark's readers and ``find``."""
        names, glob_prefix = [], ""
        while self._statuses(f"{glob_prefix}*"):
            names += self.glob(glob_prefix + "{[_.]*,*._COPYING_}")
            glob_prefix += "*/"
        return sorted(
            name for name in names if not re.search(_PARTITION_DIR_REGEX, name)
        )

    def relative_name(self, file_path: str = "_metadata.file_path") -> str:
        """Build SQL for the path of a row's source file, relative to this directory."""
        path_sql = f"regexp_replace({file_path}, '^[^:]+:(//[^/]*)?', '')"
        return f"substring(url_decode(replace({path_sql}, '+', '%2B')), {len(self._prefix) + 1})"

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._system.isDirectory(self._path_class(self.path))

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._system.exists(self._file(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching ``pattern``, which may include subdirectories."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._statuses(pattern)
        )

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file ``name``. Intended for small files."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file ``name``. Intended for small files."""
        stream = self._system.create(self._file(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def concatenate(self, parts: Sequence[str], name: str) -> None:
        """Concatenate the files ``parts`` into a new file ``name`` using a buffered copy.

        No local checksum file is written, as it would make the file unreadable after a manual edit.
        """
        file_system = self._system
        if is_instance_of(
            self._gateway, file_system, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            file_system = file_system.getRawFileSystem()
        stream = file_system.create(self._file(name), False)
        try:
            for part in parts:
                source = self._system.open(self._file(part))
                try:
                    self._hadoop("io.IOUtils").copyBytes(
                        source, stream, _COPY_BUFFER_BYTES, False
                    )
                finally:
                    source.close()
        finally:
            stream.close()

    def publish(self, name: str, destination: str) -> None:
        """Atomically rename the completed file ``name`` to ``destination``, overwriting it."""
        rename_enum = self._hadoop("fs.Options$Rename")
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._system.getUri(), self._configuration
        )
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context.rename(
            self._file(name), self._path_class(destination), rename_options
        )

    @cached_property
    def address(self) -> str:
        """The directory's fully qualified URI, which resolves the same way on every node."""
        return (
            self._system.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    @cached_property
    def _prefix(self) -> str:
        absolute_path = (
            self._system.makeQualified(self._path_class(self.path)).toUri().getPath()
        )
        return absolute_path.rstrip("/") + "/"

    def _statuses(self, pattern: str) -> Sequence:
        glob_path = self._path_class(f"{escape_glob(self.path)}/{pattern}")
        return self._system.globStatus(glob_path) or []

    def _binary_files(self, pattern: str) -> DataFrame:
        return self._spark.read.load(
            escape_glob(self.path),
            "binaryFile",
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )

    def _file(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _hadoop(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent`` that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._path_class(self.path), True)


class StagingFolder(TemporaryFolder):
    """A hidden temporary directory next to ``destination``."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, posixpath.dirname(destination) or ".", "_staging")
