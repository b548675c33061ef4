"""Versioned Parquet directories, of which only committed versions are visible to readers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotwash.sources.files import Folder


class Version(NamedTuple):
    """A committed version directory."""

    number: int
    kind: str
    path: str


class VersionStore:
    """A single-writer store of version directories named ``<path>/<kind>=<number>``.

    Each write gets a new version number and never modifies an existing directory. Writes are
    therefore atomic for readers, and partial output from an interrupted job is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def finished(self) -> list[Version]:
        """Return the committed versions (those with a ``_SUCCESS`` marker), oldest first."""
        dir_names = [
            marker.split("/")[0] for marker in self._folder.glob("*=[0-9]*/_SUCCESS")
        ]
        return sorted(map(self._version, dir_names))

    def write(self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as the next version."""
        used_numbers = [
            self._version(name).number for name in self._folder.glob("*=[0-9]*")
        ]
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        path = f"{self._folder.path}/{kind}={max(used_numbers, default=0) + 1}"
        writer.parquet(path, partitionBy=list(partition_by) or None)

    def _version(self, dir_name: str) -> Version:
        kind, number = dir_name.split("=")
        return Version(int(number), kind, f"{self._folder.path}/{dir_name}")
