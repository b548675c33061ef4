"""Upserts and deletes by key on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwash.functions.names import quote_identifiers
from lotwash.operators.columns import union_by_name
from lotwash.operators.lookup import null_safe_join
from lotwash.operators.rows import get_latest_per_key
from lotwash.sources.versions import Version, VersionStore

_TOMBSTONE_COLUMN = "_removed"


class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as a snapshot plus change batches.

    A merge is idempotent and writes only its changes, so its cost doesn't grow with the table. A
    DataFrame returned by ``read`` is unaffected by later merges. After ``compact_after`` merges,
    the changes are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._compact_after = compact_after
        self._versions = VersionStore(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions.finished())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.withColumn(_TOMBSTONE_COLUMN, F.lit(False)), "snapshot")

    def merge(self, changes: DataFrame, removed: str | None = None) -> None:
        """Upsert ``changes``, which must contain one row per key.

        ``removed`` names an extra boolean column; where it is true, the key is deleted instead.
        """
        flagged = changes.selectExpr(
            "*", f"{removed or 'false'} IS TRUE AS {_TOMBSTONE_COLUMN}"
        )
        flagged = flagged.drop(removed) if removed else flagged
        versions = self._current()
        if versions and set(flagged.dtypes) != set(self._read(versions[-1]).dtypes):
            raise ValueError(
                f"The changes have other columns than the table at {self._path}."
            )
        self._write(flagged, "changes")
        if len(versions) >= self._compact_after:
            self.compact()

    def read(self, with_removed: bool = False) -> DataFrame:
        """Return the current rows; ``with_removed`` includes each deleted key's tombstone row."""
        df = self._latest()
        return (df if with_removed else df.where(f"NOT {_TOMBSTONE_COLUMN}")).drop(
            _TOMBSTONE_COLUMN
        )

    def compact(self) -> None:
        """Write a new snapshot so that reads need no join."""
        self._write(self._latest(), "snapshot")

    def superseded(self) -> list[str]:
        """Return the directories a retention job may delete once no running query reads them."""
        current = self._current()
        return [
            version.path
            for version in self._versions.finished()
            if version not in current
        ]

    def _write(self, df: DataFrame, kind: str) -> None:
        self._versions.write(df, kind)
        self._schema = df.schema

    def _read(self, version: Version) -> DataFrame:
        self._schema = self._schema or self._spark.read.parquet(version.path).schema
        return self._spark.read.schema(self._schema).parquet(version.path)

    def _current(self) -> list[Version]:
        versions = self._versions.finished()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.kind == "snapshot"
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _latest(self) -> DataFrame:
        versions = self._current()
        if not versions:
            raise FileNotFoundError(f"There is no table at {self._path}.")
        base, *change_batches = map(self._read, versions)
        if not change_batches:
            return base
        changes = change_batches[0]
        if len(change_batches) > 1:
            numbered_batches = [
                df.withColumn("_batch", F.lit(i)) for i, df in enumerate(change_batches)
            ]
            changes = get_latest_per_key(
                union_by_name(numbered_batches), self._key, "_batch"
            ).drop("_batch")
        changed_keys = changes.select(*quote_identifiers(self._key))
        return null_safe_join(base, changed_keys, self._key, "anti").unionByName(
            changes
        )
