"""Shared scratch storage and checkpointing for intermediate results that survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from lotwash.functions.names import quoted
from lotwash.session import is_local
from lotwash.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum size of a broadcast table.
BROADCAST_BYTES = 64 * 1024 * 1024

_ACTIONS_AT_ONCE = 8
_MIN_ROWS_PER_TASK = 10_000
_BYTES_PER_TASK = 8 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="lotwash-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    # Spark only reads this config at startup, but it may be set on the session later.
    if not checkpoint_dir or _normalize_folder_path(
        folder
    ) not in _normalize_folder_path(checkpoint_dir):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _normalize_folder_path(uri: str) -> str:
    return posixpath.normpath(urlsplit(uri).path or "/").rstrip("/") + "/"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/lotwash/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


class ScratchSpace(TemporaryFolder):
    """Temporary shared storage for large intermediate tables, deleted when the ``with`` block exits.

    Checkpoint any result that is needed after the block.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_shared_folder(spark)}/lotwash", "scratch")

    def stage(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as Parquet so downstream reads scan only the data they need."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with size statistics for choosing a join strategy."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame hinted for a join without skew: broadcast if it fits, else sort-merge."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def spread(self) -> DataFrame:
        """Repartition the DataFrame if needed to parallelize expensive per-row work.

        Spark packs small results into few partitions, regardless of the downstream cost per row.
        """
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(n_cores, self.n_rows // _MIN_ROWS_PER_TASK)
        if n_partitions < 2 or self.frame.rdd.getNumPartitions() >= n_partitions:
            return self.frame
        return self.frame.repartition(n_partitions)

    def viewed(self, frame: DataFrame) -> "Measured":
        """Reuse this size bound for ``frame``, which must only rename, project or filter this one."""
        return Measured(frame, self.n_rows, self.n_bytes)

    def renamed(self, *names: str) -> "Measured":
        """Return a copy with all columns renamed to ``names``."""
        return self.viewed(self.frame.toDF(*names))


def measure(frame: DataFrame, **metrics: str) -> Measured:
    """Checkpoint ``frame``, collecting its size and the SQL aggregates in ``metrics`` in one pass."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(frame.schema))] + [
        f"coalesce(octet_length(CAST({quoted(column.name)} AS STRING)), 0)"
        for column in frame.schema
        if not isinstance(column.dataType, _FIXED_WIDTH)
    ]
    agg_exprs = {
        "n_rows": "count(*)",
        "n_bytes": f"sum({' + '.join(size_exprs)})",
        **metrics,
    }
    observation_name = f"measure-{uuid.uuid4().hex}"
    observed = frame.observe(observation_name, *map(F.expr, agg_exprs.values()))
    checkpointed = checkpoint(observed)
    # Read the metrics from the completed query execution. An Observation would block on the
    # listener bus, which drops events under load.
    metrics_row = (
        observed._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    metric_values = {metric: metrics_row.get(i) for i, metric in enumerate(agg_exprs)}
    n_rows = metric_values.pop("n_rows")
    n_bytes = metric_values.pop("n_bytes") or 0
    # Coalesce small outputs of wide shuffles, since every later read runs one task per partition.
    n_partitions = max(
        frame.sparkSession.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )
    if (
        checkpointed._jdf.queryExecution().logical().rdd().getNumPartitions()
        > 4 * n_partitions
    ):
        checkpointed = checkpointed.coalesce(n_partitions)
    return Measured(checkpointed, n_rows, n_bytes, metric_values)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_ACTIONS_AT_ONCE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
