"""Helpers for order-insensitive result comparison with a small floating-point tolerance."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame, SparkSession

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        expected = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {types}"
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Record shuffle write totals (``n_rows``, ``n_bytes``) for the jobs in a ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]
    metrics.n_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.n_bytes = sum(stage.shuffleWriteBytes() for stage in stages)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            f"{value:.8e}" if type(value) is float else repr(value) for value in row
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalized = (
        tuple(v + 0.0 if isinstance(v, float) else v for v in row) for row in rows
    )
    return sorted(normalized, key=sort_key)
