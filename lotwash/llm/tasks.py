"""Helpers for running NumPy code over a DataFrame's text column in size-bounded chunks.

A task needs about 25 bytes of working memory per character in its chunk. Texts are never split,
so the longest text determines peak memory usage.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwash.llm.arrays import Ragged, slice_by_weight
from lotwash.llm.memory import cleanup_worker
from lotwash.shipping import ship_package

CHUNK_BYTES = 768 * 1024

# Spark's default 64 MB batches are held off-heap in several copies. Use this smaller size unless
# the session configures its own.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | Ragged | pa.Array | list]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the resulting rows."""
    _configure_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        cleanup_worker()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[list[str], pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``text`` values and their corresponding rows."""
    return map_batches(
        df,
        lambda batches: (func(*chunk) for chunk in iter_text_chunks(batches)),
        schema,
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    memory_factor: int = 1,
) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF that maps a text column and any extra columns to one struct per row.

    If ``func`` needs ``memory_factor`` times the usual memory, chunks shrink by the same factor.
    """
    _configure_batch_size(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [
            func(texts, *rows.columns[1:])
            for texts, rows in iter_text_chunks([batch], memory_factor)
        ]
        cleanup_worker()
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark as nondeterministic so Spark does not evaluate the UDF again for a filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Flatten a stream of batches into tuples of Python values."""
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def rows_to_batches(
    rows: Iterable[tuple], column_names: Sequence[str], size: int = 4096
) -> Iterator[Columns]:
    """Group a stream of rows into columnar batches of up to ``size`` rows."""
    return (
        dict(zip(column_names, map(list, zip(*batch)))) for batch in batched(rows, size)
    )


def iter_byte_chunks(
    batches: Iterable[pa.RecordBatch], memory_factor: int = 1
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield chunks of texts as bytes, along with their rows. Nulls become empty bytes."""
    for batch in batches:
        encoded = batch["text"].cast(pa.large_binary())
        sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
        for chunk in slice_by_weight(sizes * memory_factor, CHUNK_BYTES):
            yield [text or b"" for text in encoded[chunk].to_pylist()], batch[chunk]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], memory_factor: int = 1
) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Yield chunks of texts with their rows. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    for texts, rows in iter_byte_chunks(batches, memory_factor):
        yield [text.decode(errors="replace") for text in texts], rows


def _configure_batch_size(spark: SparkSession) -> None:
    ship_package(spark)
    if not spark.conf.get(_ARROW_BATCH_BYTES_CONF, None):
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _to_arrow_array(
    column: np.ndarray | Ragged | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    if isinstance(column, Ragged):
        values = _to_arrow_array(column.values, data_type.value_type)
        return pa.ListArray.from_arrays(column.offsets, values, data_type)
    if isinstance(column, np.ndarray) and column.dtype.kind == "u":
        column = column.view(f"i{column.itemsize}")
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
