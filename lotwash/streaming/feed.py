"""Read the listing change feed and run streaming queries over all available data.

Events may be redelivered or arrive arbitrarily late, and each must be counted exactly once. State
is therefore never evicted by a watermark; it is stored off-heap in RocksDB across all partitions.
"""

import posixpath
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotwash.operators.columns import create_local_frame
from lotwash.session import SHUFFLE_PARTITIONS, default_shuffle_partitions
from lotwash.sources.files import escape_glob
from lotwash.sources.keyed_table import KeyedTable
from lotwash.sources.tables import FEED, table_path

FEED_SCHEMA = (
    "event_id BIGINT, listing_id BIGINT, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,"
    " withdrawn BOOLEAN, brand STRING, model STRING, reg_year DOUBLE, mileage DOUBLE,"
    " previous_owners DOUBLE, price DOUBLE"
)

# Limit the files per micro-batch so that a failure reprocesses one batch, not the whole backlog.
FILES_PER_BATCH = 10_000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a stream, from a single file or a directory that receives new files."""
    parent_dir, name = posixpath.split(table_path(data_dir, FEED))
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    pattern = f"{escape_glob(parent_dir)}/{{{name}}}"
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(pattern)


def offers(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``event_id`` and ``columns`` of non-withdrawal events, deduplicated by ``event_id``.

    Streaming deduplication shuffles every copy of an event to the same task. Each Arrow batch is
    therefore deduplicated map-side first, which keeps bursts of redeliveries out of the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            event_ids = batch["event_id"].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(event_ids, return_index=True)[1])

    offer_events = feed.where("withdrawn IS NOT TRUE").select("event_id", *columns)
    return offer_events.mapInArrow(
        deduplicate_batches, offer_events.schema
    ).dropDuplicates(["event_id"])


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Process all data that has arrived since the last checkpoint in ``output_dir``, then stop."""
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    with _default_streaming_conf(spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_aggregate_updates(
    aggregate: DataFrame, output_dir: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Process available data, passing each micro-batch's updated aggregates to ``process_batch``.

    The rows are totals, not increments, so replaying a batch after a restart is idempotent.
    """
    writer = aggregate.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    run_available_now(aggregate.sparkSession, writer, output_dir)


def read_current_rows(table: KeyedTable, like: DataFrame) -> DataFrame:
    """Read the table with the columns of ``like``; the result is empty if it doesn't exist yet."""
    if table.exists():
        return table.read().select(like.columns)
    return create_local_frame(like.sparkSession, [], like.schema.toDDL())


@contextmanager
def _default_streaming_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any config keys the session has not set."""
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: default_shuffle_partitions(spark),
    }
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
