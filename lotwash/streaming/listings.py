"""Streaming jobs that maintain tables of cleaned listings.

Each job processes all available input and returns its output table. Rerunning it with the same
``output_dir``, on a schedule or after an interruption, resumes from the last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from lotwash.listings import KEY, STATE_COLUMNS
from lotwash.operators.changes import IS_APPLICABLE, get_latest_events
from lotwash.operators.cleaning import clean
from lotwash.sources.keyed_table import KeyedTable
from lotwash.sources.tables import read_edition
from lotwash.streaming.feed import (
    process_aggregate_updates,
    run_available_now,
    read_current_rows,
    offers,
    read_feed,
)
from lotwash.workspace import new_scratch_path


def stream_clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming offers and append them to ``clean_events`` with exactly-once semantics."""
    output_dir = output_dir or new_scratch_path(spark, "stream_clean_listings")
    events = offers(read_feed(spark, data_dir), [KEY, "event_time", *STATE_COLUMNS])
    cleaned = clean(events, read_edition(spark, data_dir))
    path = f"{output_dir}/clean_events"
    run_available_now(
        spark, cleaned.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(cleaned.schema).parquet(path)


def stream_upsert_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned state of each listing's latest event into the keyed table ``listings``.

    A withdrawal deletes its listing, and late-arriving older events are ignored. Events with no
    listing ID or event time are written to the keyed table ``quarantine``.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_upsert_listings")
    listings = KeyedTable(spark, f"{output_dir}/listings", [KEY])
    quarantine = KeyedTable(spark, f"{output_dir}/quarantine", ["event_id"])
    edition = read_edition(spark, data_dir)
    columns = [KEY, "event_id", "event_time", *STATE_COLUMNS]

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            updates = clean(
                batch_df.where(IS_APPLICABLE).select(*columns, "withdrawn"), edition
            )
            listings.merge(updates, removed="withdrawn")
            quarantine.merge(batch_df.where(f"NOT {IS_APPLICABLE}"))
        finally:
            batch_df.unpersist()

    latest_events = get_latest_events(read_feed(spark, data_dir))
    process_aggregate_updates(latest_events, output_dir, upsert_batch)
    return read_current_rows(listings, like=latest_events.select(columns))
