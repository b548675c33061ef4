"""Test that streaming results are independent of event order, batching and restarts."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotwash.catalog import JOBS, get_reference_sql
from lotwash.sources.keyed_table import KeyedTable
from lotwash.streaming import feed, listings, monitors
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
EVENTS = samples.make_edge_case_tables()["listing_feed"]
SHUFFLED_EVENTS = random.Random(1).sample(EVENTS, len(EVENTS))


@pytest.fixture
def data_dir(tmp_path, settings, monkeypatch) -> str:
    """Create the dictionaries and an empty feed directory that is read one file per micro-batch."""
    monkeypatch.setattr(feed, "FILES_PER_BATCH", 1)
    settings({"spark.sql.shuffle.partitions": "2"})
    input_dir = tmp_path / "in"
    (input_dir / "listing_feed.parquet").mkdir(parents=True)
    return samples.write_tables(input_dir, **samples.dictionaries())


def write_feed_parts(data_dir: str, *parts: int) -> None:
    for part in parts:
        path = Path(data_dir) / "listing_feed.parquet" / f"part-{part}.parquet"
        pq.write_table(
            samples.arrow_table("listing_feed", SHUFFLED_EVENTS[part::3]), path
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_reference_after_batch_replay_and_late_files(
    spark, data_dir, tmp_path, name
):
    output_dir = tmp_path / "out"
    write_feed_parts(data_dir, 0)
    JOBS[name](spark, data_dir, str(output_dir))
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in (output_dir / "checkpoint" / "commits").glob("*0*"):
        commit_file.unlink()
    write_feed_parts(data_dir, 1, 2)
    assert_matches_sql(
        JOBS[name](spark, data_dir, str(output_dir)), get_reference_sql(name), data_dir
    )


def test_recovers_from_failure_between_writes(spark, data_dir, tmp_path, monkeypatch):
    def raise_storage_error(*args):
        raise OSError("storage is away")

    write_feed_parts(data_dir, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "write_json_object", raise_storage_error)
        monitors.stream_model_counts(spark, data_dir, str(tmp_path))
    counts_df = monitors.stream_model_counts(spark, data_dir, str(tmp_path))
    assert_matches_sql(counts_df, get_reference_sql("stream_model_counts"), data_dir)
    saved_counts = json.loads(
        (tmp_path / "model_counts.json").read_text(encoding="utf-8")
    )
    assert_same_rows(counts_df, saved_counts.items())
    assert list(saved_counts.values()) == sorted(saved_counts.values(), reverse=True)


def test_invalid_events_are_quarantined_once(spark, awkward_dir, tmp_path):
    listings.stream_upsert_listings(spark, awkward_dir, str(tmp_path))
    quarantine_df = KeyedTable(spark, f"{tmp_path}/quarantine", ["event_id"]).read()
    invalid_ids = {
        (e["event_id"],) for e in EVENTS if None in (e["listing_id"], e["event_time"])
    }
    assert_same_rows(quarantine_df.select("event_id"), invalid_ids)


def test_redelivered_events_are_deduplicated_before_shuffle(spark, tmp_path):
    offer = next(event for event in EVENTS if not event["withdrawn"])
    data_dir = samples.write_tables(tmp_path, listing_feed=[offer] * 30_000)
    writer = feed.offers(feed.read_feed(spark, data_dir), ["price"]).writeStream.format(
        "noop"
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated == 1
        and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


@pytest.mark.parametrize("name", ["stream_clean_listings", "stream_daily_quality"])
def test_stream_starts_with_empty_source_directory(spark, data_dir, name):
    original_conf = dict(spark.conf.getAll)
    assert JOBS[name](spark, data_dir).isEmpty()
    assert dict(spark.conf.getAll) == original_conf
