"""Test that cleanup frees unused resources without affecting DataFrames still in use."""

import gc
import time
import weakref

from lotwash.llm.memory import cleanup_worker, trigger_spark_cleanup
from lotwash.operators.lookup import lookup


def test_cleanup_preserves_dataframes_in_use(spark):
    counts = spark.range(100).selectExpr("id % 7 AS key").groupBy("key").count()
    joined = lookup(spark.range(7).toDF("key"), counts, ["key"])
    before = sorted(joined.collect())
    trigger_spark_cleanup(spark)
    assert sorted(joined.collect()) == before
    assert sum(row["count"] for row in before) == 100


def test_cleanup_removes_shuffle_of_unreferenced_dataframe(spark):
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    shuffle_id = context.newShuffleId() + 1
    df = spark.range(100).repartition(3)
    df.collect()
    assert tracker.containsShuffle(shuffle_id)
    del df
    deadline = time.monotonic() + 60
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        trigger_spark_cleanup(spark)
        time.sleep(0.2)
    assert not tracker.containsShuffle(shuffle_id)


def test_single_cleanup_removes_shuffle_of_latest_write(spark, tmp_path):
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    shuffle_id = context.newShuffleId() + 1
    spark.range(100).repartition(3).write.parquet(f"{tmp_path}/step")
    assert tracker.containsShuffle(shuffle_id)
    context.listenerBus().waitUntilEmpty()
    trigger_spark_cleanup(spark)
    deadline = time.monotonic() + 10
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not tracker.containsShuffle(shuffle_id)


def test_worker_cleanup_freezes_gc_objects_only_on_first_call():
    class ReferenceCycle:
        def __init__(self):
            self.itself = self

    try:
        cleanup_worker()
        assert gc.get_freeze_count() > 0
        cycle = ReferenceCycle()
        cycle_ref = weakref.ref(cycle)
        cleanup_worker()
        del cycle
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()
