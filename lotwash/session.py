"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # By default, grouped sketches fall back to sort-based aggregation at only 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM never JIT-compiles larger methods, so such stages run faster without
    # whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The longer jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lotwash").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not spark.conf.get(SHUFFLE_PARTITIONS, None):
        spark.conf.set(SHUFFLE_PARTITIONS, default_shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def default_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count.

    Uses one per core in local mode. On a cluster, uses four per core, with Spark's default of 200
    as the minimum.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores if is_local(spark) else max(200, 4 * n_cores)
