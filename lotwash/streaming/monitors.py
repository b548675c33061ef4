"""Streaming jobs that maintain running counts and statistics for incoming offers.

Each job processes all available input and returns its output table. Rerunning it with the same
``output_dir``, on a schedule or after an interruption, resumes from the last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.listings import IS_FUTURE_YEAR, NAME_COLUMNS, NUMERIC_STATE_COLUMNS
from lotwash.operators.cleaning import clean, model_key
from lotwash.operators.columns import unpivot_numeric
from lotwash.operators.dictionary import MODEL_ALIASES, MODEL_RULES
from lotwash.operators.lookup import lookup
from lotwash.sources.json_objects import write_json_object
from lotwash.sources.keyed_table import KeyedTable
from lotwash.sources.tables import read_edition
from lotwash.streaming.feed import (
    process_aggregate_updates,
    read_current_rows,
    offers,
    read_feed,
)
from lotwash.workspace import new_scratch_path


def stream_model_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the count of every raw model spelling in ``model_counts`` and ``model_counts.json``."""
    output_dir = output_dir or new_scratch_path(spark, "stream_model_counts")
    events = offers(read_feed(spark, data_dir).where("model IS NOT NULL"), ["model"])
    counts = events.groupBy("model").agg(F.expr("count(*) AS n_events"))
    table = KeyedTable(spark, f"{output_dir}/model_counts", ["model"])

    def upsert_and_export(batch_df: DataFrame) -> None:
        table.merge(batch_df)
        path = f"{output_dir}/model_counts.json"
        write_json_object(table.read(), "model", "n_events", path, [F.desc("n_events")])

    process_aggregate_updates(counts, output_dir, upsert_and_export)
    return read_current_rows(table, like=counts)


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of late, imputed, missing and invalid values in ``daily_quality``.

    Events are grouped by event date, regardless of how late they arrive.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_daily_quality")
    timestamped = read_feed(spark, data_dir).where("event_time IS NOT NULL")
    events = offers(
        timestamped, ["event_time", "received_at", *NAME_COLUMNS, "reg_year"]
    )
    daily_counts = (
        clean(events, read_edition(spark, data_dir), filled_flag="filled")
        .groupBy(F.expr("date(event_time) AS event_day"))
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("count_if(received_at > event_time + INTERVAL 1 HOUR) AS n_late"),
            F.expr("count_if(filled) AS n_brand_filled"),
            F.expr("count_if(brand IS NULL) AS n_brand_missing"),
            F.expr("count_if(model IS NULL) AS n_model_missing"),
            F.expr("count_if(reg_year IS NULL) AS n_year_missing"),
            F.expr(f"count_if({IS_FUTURE_YEAR}) AS n_future_year"),
        )
    )
    return _upsert_aggregate(daily_counts, ["event_day"], output_dir, "daily_quality")


def stream_unknown_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track model keys with no matching alias, and their arrival times, in ``unknown_spellings``."""
    output_dir = output_dir or new_scratch_path(spark, "stream_unknown_spellings")
    edition = read_edition(spark, data_dir, MODEL_ALIASES, MODEL_RULES)
    keyed = read_feed(spark, data_dir).withColumn(
        "key", model_key("model", edition.models, edition.rules)
    )
    # Filter out known keys before deduplicating to keep the deduplication state small.
    unmatched = lookup(
        keyed.where("key IS NOT NULL"), edition.models.table, ["key"], how="anti"
    )
    key_stats = (
        offers(unmatched, ["key", "model", "received_at"])
        .groupBy(F.expr("key AS lookup_key"))
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("min(received_at) AS first_seen"),
            F.expr("max(received_at) AS last_seen"),
            F.expr("min_by(model, struct(received_at, event_id)) AS first_spelling"),
        )
    )
    return _upsert_aggregate(key_stats, ["lookup_key"], output_dir, "unknown_spellings")


def stream_numeric_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running statistics of numeric columns per cleaned brand in ``numeric_profile``."""
    output_dir = output_dir or new_scratch_path(spark, "stream_numeric_profile")
    events = offers(read_feed(spark, data_dir), [*NAME_COLUMNS, *NUMERIC_STATE_COLUMNS])
    cleaned = clean(events, read_edition(spark, data_dir))
    statistics = (
        unpivot_numeric(
            cleaned, NUMERIC_STATE_COLUMNS, keep=["brand"], finite_only=False
        )
        .groupBy("brand", "column_name")
        .agg(
            F.expr("count(value) AS n_present"),
            F.expr("count_if(value IS NULL) AS n_missing"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS std"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    return _upsert_aggregate(
        statistics, ["brand", "column_name"], output_dir, "numeric_profile"
    )


def _upsert_aggregate(
    agg_df: DataFrame, key: list[str], output_dir: str, table_name: str
) -> DataFrame:
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/{table_name}", key)
    process_aggregate_updates(agg_df, output_dir, table.merge)
    return read_current_rows(table, like=agg_df)
