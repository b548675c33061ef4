"""Compute the changes to a stored table from a batch of CDC events or a new dictionary edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.operators.cleaning import clean
from lotwash.operators.dictionary import MODEL_RULES, Edition, get_latest_entries
from lotwash.operators.lookup import lookup
from lotwash.workspace import Measured

# An event can only be applied if it has both a listing id and an event time.
IS_APPLICABLE = "(listing_id IS NOT NULL AND event_time IS NOT NULL)"

# A stored edition has one row per dictionary key, with entry number 0, and one per rule.
EDITION_KEY = ["dictionary_name", "entry_no", "key"]


def get_latest_events(events_df: DataFrame) -> DataFrame:
    """Return the latest event per listing, plus inapplicable events deduplicated by ``event_id``.

    The highest ``event_id`` breaks ties in ``event_time``. Using an aggregation reduces hot keys
    before the shuffle and also works on streaming DataFrames.
    """
    return (
        events_df.selectExpr(
            f"{IS_APPLICABLE} AS applicable",
            f"if({IS_APPLICABLE}, listing_id, event_id) AS subject",
            "struct(*) AS event",
        )
        .groupBy("applicable", "subject")
        .agg(F.expr("max_by(event, struct(event.event_time, event.event_id)) AS event"))
        .select("event.*")
    )


def get_unapplied_events(latest_events: Measured, stored_df: DataFrame) -> DataFrame:
    """Return the ``latest_events`` that are newer than the last event applied to their listing.

    ``outcome`` is 'updated' if the listing existed before any event, otherwise 'inserted'.
    """
    matched_df = lookup(
        stored_df, latest_events, ["listing_id"], how="semi"
    ).selectExpr(
        "listing_id",
        "struct(event_time, event_id) AS applied",
        "outcome != 'inserted' AS original",
    )
    return (
        latest_events.frame.join(matched_df, "listing_id", "left")
        .where("applied.event_id IS NULL OR struct(event_time, event_id) > applied")
        .selectExpr(
            *latest_events.frame.columns,
            "if(original, 'updated', 'inserted') AS outcome",
        )
    )


def resolve_entries(entries_df: DataFrame) -> DataFrame:
    """Convert an edition's entries to their stored form, deduplicated by ``EDITION_KEY``."""
    rules_df = entries_df.where(f"dictionary_name = '{MODEL_RULES}'")
    return rules_df.unionByName(
        get_latest_entries(entries_df).selectExpr("*", "0L AS entry_no")
    )


def diff_editions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two resolved editions, giving each entry's ``old_label``, ``new_label`` and ``outcome``."""
    before_df = old_df.selectExpr(*EDITION_KEY, "label AS old_label", "true AS in_old")
    after_df = new_df.selectExpr(*EDITION_KEY, "label AS new_label", "true AS in_new")
    return before_df.join(after_df, EDITION_KEY, "full").selectExpr(
        *EDITION_KEY,
        "old_label",
        "new_label",
        """CASE WHEN in_old IS NULL THEN 'inserted'
                WHEN in_new IS NULL THEN 'deleted'
                WHEN old_label <=> new_label THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )


def clean_with_raw_names(listings_df: DataFrame, edition: Edition) -> DataFrame:
    """Clean listings, preserving the original values in ``raw_brand`` and ``raw_model``."""
    return clean(
        listings_df.selectExpr("*", "brand AS raw_brand", "model AS raw_model"), edition
    )


def reclean_changed_rows(stored_df: DataFrame, edition: Edition) -> DataFrame:
    """Return the ``clean_with_raw_names`` rows whose brand or model changes under ``edition``.

    The result has the updated values plus ``old_brand`` and ``old_model``. Only distinct spellings
    are recleaned; those that change are then joined back to the rows.
    """
    renamed_df = stored_df.withColumnsRenamed(
        {"brand": "old_brand", "model": "old_model"}
    )
    join_keys = ["raw_brand", "raw_model", "old_brand", "old_model"]
    spellings_df = renamed_df.select(join_keys).distinct()
    raw_df = spellings_df.selectExpr("*", "raw_brand AS brand", "raw_model AS model")
    changed_df = clean(raw_df, edition).where(
        "NOT (brand <=> old_brand AND model <=> old_model)"
    )
    updated_df = lookup(
        renamed_df, changed_df, join_keys, how="inner", null_matches=True
    )
    return updated_df.select(*stored_df.columns, "old_brand", "old_model")
