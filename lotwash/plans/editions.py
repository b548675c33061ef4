"""Jobs that parse dictionary documents and incrementally update stored tables."""

from pyspark.sql import DataFrame, SparkSession

from lotwash.listings import KEY, STATE_COLUMNS
from lotwash.operators import changes
from lotwash.operators.cleaning import clean
from lotwash.operators.dictionary import MODEL_RULES
from lotwash.plans.common import raw_train, write_tables
from lotwash.sources import mapping_documents as documents
from lotwash.sources.keyed_table import KeyedTable
from lotwash.sources.tables import (
    FEED,
    read_edition,
    read_dictionary_entries,
    read_table,
)
from lotwash.workspace import checkpoint, measure, run_concurrently, new_scratch_path


def dictionary_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each key in the flat JSON dictionaries, keeping the last value for duplicate keys.

    Writes the names of skipped documents to ``invalid_documents``.
    """
    parsed = _load_parsed_documents(spark, data_dir, "kind IN ('brands', 'parents')")
    output_dir = output_dir or new_scratch_path(spark, "dictionary_scan")
    documents.report_invalid_documents(parsed, f"{output_dir}/invalid_documents")
    return documents.document_labels(parsed).toDF("file_name", "map_key", "map_value")


def ruleset_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the aliases and ordered regex rules from each model document.

    Writes them to the ``aliases`` and ``rules`` tables, and the names of skipped documents to
    ``invalid_documents``.
    """
    parsed = _load_parsed_documents(spark, data_dir, "kind = 'models'")
    output_dir = output_dir or new_scratch_path(spark, "ruleset_scan")
    tables = {
        "aliases": documents.document_labels(parsed),
        "rules": documents.document_rules(parsed),
    }
    saved_tables, _ = run_concurrently(
        spark,
        [
            lambda: write_tables(spark, output_dir, tables),
            lambda: documents.report_invalid_documents(
                parsed, f"{output_dir}/invalid_documents"
            ),
        ],
    )
    aliases = saved_tables["aliases"].selectExpr(
        "file_name", "'aliases'", "0", "key", "label"
    )
    rules = saved_tables["rules"].selectExpr(
        "file_name", "'regex_rules'", "* EXCEPT (file_name)"
    )
    return aliases.union(rules).toDF(
        "file_name", "section", "rule_no", "match_text", "result_text"
    )


def _load_parsed_documents(spark: SparkSession, data_dir: str, where: str) -> DataFrame:
    filtered = documents.read_documents(spark, data_dir).where(where)
    return checkpoint(documents.parse_documents(filtered))


def merge_dictionary_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the next edition into the stored dictionaries and return the outcome for each key.

    The keyed table ``edition`` is initialized from the current dictionary tables. Keys and rules
    are updated in a single merge, only after all new documents and rules pass validation.
    """
    next_edition = documents.read_json_dictionaries(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "merge_dictionary_update")
    target = KeyedTable(spark, f"{output_dir}/edition", changes.EDITION_KEY)
    if not target.exists():
        target.replace(
            changes.resolve_entries(read_dictionary_entries(spark, data_dir))
        )
    diff = measure(
        changes.diff_editions(
            target.read(), changes.resolve_entries(next_edition.entries)
        ),
        n_changed="count_if(outcome != 'unchanged')",
    )
    if diff.metrics["n_changed"]:
        changed = diff.frame.where("outcome != 'unchanged'").selectExpr(
            *changes.EDITION_KEY, "new_label AS label", "outcome = 'deleted' AS deleted"
        )
        target.merge(changed, removed="deleted")
    return diff.frame.where(f"dictionary_name != '{MODEL_RULES}'").selectExpr(
        "dictionary_name", "key AS map_key", "old_label", "new_label", "outcome"
    )


def reclean_after_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reclean stored listings with the next edition and return those whose brand or model changed.

    The keyed table ``listings`` is initialized with the training listings, cleaned with the current
    edition. It retains the raw names because cleaning is not idempotent: a second pass can turn a
    cleaned name into null. Only changed rows are rewritten.
    """
    next_edition = documents.read_json_dictionaries(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "reclean_after_update")
    target = KeyedTable(spark, f"{output_dir}/listings", [KEY])
    if not target.exists():
        current_edition = read_edition(spark, data_dir)
        target.replace(
            changes.clean_with_raw_names(raw_train(spark, data_dir), current_edition)
        )
    changed = measure(changes.reclean_changed_rows(target.read(), next_edition))
    if changed.n_rows:
        target.merge(changed.frame.drop("old_brand", "old_model"))
    return changed.frame.selectExpr(
        KEY, "old_brand", "old_model", "brand AS new_brand", "model AS new_model"
    )


def merge_listing_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cleaned training listings after merging the feed's inserts, updates and deletes.

    The keyed table ``listings`` tracks the last event applied to each row and keeps tombstones for
    withdrawn listings, so stale events in later batches are ignored. Events with no listing ID or
    timestamp are written to the keyed table ``quarantine``.
    """
    edition = read_edition(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "merge_listing_changes")
    target = KeyedTable(spark, f"{output_dir}/listings", [KEY])
    quarantine = KeyedTable(spark, f"{output_dir}/quarantine", ["event_id"])

    def initialize_target() -> None:
        if not target.exists():
            listings = clean(
                raw_train(spark, data_dir).select(KEY, *STATE_COLUMNS), edition
            )
            null_event_exprs = [
                "bigint(NULL) AS event_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS event_time",
            ]
            target.replace(
                listings.selectExpr("*", *null_event_exprs, "'kept' AS outcome")
            )

    latest_events = changes.get_latest_events(read_table(spark, data_dir, FEED))
    _, events = run_concurrently(
        spark, [initialize_target, lambda: measure(latest_events)]
    )
    applicable = events.viewed(
        events.frame.where(changes.IS_APPLICABLE).drop("received_at")
    )
    unapplied = clean(
        changes.get_unapplied_events(applicable, target.read(with_removed=True)),
        edition,
    )
    run_concurrently(
        spark,
        [
            lambda: target.merge(unapplied, removed="withdrawn"),
            lambda: quarantine.merge(
                events.frame.where(f"NOT {changes.IS_APPLICABLE}")
            ),
        ],
    )
    return target.read().select(KEY, *STATE_COLUMNS, "outcome")
