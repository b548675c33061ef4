"""Test keyed tables, idempotent merges, and the side outputs that jobs write."""

from datetime import datetime

import pytest

from lotwash.functions.rules import InvalidRule
from lotwash.operators.changes import EDITION_KEY
from lotwash.operators.cleaning import clean
from lotwash.operators.columns import create_local_frame, nan_to_null
from lotwash.operators.dictionary import Edition
from lotwash.operators.imputation import impute
from lotwash.plans import cleaning, distributions, editions, preparation, screening
from lotwash.plans.common import load_clean_train, raw_train
from lotwash.sources.keyed_table import KeyedTable
from lotwash.sources.mapping_documents import (
    InvalidDocumentError,
    read_json_dictionaries,
)
from tests import samples
from tests.compare import assert_same_rows


def test_upserts_deletes_and_compaction(spark, tmp_path):
    def make_changes(*rows):
        return create_local_frame(spark, rows, "key string, n long, gone boolean")

    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    assert not table.exists()
    table.replace(
        make_changes(("a", 1, None), ("b", 1, None), (None, 1, None)).drop("gone")
    )
    initial_df = table.read()
    table.merge(
        make_changes(("a", 2, True), (None, 2, None), ("c", 2, False)), removed="gone"
    )
    # Simulate the uncommitted output of an interrupted merge.
    (tmp_path / "changes=3" / "_temporary").mkdir(parents=True)
    table.merge(make_changes(("a", 3, False), ("c", 3, True)), removed="gone")
    assert_same_rows(table.read(), [("a", 3), ("b", 1), (None, 2)])
    assert table.superseded() == []

    table.merge(make_changes(("d", 4, False)), removed="gone")
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert len(reopened.superseded()) == 4
    assert_same_rows(reopened.read(), [("a", 3), ("b", 1), (None, 2), ("d", 4)])
    assert ("c", 3) in reopened.read(with_removed=True).collect()
    assert_same_rows(initial_df, [("a", 1), ("b", 1), (None, 1)])


def test_merge_rejects_mismatched_columns(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).replace(
        spark.range(2).selectExpr("id", "1 AS n")
    )
    with pytest.raises(ValueError, match="columns"):
        KeyedTable(spark, str(tmp_path), ["id"]).merge(spark.range(1))


def test_dictionary_update_stores_next_edition_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    editions.merge_dictionary_update(spark, awkward_dir, str(tmp_path))
    written_paths = sorted(tmp_path.rglob("*"))
    rerun_df = editions.merge_dictionary_update(spark, awkward_dir, str(tmp_path))
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert sorted(tmp_path.rglob("*")) == written_paths

    stored_edition = Edition.from_entries(
        KeyedTable(spark, f"{tmp_path}/edition", EDITION_KEY).read()
    )
    next_edition = read_json_dictionaries(spark, awkward_dir)
    assert stored_edition.rules == next_edition.rules
    for name in ("brands", "models", "parents"):
        assert_same_rows(
            getattr(stored_edition, name).table.frame,
            getattr(next_edition, name).table.frame,
        )


def test_reclean_matches_full_refresh_and_is_idempotent(spark, awkward_dir, tmp_path):
    assert not editions.reclean_after_update(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert editions.reclean_after_update(spark, awkward_dir, str(tmp_path)).isEmpty()
    expected_df = clean(
        raw_train(spark, awkward_dir), read_json_dictionaries(spark, awkward_dir)
    )
    stored_df = KeyedTable(spark, f"{tmp_path}/listings", ["listing_id"]).read()
    assert_same_rows(stored_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "job", [editions.merge_dictionary_update, editions.reclean_after_update]
)
@pytest.mark.parametrize(
    "models, error",
    [
        ("{", InvalidDocumentError),
        ('{"regex_rules": [{"pattern": "(", "replace": ""}]}', InvalidRule),
    ],
)
def test_invalid_edition_raises_without_writing_output(
    spark, tmp_path, job, models, error
):
    texts = {"brands": "{}", "models": models, "parents": "{}"}
    documents = [(f"next/{kind}.json", kind, text) for kind, text in texts.items()]
    data_dir = samples.write_tables(tmp_path / "in", mapping_files=documents)
    with pytest.raises(error):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_event_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    tables = samples.make_edge_case_tables()
    feed = tables.pop("listing_feed")
    newest_first = sorted(
        feed, key=lambda event: event["event_time"] or datetime.min, reverse=True
    )
    for batch_id, batch in enumerate([newest_first[:70], newest_first[70:], feed]):
        data_dir = samples.write_tables(
            tmp_path / f"in{batch_id}", **tables, listing_feed=batch
        )
        merged_df = editions.merge_listing_changes(spark, data_dir, str(tmp_path))
    assert_same_rows(merged_df, editions.merge_listing_changes(spark, awkward_dir))
    invalid_ids = {
        (e["event_id"],) for e in feed if None in (e["listing_id"], e["event_time"])
    }
    quarantine_df = KeyedTable(spark, f"{tmp_path}/quarantine", ["event_id"]).read()
    assert_same_rows(quarantine_df.select("event_id"), invalid_ids)


def test_clean_listings_overwrites_previous_features(
    spark, awkward_dir, empty_dir, tmp_path
):
    cleaning.clean_listings(spark, awkward_dir, str(tmp_path))
    cleaning.clean_listings(spark, empty_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/clean_features").isEmpty()


def test_every_listing_either_passes_or_is_quarantined(spark, awkward_dir, tmp_path):
    screening.validate_listings(spark, awkward_dir, str(tmp_path))
    passed_df, failed_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("passed", "quarantine")
    )
    assert failed_df.where("size(failed_checks) = 0").isEmpty()
    assert_same_rows(
        passed_df.union(failed_df.drop("failed_checks")), raw_train(spark, awkward_dir)
    )


def test_infinity_fails_integer_checks(spark, tmp_path):
    listing = {
        "listing_id": 1,
        "reg_year": float("-inf"),
        "previous_owners": float("inf"),
    }
    data_dir = samples.write_tables(tmp_path, train_listings=[listing])
    violations_df = screening.validate_listings(spark, data_dir)
    assert {row.check_name for row in violations_df.collect()} == {
        "fractional_year",
        "bad_owners",
    }


def test_joining_features_and_target_restores_input(spark, awkward_dir, tmp_path):
    target_df = preparation.split_features_target(spark, awkward_dir, str(tmp_path))
    joined_df = spark.read.parquet(f"{tmp_path}/features").join(target_df, "listing_id")
    assert_same_rows(nan_to_null(joined_df), nan_to_null(raw_train(spark, awkward_dir)))


def test_saved_medians_impute_new_listings_consistently(spark, awkward_dir, tmp_path):
    preparation.prepare_train_and_test(spark, awkward_dir, str(tmp_path))
    expected_df = spark.read.parquet(f"{tmp_path}/test").where("year_imputed")
    new_df = expected_df.selectExpr("brand", "model", "double(NULL) AS reg_year")
    medians_df = spark.read.parquet(f"{tmp_path}/year_medians")
    assert not expected_df.isEmpty()
    imputed_df = impute(new_df, "reg_year", medians_df, keep="reg_year IS NOT NULL")
    assert_same_rows(imputed_df, expected_df.select(new_df.columns))


def test_repair_changes_only_future_years(spark, awkward_dir, tmp_path):
    preparation.repair_future_years(spark, awkward_dir, str(tmp_path))
    repaired_df = spark.read.parquet(f"{tmp_path}/repaired_listings")
    assert repaired_df.where("reg_year > 2020").isEmpty()
    cleaned_df = load_clean_train(spark, awkward_dir)
    revert_exprs = [
        name.replace("reg_year", "coalesce(old_year, reg_year)")
        for name in cleaned_df.columns
    ]
    assert_same_rows(repaired_df.selectExpr(*revert_exprs), cleaned_df)


def test_inspect_year_outputs_match_individual_jobs(spark, awkward_dir, tmp_path):
    distributions.inspect_year(spark, awkward_dir, str(tmp_path))
    box_df = distributions.box_summary(spark, awkward_dir).where(
        "column_name = 'reg_year'"
    )
    nearly_new_df = screening.nearly_new_listings(spark, awkward_dir).select(
        "listing_id", "sort_no"
    )
    for name, expected_df in {
        "year_histogram": distributions.year_histogram(spark, awkward_dir),
        "year_density": distributions.year_density(spark, awkward_dir),
        "year_box": box_df.drop("column_name"),
        "future_years": screening.filter_threshold(spark, awkward_dir),
        "nearly_new": nearly_new_df,
    }.items():
        saved_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert_same_rows(saved_df.select(expected_df.columns), expected_df)
