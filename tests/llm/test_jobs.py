"""Test the corpus jobs on generated tables, against reference SQL or on held-out rows."""

import zlib

import pytest

from lotwash.llm import jobs, jobs_sql
from lotwash.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, assert_scalable_plan


@pytest.mark.parametrize(
    "name",
    [
        "archive_pages",
        "remove_repeated_lines",
        "join_similar_documents",
        "find_near_duplicates",
        "audit_filter_orders",
        "report_conversation_repairs",
    ],
)
def test_job_matches_reference_sql(spark, small_dir, name):
    result = getattr(jobs, name)(spark, small_dir)
    assert_scalable_plan(result)
    assert_matches_sql(result, getattr(jobs_sql, name.upper()), small_dir)


@pytest.mark.parametrize(
    "job, table, truth, guess, n_folds, fold",
    [
        (jobs.predict_languages, jobs.DOCUMENTS, "lang", "lang_pred", 5, 0),
        (jobs.predict_quality, jobs.LABELS, "quality", "predicted", 3, 1),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path, job, table, truth, guess, n_folds, fold
):
    predictions = job(spark, medium_dir).collect()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % n_folds == fold)
        for r in predictions
    )
    labels = dict(
        read_table(spark, medium_dir, table).select("doc_id", truth).collect()
    )
    correct = [
        r[guess] == labels[r.doc_id]
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 50
    for name in {jobs.DOCUMENTS, table}:
        df = read_table(spark, medium_dir, name)
        mask_expr = (
            f"if(crc32(string(doc_id)) % {n_folds} = {fold}, NULL, {truth}) AS {truth}"
        )
        masked_df = df.selectExpr(*(mask_expr if c == truth else c for c in df.columns))
        masked_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), predictions)


def test_style_rules_agree_with_quality_labels(spark, medium_dir):
    results = jobs.apply_quality_rules(spark, medium_dir).collect()
    quality = dict(
        read_table(spark, medium_dir, jobs.LABELS).select("doc_id", "quality").collect()
    )
    labelled = [row for row in results if row.doc_id in quality and not row.base_failed]
    assert sum(row.kept == quality[row.doc_id] for row in labelled) >= 0.99 * len(
        labelled
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_every_verbatim_benchmark_item_is_found(spark, medium_dir):
    items = read_table(spark, medium_dir, jobs.BENCHMARK).collect()
    docs = read_table(spark, medium_dir, jobs.DOCUMENTS).collect()
    verbatim = {
        (d.doc_id, item.item_id) for d in docs for item in items if item.text in d.text
    }
    leaks = jobs.find_benchmark_leaks(spark, medium_dir).collect()
    detected = {(row.doc_id, match.item_id) for row in leaks for match in row.matches}
    assert verbatim and verbatim <= detected and len(detected) < 1.5 * len(verbatim)
