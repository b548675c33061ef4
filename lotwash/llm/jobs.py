"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.llm import (
    chosen_path,
    conversations,
    decontamination,
    filter_audit,
    language,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    passages,
    quality_model,
    quality_rules,
)
from lotwash.llm.web_archive import WebArchive
from lotwash.sources.tables import read_table
from lotwash.workspace import new_scratch_path

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"
PAGES = "pages"
CONVERSATIONS = "conversations"

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return passages.deduplicate_passages(read_table(spark, data_dir, DOCUMENTS))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains at least half of, in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in (DOCUMENTS, BENCHMARK)
    )
    return decontamination.find_contamination(docs, benchmark)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 80% that are not ``held_out``."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = _assign_fold(5) == 0
    predictions = language.detect_languages(
        docs, language.train_tagger(docs.where(~held_out))
    )
    return _with_holdout_flag(predictions, held_out)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repeat counts, and whether it passes all rules."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    cascade = quality_rules.plan_cascade(docs, quality_rules.STYLE_RULES)
    return quality_rules.build_quality_report(docs, cascade)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive, then read them back and return their metadata."""
    pages = read_table(spark, data_dir, PAGES)
    archive = WebArchive.write(pages, output_dir or new_scratch_path(spark, "archive"))
    return archive.read_pages(pages).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of those that are not ``held_out``."""
    docs, labels = (read_table(spark, data_dir, name) for name in (DOCUMENTS, LABELS))
    held_out = _assign_fold(3) == 1
    model = quality_model.train_quality_model(docs, labels.where(~held_out))
    return _with_holdout_flag(quality_model.score_quality(docs, model), held_out)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose words overlap by at least 80% with those of an earlier line."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, DOCUMENTS))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at Jaccard 0.8 on five-word shingles."""
    return chosen_path.find_similarity_clusters(read_table(spark, data_dir, DOCUMENTS))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, DOCUMENTS))


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation so that roles alternate and no turns are blank or duplicated."""
    return conversations.repair_conversations(
        read_table(spark, data_dir, CONVERSATIONS)
    )


def report_conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects, minimum-cost edits and repaired transcript digest."""
    return conversations.build_repair_report(read_table(spark, data_dir, CONVERSATIONS))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and keep flag, at Jaccard 0.8 on four-word shingles."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return near_duplicates.find_near_duplicates(docs, shingle_words=4)


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five filters remove per language and step, in each of their 120 orders."""
    docs, labels = (read_table(spark, data_dir, name) for name in (DOCUMENTS, LABELS))
    return filter_audit.audit_filters(docs, labels)


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. A null id gives null, so it is neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _with_holdout_flag(predictions: DataFrame, held_out: Column) -> DataFrame:
    flag = held_out.eqNullSafe(True).alias("held_out")
    return predictions.select("doc_id", flag, *predictions.columns[1:])
