"""Read and validate manually maintained JSON dictionaries.

A documents DataFrame has ``file_name``, ``kind`` and ``json_text``. Kinds 'brands' and 'parents'
are a single object mapping strings to strings or null. Kind 'models' is
``{"aliases": {key: label}, "regex_rules": [{"pattern": ..., "replace": ...}]}``.

A document is accepted or rejected as a whole: a partial dictionary would silently erase values.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.names import literal
from lotwash.operators.columns import create_local_frame
from lotwash.operators.dictionary import (
    BRAND_ALIASES,
    MODEL_ALIASES,
    MODEL_BRANDS,
    MODEL_RULES,
    Edition,
)
from lotwash.sources.files import Folder
from lotwash.sources.tables import table_path, write_table
from lotwash.workspace import measure

DOCUMENTS_TABLE = "mapping_files"
DOCUMENTS_SCHEMA = "file_name STRING, kind STRING, json_text STRING"

# Dictionary name for each document kind.
DICTIONARY_BY_KIND = {
    "brands": BRAND_ALIASES,
    "models": MODEL_ALIASES,
    "parents": MODEL_BRANDS,
}

# File names of the next dictionary version, by document kind.
NEXT_VERSION_FILES = {kind: f"next/{kind}.json" for kind in DICTIONARY_BY_KIND}

_MAX_NAMES_LOGGED = 20
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_CORRUPT_RECORD_OPTIONS = "map('columnNameOfCorruptRecord', 'misshapen')"
_RULESET_SCHEMA = (
    "aliases MAP<STRING, VARIANT>,"
    " regex_rules ARRAY<STRUCT<pattern: VARIANT, replace: VARIANT>>, misshapen STRING"
)

log = logging.getLogger(__name__)


class InvalidDocumentError(ValueError):
    """Raised when a required document is missing or invalid."""


def read_documents(spark: SparkSession, mapping_dir: str) -> DataFrame:
    """Read the ``mapping_files`` table in ``mapping_dir``, falling back to its ``*.json`` files.

    A file's kind is the first word of its name, e.g. 'brands' for ``draft/brands-a.json``.
    """
    folder = Folder(spark, mapping_dir)
    if folder.holds(f"{DOCUMENTS_TABLE}.parquet"):
        return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
            table_path(mapping_dir, DOCUMENTS_TABLE)
        )
    file_names = create_local_frame(
        spark, [(name,) for name in folder.find("*.json")], "file_name string"
    )
    return file_names.join(folder.contents("*.json"), "file_name", "left").selectExpr(
        "file_name",
        "regexp_extract(substring_index(file_name, '/', -1), '^[a-z]*', 0) AS kind",
        "try_validate_utf8(CAST(content AS STRING)) AS json_text",
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse documents into ``file_name``, ``kind``, ``valid``, ``labels`` and ``rules``.

    ``labels`` and ``rules`` are arrays of (``key``, ``label``) structs in document order, including
    duplicate keys. Both are null for invalid documents.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the text
    # in an array with its hash as a sentinel: the hash is second only if the text is a single value.
    sentinel = "sha2(json_text, 256)"
    wrapped_json = f"""concat('[', json_text, ',"', {sentinel}, '"]')"""
    parsed_array = f"from_json({wrapped_json}, 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})"
    ruleset_json = (
        """if(kind = 'models', json_text, concat('{"aliases":', json_text, '}'))"""
    )
    parsed = documents.selectExpr(
        "file_name",
        "kind",
        f"get({parsed_array}, 1) = {sentinel} AS is_json",
        f"json_object_keys({ruleset_json}) AS sections",
        f"from_json({ruleset_json}, '{_RULESET_SCHEMA}', {_CORRUPT_RECORD_OPTIONS}) AS body",
    )
    is_valid_sql = """
        is_json AND sections IS NOT NULL AND body.misshapen IS NULL
        AND (NOT array_contains(sections, 'aliases') OR forall(
            map_values(body.aliases),
            label -> label IS NULL OR schema_of_variant(label) IN ('STRING', 'VOID')))
        AND (NOT array_contains(sections, 'regex_rules') OR forall(
            body.regex_rules,
            rule -> schema_of_variant(rule.pattern) = 'STRING'
                AND schema_of_variant(rule.replace) = 'STRING'))"""
    entry_sql = "named_struct('key', string({}), 'label', string({}))".format
    return parsed.selectExpr("*", f"({is_valid_sql}) IS TRUE AS valid").selectExpr(
        "file_name",
        "kind",
        "valid",
        f"if(valid, transform(map_entries(body.aliases), e -> {entry_sql('e.key', 'e.value')}), NULL)"
        " AS labels",
        f"if(valid, transform(body.regex_rules, r -> {entry_sql('r.pattern', 'r.replace')}), NULL)"
        " AS rules",
    )


def document_labels(parsed: DataFrame) -> DataFrame:
    """Return ``file_name``, ``key`` and ``label``, keeping each key's last occurrence per file."""
    return (
        parsed.selectExpr("file_name", "posexplode(labels) AS (position, entry)")
        .groupBy("file_name", "entry.key")
        .agg(F.expr("max_by(entry.label, position) AS label"))
    )


def document_rules(parsed: DataFrame) -> DataFrame:
    """Return ``file_name``, 1-based ``rule_no``, ``regex`` and ``replacement`` for each rule."""
    return parsed.selectExpr(
        "file_name", "posexplode(rules) AS (position, rule)"
    ).selectExpr(
        "file_name",
        "position + 1 AS rule_no",
        "rule.key AS regex",
        "rule.label AS replacement",
    )


def report_invalid_documents(parsed: DataFrame, path: str) -> None:
    """Write the names of the invalid documents to a table, and log the first few."""
    invalid_df = write_table(
        parsed.where("NOT valid").select("file_name", "kind"), path
    )
    file_names = sorted(row.file_name for row in invalid_df.take(_MAX_NAMES_LOGGED))
    if file_names:
        log.warning(
            "Invalid documents were left out: %s (see %s)", ", ".join(file_names), path
        )


def read_json_dictionaries(
    spark: SparkSession, mapping_dir: str, files: Mapping[str, str] = NEXT_VERSION_FILES
) -> Edition:
    """Read an ``Edition`` from ``mapping_dir``; ``files`` maps document kinds to file names.

    Raises ``InvalidDocumentError`` if a document is missing or invalid, and ``InvalidRule`` if a
    rule is invalid.
    """
    if not files or not set(files) <= set(DICTIONARY_BY_KIND):
        raise ValueError(f"Name documents of the kinds {list(DICTIONARY_BY_KIND)}.")
    return Edition.from_entries(
        _extract_dictionary_entries(read_documents(spark, mapping_dir), files)
    )


def _extract_dictionary_entries(
    documents: DataFrame, files: Mapping[str, str]
) -> DataFrame:
    kind_cases = " ".join(
        f"WHEN {literal(name)} THEN '{kind}'" for kind, name in files.items()
    )
    tagged = documents.withColumn("kind", F.expr(f"CASE file_name {kind_cases} END"))
    parsed = measure(
        parse_documents(tagged.where("kind IS NOT NULL")),
        **{kind: f"min(if(kind = '{kind}', valid, NULL))" for kind in files},
    )
    errors = [
        f"{files[kind]} is {'absent' if is_valid is None else 'invalid'}"
        for kind, is_valid in parsed.metrics.items()
        if not is_valid
    ]
    if errors:
        raise InvalidDocumentError("; ".join(sorted(errors)))
    dictionary_cases = " ".join(
        f"WHEN '{kind}' THEN '{name}'" for kind, name in DICTIONARY_BY_KIND.items()
    )
    labels = parsed.frame.selectExpr(
        f"CASE kind {dictionary_cases} END", "posexplode(labels)"
    )
    rules = parsed.frame.selectExpr(f"'{MODEL_RULES}'", "posexplode(rules)")
    return (
        labels.union(rules)
        .toDF("dictionary_name", "position", "entry")
        .selectExpr(
            "dictionary_name", "position + 1L AS entry_no", "entry.key", "entry.label"
        )
    )
