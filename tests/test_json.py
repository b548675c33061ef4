"""Test JSON dictionary reads and writes against Python's parser. Malformed inputs are synthetic."""

import json
from unittest.mock import Mock

import pytest

from lotwash.operators.columns import create_local_frame
from lotwash.plans import dictionaries, editions
from lotwash.sources.files import Folder
from lotwash.sources.json_objects import write_json_object
from tests import samples
from tests.compare import assert_same_rows

VALID_FLAT = [
    "{}",
    ' \n{"a": "1", "A": null, "a": "2", "": ""}\t',
    r'{"\/\"\\\n": "🚗", "Ž": "null"}',
    '{"aliases": "x", "misshapen": "y"}',
]
INVALID_FLAT = [
    "",
    "null",
    '"text"',
    '[{"a": "1"}]',
    '{"a": 1}',
    '{"a": true}',
    '{"a": NaN}',
    '{"a": {"b": "c"}}',
    '{"a": ["b"]}',
    "{'a': 'b'}",
    '{"a": "b",}',
    '{"a": "b"} x',
    '{"a": "b"}{}',
    '{"a": "b"}]',
    '{"a": "b"}, "c": {}',
    '{"a": "b\n"}',
    r'{"a": "\x"}',
    '{"a": "b", "c"',
]
VALID_RULESETS = [
    "{}",
    '{"aliases": {}, "regex_rules": []}',
    '{"misshapen": [1, {"a": 1, "a": 2}], "Aliases": 5, "aliases": {"k": null}}',
    '{"aliases": {"k": "old"}, "aliases": {"j": "new"}}',
    r'{"regex_rules": [{"replace": "\\1", "pattern": "(", "note": 1},'
    ' {"pattern": "", "replace": ""}]}',
]
INVALID_RULESETS = [
    "[]",
    '[{"aliases": {"k": "v"}}]',
    '{"aliases": null}',
    '{"aliases": []}',
    '{"aliases": ""}',
    '{"aliases": {"k": 1}}',
    '{"aliases": {"k": "v"}, "regex_rules": null}',
    '{"aliases": {"k": "v"}, "regex_rules": {"pattern": "a", "replace": "b"}}',
    '{"aliases": {"k": "v"}, "regex_rules": [null]}',
    '{"aliases": {"k": "v"}, "regex_rules": ["a"]}',
    '{"aliases": {"k": "v"}, "regex_rules": [{"pattern": "a"}]}',
    '{"aliases": {"k": "v"}, "regex_rules": [{"pattern": "a", "replace": 1}]}',
    '{"aliases": {"k": "v"}, "note": tru}',
]


def named(prefix: str, texts: list[str]) -> dict[str, str]:
    return {f"{prefix}-{i}.json": text for i, text in enumerate(texts)}


def read_invalid_file_names(spark, output_dir) -> set[str]:
    report_df = spark.read.parquet(f"{output_dir}/invalid_documents")
    return {row.file_name for row in report_df.collect()}


def test_dictionary_scan_rejects_invalid_documents_entirely(spark, tmp_path, caplog):
    valid = named("ok/brands", VALID_FLAT)
    invalid = named("parents", INVALID_FLAT)
    input_dir = samples.write_files(tmp_path / "in", valid | invalid)
    (tmp_path / "in" / "brands-latin.json").write_bytes('{"é": "x"}'.encode("latin-1"))
    assert_same_rows(
        editions.dictionary_scan(spark, input_dir, str(tmp_path)),
        [
            (name, *entry)
            for name, text in valid.items()
            for entry in json.loads(text).items()
        ],
    )
    assert read_invalid_file_names(spark, tmp_path) == {*invalid, "brands-latin.json"}
    assert "brands-latin.json" in caplog.text


def test_ruleset_scan_rejects_invalid_documents_entirely(spark, tmp_path):
    valid = named("ok/models", VALID_RULESETS)
    invalid = named("models", INVALID_RULESETS)
    input_dir = samples.write_files(tmp_path / "in", valid | invalid)
    editions.ruleset_scan(spark, input_dir, str(tmp_path))
    aliases, rules = [], []
    for name, text in valid.items():
        document = json.loads(text)
        aliases += [(name, *entry) for entry in document.get("aliases", {}).items()]
        for rule_no, rule in enumerate(document.get("regex_rules", []), start=1):
            rules.append((name, rule_no, rule["pattern"], rule["replace"]))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/aliases"), aliases)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rules"), rules)
    assert read_invalid_file_names(spark, tmp_path) == set(invalid)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_export_model_counts_overwrites_file(
    spark, tmp_path, as_if_large, request, tables
):
    target = tmp_path / "model_counts.json"
    target.write_text("x" * 100_000)
    counts = dictionaries.export_model_counts(
        spark, request.getfixturevalue(tables), str(tmp_path)
    )
    entries = json.loads(target.read_text(encoding="utf-8"), object_pairs_hook=list)
    assert_same_rows(counts, entries)
    assert [n for _, n in entries] == sorted((n for _, n in entries), reverse=True)
    assert [path for path in tmp_path.iterdir() if path.suffix != ".crc"] == [target]


def test_failed_export_preserves_existing_file(spark, tmp_path, monkeypatch):
    target = tmp_path / "counts.json"
    target.write_text("{}")
    monkeypatch.setattr(
        Folder, "concatenate", Mock(side_effect=OSError("storage is away"))
    )
    with pytest.raises(OSError):
        write_json_object(
            spark.range(1).selectExpr("'k' AS key", "id"), "key", "id", str(target)
        )
    assert list(tmp_path.iterdir()) == [target] and target.read_text() == "{}"


def test_exported_dictionary_is_readable_after_manual_edit(spark, tmp_path):
    for label in ("first", "the second"):
        df = create_local_frame(
            spark, [("k", label), ("none", None)], "key string, label string"
        )
        write_json_object(df, "key", "label", f"{tmp_path}/brands.json")
    target = tmp_path / "brands.json"
    target.write_text(target.read_text().replace("second", "third"))
    expected = [("brands.json", "k", "the third"), ("brands.json", "none", None)]
    assert_same_rows(editions.dictionary_scan(spark, str(tmp_path)), expected)


def test_export_merges_partitions_into_single_file(
    spark, tmp_path, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "24"})
    target = tmp_path / "brands.json"
    entries_df = spark.range(5000).selectExpr(
        "string(id) AS key", "'é' || id AS label", "id"
    )
    write_json_object(entries_df, "key", "label", str(target), ["id"])
    expected = [(str(i), f"é{i}") for i in range(5000)]
    assert (
        json.loads(target.read_text(encoding="utf-8"), object_pairs_hook=list)
        == expected
    )
    scanned_df = editions.dictionary_scan(spark, str(tmp_path))
    assert_same_rows(scanned_df, [("brands.json", *entry) for entry in expected])


def test_export_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_json_object(
            spark.range(1).selectExpr("'k' AS key", "id"), "key", "id", str(tmp_path)
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_derived_brands_are_saved_as_flat_dictionary(spark, awkward_dir, tmp_path):
    brands_df = dictionaries.derive_model_brands(spark, awkward_dir, str(tmp_path))
    saved = json.loads((tmp_path / "parents.json").read_text(encoding="utf-8"))
    assert_same_rows(brands_df.select("model", "brand"), saved.items())
