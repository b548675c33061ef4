"""Tests for CSV ingestion, idempotent loads and the full pipeline. Malformed data is synthetic."""

import csv
import itertools
import json
import random
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotwash.functions.csv_fields import split_fields
from lotwash.listings import COLUMN_TYPES
from lotwash.operators.columns import create_local_frame
from lotwash.plans import deliveries
from lotwash.plans.cleaning import clean_listings
from lotwash.sources import csv_lines
from lotwash.sources.csv_lines import read_delivery
from lotwash.sources.csv_records import CsvRecords
from lotwash.sources.csv_tables import MalformedCsvError
from lotwash.sources.delivery_store import DeliveryStore
from lotwash.sources.mapping_documents import InvalidDocumentError
from tests import samples
from tests.compare import assert_same_rows, get_physical_plan


def write_delivery(
    data_dir: Path, files: dict[str, list[str]], ending: str = "\n"
) -> str:
    return samples.write_files(
        data_dir,
        {
            name: "".join(line + ending for line in lines)
            for name, lines in files.items()
        },
    )


def parse_fields_strictly(line: str) -> list[str] | None:
    """Parse a line with csv.reader. Return None if no valid quoting of its fields reproduces it."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    ]
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_split_fields_follows_rfc_4180_for_all_short_lines(spark):
    lines = ["".join(c) for n in range(7) for c in itertools.product('a",\\', repeat=n)]
    df = create_local_frame(spark, [(line,) for line in lines], "line string")
    actual = [row[0] for row in df.select(split_fields(F.col("line"))).collect()]
    assert actual == [parse_fields_strictly(line) for line in lines]


def test_parse_reports_first_rejection_reason_per_line(spark, awkward_dir):
    parsed_df = CsvRecords(read_delivery(spark, awkward_dir)).parse(COLUMN_TYPES)
    by_text = {row.line_text[:22]: row for row in parsed_df.collect()}
    assert {
        text: by_text[text].outcome
        for text in by_text
        if text[:2] in ("5,", "8,", "15")
    } == {
        '5,"Arvo,Comet': "bad_quoting",
        "8,Arvo,Comet,soon": "bad_number",
        "8,Orphan": "accepted",
        "15,Arvo": "no_header",
    }
    assert by_text[",,,,,,,,"].outcome == "too_many_fields"
    assert by_text['16,"Arvo'].outcome == "no_header"
    record = by_text['2,,"Lumina",2018.5, 1e'].record
    assert record[:6] == (2, None, "Lumina", 2018.5, 1000.0, 1.0)
    assert (record.seller_note, record.price) == ('says "as new", twice\\', -0.5)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_lines_are_numbered_across_file_blocks(spark, tmp_path, settings, ending):
    settings({"spark.sql.files.maxPartitionBytes": "4000"})
    files = samples.csv_files() | {
        "test/a +b [1]%.csv": [f"line {i}" for i in range(1500)]
    }
    data_dir = write_delivery(tmp_path / "new delivery", files, ending)
    assert_same_rows(read_delivery(spark, data_dir).lines, samples.csv_lines(files))


def test_read_checkpoints_no_lines_pins_blocks_and_detects_file_changes(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    noise = [random.Random(i).randbytes(100).hex() for i in range(5000)]
    data_dir = write_delivery(tmp_path, {"train.csv": ["noise", *noise]})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*"))
    lines_df = read_delivery(spark, data_dir).lines
    assert [row.line_text for row in lines_df.orderBy("line_no").collect()][1:] == noise
    file_sizes = [
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - paths_before
        if path.is_file()
    ]
    assert sum(file_sizes) < 20_000
    settings({"spark.sql.files.maxPartitionBytes": "70000"})
    assert [row.line_text for row in lines_df.orderBy("line_no").collect()][1:] == noise
    write_delivery(
        tmp_path,
        {"train.csv": ["noise", *(f"{line[:99]}\n{line[100:]}" for line in noise)]},
    )
    with pytest.raises(PySparkException, match="has changed"):
        lines_df.select("line_no").collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_scan_matches_pandas_on_multiline_records(
    spark, tmp_path, settings, ending
):
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    notes = [
        "a\n77\nb",
        'say "hi",\r\n\r\n"ok"\n',
        " x\\",
        "🚗",
        "NA",
        "line\n" * 1500,
        '"',
    ]
    rows = [
        (
            2**62 + i,
            notes[i % 7] if i < 50 else "-",
            i / 4 or "",
            "1.6L" if i == 199 else "2.0",
        )
        for i in range(200)
    ]
    with open(tmp_path / "train.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("id", "no\nte", "tax", "a.b"), *rows]
        )
    df = deliveries.csv_scan(spark, str(tmp_path))
    expected = pd.read_csv(tmp_path / "train.csv")
    assert df.columns == list(expected.columns)
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "string", "double", "string"]
    assert_same_rows(
        df, expected.astype(object).where(expected.notna(), None).values.tolist()
    )


def test_csv_scan_of_lines_table_preserves_dataset_columns(
    spark, awkward_dir, empty_dir
):
    df = deliveries.csv_scan(spark, awkward_dir, "test")
    assert df.columns == ["listing_id", "brand", "engine_size", "Unnamed: 3", "a.b`, c"]
    assert_same_rows(df, [(17, "Arvo", None, 1, 2), (18, "7", None, None, None)])
    assert deliveries.csv_scan(spark, empty_dir).isEmpty()


def test_unclosed_quote_raises_instead_of_merging_lines(spark, tmp_path):
    data_dir = write_delivery(
        tmp_path, {"train.csv": ["id,note", "1,fine", '2,"open', "3,x", '4,15"s']}
    )
    with pytest.raises(MalformedCsvError, match="train.csv, line 3: bad_quoting"):
        deliveries.csv_scan(spark, data_dir)


def test_clean_csv_files_preserves_columns_of_all_files(spark, awkward_dir, tmp_path):
    files = {
        "a.csv": ["Make,model,tax", "rvo,Come,30"],
        "b/c.csv": ["model,,MODEL", '3 Tie,"x', 'y",1'],
    }
    data_dir = write_delivery(tmp_path / "in", files)
    result_df = deliveries.clean_csv_files(
        spark, data_dir, awkward_dir, str(tmp_path), brand="Make"
    )
    assert result_df.columns == ["Make", "model", "tax", "Unnamed: 3", "MODEL.1"]
    expected = [
        ("Arvo", "Comet", 30, None, None),
        ("Bel Mont", "3 Tier", None, "x\ny", 1),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/clean_listings"), expected)


def test_import_keeps_quoted_newlines_and_quarantines_unclosed_quotes(
    spark, awkward_dir, tmp_path
):
    lines = [
        "listing_id,seller_note",
        '1,"a',
        "77",
        'b"',
        '2,"cut',
        "3,fine",
        '4,"cut too',
    ]
    data_dir = write_delivery(tmp_path / "in", {"train.csv": lines}, "\r\n")
    out_dir = str(tmp_path / "out")
    report_df = deliveries.import_tables(spark, data_dir, awkward_dir, out_dir)
    assert ("train_listings", 2, 12, 0, 2, 2) in report_df.collect()
    notes_df = spark.read.parquet(f"{out_dir}/train_listings.parquet").select(
        "listing_id", "seller_note"
    )
    assert_same_rows(notes_df, [(1, "a\r\n77\r\nb"), (3, "fine")])


def test_all_load_jobs_accept_same_lines_of_malformed_file(
    spark, awkward_dir, tmp_path
):
    lines = ["listing_id,seller_note", '1,"cut off', "2,fine", "3,", '4,17"', "5,good"]
    data_dir = write_delivery(
        tmp_path, {"train.csv": lines, "test.csv": ["listing_id", "6"]}
    )
    accepted = [(5, 2), (6, 3), (8, 5)]
    ingested_df = deliveries.ingest_listing_files(spark, data_dir).where(
        "dataset = 'train'"
    )
    assert_same_rows(ingested_df.select("line_id", "listing_id"), accepted)
    cleaned_df = deliveries.explore_and_clean_files(spark, data_dir, awkward_dir)
    assert_same_rows(cleaned_df.select("line_id", "listing_id"), accepted)
    cells_df = deliveries.load_inferred_tables(spark, data_dir).where(
        "column_name = 'listing_id'"
    )
    assert_same_rows(cells_df.select("line_id", "bigint_value"), [(2, 6), *accepted])
    for whole_records, n_rows in [(False, 3), (True, 2)]:
        profile_df = deliveries.load_and_profile(
            spark, data_dir, whole_records=whole_records
        )
        assert profile_df.where("dataset = 'train'").first().n_rows == n_rows


def test_import_accounts_for_every_line_and_column(
    spark, awkward_dir, tmp_path, caplog
):
    lines = [
        "listing_id,model,tax",
        "1,Lumina,10",
        "1,Comet,20",
        "2,N2,5",
        "2,N2,5",
        "x,,",
        ",,7",
    ]
    data_dir = write_delivery(tmp_path / "in", {"train.csv": lines})
    out_dir = str(tmp_path / "out")
    report_df = deliveries.import_tables(spark, data_dir, awkward_dir, out_dir)
    assert ("train_listings", 3, 13, 2, 5, 1) in report_df.collect()
    assert "['tax'] match no column" in caplog.text
    duplicates_df = spark.read.parquet(f"{out_dir}/set_aside/train_listings")
    assert_same_rows(
        duplicates_df.select("reason", "listing.tax"),
        [("superseded", 10), ("repeat", 5)],
    )
    assert_same_rows(clean_listings(spark, out_dir).select("tax"), [(20,), (5,), (7,)])
    with pytest.raises(ValueError, match="was loaded with the header names"):
        deliveries.import_tables(
            spark, data_dir, awkward_dir, out_dir, header_names={"price": "tax"}
        )


def test_ingest_infers_dataset_from_file_name_and_strips_bom(spark, tmp_path):
    files = {
        "train.csv": ["\N{BYTE ORDER MARK}listing_id", "1"],
        "sample_submission.csv": ["x", "2"],
    }
    ingested_df = deliveries.ingest_listing_files(
        spark, write_delivery(tmp_path, files)
    )
    assert_same_rows(
        ingested_df.select("dataset", "listing_id"), [("train", 1), ("sample", None)]
    )


@pytest.mark.parametrize("n_named", [0, 10])
def test_loading_files_is_idempotent(spark, tmp_path, monkeypatch, n_named):
    monkeypatch.setattr(csv_lines, "MAX_NAMED_FILES", n_named)
    data_dir = write_delivery(
        tmp_path / "in", {"train/1.csv": ["listing_id", "1", "1", "x"]}
    )
    store = DeliveryStore(spark, str(tmp_path / "out"), COLUMN_TYPES)
    store.load(data_dir)
    write_delivery(tmp_path / "in", {"test/2.csv": ["listing_id", "2"]})
    store.load(data_dir)
    # Simulate the second load failing just before it commits.
    (tmp_path / "out" / "load=2" / "_SUCCESS").unlink()
    assert store.table("test").isEmpty()
    store.load(data_dir)
    store.load(data_dir)
    accepted_df = store.accepted().select("line_id", "dataset", "listing_id")
    assert_same_rows(accepted_df, [(2, "train", 1), (3, "train", 1), (6, "test", 2)])
    assert_same_rows(store.quarantine(), [("train/1.csv", 4, "x", "bad_number")])


def test_loading_lines_table_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = deliveries.ingest_listing_files(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        deliveries.ingest_listing_files(spark, awkward_dir, str(tmp_path)), first_run
    )


def test_load_and_profile_writes_schema_and_typed_preview_rows(spark, tmp_path):
    files = {"train/1.csv": ["b,a,c", '"x', *(f"{i},{i}.5,t{i}" for i in range(9))]}
    data_dir = samples.write_tables(tmp_path / "in", csv_lines=samples.csv_lines(files))
    deliveries.load_and_profile(spark, data_dir, str(tmp_path))
    columns = [
        ("train", *c)
        for c in [(1, "b", "bigint"), (2, "a", "double"), (3, "c", "string")]
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/columns"), columns)
    first_rows = (
        spark.read.parquet(f"{tmp_path}/first_rows").orderBy("line_no").collect()
    )
    assert [json.loads(row.record) for row in first_rows] == [
        {"b": i, "a": i + 0.5, "c": f"t{i}"} for i in range(5)
    ]


def test_pipeline_from_files_is_idempotent(spark, awkward_dir, tmp_path):
    data_dir = write_delivery(tmp_path / "data", samples.csv_files())
    documents = {name: text for name, _, text in samples.mapping_files()}
    mapping_dir = samples.write_files(tmp_path / "mapping", documents)
    out_dir = tmp_path / "out"
    for _ in range(2):
        result_df = deliveries.explore_and_clean_files(
            spark, data_dir, mapping_dir, str(out_dir)
        )
    from_tables_df = deliveries.explore_and_clean_files(spark, awkward_dir)
    assert_same_rows(result_df, from_tables_df)

    def read_output(name: str):
        return spark.read.parquet(str(out_dir / name))

    assert "price" not in read_output("features").columns
    assert_same_rows(
        read_output("features")
        .join(read_output("target"), "line_id")
        .select("line_id", "brand", "price"),
        result_df.select("line_id", "brand", "price"),
    )
    assert next(
        iter(json.loads((out_dir / "model_counts.json").read_text()).items())
    ) == (" Comet", 2)
    assert (
        DeliveryStore(spark, str(out_dir / "loads"), COLUMN_TYPES).quarantine().count()
        == 13
    )
    assert ("raw", "brand", 5) in read_output("reports/missing").collect()
    assert_same_rows(read_output("reports/unresolved_models"), [(None, 3)])
    assert read_output("features").columns[-2:] == ["Brand.1", "colour"]
    row_counts = dict(
        columns=14, statistics=6, year_histogram=30, year_density=200, year_box=1
    )
    assert {
        name: read_output(f"reports/{name}").count() for name in row_counts
    } == row_counts


def test_pipeline_cleans_and_aggregates_listings_once(spark, awkward_dir, monkeypatch):
    spies = {name: Mock(wraps=getattr(deliveries, name)) for name in ("clean", "tally")}
    for name, spy in spies.items():
        monkeypatch.setattr(deliveries, name, spy)
    plan = get_physical_plan(deliveries.explore_and_clean_files(spark, awkward_dir))
    assert (
        "Join" not in plan and "regexp_replace" not in plan and "Exchange" not in plan
    )
    assert (
        sum("line_id" in call.args[0].columns for call in spies["clean"].mock_calls)
        == 1
    )
    assert spies["tally"].call_count == 1


def test_pipeline_writes_nothing_when_mappings_are_invalid_or_missing(
    spark, awkward_dir, tmp_path
):
    documents = {"next/brands.json": "{}", "next/models.json": '{"aliases": '}
    mapping_dir = samples.write_files(tmp_path / "mapping", documents)
    with pytest.raises(
        InvalidDocumentError, match="models.json is invalid.*parents.json is absent"
    ):
        deliveries.explore_and_clean_files(
            spark, awkward_dir, mapping_dir, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
