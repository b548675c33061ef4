"""Tests that reading exported CSV files matches pandas and takes three scans. Data is synthetic."""

import bz2
import csv
import gzip
import io
import itertools
import random

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwash.functions.csv_fields import split_fields_lenient
from lotwash.operators.columns import create_local_frame
from lotwash.plans import deliveries
from lotwash.sources.csv_blocks import CsvBlockReader
from lotwash.sources.csv_tables import CsvTable, MalformedCsvError
from lotwash.sources.files import Folder
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import write_files

PANDAS_TYPES = {
    "int64": "bigint",
    "float64": "double",
    "bool": "boolean",
    "object": "string",
}


def assert_equals_pandas(df, expected: pd.DataFrame) -> None:
    assert df.dtypes == [
        (name, PANDAS_TYPES[str(t)]) for name, t in expected.dtypes.items()
    ]
    assert_same_rows(
        df, expected.astype(object).where(expected.notna(), None).values.tolist()
    )


def get_line_quote_state(line: str, starts_in_quotes: bool) -> str:
    """Return whether a line ends 'inside' or 'outside' quotes.

    Return 'misfit' if a quote opened on an earlier line is closed in the middle of a field.
    """
    state = "quoted" if starts_in_quotes else "start"
    in_continued_field = starts_in_quotes
    for char in line:
        if state == "quoted":
            state = "closing" if char == '"' else state
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char in ",\r\n":
            state, in_continued_field = "start", False
        elif in_continued_field:
            return "misfit"
        else:
            state = "plain"
    return "inside" if state == "quoted" else "outside"


def reference_split_records(text: str) -> list[tuple[int, str]]:
    """Return each record's first line number and text, using a character-by-character parser."""
    records, pending = [], []
    for line_no, line in enumerate(text.splitlines(keepends=True), start=1):
        if pending and get_line_quote_state(line, True) == "misfit":
            records, pending = records + pending, []
        end_state = get_line_quote_state(line, bool(pending))
        pending.append((line_no, line))
        if end_state == "outside":
            records.append((pending[0][0], "".join(part for _, part in pending)))
            pending = []
    return [(line_no, record.rstrip("\r\n")) for line_no, record in records + pending]


def bytes_read(spark) -> int:
    statistics = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def test_lenient_split_matches_python_csv_for_all_short_records(spark):
    lines = [
        "".join(c) for n in range(1, 8) for c in itertools.product('a",', repeat=n)
    ]
    df = create_local_frame(spark, [(line,) for line in lines], "line string")
    actual = [
        row[0] for row in df.select(split_fields_lenient(F.col("line"))).collect()
    ]
    assert actual == [
        (
            next(csv.reader([line]))
            if get_line_quote_state(line, False) == "outside"
            else None
        )
        for line in lines
    ]


def test_records_are_independent_of_block_and_batch_boundaries(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "60",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.maxPartitionNum": "12",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    )
    rng = random.Random(0)
    tokens = ["a", ",", "\n", "\r\n", "\r", '"', ',"', '",', '"\n']
    files = {
        f"{i}.csv": "".join(
            rng.choices(tokens, [9, 3, 4, 1, 0.3, *[quote_weight] * 4], k=400)
        )
        for i, quote_weight in enumerate([0.03, 0.1, 0.3, 1, 3] * 8)
    }
    reader = CsvBlockReader(
        spark, Folder(spark, write_files(tmp_path, files)), [str(tmp_path)], True
    )
    assert reader.has_cut_records
    assert_same_rows(
        reader.records().select("file_name", "line_no", "line_text"),
        [
            (name, *record)
            for name, text in files.items()
            for record in reference_split_records(text)
        ],
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_unescaped_quotes_booleans_and_infinities_match_pandas(
    spark, tmp_path, settings, ending
):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    notes = [
        '17" alloys',
        '"a\n17"" b,\r\n"',
        'x"y"z',
        ' "a"',
        '"17" rims"',
        '""',
        '"""\n\n"',
        "NA",
    ]
    booleans = ["True", "FALSE", "true", "fAlSe", '"TRUE"']
    rates = ["inf", "-inf", "+Infinity", "-INF", "1", "2.5", "", "1e3"]
    lines = [
        f"{i},{notes[i % 8]},{booleans[i % 5]},{rates[i % 8]},{['true', '1'][i % 2]},info,{i / 2}"
        for i in range(80)
    ]
    text = ending.join(
        ["", "id,note,sold,rate,mixed,word,id", *lines[:9], "", *lines[9:]]
    )
    df = deliveries.csv_scan(spark, write_files(tmp_path, {"train.csv": text}))
    assert_equals_pandas(df, pd.read_csv(tmp_path / "train.csv"))
    assert dict(df.dtypes)["sold"] == "boolean" and df.columns[-1] == "id.1"


def test_reads_compressed_files_and_reports_skipped_files(spark, tmp_path, caplog):
    def make_csv(record_id: int) -> bytes:
        return b'id,sold,file_name\n%d,true,"a\nb"\n \n%d\n' % (record_id, -record_id)

    files = {
        "train.csv": make_csv(1),
        "train-2.csv.gz": gzip.compress(make_csv(2)),
        "train-3.CSV": make_csv(3),
        "more/4.csv.bz2": bz2.compress(make_csv(4)),
        "more/_day=5/5.csv.zst": pa.compress(make_csv(5), "zstd", asbytes=True),
        "more/6.CSV.GZ": gzip.compress(make_csv(6)),
    }
    skipped = {
        "train-7.csv.xz": "unknown_compression",
        "notes.txt": "not_csv",
        "more/old/_8.csv": "hidden",
        "nothing.csv": "empty",
    }
    data_dir = write_files(tmp_path / "in", dict.fromkeys([*files, *skipped], ""))
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    df = deliveries.load_csv_files(spark, data_dir, str(tmp_path))
    assert df.columns == ["id", "sold", "file_name", "file_name.1"]
    assert_same_rows(
        df,
        [(i, True, "a\nb", name) for i, name in enumerate(files, start=1)]
        + [(-i, None, None, name) for i, name in enumerate(files, start=1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/files").select(
            "file_name", "outcome", "n_records"
        ),
        [(name, "read", 2) for name in files]
        + [(*file, 0) for file in skipped.items()],
    )
    assert all(
        name in caplog.text for name, reason in skipped.items() if reason != "empty"
    )


def test_malformed_records_raise_or_are_skipped_and_counted(spark, tmp_path):
    files = {
        "a.csv": 'id,note\n1,"cut off\n2,fine\nx,too,many\n4,17"s\n5,"cut\n6,',
        "b.csv": '"\n7',
    }
    data_dir = write_files(tmp_path, files)
    with pytest.raises(MalformedCsvError, match="a.csv, line 2: bad_quoting"):
        CsvTable.read(spark, data_dir)
    table = CsvTable.read(spark, data_dir, skip_broken=True)
    assert_same_rows(
        table.rows().select("record.*"), [(2, "fine"), (4, '17"s'), (6, None)]
    )
    assert_same_rows(
        table.report(),
        [
            ("a.csv", "read", 3, 3, "line 2: bad_quoting"),
            ("b.csv", "read", 0, 2, "line 1: bad_quoting"),
        ],
    )


@pytest.mark.parametrize(
    "job, note",
    [
        (deliveries.csv_scan, "{}"),
        (deliveries.csv_scan, '"{0}\n{0}"'),
        (deliveries.load_inferred_tables, "{}"),
    ],
)
def test_files_are_scanned_three_times(spark, tmp_path, settings, job, note):
    settings({"spark.sql.files.maxPartitionBytes": "1000000"})
    text = "id,note\n" + "".join(
        f"{i},{note.format('x' * 2000)}\n" for i in range(2000)
    )
    data_dir = write_files(
        tmp_path, {"train.csv": text, "test.csv": text, "trainee.csv": text}
    )
    bytes_per_scan = len(text) * (1 if job is deliveries.csv_scan else 3)
    bytes_before = bytes_read(spark)
    conf_before = spark.conf.getAll
    job(spark, data_dir).write.format("noop").mode("overwrite").save()
    assert 3 <= (bytes_read(spark) - bytes_before) / bytes_per_scan < 3.5
    assert spark.conf.getAll == conf_before


def test_single_line_records_need_no_python_udf_or_shuffle(spark, tmp_path):
    text = 'id,note\n1,17" alloys\n2,"a,b"\n'
    df = deliveries.csv_scan(spark, write_files(tmp_path, {"train.csv": text}))
    assert_equals_pandas(df, pd.read_csv(io.StringIO(text)))
    assert "Arrow" not in get_physical_plan(
        df
    ) and "hashpartitioning" not in get_physical_plan(df)


def test_directory_without_records_returns_empty_dataframe(spark, tmp_path):
    assert deliveries.load_csv_files(spark, str(tmp_path)).isEmpty()
    df = deliveries.load_csv_files(spark, write_files(tmp_path, {"a.csv": "id,note"}))
    assert df.columns == ["id", "note", "file_name"] and df.isEmpty()
