"""Read input CSV files as numbered lines.

A lines DataFrame has the columns ``line_id``, ``file_name``, ``dataset``, ``line_no`` and
``line_text``. Line 1 of each file is its header, and each row is expected to hold one record.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.operators.columns import create_local_frame, union_by_name
from lotwash.operators.lookup import lookup
from lotwash.operators.ranking import running_totals
from lotwash.sources.csv_blocks import CsvBlockReader
from lotwash.sources.csv_files import (
    DATASET_NAME_REGEX,
    FILE_PATTERN,
    get_dataset_name,
    get_dataset_glob,
    list_files,
    log_skipped_files,
)
from lotwash.sources.files import Folder, escape_glob
from lotwash.sources.tables import repartition_if_small, table_path
from lotwash.workspace import Measured, measure, run_concurrently

LINES_TABLE = "csv_lines"
LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, dataset STRING, line_no BIGINT, line_text STRING"
)

# Maximum number of new files to read by explicit path. Above this limit, all files are scanned
# and those already loaded are filtered out.
MAX_NAMED_FILES = 10_000


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV ``lines``, plus each file's first line, which is much cheaper to read."""

    lines: DataFrame
    first_lines: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> "Delivery":
        """Create a delivery from a lines DataFrame."""
        return cls(lines_df, lines_df.where("line_no = 1"))

    def where(self, condition: str) -> "Delivery":
        """Filter the delivery by a SQL condition."""
        return Delivery(self.lines.where(condition), self.first_lines.where(condition))


def has_csv_lines_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` has a ``csv_lines`` table to read instead of its CSV files."""
    return Folder(spark, data_dir).holds(f"{LINES_TABLE}.parquet")


def read_delivery(
    spark: SparkSession,
    data_dir: str,
    loaded: DataFrame | None = None,
    whole_records: bool = False,
) -> Delivery:
    """Read lines from the ``csv_lines`` table in ``data_dir`` if it exists, else from CSV files.

    ``loaded`` holds the ``file_name`` and ``line_id`` of previously ingested lines. Those files are
    skipped, and new line IDs continue from the highest loaded ID. With ``whole_records``, quoted
    line breaks are kept in the record, which takes the line number and ID of its first line.
    """
    loaded_files = loaded and measure(
        loaded.groupBy("file_name").agg(F.expr("max(line_id) AS last")),
        last="max(last)",
    )
    if has_csv_lines_table(spark, data_dir):
        lines_df = spark.read.schema(LINES_SCHEMA).parquet(
            table_path(data_dir, LINES_TABLE)
        )
        return Delivery.of(
            _exclude_loaded_files(loaded_files, repartition_if_small(lines_df))
        )
    folder = Folder(spark, data_dir)
    log_skipped_files(folder, list_files(folder))
    paths = [get_dataset_glob(folder, None)]
    if loaded_files:
        files_df = folder.contents(FILE_PATTERN).drop("content")
        if not (
            new_files := _exclude_loaded_files(loaded_files, files_df).take(
                MAX_NAMED_FILES + 1
            )
        ):
            return Delivery.of(create_local_frame(spark, [], LINES_SCHEMA))
        if len(new_files) <= MAX_NAMED_FILES:
            paths = [escape_glob(f"{folder.path}/{row.file_name}") for row in new_files]
    return _assign_line_ids(
        [CsvBlockReader(spark, folder, paths, whole_records)], loaded_files
    )[0]


def read_datasets(
    spark: SparkSession, data_dir: str, whole_records: bool = False
) -> dict[str, Delivery]:
    """Return one delivery per dataset in ``data_dir``, so reading one never scans the others."""
    folder = Folder(spark, data_dir)
    files = list_files(folder)
    log_skipped_files(folder, files)
    datasets = sorted(
        {get_dataset_name(name) for name, reason in files.items() if not reason}
    )
    paths = [get_dataset_glob(folder, name) for name in datasets]
    scans = [
        partial(CsvBlockReader, spark, folder, [path], whole_records) for path in paths
    ]
    return (
        dict(zip(datasets, _assign_line_ids(run_concurrently(spark, scans))))
        if datasets
        else {}
    )


def _exclude_loaded_files(loaded_files: Measured | None, df: DataFrame) -> DataFrame:
    return lookup(df, loaded_files, ["file_name"], how="anti") if loaded_files else df


def _assign_line_ids(
    readers: Sequence[CsvBlockReader], loaded_files: Measured | None = None
) -> list[Delivery]:
    """Return each reader's new lines, with IDs assigned across all files in file name order."""
    counts_df = _exclude_loaded_files(
        loaded_files, union_by_name(reader.line_counts() for reader in readers)
    )
    totals_df = running_totals(
        counts_df.selectExpr("*", "0 AS all"), ["all"], "file_name", ["n_lines"]
    )
    last_line_id = loaded_files and loaded_files.metrics["last"] or 0
    file_offsets = measure(
        totals_df.selectExpr(
            "file_name",
            f"regexp_extract(file_name, '{DATASET_NAME_REGEX}', 0) AS dataset",
            f"{last_line_id} + n_lines_upto - n_lines AS shift",
        )
    )

    def add_line_ids(records_df: DataFrame) -> DataFrame:
        return lookup(records_df, file_offsets, ["file_name"], "inner").selectExpr(
            "shift + line_no AS line_id", "file_name", "dataset", "line_no", "line_text"
        )

    def build_delivery(reader: CsvBlockReader) -> Delivery:
        lines_df = add_line_ids(reader.records())
        if reader.has_quoted_breaks:
            return Delivery.of(lines_df)
        return Delivery(lines_df, add_line_ids(reader.first_lines()))

    return [build_delivery(reader) for reader in readers]
