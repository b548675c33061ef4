"""Read CSV files exported by other tools into a single typed table, inferring the schema.

The files are scanned three times, without shuffling or persisting their lines. The first scan
computes the block layout. The second extracts each file's header, errors and column types, and
recovers the few records that span block boundaries. The third produces the table.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.csv_fields import (
    is_blank,
    split_fields_lenient,
    replace_null_tokens,
)
from lotwash.functions.names import literal, quoted
from lotwash.operators.columns import create_local_frame
from lotwash.operators.lookup import lookup
from lotwash.sources.csv_blocks import CsvBlockReader, merge_record_fragments
from lotwash.sources.csv_files import get_dataset_glob, list_files, log_skipped_files
from lotwash.sources.csv_lines import has_csv_lines_table, read_delivery
from lotwash.sources.csv_types import (
    type_flag_sql,
    collect_column_metadata,
    make_unique_column_names,
    resolve_column_type,
)
from lotwash.sources.files import Folder
from lotwash.workspace import Measured, checkpoint, measure

log = logging.getLogger(__name__)

_FILE_ERROR_SQL = """
    CASE WHEN n_fields IS NULL THEN 'bad_quoting'
         WHEN n_names IS NULL THEN 'no_header'
         WHEN n_fields > n_names THEN 'too_many_fields' END"""


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be fully parsed."""


@dataclass(frozen=True)
class CsvTable:
    """The ``records`` of a set of CSV files, with per-file metadata and the directory listing."""

    records: DataFrame
    files: Measured
    listing: Mapping[str, str | None]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        dataset: str | None = None,
        skip_broken: bool = False,
    ) -> "CsvTable":
        """Scan the plain and compressed CSV files of one ``dataset``, or of all datasets.

        As in pandas, a quote only opens at the start of a field, quoted line breaks are part of the
        value, and blank lines are skipped. Skipped files are logged by name. A record with invalid
        quoting or more fields than its header raises ``MalformedCsvError``. With ``skip_broken``,
        or when reading a ``csv_lines`` table, such records are dropped and counted instead.
        """
        if has_csv_lines_table(spark, data_dir):
            table = cls._of_lines(read_delivery(spark, data_dir).lines, dataset)
            skip_broken = True
        else:
            table = cls._of_files(spark, Folder(spark, data_dir), dataset)
        if first_error := table.files.metrics["first_fault"]:
            if not skip_broken:
                raise MalformedCsvError(f"{first_error}.")
            log.warning(
                "Skipped %d broken records, first %s.",
                table.files.metrics["n"],
                first_error,
            )
        return table

    @classmethod
    def _of_lines(cls, lines: DataFrame, dataset: str | None) -> "CsvTable":
        if dataset is not None:
            lines = lines.where(f"dataset = {literal(dataset)}")
        records = lines.selectExpr("*", "line_no = 1 AS is_header")
        return cls(records, _validate_files(_aggregate_cell_stats(records)), {})

    @classmethod
    def _of_files(
        cls, spark: SparkSession, folder: Folder, dataset: str | None
    ) -> "CsvTable":
        listing = list_files(folder, dataset)
        log_skipped_files(folder, listing)
        reader = CsvBlockReader(
            spark, folder, [get_dataset_glob(folder, dataset)], whole_records=True
        )
        cell_stats = _aggregate_cell_stats(reader.without_endings(reader.pieces()))
        merged_records = None
        if reader.has_cut_records:
            cell_stats = checkpoint(cell_stats)
            merged_records = checkpoint(
                merge_record_fragments(
                    cell_stats.withColumnRenamed("kept", "line_text")
                )
            )
            cell_stats = cell_stats.where("ends_at IS NULL").union(
                _aggregate_cell_stats(reader.without_endings(merged_records))
            )
        return cls(reader.records(merged_records), _validate_files(cell_stats), listing)

    def rows(self, text_columns: Collection[str] = ()) -> DataFrame:
        """Return ``file_name``, ``line_no`` and the typed ``record`` struct for every row.

        Columns are matched by name and ordered by first appearance in the files. Each is cast to
        the first of bigint, double, boolean and string that fits all its values, except that
        ``text_columns`` stay strings. Null tokens and missing fields become null.
        """
        columns = self._columns()
        position_exprs, value_exprs = [], []
        for i, (column, name) in enumerate(
            zip(columns, make_unique_column_names(c.heading for c in columns))
        ):
            key = f"({literal(column.heading)} AS heading, {column.use} AS use)"
            position_exprs.append(
                f"int(array_position(columns.key, {key})) - 1 AS position_{i}"
            )
            data_type = (
                "string"
                if column.heading in text_columns
                else resolve_column_type(column.kinds)
            )
            field = replace_null_tokens(f"get(fields, position_{i})")
            value_exprs.append(f"CAST({field} AS {data_type}) AS {quoted(name)}")
        layouts = self.files.frame.selectExpr(
            "file_name", "size(columns) AS n_names", *position_exprs
        )
        text = F.col("line_text")
        data_records = self.records.where(~F.col("is_header") & ~is_blank(text))
        # Filter with explode, as predicate pushdown would duplicate the field-splitting expression.
        valid_fields = F.expr(
            "explode(if(array_size(fields) <= n_names, array(fields), NULL))"
        )
        return (
            lookup(data_records, self.files.viewed(layouts), ["file_name"])
            .withColumn("fields", split_fields_lenient(text))
            .withColumn("fields", valid_fields)
            .selectExpr(
                "file_name", "line_no", f"struct({', '.join(value_exprs)}) AS record"
            )
        )

    def report(self) -> DataFrame:
        """Return ``outcome``, ``n_records``, ``n_broken`` and ``first_fault`` for every file.

        The outcome is 'read', 'empty', or the reason the file was skipped.
        """
        listing = list(self.listing.items())
        listing_df = create_local_frame(
            self.records.sparkSession, listing, "file_name string, reason string"
        )
        return listing_df.join(self.files.frame, "file_name", "full").selectExpr(
            "file_name",
            "coalesce(reason, if(n_records IS NULL, 'empty', 'read')) AS outcome",
            "coalesce(n_records, 0) AS n_records",
            "coalesce(n_broken, 0) AS n_broken",
            "first_fault",
        )

    def _columns(self) -> list[Row]:
        """Collect each column's ``heading``, its occurrence (``use``) and type flags (``kinds``)."""
        columns = (
            self.files.frame.selectExpr("file_name", "inline(columns)")
            .groupBy("key.heading", "key.use")
            .agg(
                F.expr("min((file_name, position)) AS place"),
                F.expr("bit_or(kinds) AS kinds"),
            )
        )
        return collect_column_metadata(columns.orderBy("place"))


def _aggregate_cell_stats(records: DataFrame) -> DataFrame:
    """Aggregate cell counts and type flags by file, record field count and field position.

    Header fields and record fragments are preserved verbatim in the ``kept`` column.
    """
    if "ends_at" not in records.columns:
        records = records.selectExpr("*", "bigint(NULL) AS ends_at")
    text = F.col("line_text")
    is_fragment = F.isnotnull("ends_at")
    return (
        records.where(is_fragment | ~is_blank(text))
        .withColumn(
            "fields",
            F.when(is_fragment, F.array(text)).otherwise(split_fields_lenient(text)),
        )
        .selectExpr("* EXCEPT (line_text)", "array_size(fields) AS n_fields")
        .selectExpr(
            "* EXCEPT (fields)", "posexplode_outer(fields) AS (position, field)"
        )
        .groupBy(
            "file_name",
            "is_header",
            "n_fields",
            "position",
            "ends_at",
            F.expr("if(ends_at IS NULL, NULL, line_no) AS piece"),
            F.expr("if(is_header OR ends_at IS NOT NULL, field, NULL) AS kept"),
        )
        .agg(
            F.expr("min(line_no) AS line_no"),
            F.expr("count(*) AS n_cells"),
            F.expr(f"bit_or({type_flag_sql('field')}) AS kinds"),
        )
    )


def _validate_files(cell_stats: DataFrame) -> Measured:
    """Validate records against headers; return each file's ``columns``, counts and first error."""
    header_width_sql = (
        "max(if(is_header, n_fields, NULL)) OVER (PARTITION BY file_name)"
    )
    validated = (
        cell_stats.repartition("file_name")
        .selectExpr(
            "*", f"{header_width_sql} AS n_names", "if(position > 0, 0, n_cells) AS n"
        )
        .selectExpr(
            "*",
            f"{_FILE_ERROR_SQL} AS fault",
            "NOT is_header AND fault IS NULL AS is_row",
        )
    )
    column_stats = validated.groupBy("file_name", "position").agg(
        F.expr("max(kept) AS heading"),
        F.expr("bit_or(if(is_row, kinds, 0)) AS kinds"),
        F.expr("sum(if(is_row, n, 0)) AS n_records"),
        F.expr("sum(if(fault IS NULL, 0, n)) AS n_broken"),
        F.expr("min(if(fault IS NULL, NULL, (line_no, fault AS reason))) AS fault"),
    )
    occurrence_sql = (
        "row_number() OVER (PARTITION BY file_name, heading ORDER BY position) AS use"
    )
    column_sql = "if(heading IS NULL, NULL, (position, (heading, use) AS key, kinds))"
    file_stats = (
        column_stats.selectExpr("*", occurrence_sql)
        .groupBy("file_name")
        .agg(
            F.expr(f"sort_array(collect_list({column_sql})) AS columns"),
            F.expr("sum(n_records) AS n_records"),
            F.expr("sum(n_broken) AS n_broken"),
            F.expr(
                "'line ' || min(fault).line_no || ': ' || min(fault).reason AS first_fault"
            ),
        )
    )
    return measure(
        file_stats,
        first_fault="min(file_name || ', ' || first_fault)",
        n="sum(n_broken)",
    )
