"""Parse CSV lines into typed records using a declared or inferred schema.

Each line is validated independently against its own file's header, so a malformed line never
affects other lines and column order may differ between files.
"""

from collections.abc import Collection, Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.csv_fields import parse_field, split_fields, replace_null_tokens
from lotwash.functions.names import literal, quoted
from lotwash.operators.distribution import summarize
from lotwash.operators.lookup import lookup
from lotwash.operators.profile import STATISTICS
from lotwash.operators.ranking import running_totals
from lotwash.operators.tally import Tally
from lotwash.sources.csv_lines import (
    Delivery,
    has_csv_lines_table,
    read_datasets,
    read_delivery,
)
from lotwash.sources.csv_types import INFERRED_TYPE_SQL, infer_types, collect_schema
from lotwash.workspace import checkpoint, measure

LINE_COLUMNS = ["line_id", "file_name", "dataset", "line_no", "line_text"]

_PARSE_OUTCOME_SQL = """
    CASE WHEN line_no = 1 THEN 'header'
         WHEN line_text = '' THEN 'empty'
         WHEN n_names IS NULL THEN 'no_header'
         WHEN fields IS NULL THEN 'bad_quoting'
         WHEN size(fields) > n_names THEN 'too_many_fields'
         ELSE 'accepted' END"""

# Replace duplicate header names with null so that only the first occurrence is read.
_NULLIFY_DUPLICATE_NAMES_SQL = (
    "transform(names, (n, i) -> if(array_position(names, n) > i, n, NULL))"
)

_COLUMN_KEY = ["dataset", "column_name"]
_MAX_NAMES_SHOWN = 20


class CsvRecords:
    """Parses and profiles a delivery's records. Headers are read once and reused by all methods."""

    def __init__(self, delivery: Delivery):
        self._lines = delivery.lines
        names_col = split_fields(F.col("first.line_text")).alias("names")
        self._headers = measure(
            delivery.first_lines.where("line_text != ''")
            .groupBy("file_name")
            .agg(F.expr("min_by(struct(dataset, line_text), line_id) AS first"))
            .select("file_name", "first.dataset", names_col)
        )

    @classmethod
    def by_dataset(
        cls, spark: SparkSession, data_dir: str, whole_records: bool = False
    ) -> dict[str, "CsvRecords"]:
        """Return the records in ``data_dir``, keyed by dataset name."""
        if has_csv_lines_table(spark, data_dir):
            records = cls(read_delivery(spark, data_dir))
            return {name: records.of_dataset(name) for name in records._datasets()}
        deliveries = read_datasets(spark, data_dir, whole_records)
        return {name: cls(delivery) for name, delivery in deliveries.items()}

    def parse(
        self,
        column_types: Mapping[str, str],
        header_names: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return every line with its parse ``outcome`` and, if 'accepted', its typed ``record``.

        The other outcomes are 'header', 'empty' and the rejection reasons, in order of precedence:
        'no_header', 'bad_quoting', 'too_many_fields' and 'bad_number'. Columns are matched by exact
        name, or by the name mapped in ``header_names``. Null tokens and columns missing from the
        header or from a short line become null. ``extras`` maps undeclared header names to their
        field values.
        """
        header_names = header_names or {}
        if undeclared := set(header_names) - set(column_types):
            raise ValueError(
                f"Header names are given for undeclared columns: {sorted(undeclared)}."
            )
        header_literals = [
            literal(header_names.get(name, name)) for name in column_types
        ]
        is_extra = f"NOT array_contains(array({', '.join(header_literals)}), c.name)"
        indexed_names = f"transform({_NULLIFY_DUPLICATE_NAMES_SQL}, (name, i) -> named_struct('name', name, 'place', i))"
        position_exprs = [f"filter({indexed_names}, c -> {is_extra}) AS extra"]
        extra_field = replace_null_tokens("get(fields, place)")
        extras_sql = f"map_from_arrays(extra.name, transform(extra.place, place -> {extra_field}))"
        text_exprs = []
        value_exprs = []
        error_conditions = ["false"]
        record_fields = []
        for i, (name, data_type) in enumerate(column_types.items()):
            position_exprs.append(
                f"int(array_position(names, {header_literals[i]})) - 1 AS position_{i}"
            )
            text_exprs.append(
                f"{replace_null_tokens(f'get(fields, position_{i})')} AS text_{i}"
            )
            value_exprs.append(f"{parse_field(f'text_{i}', data_type)} AS value_{i}")
            error_conditions.append(f"(text_{i} IS NOT NULL AND value_{i} IS NULL)")
            record_fields.append(f"value_{i} AS {quoted(name)}")
        has_parse_error = f"({' OR '.join(error_conditions)})"
        return (
            self._split(position_exprs)
            .selectExpr("*", *text_exprs)
            .selectExpr("*", *value_exprs)
            .selectExpr(
                *LINE_COLUMNS,
                f"if(outcome = 'accepted' AND {has_parse_error}, 'bad_number', outcome) AS outcome",
                f"if(outcome != 'accepted' OR {has_parse_error}, NULL, struct({', '.join(record_fields)}))"
                " AS record",
                f"if(size(extra) > 0, {extras_sql}, NULL) AS extras",
            )
        )

    def accepted(
        self,
        column_types: Mapping[str, str],
        header_names: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return ``line_id``, ``file_name``, ``line_no`` and ``record`` for the accepted lines."""
        # Use explode instead of a filter: predicate pushdown would duplicate all the parsing.
        accepted_record_sql = (
            "explode(if(record IS NULL, NULL, array(record))) AS record"
        )
        parsed_df = self.parse(column_types, header_names)
        return parsed_df.selectExpr(
            "line_id", "file_name", "line_no", accepted_record_sql
        )

    def of_dataset(self, dataset: str) -> "CsvRecords":
        """Filter the records to a single dataset."""
        return self._of_lines(self._lines.where(f"dataset = {literal(dataset)}"))

    def unmatched_names(self, expected: Collection[str]) -> tuple[list[str], list[str]]:
        """Return the ``expected`` names absent from all headers, and the first unexpected names."""
        names_df = self._headers.frame.selectExpr("explode(names) AS name").distinct()
        sorted_df = names_df.orderBy(F.col("name").isin(list(expected)).desc(), "name")
        found = [row.name for row in sorted_df.take(len(expected) + _MAX_NAMES_SHOWN)]
        return [n for n in expected if n not in found], [
            n for n in found if n not in expected
        ]

    def profile(self, described: Sequence[str] = ()) -> DataFrame:
        """Return the counts and inferred type of each column in each dataset.

        The same scan computes exact statistics for numeric columns of the ``described`` datasets.
        """
        value_col = F.when(
            F.col("dataset").isin(list(described)), F.col("number")
        ).alias("value")
        integer_sql = (
            f"if(number = rint(number), {parse_field('text', 'bigint')}, NULL)"
        )
        value_counts = measure(
            self._cells()
            .selectExpr("*", f"{parse_field('text', 'double')} AS number")
            .groupBy("dataset", "column_name", value_col)
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr("sum(if(position = 0, weight, 0)) AS n_lines"),
                F.expr("count(text) AS n_texts"),
                F.expr("count(number) AS n_numbers"),
                F.expr(f"count({integer_sql}) AS n_wholes"),
            )
        )
        column_stats_df = summarize(
            Tally(value_counts.frame, ["dataset", "column_name"], value_counts.n_rows),
            n_lines="sum(n_lines)",
            n_texts="sum(n_texts)",
            inferred_type=INFERRED_TYPE_SQL,
        )
        return column_stats_df.selectExpr(
            "dataset",
            "column_name",
            "sum(n_lines) OVER (PARTITION BY dataset) AS n_rows",
            "int(count(*) OVER (PARTITION BY dataset)) AS n_columns",
            "n_texts AS n_present",
            "inferred_type",
            *(
                f"if(inferred_type = 'string', NULL, {name}) AS {name}"
                for name in STATISTICS
            ),
        )

    def schema(self, dataset: str) -> dict[str, str]:
        """Return a dataset's inferred types by column name, in order of first appearance."""
        types_df = infer_types(self.of_dataset(dataset)._cells(), _COLUMN_KEY)
        columns_df = self._first_places().join(types_df, _COLUMN_KEY)
        return collect_schema(
            columns_df.where(f"dataset = {literal(dataset)}"), "place"
        )

    def columns(self, profile_df: DataFrame) -> DataFrame:
        """Number the columns in ``profile_df`` by first appearance in each dataset's headers."""
        numbered_df = running_totals(self._first_places(), ["dataset"], "place", ["n"])
        return numbered_df.join(profile_df, _COLUMN_KEY).selectExpr(
            "dataset", "int(n_upto) AS column_no", "column_name", "inferred_type"
        )

    def first_rows(self, columns_df: DataFrame, n: int = 5) -> DataFrame:
        """Return each dataset's first ``n`` accepted lines, each as a JSON ``record``.

        ``columns_df`` supplies the column names, order and types.
        """
        text_sql = replace_null_tokens(
            "get(fields, int(array_position(names, column_name)) - 1)"
        )
        when_clauses = " ".join(
            f"WHEN '{data_type}' THEN to_json(map(column_name, {parse_field('text', data_type)}))"
            for data_type in ("bigint", "double", "string")
        )
        json_members = "sort_array(collect_list((column_no, substr(json, 2, length(json) - 2) AS m))).m"
        return (
            self._first_lines(n)
            .join(columns_df, "dataset")
            .selectExpr(
                "*",
                f"{text_sql} AS text",
                f"CASE inferred_type {when_clauses} END AS json",
            )
            .groupBy("dataset", "file_name", "line_no")
            .agg(
                F.expr(f"concat('{{', array_join({json_members}, ','), '}}') AS record")
            )
        )

    def _datasets(self) -> list[str]:
        """Collect the names of the datasets that have a header. Each one will become a table."""
        datasets_df = self._headers.frame.dropna().select("dataset").distinct()
        return sorted(row.dataset for row in datasets_df.collect())

    def _first_places(self) -> DataFrame:
        return (
            self._headers.frame.selectExpr(
                "*", "posexplode(names) AS (position, column_name)"
            )
            .groupBy(*_COLUMN_KEY)
            .agg(F.expr("min(struct(file_name, position)) AS place"), F.expr("1 AS n"))
        )

    def _first_lines(self, n: int) -> DataFrame:
        """Return the first ``n`` accepted lines of each dataset.

        The start of a dataset's first file is almost always enough. If it is not, fall back to
        scanning all of that dataset's files.
        """

        def take_first_accepted(lines_df: DataFrame) -> DataFrame:
            row_number_sql = "row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) AS place"
            accepted_df = (
                self._of_lines(lines_df)._split(["names"]).where("outcome = 'accepted'")
            )
            return accepted_df.selectExpr("*", row_number_sql).where(f"place <= {n}")

        first_files_df = self._headers.frame.groupBy("dataset").agg(
            F.expr("min(file_name) AS file_name")
        )
        head_df = self._lines.where(f"line_no <= {100 * n}")
        head_df = lookup(
            head_df,
            self._headers.viewed(first_files_df),
            first_files_df.columns,
            "semi",
        )
        candidates_df = checkpoint(take_first_accepted(head_df))
        incomplete_datasets = measure(
            first_files_df.join(candidates_df.where(f"place = {n}"), "dataset", "anti")
        )
        if not incomplete_datasets.n_rows:
            return candidates_df
        fallback_df = take_first_accepted(
            lookup(self._lines, incomplete_datasets, ["dataset"], "semi")
        )
        return lookup(
            candidates_df, incomplete_datasets, ["dataset"], "anti"
        ).unionByName(fallback_df)

    def _of_lines(self, lines_df: DataFrame) -> "CsvRecords":
        subset = copy(self)
        subset._lines = lines_df
        return subset

    def _split(self, header_exprs: Sequence[str]) -> DataFrame:
        """Split lines into ``fields`` and add a preliminary ``outcome``.

        ``header_exprs`` are SQL expressions evaluated on each file's header and joined to its lines.
        """
        headers_df = self._headers.frame.selectExpr(
            "file_name", "array_size(names) AS n_names", *header_exprs
        )
        return (
            lookup(self._lines, self._headers.viewed(headers_df), ["file_name"])
            .withColumn("fields", split_fields(F.col("line_text")))
            .selectExpr("*", f"{_PARSE_OUTCOME_SQL} AS outcome")
        )

    def _cells(self) -> DataFrame:
        """Unpivot to one row per accepted line and header name, with ``weight`` 1.

        Also adds a row with ``weight`` 0 for each header name.
        """
        explode_fields_sql = (
            "posexplode(if(outcome = 'accepted', arrays_zip(names, fields), NULL))"
        )
        return (
            self._split([f"{_NULLIFY_DUPLICATE_NAMES_SQL} AS names"])
            .selectExpr("dataset", explode_fields_sql)
            .selectExpr(
                "dataset", "pos", "col.names", replace_null_tokens("col.fields"), "1L"
            )
            .union(
                self._headers.frame.selectExpr(
                    "dataset", "posexplode(names)", "NULL", "0L"
                )
            )
            .toDF("dataset", "position", "column_name", "text", "weight")
            .where("column_name IS NOT NULL")
        )
