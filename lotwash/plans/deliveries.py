"""Jobs that ingest, profile and clean delivered CSV files.

``data_dir`` contains either the files, such as ``train/delivery-00001.csv`` or ``train.csv``, or a
``csv_lines`` table of their lines. ``header_names`` maps column names to CSV headers where they
differ: ``{"reg_year": "year"}``. ``whole_records`` enables multiline records, in which quoted
fields may contain line breaks; otherwise each line is parsed independently.
"""

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.names import literal, quoted
from lotwash.functions.numbers import is_finite
from lotwash.listings import (
    COLUMN_TYPES,
    IS_FUTURE_YEAR,
    IS_NEARLY_NEW,
    KEY,
    NAME_COLUMNS,
    TARGET,
)
from lotwash.operators import profile
from lotwash.operators.cleaning import clean, count_missing_patterns, unresolved_models
from lotwash.operators.columns import (
    create_local_frame,
    numeric_columns,
    union_by_name,
    union_labelled,
)
from lotwash.operators.dictionary import Edition
from lotwash.operators.dictionary_audit import compare_missing_counts
from lotwash.operators.distribution import flag_outliers
from lotwash.operators.lookup import lookup
from lotwash.operators.tally import Tally, tally
from lotwash.operators.years import year_plot_builders
from lotwash.plans.common import write_counts, write_tables
from lotwash.sources.csv_lines import read_delivery
from lotwash.sources.csv_records import CsvRecords
from lotwash.sources.csv_tables import CsvTable
from lotwash.sources.csv_types import make_unique_column_names
from lotwash.sources.delivery_store import DeliveryStore
from lotwash.sources.mapping_documents import NEXT_VERSION_FILES, read_json_dictionaries
from lotwash.sources.tables import (
    SAMPLE,
    TEST,
    TRAIN,
    split_entries_by_dictionary,
    read_edition,
    write_table,
)
from lotwash.workspace import checkpoint, run_concurrently, new_scratch_path

_TABLES = {"train": TRAIN, "test": TEST, "sample": SAMPLE}
_CELL_TYPES = ("bigint", "double", "string")
_CELLS_SCHEMA = (
    "line_id bigint, dataset string, column_name string, inferred_type string,"
    " bigint_value bigint, double_value double, string_value string"
)


def explore_and_clean_files(
    spark: SparkSession,
    data_dir: str,
    mapping_dir: str | None = None,
    output_dir: str | None = None,
    mapping_files: Mapping[str, str] = NEXT_VERSION_FILES,
    header_names: Mapping[str, str] | None = None,
    whole_records: bool = False,
) -> DataFrame:
    """Run the full pipeline from CSV and JSON files to clean training listings with quality flags.

    Fails before any write if one of ``mapping_files`` in ``mapping_dir`` (by default ``data_dir``)
    is missing or invalid. Otherwise loads the delivery into ``loads``, including quarantined lines,
    and overwrites the clean ``listings``, their ``features`` and ``target``, ``model_counts.json``
    and the tables under ``reports``. An interrupted run is safe to retry.
    """
    edition = read_json_dictionaries(spark, mapping_dir or data_dir, mapping_files)
    output_dir = output_dir or new_scratch_path(spark, "explore_and_clean_files")
    raw = _load_delivery_store(
        spark, data_dir, output_dir, header_names, whole_records
    ).table("train")
    # All outputs come from three scans of the loaded table: one to clean and two to aggregate.
    listings, year_counts, _ = run_concurrently(
        spark,
        [
            partial(_write_clean_tables, raw, edition, output_dir),
            partial(_write_numeric_reports, raw, output_dir),
            partial(_write_text_reports, raw, edition, output_dir),
        ],
    )
    return flag_outliers(
        listings, "reg_year", finite_only=False, counts=year_counts
    ).selectExpr(
        "line_id",
        KEY,
        *NAME_COLUMNS,
        "reg_year",
        TARGET,
        "brand_filled",
        f"{IS_FUTURE_YEAR} IS TRUE AS future_year",
        f"{IS_NEARLY_NEW} IS TRUE AS nearly_new",
        "side IS NOT NULL AS year_outlier",
    )


def ingest_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load new files into the typed tables under ``loads``, and return all accepted lines.

    Each line is validated independently, and rejected lines are quarantined with a reason. The load
    is idempotent: reruns and restarts never load a file twice.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest_listing_files")
    return _load_delivery_store(
        spark, data_dir, output_dir, header_names, whole_records=False
    ).accepted()


def import_tables(
    spark: SparkSession,
    data_dir: str,
    mapping_dir: str | None = None,
    output_dir: str | None = None,
    mapping_files: Mapping[str, str] = NEXT_VERSION_FILES,
    header_names: Mapping[str, str] | None = None,
    whole_records: bool = True,
) -> DataFrame:
    """Convert CSV and JSON files to input tables for the other jobs, and reconcile row counts.

    Listings keep all their columns. Downstream jobs require unique ids, so listings are
    deduplicated by ``listing_id``, keeping the last one delivered. A listing without an id gets a
    negative surrogate id that increases in file order. Duplicates are written to ``set_aside`` with
    the ``reason`` 'repeat' if they equal the retained row and 'superseded' otherwise. Malformed
    lines are quarantined under ``loads``.
    """
    edition = read_json_dictionaries(spark, mapping_dir or data_dir, mapping_files)
    output_dir = output_dir or new_scratch_path(spark, "import_tables")
    store = _load_delivery_store(
        spark, data_dir, output_dir, header_names, whole_records
    )
    (train, train_duplicates), (test, test_duplicates) = run_concurrently(
        spark,
        [
            partial(_deduplicate_listings, store, dataset)
            for dataset in ("train", "test")
        ],
    )
    unused_columns = [
        "line_id",
        *(name for name in COLUMN_TYPES if name not in (KEY, TARGET)),
    ]
    tables = {
        TRAIN: train,
        TEST: test.drop(TARGET),
        SAMPLE: store.table("sample").drop(*unused_columns),
        **split_entries_by_dictionary(edition.entries),
    }
    saved_tables = write_tables(
        spark, output_dir, {f"{name}.parquet": df for name, df in tables.items()}
    )
    duplicates = write_tables(
        spark,
        f"{output_dir}/set_aside",
        {TRAIN: train_duplicates, TEST: test_duplicates},
    )
    shapes = union_labelled(
        dict(zip(tables, map(profile.shape, saved_tables.values()))), "table_name"
    )
    duplicate_counts = {
        name: df.selectExpr("count(*) AS n_set_aside")
        for name, df in duplicates.items()
    }
    line_counts = (
        store.line_counts().replace(_TABLES).withColumnRenamed("dataset", "table_name")
    )
    return (
        shapes.join(
            union_labelled(duplicate_counts, "table_name"), "table_name", "left"
        )
        .join(line_counts, "table_name", "full")
        .fillna(0)
    )


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "train",
    skip_broken: bool = False,
) -> DataFrame:
    """Read one dataset with all the columns in its file headers, inferring their types.

    Plain and compressed files are read in place with pandas-compatible parsing. A malformed record
    raises an error with its file and line number, unless ``skip_broken`` is set.
    """
    return (
        CsvTable.read(spark, data_dir, dataset, skip_broken).rows().select("record.*")
    )


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_broken: bool = False,
) -> DataFrame:
    """Load a directory of plain and compressed CSV files as one table with an inferred schema.

    Writes ``table``, whose last column is each row's source ``file_name``, and ``files``, which
    lists every file in the directory with its record count or the reason it was skipped.
    """
    csv_table = CsvTable.read(spark, data_dir, skip_broken=skip_broken)
    rows = csv_table.rows()
    (file_name_column,) = make_unique_column_names(
        ["file_name"], taken=rows.schema["record"].dataType.names
    )
    tables = {
        "table": rows.selectExpr(
            "record.*", f"file_name AS {quoted(file_name_column)}"
        ),
        "files": csv_table.report(),
    }
    output_dir = output_dir or new_scratch_path(spark, "load_csv_files")
    return write_tables(spark, output_dir, tables)["table"]


def load_inferred_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    whole_records: bool = False,
) -> DataFrame:
    """Write each dataset to a new table ``typed-<dataset>``, and return one row per cell.

    Each table has the source columns with inferred types, followed by ``line_id``. Lines that
    violate RFC 4180 or have more fields than the header are dropped; ``csv_file_report`` counts them.
    """
    datasets = CsvRecords.by_dataset(spark, data_dir, whole_records)
    output_dir = output_dir or new_scratch_path(spark, "load_inferred_tables")
    empty_df = create_local_frame(spark, [], _CELLS_SCHEMA)

    def load_dataset(dataset: str, records: CsvRecords) -> DataFrame:
        if not (schema := records.schema(dataset)):
            return empty_df
        *column_names, line_id_column = make_unique_column_names([*schema, "line_id"])
        rows = records.accepted(
            dict(zip(column_names, schema.values())), dict(zip(column_names, schema))
        )
        typed_df = rows.selectExpr("record.*", f"line_id AS {quoted(line_id_column)}")
        cell_exprs = (
            [literal(header), literal(dtype)]
            + [
                quoted(name) if cell_type == dtype else f"{cell_type}(NULL)"
                for cell_type in _CELL_TYPES
            ]
            for (header, dtype), name in zip(schema.items(), column_names)
        )
        stack_expr = f"stack({len(schema)}, {', '.join(map(', '.join, cell_exprs))})"
        path = f"{output_dir}/typed-{quote(dataset, safe='')}"
        typed_df.write.parquet(path)
        saved_df = spark.read.schema(typed_df.schema).parquet(path)
        return saved_df.selectExpr(
            quoted(line_id_column), literal(dataset), stack_expr
        ).toDF(*empty_df.columns)

    load_tasks = [partial(load_dataset, *item) for item in datasets.items()]
    return union_by_name([empty_df, *run_concurrently(spark, load_tasks)])


def clean_csv_files(
    spark: SparkSession,
    data_dir: str,
    dictionary_dir: str | None = None,
    output_dir: str | None = None,
    brand: str = "brand",
    model: str = "model",
) -> DataFrame:
    """Clean a directory of CSV files, preserving all columns and supporting multiline records.

    Reads the dictionary tables from ``dictionary_dir`` (by default ``data_dir``). Writes the result
    to ``clean_listings``, overwriting any previous output.
    """
    edition = read_edition(spark, dictionary_dir or data_dir)
    # Read brand and model as strings, even if all their values look numeric.
    rows = CsvTable.read(spark, data_dir).rows(text_columns=[brand, model])
    cleaned_df = clean(rows.select("record.*"), edition, brand, model)
    output_dir = output_dir or new_scratch_path(spark, "clean_csv_files")
    return write_table(cleaned_df, f"{output_dir}/clean_listings")


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, skipped and rejected lines in each file, by reason."""
    return (
        CsvRecords(read_delivery(spark, data_dir))
        .parse(COLUMN_TYPES)
        .groupBy("file_name", "outcome")
        .agg(F.expr("count(*) AS n_lines"), F.expr("min(line_no) AS first_line_no"))
    )


def load_and_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    whole_records: bool = False,
) -> DataFrame:
    """Profile a delivery with an unknown schema: shapes, inferred types and training statistics.

    Writes each dataset's ``columns`` in order, and its ``first_rows`` as JSON with those types.
    """
    records = CsvRecords(read_delivery(spark, data_dir, whole_records=whole_records))
    report = checkpoint(records.profile(described=["train"]))
    columns = checkpoint(records.columns(report))
    tables = {"columns": columns, "first_rows": partial(records.first_rows, columns)}
    write_tables(
        spark, output_dir or new_scratch_path(spark, "load_and_profile"), tables
    )
    return report


def _load_delivery_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    header_names: Mapping[str, str] | None,
    whole_records: bool,
) -> DeliveryStore:
    store = DeliveryStore(spark, f"{output_dir}/loads", COLUMN_TYPES)
    store.load(data_dir, header_names, whole_records)
    return store


def _deduplicate_listings(
    store: DeliveryStore, dataset: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest row per listing, and the duplicates with ``line_id`` and ``reason``."""
    keyed_df = store.table(dataset).withColumn(
        KEY, F.expr(f"coalesce({KEY}, line_id - {2**62})")
    )
    lines_df = keyed_df.select(
        KEY, "line_id", F.struct("*").dropFields("line_id").alias("listing")
    )
    hash_expr = "md5(to_json(listing))"
    latest_df = (
        lines_df.groupBy(KEY)
        .agg(
            F.expr(f"max((line_id, {hash_expr} AS content)) AS last"),
            F.expr("count(*) AS n_lines"),
        )
        .where("n_lines > 1")
    )
    joined_df = lookup(lines_df, latest_df, [KEY])
    reason_expr = f"if({hash_expr} = last.content, 'repeat', 'superseded') AS reason"
    return (
        joined_df.where("last IS NULL OR line_id = last.line_id").select("listing.*"),
        joined_df.where("line_id < last.line_id").selectExpr(
            "line_id", reason_expr, "listing"
        ),
    )


def _write_clean_tables(raw: DataFrame, edition: Edition, output_dir: str) -> DataFrame:
    cleaned_df = clean(raw, edition, filled_flag="brand_filled")
    listings = write_table(cleaned_df, f"{output_dir}/listings")
    training_tables = {
        "features": listings.drop(TARGET, "brand_filled"),
        "target": listings.select("line_id", KEY, TARGET),
    }
    write_tables(raw.sparkSession, output_dir, training_tables)
    return listings


def _write_numeric_reports(raw: DataFrame, output_dir: str) -> Tally:
    """Write the numeric reports, and return the value counts of the registration year."""
    value_counts = tally(
        raw, numeric_columns(raw, exclude=["line_id", KEY]), finite_only=False
    )
    year_counts = value_counts.where("column_name = 'reg_year'")
    plot_builders = year_plot_builders(year_counts.where(is_finite("value")))
    reports = {"statistics": partial(profile.statistics, value_counts), **plot_builders}
    write_tables(raw.sparkSession, f"{output_dir}/reports", reports)
    return year_counts


def _write_text_reports(raw: DataFrame, edition: Edition, output_dir: str) -> None:
    listings = raw.drop("line_id")
    missing_patterns = checkpoint(count_missing_patterns(listings))
    cast_exprs = (
        f"{dtype}({quoted(name)}) AS {quoted(name)}" for name, dtype in listings.dtypes
    )
    reports = {
        "columns": profile.column_counts(
            missing_patterns.selectExpr(*cast_exprs, "n_rows"), weight="n_rows"
        ),
        "missing": compare_missing_counts(missing_patterns.drop(KEY), edition, TARGET),
        "unresolved_models": unresolved_models(clean(missing_patterns, edition)),
    }
    write_tables(raw.sparkSession, f"{output_dir}/reports", reports)
    write_counts(missing_patterns, "model", output_dir, weight="n_rows")
