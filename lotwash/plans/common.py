"""Read and write helpers shared by the jobs."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.names import quoted
from lotwash.listings import KEY, NAME_COLUMNS
from lotwash.operators.cleaning import clean, count_spellings
from lotwash.operators.columns import numeric_columns
from lotwash.operators.dictionary import Edition
from lotwash.operators.rows import drop_missing
from lotwash.sources.json_objects import write_json_object
from lotwash.sources.tables import TRAIN, read_edition, read_table, write_table
from lotwash.workspace import run_concurrently


def raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training listings."""
    return read_table(spark, data_dir, TRAIN)


def load_numeric_columns(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Return a table and ``columns``, defaulting to all numeric columns except the listing id."""
    df = read_table(spark, data_dir, table_name)
    return df, columns or numeric_columns(df, exclude=[KEY])


def load_train_and_edition(
    spark: SparkSession, data_dir: str, *parts: str
) -> tuple[DataFrame, Edition]:
    """Load the raw training listings and the active dictionary edition, or only its ``parts``."""
    train, edition = run_concurrently(
        spark,
        [
            partial(raw_train, spark, data_dir),
            partial(read_edition, spark, data_dir, *parts),
        ],
    )
    return train, edition


def load_clean_train(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Load the training listings, filter them by the SQL condition ``where`` and clean them."""
    train, edition = load_train_and_edition(spark, data_dir)
    return clean(train.where(where), edition)


def load_clean_train_counts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return clean names, ``columns`` and ``n_rows`` for each distinct combination of raw values."""
    train, edition = load_train_and_edition(spark, data_dir)
    return clean(count_spellings(train, [*NAME_COLUMNS, *columns]), edition)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<output_dir>/<name>`` and return the saved tables.

    Pass a table as a callable if building its DataFrame triggers Spark jobs.
    """

    def write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table() if callable(table) else table, f"{output_dir}/{name}"
        )

    return dict(
        zip(tables, run_concurrently(spark, [partial(write, name) for name in tables]))
    )


def write_counts(
    listings: DataFrame, column: str, output_dir: str, weight: str = "1"
) -> DataFrame:
    """Write a column's raw value counts to ``<column>_counts.json``, most frequent first."""
    grouped = drop_missing(listings, [column]).groupBy(quoted(column))
    counts = grouped.agg(F.expr(f"sum({weight}) AS n_rows"))
    path = f"{output_dir}/{column}_counts.json"
    return write_json_object(counts, column, "n_rows", path, [F.desc("n_rows")])
