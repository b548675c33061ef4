"""Read and write the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwash.operators.columns import require_columns, union_by_name
from lotwash.operators.dictionary import (
    BRAND_ALIASES,
    EDITION_PARTS,
    MODEL_ALIASES,
    MODEL_BRANDS,
    MODEL_RULES,
    Edition,
)
from lotwash.workspace import run_concurrently

TRAIN = "train_listings"
TEST = "test_listings"
SAMPLE = "sample_submission"
FEED = "listing_feed"

# On-disk sizes large enough to benefit from parallelism but too small for Spark to split.
_REPARTITION_BYTES_RANGE = range(1 << 20, 16 << 20)
_SMALL_TABLE_PARTITIONS = 8

# The entry number, key and label columns of each dictionary table.
_ENTRY_COLUMNS = {
    BRAND_ALIASES: ("entry_no", "alias_key", "brand"),
    MODEL_ALIASES: ("entry_no", "alias_key", "model"),
    MODEL_RULES: ("rule_no", "regex", "replacement"),
    MODEL_BRANDS: ("entry_no", "model", "brand"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, in the given order, listing files concurrently."""
    read_tasks = [partial(read_table, spark, data_dir, name) for name in names]
    return dict(zip(names, run_concurrently(spark, read_tasks)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table of a few megabytes before expensive per-row work.

    Spark reads such a table in only one or two tasks. A larger table already has enough input
    splits and is returned unchanged, so this never causes a large shuffle.
    """
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return (
        df.repartition(_SMALL_TABLE_PARTITIONS)
        if size_bytes in _REPARTITION_BYTES_RANGE
        else df
    )


def read_dictionary_entries(
    spark: SparkSession, data_dir: str, *parts: str
) -> DataFrame:
    """Read and union the entries of the named dictionary tables (all four by default)."""

    def select_entries(name: str, table: DataFrame) -> DataFrame:
        number_col, key_col, label_col = _ENTRY_COLUMNS[name]
        require_columns(table, [number_col, key_col, label_col])
        return table.selectExpr(
            f"'{name}' AS dictionary_name",
            f"bigint({number_col}) AS entry_no",
            f"string({key_col}) AS key",
            f"string({label_col}) AS label",
        )

    tables = read_tables(spark, data_dir, *(parts or EDITION_PARTS))
    return union_by_name(select_entries(name, table) for name, table in tables.items())


def split_entries_by_dictionary(entries: DataFrame) -> dict[str, DataFrame]:
    """Split entries into the four dictionary tables; the inverse of ``read_dictionary_entries``."""
    return {
        name: entries.where(f"dictionary_name = '{name}'")
        .select("entry_no", "key", "label")
        .toDF(*columns)
        for name, columns in _ENTRY_COLUMNS.items()
    }


def read_edition(spark: SparkSession, data_dir: str, *parts: str) -> Edition:
    """Read the current dictionaries and rules, optionally limited to the named ``parts``."""
    return Edition.from_entries(read_dictionary_entries(spark, data_dir, *parts))


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``frame``, and return the written table."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
