"""How operators address documents, so that findings can be worked out apart from the texts.

A document is addressed by its id and a hash of its text. Rows that agree in both are one document
and share their findings; rows that only share an id are different documents. Documents are ordered
by that address, and those without an id come last.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm.expressions import let
from lotwash.operators.columns import require_columns
from lotwash.operators.lookup import lookup, sparse_lookup
from lotwash.workspace import ScratchSpace

DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id long, text_hash long"
LINE_KEY = [*DOC_KEY, "line_no"]
NULL_DOC_ID = 2**63 - 1

_DOC_KEY_EXPRS = [
    f"coalesce(bigint(doc_id), {NULL_DOC_ID}L) AS doc_id",
    "xxhash64(text) AS text_hash",
]


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """The address and ``text`` of each row."""
    require_columns(docs, ["doc_id", "text"])
    return docs.selectExpr(*_DOC_KEY_EXPRS, "string(text) AS text")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """The address of each row, and all its columns as the struct ``row``, where no name clashes."""
    require_columns(docs, ["doc_id", "text"])
    return docs.selectExpr(*_DOC_KEY_EXPRS, "struct(*) AS row")


def take_doc_keys(rows: pa.RecordBatch, places: np.ndarray) -> dict[str, pa.Array]:
    """The address columns of the rows at these places of a batch."""
    return {name: rows[name].take(places) for name in DOC_KEY}


def restore_rows_with_text(addressed: DataFrame, text: Column) -> DataFrame:
    """The original columns with a new ``text``, and with ``n_chars``, if there is one, to match."""
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in (fields := addressed.schema["row"].dataType).names:
        row = row.withField(
            "n_chars", F.length("new_text").cast(fields["n_chars"].dataType)
        )
    return (
        addressed.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def flag_duplicates(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add ``has_copies`` if other rows have the ``key``, and ``is_repeat`` if one comes earlier.

    Every read of the result repeats the ``join`` of the rows to the keys that have copies.
    """
    place = F.struct(*order)
    counts = rows.groupBy(key).agg(
        F.min(place).alias("first"), F.count("*").alias("n_rows")
    )
    # With a flag of its own, readers that do not ask for ``is_repeat`` never join the places.
    copied = counts.where("n_rows > 1").select(
        key, "first", F.lit(True).alias("has_copies")
    )
    marked = join(rows, copied, [key])
    has_copies = F.isnotnull("has_copies")
    marks = {
        "has_copies": has_copies,
        "is_repeat": has_copies & (F.col("first") < place),
    }
    return marked.withColumns(marks).drop("first")


def keep_first_per_key(marked: DataFrame, key: str, scratch: ScratchSpace) -> DataFrame:
    """The first row of each key of ``mark_repeats``, and only one even if that row is repeated."""
    firsts = scratch.stage(
        marked.where("has_copies AND NOT is_repeat").dropDuplicates([key])
    )
    return marked.where("NOT has_copies").unionByName(firsts)


def fetch_lines(texts: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``text`` of each line that ``wanted`` lists by its address, under a unique ``key``."""
    requests = F.collect_list(F.struct(*key, "line_no")).alias("requests")
    found = sparse_lookup(
        texts, wanted.groupBy(*DOC_KEY).agg(requests), DOC_KEY, "inner"
    )

    def answered(lines: Column) -> Column:
        return F.transform(
            "requests", lambda one: one.withField("text", lines[one.line_no])
        )

    answers = F.inline_outer(let(F.split("text", "\n"), answered))
    return found.select(*DOC_KEY, answers).dropDuplicates(list(key))
