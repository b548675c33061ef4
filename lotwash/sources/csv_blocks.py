"""Read CSV files block by block, supporting records that span lines and blocks.

A task cannot tell whether its block starts inside a quoted field. However, each line either sets,
toggles or preserves the quote state, and the same holds for any sequence of lines. An initial scan
summarizes each block's state transition and counts its lines. Composing the summaries in file
order gives each block its first line number and initial quote state. Later scans can then find
record boundaries without shuffling or persisting any lines.

A quote that is never closed, or that a later line would close mid-field, is treated as a stray
quote. The lines after it are read as separate records, so none is silently merged into another.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.csv_fields import (
    is_blank,
    is_invalid_continuation,
    has_unclosed_quote,
    continues_quoted_field,
)
from lotwash.operators.columns import create_local_frame
from lotwash.operators.lookup import lookup
from lotwash.shipping import ship_package
from lotwash.sources.csv_files import FILE_PATTERN
from lotwash.sources.files import Folder
from lotwash.workspace import Measured, checkpoint, measure

RECORD_COLUMNS = ["file_name", "line_no", "is_header", "line_text"]

_FRAGMENT_SCHEMA = (
    "file_name string, line_no long, is_header boolean, line_text string, ends_at long"
)
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Keep line endings, since they are data inside a quoted field. A lone CR also ends a line.
_SPLIT_LINES_SQL = r"""explode(if(contains(value, '\r'),
    regexp_extract_all(value || '\n', '[^\r\n]*+(?:\r\n?|\n)', 0), array(value || '\n')))"""
_STRIP_LINE_ENDING_SQL = r"""string(left(binary(line_text),
    octet_length(line_text) - if(endswith(line_text, '\r\n'), 2, 1)))"""


class CsvBlockReader:
    """Reader for the CSV files under the globs in ``paths``.

    Scans the files once on construction to compute the block layout. If ``whole_records`` is
    false, each line is treated as one record regardless of quoting.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        paths: Sequence[str],
        whole_records: bool,
    ):
        self._whole_records = whole_records
        self._lines = _read_lines_with_positions(spark, paths, whole_records)
        self._layout = _layout(_summarize_blocks(self._lines, folder))

    @property
    def has_quoted_breaks(self) -> bool:
        """Whether any record may span multiple lines."""
        return bool(self._layout.metrics["any_opens"])

    @property
    def has_cut_records(self) -> bool:
        """Whether any record crosses a block boundary."""
        return bool(self._layout.metrics["any_cut"])

    def line_counts(self) -> DataFrame:
        """Return ``n_lines`` for each non-empty ``file_name``, without rescanning the files."""
        return self._layout.frame.groupBy("file_name").agg(
            F.expr("sum(n_lines) AS n_lines")
        )

    def first_lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` and ``line_text`` of each file's first line.

        Does not rescan the files.
        """
        first_blocks_df = self._layout.frame.where("first_line_no = 1")
        return self.without_endings(
            first_blocks_df.selectExpr(
                "file_name", "1L AS line_no", "first_line AS line_text"
            )
        )

    def pieces(self) -> DataFrame:
        """Return complete records and fragments of cross-block records in a single scan.

        Line endings are included. ``ends_at`` is set only for fragments and holds the record's
        last line number. ``is_header`` marks the row that starts on a file's first non-blank line.
        """
        layout = self._layout.viewed(self._layout.frame.drop("first_line"))
        line_index_sql = """if(position - first_position BETWEEN 0 AND n_lines - 1,
            position - first_position, raise_error(path || ' has changed since it was counted.'))"""
        lines_df = lookup(self._lines, layout, ["block"]).selectExpr(
            "*",
            f"{line_index_sql} AS place",
            "coalesce(first_line_no, 0) + place AS line_no",
            "line_no <=> header_line_no AS is_header",
        )
        if not self.has_quoted_breaks:
            return lines_df.selectExpr(*RECORD_COLUMNS, "bigint(NULL) AS ends_at")
        ship_package(lines_df.sparkSession)
        return lines_df.selectExpr(
            *RECORD_COLUMNS,
            "opens",
            "stays",
            "misfits",
            "if(place = 0, starts_quoted, NULL) AS starts_quoted",
            "if(place = n_lines - 1, closes_at, NULL) AS closes_at",
        ).mapInArrow(_join_multiline_records, _FRAGMENT_SCHEMA)

    def records(self, merged_df: DataFrame | None = None) -> DataFrame:
        """Return all records.

        Cross-block records require an extra scan unless they are supplied in ``merged_df``.
        """
        df = self.pieces().where("ends_at IS NULL").drop("ends_at")
        if self.has_cut_records:
            df = df.unionByName(
                merged_df or checkpoint(merge_record_fragments(self.pieces()))
            )
        return self.without_endings(df)

    def without_endings(self, df: DataFrame) -> DataFrame:
        """Strip the trailing line ending from complete records, leaving fragments unchanged."""
        if not self._whole_records:
            return df
        is_fragment = "ends_at IS NOT NULL" if "ends_at" in df.columns else "false"
        text_sql = f"if({is_fragment}, line_text, {_STRIP_LINE_ENDING_SQL})"
        return df.withColumn("line_text", F.expr(text_sql))


def merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble cross-block records from their fragments."""
    sorted_texts = "sort_array(collect_list((line_no, line_text))).line_text"
    return (
        fragments_df.where("ends_at IS NOT NULL")
        .groupBy("file_name", "ends_at")
        .agg(
            F.min("line_no"),
            F.bool_or("is_header"),
            F.expr(f"array_join({sorted_texts}, '')"),
        )
        .drop("ends_at")
        .toDF(*RECORD_COLUMNS)
    )


def _read_lines_with_positions(
    spark: SparkSession, paths: Sequence[str], whole_records: bool
) -> DataFrame:
    """Read lines with a block ID, a monotonically increasing ``position`` and quote-state flags."""
    reader = _clone_session_with_fixed_splits(spark).read.options(
        pathGlobFilter=FILE_PATTERN, recursiveFileLookup=True
    )
    lines_df = reader.text(
        list(paths), lineSep="\n" if whole_records else None
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        _SPLIT_LINES_SQL if whole_records else "value",
    )
    # Union with an empty DataFrame to bind the result to the caller's session.
    lines_df = create_local_frame(
        spark, [], "path string, start long, line_text string"
    ).union(lines_df)
    text = F.col("line_text") if whole_records else F.lit("")
    return lines_df.withColumns(
        {
            "block": F.xxhash64("path", "start"),
            "position": F.monotonically_increasing_id(),
            "opens": has_unclosed_quote(text),
            "stays": continues_quoted_field(text),
            "misfits": is_invalid_continuation(text),
        }
    )


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that file splits stay stable when executors are added or removed."""
    session = spark.newSession()
    settings = {
        _MIN_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def _summarize_blocks(lines_df: DataFrame, folder: Folder) -> DataFrame:
    """Aggregate lines into one row per block that describes its quote-state transition.

    If ``sets`` is true, the block sets the state to ``parity``; otherwise it toggles the state
    ``parity`` times. ``stop`` is the first line that would end a quoted field that is already open
    at the start of the block.
    """
    remains_quoted = "(stays OR misfits AND opens)"
    agg_exprs = [
        "min(position) AS first_position",
        "count(*) AS n_lines",
        "min_by(if(start = 0, line_text, NULL), position) AS first_line",
        "min(if(is_blank, NULL, position)) AS first_filled",
        "bool_or(opens) AS any_opens",
        f"max(if(opens = {remains_quoted}, (position, opens), NULL)) AS last_set",
        f"collect_list(if(opens AND NOT {remains_quoted}, position, NULL)) AS flips",
        "min(if(stays, NULL, (position, misfits))) AS stop",
    ]
    n_toggles = "size(filter(flips, flip -> flip > coalesce(last_set.position, -1)))"
    return (
        lines_df.withColumn("is_blank", is_blank(F.col("line_text")))
        .groupBy("block", "path", "start")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "* EXCEPT (path, flips, last_set)",
            f"{folder.relative_name('path')} AS file_name",
            "last_set IS NOT NULL AS sets",
            f"(int(last_set.opens IS TRUE) + {n_toggles}) % 2 AS parity",
        )
    )


def _layout(summaries_df: DataFrame) -> Measured:
    """Compute each block's first line number and initial quote state from the block summaries.

    ``closes_at`` is the last line number of the record that continues past the end of the block,
    or 0 if there is none.
    """
    file_window = "PARTITION BY file_name"
    running_window = f"{file_window} ORDER BY start"
    following_window = f"{file_window} ORDER BY start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    line_offset = "first_line_no - first_position"
    stop_sql = f"if(stop IS NULL, NULL, (stop.position + {line_offset} AS line_no, stop.misfits))"
    layout_df = (
        summaries_df.selectExpr(
            "*",
            f"sum(n_lines) OVER ({running_window}) - n_lines + 1 AS first_line_no",
            f"sum(parity) OVER ({running_window}) AS total",
        )
        .selectExpr(
            "*",
            f"(total - max(if(sets, total - parity, 0)) OVER ({running_window})) % 2 = 1 AS ends_quoted",
            f"min({stop_sql}) OVER ({following_window}) AS next_stop",
        )
        .selectExpr(
            "block",
            "file_name",
            "first_position",
            "n_lines",
            "first_line_no",
            "first_line",
            "any_opens",
            f"min(first_filled + {line_offset}) OVER ({file_window}) AS header_line_no",
            f"lag(ends_quoted, 1, false) OVER ({running_window}) AS starts_quoted",
            "if(ends_quoted AND NOT next_stop.misfits, next_stop.line_no, 0) AS closes_at",
        )
    )
    return measure(
        layout_df, any_opens="bool_or(any_opens)", any_cut="max(closes_at) > 0"
    )


def _join_multiline_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each record, buffering incomplete records across batches."""
    buffered = []
    for batch in batches:
        is_still_quoted = buffered and batch["stays"].false_count == 0
        buffered.append(batch)
        if is_still_quoted and batch["closes_at"].null_count == len(batch):
            continue
        lines = pa.concat_batches(buffered)
        fragments, n_consumed = _build_complete_fragments(lines)
        yield fragments
        buffered = [lines[n_consumed:]] if n_consumed < len(lines) else []


def _build_complete_fragments(lines: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
    """Return the completed records and fragments in ``lines``, and the number of lines consumed.

    ``lines`` must start at a block or record boundary.
    """
    opens_quote, continues_quote, is_invalid, starts_quoted = (
        np.asarray(lines[name].fill_null(False))
        for name in ("opens", "stays", "misfits", "starts_quoted")
    )
    is_first = np.array(lines["starts_quoted"].is_valid())
    is_first[0] = True
    remains_quoted = continues_quote | is_invalid & opens_quote
    sets_state = is_first | (opens_quote == remains_quoted)
    parity = np.where(starts_quoted, remains_quoted, opens_quote)
    parity_sum = np.cumsum(parity)
    ends_quoted = (
        parity_sum - np.maximum.accumulate((parity_sum - parity) * sets_state)
    ) % 2 == 1
    is_continuation = (
        np.where(is_first, starts_quoted, np.roll(ends_quoted, 1)) & ~is_invalid
    )

    is_group_start = is_first | ~is_continuation
    first_idx = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    last_idx = np.append(first_idx[1:], len(lines)) - 1
    closes_at = lines["closes_at"].fill_null(0).to_numpy()
    line_no = lines["line_no"].to_numpy()
    ends_at = np.where(ends_quoted, closes_at, line_no)[last_idx]
    has_stray_quote = ends_at == 0
    spans_blocks = (
        is_continuation[first_idx] | ends_quoted[last_idx]
    ) & ~has_stray_quote

    is_incomplete = ends_quoted[-1] and not lines["closes_at"][-1].is_valid
    n_consumed = int(first_idx[-1]) if is_incomplete else len(lines)
    offsets = np.flatnonzero((is_group_start | has_stray_quote[group_ids])[:n_consumed])
    grouped_lines = pa.ListArray.from_arrays(
        np.append(offsets, n_consumed), lines["line_text"]
    )
    fragments = {
        **{
            name: lines[name].take(offsets)
            for name in ("file_name", "line_no", "is_header")
        },
        "line_text": pc.binary_join(
            grouped_lines, pa.scalar("", lines["line_text"].type)
        ),
        "ends_at": pa.array(
            ends_at[group_ids[offsets]], mask=~spans_blocks[group_ids[offsets]]
        ),
    }
    return pa.record_batch(fragments), n_consumed
