"""Audit how filters overlap and what each one removes in every possible execution order.

Each filter is evaluated once per document, producing a bitmask of failures. The corpus is
aggregated to counts per group and mask, and all orders are simulated on those few rows.
"""

from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quoted
from lotwash.llm import signals
from lotwash.llm.exact_copies import flag_exact_duplicates
from lotwash.llm.expressions import let
from lotwash.operators.columns import require_columns
from lotwash.operators.lookup import lookup
from lotwash.workspace import checkpoint, measure

# A predicate on a document's text and words that is true if the document fails the filter.
Filter = Callable[[Column, Column], Column]


def _is_short(text: Column, words: Column) -> Column:
    return F.size(words) < 100


def _is_repetitive(text: Column, words: Column) -> Column:
    return (
        F.size(F.array_distinct(words)).cast("long") * 100
        < F.size(words).cast("long") * 80
    )


def _has_excess_uppercase(text: Column, words: Column) -> Column:
    return signals.n_characters(text, "A-Z") * 100 > F.length(text).cast("long") * 10


def _has_markup(text: Column, words: Column) -> Column:
    return text.rlike("[#$%&*|]")


FILTERS = {
    "A": _is_short,
    "B": _is_repetitive,
    "C": _has_excess_uppercase,
    "D": _has_markup,
}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    by: str = "lang",
    filters: Mapping[str, Filter] = FILTERS,
    copies: str = "E",
) -> DataFrame:
    """Return document counts per ``part`` (the value of ``by``), ``filter_order`` and ``step``.

    ``filters`` is keyed by single letters. ``copies`` names an additional exact-duplicate filter,
    which fails a document if one with a smaller id has the same text, in any part and whether or
    not it was removed. n filters produce n! orders.

    ``kept`` counts the documents remaining after the step and ``removed`` those dropped by it.
    ``redundant`` counts those that fail the step's filter but were already dropped, and
    ``unique_fails`` those that fail only this filter. ``good_lost`` and ``toxic_lost`` count the
    removed documents with a ``quality`` or ``toxic`` of 1 in any row of ``labels``. ``shapley`` is
    the filter's total removals across all orders, which is n! times its Shapley value.

    Null texts are treated as empty, a null in ``by`` maps to the part '', and a null filter result
    passes. Every row is counted, and rows that tie for a text's smallest id are not duplicates.
    Null ids sort last and have no label. Long texts are evaluated in full. Other columns are
    ignored, and empty ``docs`` yields no rows.
    """
    letters = [*filters, copies]
    if len(set(letters)) < len(letters) or not all(
        len(c) == 1 and c.isalpha() for c in letters
    ):
        raise ValueError(f"Filters are named by different letters, not {letters}.")
    return _evaluate_filter_orders(
        _count_by_failure_mask(docs, labels, by, list(filters.values())),
        "".join(letters),
    )


def _count_by_failure_mask(
    docs: DataFrame, labels: DataFrame, by: str, filters: list[Filter]
) -> DataFrame:
    """Compute ``n_docs``, ``n_good`` and ``n_toxic`` per ``part`` and ``failed`` bitmask."""
    require_columns(docs, ["doc_id", "text", by])
    require_columns(labels, ["doc_id", "quality", "toxic"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def failure_mask(words: Column) -> Column:
        bits = (
            F.when(fails(text, words), 1 << i).otherwise(0)
            for i, fails in enumerate(filters)
        )
        return sum(bits, F.lit(0))

    evaluated = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.expr(f"coalesce(string({quoted(by)}), '') AS part"),
        let(signals.matches(text, signals.WORD_PATTERN), failure_mask).alias("failed"),
    )
    masks = flag_exact_duplicates(evaluated).selectExpr(
        "row.doc_id",
        "row.part",
        f"row.failed + if(is_copy, {1 << len(filters)}, 0) AS failed",
        "n_rows",
    )
    label_flags = labels.groupBy(F.expr("bigint(doc_id) AS doc_id")).agg(
        F.expr("any(quality = 1) AS is_good"), F.expr("any(toxic = 1) AS is_toxic")
    )
    label_flags = measure(label_flags.where("is_good OR is_toxic"))
    # Checkpoint, because a lookup in a table too large to broadcast reads its input several times.
    masks = masks if label_flags.fits_broadcast else checkpoint(masks)
    return (
        lookup(masks, label_flags, ["doc_id"])
        .groupBy("part", "failed")
        .agg(
            F.expr("sum(n_rows) AS n_docs"),
            F.expr("sum(if(is_good, n_rows, 0)) AS n_good"),
            F.expr("sum(if(is_toxic, n_rows, 0)) AS n_toxic"),
        )
    )


def _evaluate_filter_orders(counts: DataFrame, letters: str) -> DataFrame:
    """Collect each part's masks (at most 2 ** n) and sum their counts for every order and step."""

    def sum_where(
        condition: str, count_field: str = "n_docs", weight: str = "1"
    ) -> str:
        return f"aggregate(masks, 0L, (n, m) -> n + if({condition}, m.{count_field} * {weight}, 0))"

    orders = F.split(F.lit(" ".join(map("".join, permutations(letters)))), " ")
    bits = f"transform(split(filter_order, ''), c -> shiftleft(1, instr('{letters}', c) - 1))"
    removed_at_step = "m.failed & (earlier | own) = own"
    # A document that fails k filters is removed by each of them in 1/k of the orders.
    n_orders = f"(factorial({len(letters)}) DIV bit_count(m.failed))"
    return (
        counts.groupBy("part")
        .agg(F.expr("collect_list((failed, n_docs, n_good, n_toxic)) AS masks"))
        .withColumn("filter_order", F.explode(orders))
        .selectExpr("*", f"{bits} AS bits")
        .selectExpr("*", "posexplode(bits) AS (n_earlier, own)")
        .selectExpr(
            "*", "aggregate(slice(bits, 1, n_earlier), 0, (a, b) -> a | b) AS earlier"
        )
        .selectExpr(
            "part",
            "filter_order",
            "n_earlier + 1 AS step",
            f"{sum_where('m.failed & (earlier | own) = 0')} AS kept",
            f"{sum_where(removed_at_step)} AS removed",
            f"{sum_where('m.failed & own > 0 AND m.failed & earlier > 0')} AS redundant",
            f"{sum_where('m.failed = own')} AS unique_fails",
            f"{sum_where(removed_at_step, 'n_good')} AS good_lost",
            f"{sum_where(removed_at_step, 'n_toxic')} AS toxic_lost",
            f"{sum_where('m.failed & own > 0', weight=n_orders)} AS shapley",
        )
    )
