"""Mix sources to target weights using full epochs followed by weighted sampling.

Each source has a target word count and is first repeated for as many full epochs as fit. The
remainder is sampled without replacement, following Efraimidis and Spirakis ("Weighted random
sampling with a reservoir", 2006): a document's key is an exponential variate divided by its quality
weight, and documents are selected in key order until their cumulative size reaches the target.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm import signals
from lotwash.llm.documents import DOC_KEY, to_keyed_rows
from lotwash.llm.expressions import let
from lotwash.operators.columns import require_columns, union_by_name
from lotwash.operators.lookup import lookup
from lotwash.operators.ranking import number_rows, running_totals
from lotwash.workspace import Measured, checkpoint, measure

# Relative tolerance between a source's sampled word count and its target.
TOLERANCE = 0.005

# Lower bound on quality weights, also used for missing ones.
MIN_QUALITY = 1e-9

_SAMPLING_KEY = [*DOC_KEY, "source"]

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("place")

    return assign_weights


def variety(words: Column) -> Column:
    """Score lexical diversity as a quality weight from 0 to 1. Repetitive texts score low."""
    herdan_index = F.log1p(F.size(F.array_distinct(words))) / F.log(F.size(words) + 2)
    return F.pow(herdan_index, 8)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Callable[[Column], Column] = variety,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan for each row of ``docs``.

    The plan includes ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the number of
    words sampled) and ``copies``.

    The budget is ``budget_share`` of the total word count, allocated to sources by weight. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources by weight. ``quality`` maps a text's array of words to its sampling weight. Documents
    are never split, so each source ends up within ``TOLERANCE`` of its target or else within half a
    document of it.

    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled. Rows
    with the same id, text and source all count and are sampled together. Sampling keys are derived
    from hashes, so results are deterministic regardless of partitioning; documents of equal quality
    are sampled in that pseudorandom order, and key ties are broken by id. Long texts are counted in
    full and skipped if they do not fit. Other columns are ignored, and empty input returns no rows.
    """
    sample_counts = _plan_sample_counts(
        docs, weighting, budget_share, max_epochs, quality, seed
    )
    rows = _with_source(docs).select(
        *_SAMPLING_KEY, F.col("row.doc_id").alias("given_id")
    )
    return lookup(rows, sample_counts, _SAMPLING_KEY, null_matches=True).selectExpr(
        "given_id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Callable[[Column], Column] = variety,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix``, emitting each row of ``docs`` once per copy with a 1-based ``epoch``.

    All columns are preserved, except that an existing ``epoch`` column is replaced.
    """
    sample_counts = _plan_sample_counts(
        docs, weighting, budget_share, max_epochs, quality, seed
    )
    sampled_keys = sample_counts.where("copies > 0").select(*_SAMPLING_KEY, "copies")
    sampled_docs = lookup(
        _with_source(docs.drop("epoch")),
        sampled_keys,
        _SAMPLING_KEY,
        "inner",
        null_matches=True,
    )
    exploded = sampled_docs.selectExpr("row", "explode(sequence(1, copies)) AS epoch")
    return exploded.select("row.*", "epoch")


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Measured:
    """Compute each source's ``target`` from its ``source_size`` and ``weight``.

    Uses water-filling: targets are ``level * weight``, limited by their caps, and the level is
    raised until no more sources reach their cap. This takes only a few aggregations regardless of
    the number of sources.
    """
    measured = measure(
        sources, total="sum(source_size)", sound="every(weight BETWEEN 0 AND 1e300)"
    )
    if measured.metrics["sound"] is False or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "Weights and budget must be finite and not negative, and epochs positive."
        )
    budget = budget_share * (measured.metrics["total"] or 0)
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        sums = (
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        capped_total, uncapped_weight = measured.frame.agg(*sums).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
            break
        level = next_level
    target = F.least(F.coalesce("weight", F.lit(0)) * level, cap).cast("double")
    return measured.viewed(
        measured.frame.select("source", "source_size", target.alias("target"))
    )


def _with_source(docs: DataFrame) -> DataFrame:
    require_columns(docs, ["source"])
    return to_keyed_rows(docs).withColumn("source", F.col("row.source").cast("string"))


def _plan_sample_counts(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_epochs: int,
    quality: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Return one row per distinct document and source, with the number of ``copies`` to sample."""
    keyed_docs = checkpoint(_assign_sampling_keys(docs, quality, seed))
    source_sizes = checkpoint(
        keyed_docs.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets = compute_source_targets(weighting(source_sizes), budget_share, max_epochs)
    epochs_expr = "int(coalesce(floor(try_divide(target, source_size)), 0)) AS epochs"
    keyed_docs = lookup(keyed_docs, targets, ["source"], null_matches=True).selectExpr(
        "*", epochs_expr
    )
    sampled = _sample_to_target(
        keyed_docs.withColumn("gap", F.expr("target - epochs * source_size"))
    )
    copies_expr = "if(size = 0, 0, epochs + int(drawn)) AS copies"
    return sampled.selectExpr(
        *_SAMPLING_KEY, "size", "source_size", "target", copies_expr
    )


def _assign_sampling_keys(
    docs: DataFrame, quality: Callable[[Column], Column], seed: int
) -> DataFrame:
    def compute_size_and_quality(words: Column) -> Column:
        weight = F.greatest(
            F.nanvl(quality(words).cast("double"), F.lit(0)), F.lit(MIN_QUALITY)
        )
        return F.array(
            F.struct(F.size(words).cast("long").alias("size"), weight.alias("quality"))
        )

    doc_stats = F.inline_outer(
        let(
            signals.matches(F.col("row.text"), signals.WORD_PATTERN),
            compute_size_and_quality,
        )
    )
    uniform = f"(shiftrightunsigned(xxhash64(doc_id, text_hash, {seed}), 12) + 0.5D) / {2**52}"
    key_expr = f"(-ln({uniform}) / quality, doc_id, text_hash) AS key"
    return (
        _with_source(docs)
        .select(*_SAMPLING_KEY, doc_stats)
        .groupBy(*_SAMPLING_KEY, "size", "quality")
        .agg(F.sum("size").alias("words"))
        .selectExpr(*_SAMPLING_KEY, "size", "words", key_expr)
    )


def _sample_to_target(candidates: DataFrame) -> DataFrame:
    """Flag as ``drawn`` the documents that fill each source's ``gap``, in sampling key order.

    A single running total is enough unless a long document leaves it well short of the target. In
    that case the document is skipped and the total is recomputed over the remaining candidates. If
    no document fits, the shortest one may be selected, overshooting the target.
    """
    resolved = []
    while True:
        with_fit = candidates.withColumn("fit", F.expr("if(words <= gap, words, 0)"))
        cumulative = checkpoint(running_totals(with_fit, ["source"], "key", ["fit"]))
        source_stats = cumulative.groupBy("source").agg(
            F.expr("min(if(fit_upto <= gap, gap - fit_upto, gap)) AS next_gap"),
            F.expr(
                "min(if(words > 0 AND words < 2 * gap, (words, key), NULL)).key AS shortest"
            ),
        )
        flagged = lookup(
            cumulative, source_stats, ["source"], null_matches=True
        ).selectExpr(
            "*",
            "if(fit_total = 0, key <=> shortest, fit > 0 AND fit_upto <= gap) AS drawn",
            f"NOT drawn AND fit_total > 0 AND next_gap > greatest({TOLERANCE} * target, words / 2)"
            " AS waits",
        )
        resolved.append(flagged.where("NOT waits"))
        pending = flagged.where("waits").withColumn("gap", F.col("next_gap"))
        remaining = measure(pending.select(candidates.columns))
        if not remaining.n_rows:
            return union_by_name(resolved)
        candidates = remaining.frame
