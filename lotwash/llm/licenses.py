"""Licence detection in documents using the Dice coefficient of word bigrams.

The scan is a single Spark expression per row, with no Python UDF or shuffle. Each template is
compared with windows at any position in the text. Lossless filters prune nearly all candidates: the
text must contain an *anchor* (one of a small set of bigrams, at least one of which occurs in every
match), and both the text and the window must have a size that can reach the threshold. Extending a
window by another template bigram never lowers the coefficient, so windows only start and end at the
boundaries of runs of template bigrams.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotwash.functions.names import literal
from lotwash.llm.expressions import threshold_as_fraction, let
from lotwash.llm.license_templates import TEMPLATES
from lotwash.operators.columns import require_columns

# Skipped to normalize name variants: articles, "version" and "v", suffixes, and a trailing ".0".
_SKIP_PATTERNS = (
    r"(?:the\s+terms\s+of|the|an?|version)(?!\p{L})",
    r"v\.?(?=\s*\d)",
    r"(?=[acs])(?<=licen|deriv)\p{L}+",
    r"\.0(?<=\d..)(?!\.?\d)",
)

# Tokens: stems, parts of compounds that may be written separately, other words, numbers, and
# sentence boundaries.
_WORD_PATTERNS = (
    r"licen(?=[cs]ed?(?!\p{L}))|deriv(?=s|ative)",
    r"non?(?=commercial|deriv)|share(?=alike)|(?:[al]?g|m)pl",
    r"\p{L}+",
    r"\d+(?:\.(?!0(?!\.?\d))\d+)*+",
    r"\.(?=\s)",
)
_SENTENCE_END = "."
_KEY_PHRASE_PATTERN = "(?s)<<(.*?)>>"

_TEMPLATES_SCHEMA = """array<struct<license: string, size: long, least: long, longest: long,
    bigrams: array<string>, keys: array<string>, anchors: array<string>>>"""
_FINDING_SCHEMA = "struct<dice: double, size: long, license: string>"
_MATCHES_SCHEMA = f"array<struct<first: int, last: int, finding: {_FINDING_SCHEMA}>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license``, its ``dice`` score, and all ``licenses``.

    ``templates`` are (name, text) pairs, where ``<<key phrases>>`` in the text mark the licence's
    name and version. A window of words matches if it contains all key phrases and its bigram Dice
    coefficient is at least ``min_dice``. Case, punctuation and articles are ignored, and bigrams do
    not cross sentence boundaries. Among mostly overlapping matches only the best is kept; ties go
    to the longer template, then to the name that sorts last. A generic name such as ``GPL`` is
    dropped if a more specific one such as ``GPL-3.0`` also matches.

    Texts with no match, including null, empty and one-word texts, get a null ``license`` and
    ``dice`` and empty ``licenses``. Long texts are not truncated, so run time grows with length.
    Rows with duplicate or null ids are processed independently, other columns are ignored, and
    empty input returns no rows.
    """
    require_columns(docs, ["doc_id", "text"])
    threshold = threshold_as_fraction(min_dice)
    template_specs = [
        _add_match_bounds(row, threshold)
        for row in _tokenize_templates(docs.sparkSession, templates)
    ]
    templates_col = F.from_json(F.lit(json.dumps(template_specs)), _TEMPLATES_SCHEMA)
    is_anchor, in_vocabulary = (
        _bigram_in_predicate(template_specs, field) for field in ("anchors", "bigrams")
    )
    positions_expr = (
        f"transform(bigrams, (bigram, place) -> if({in_vocabulary}, place, NULL))"
    )
    matches = _find_matches(F.col("bigrams"), F.col("places"), templates_col, threshold)
    is_superseded = (
        "exists(findings, fuller -> startswith(fuller.license, one.license || '-'))"
    )
    return (
        docs.select(
            "doc_id", F.explode(F.array(_extract_bigrams(F.col("text").cast("string"))))
        )
        .toDF("doc_id", "bigrams")
        .selectExpr(
            "*",
            f"""explode(array(if(exists(bigrams, bigram -> {is_anchor}),
                array_compact({positions_expr}), NULL))) AS places""",
        )
        .select(
            "doc_id",
            F.explode(
                F.array(
                    F.when(
                        F.isnotnull("places"), _suppress_overlapping_matches(matches)
                    )
                )
            ),
        )
        .selectExpr("doc_id", "coalesce(col, array()) AS findings")
        .selectExpr(
            "doc_id", f"filter(findings, one -> NOT {is_superseded}) AS findings"
        )
        .selectExpr(
            "doc_id",
            "array_max(findings).license AS license",
            "array_max(findings).dice AS dice",
            "sort_array(array_distinct(findings.license)) AS licenses",
        )
    )


def _extract_bigrams(text: Column) -> Column:
    """Return the text's word bigrams, with nulls at sentence boundaries."""

    def to_bigrams(words: Column) -> Column:
        def make_bigram(word: Column, i: Column) -> Column:
            next_word = F.get(words, i + 1)
            in_same_sentence = (word != _SENTENCE_END) & (next_word != _SENTENCE_END)
            return F.when(in_same_sentence, F.concat_ws(" ", word, next_word))

        return F.transform(words, make_bigram)

    pattern = rf"(?!\s)(?:{'|'.join(_SKIP_PATTERNS)}|({'|'.join(_WORD_PATTERNS)}))"
    return let(
        F.array_remove(F.regexp_extract_all(F.lower(text), F.lit(pattern), 1), ""),
        to_bigrams,
    )


def _distinct_bigrams(bigrams: Column) -> Column:
    return F.array_distinct(F.array_compact(bigrams))


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[Row]:
    """Extract each template's bigrams with the same expression used for documents."""
    templates_col = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.explode(templates_col).alias("pair")
    )
    text = F.col("pair")[1]
    key_phrases = F.regexp_extract_all(text, F.lit(_KEY_PHRASE_PATTERN), 1)
    tokenized_df = templates_df.select(
        F.col("pair")[0].alias("license"),
        _distinct_bigrams(_extract_bigrams(text)).alias("bigrams"),
        _distinct_bigrams(
            F.flatten(F.transform(key_phrases, lambda phrase: _extract_bigrams(phrase)))
        ).alias("keys"),
        (F.size(_extract_bigrams(text)) - 1).alias("length"),
    )
    return [row for row in tokenized_df.collect() if row.bigrams]


def _add_match_bounds(template: Row, threshold: Fraction) -> dict:
    """Add the minimum bigram overlap (``least``), maximum window length (``longest``) and anchors.

    A single key bigram is a sufficient anchor. Without key phrases, use one more bigram than a
    match is allowed to miss. Longer bigrams are preferred because they tend to be rarer.
    """
    size = len(template.bigrams)
    max_size_ratio = (2 - threshold) / threshold
    min_overlap = math.ceil(size / max_size_ratio)
    anchors = (
        sorted(template.keys, key=len)[-1:]
        or sorted(template.bigrams, key=len)[min_overlap - 1 :]
    )
    max_length = math.floor(template.length * max_size_ratio)
    return template.asDict() | {
        "size": size,
        "least": min_overlap,
        "longest": max_length,
        "anchors": anchors,
    }


def _bigram_in_predicate(templates: list[dict], field: str) -> str:
    bigrams = sorted({bigram for template in templates for bigram in template[field]})
    return f"bigram IN ({', '.join(map(literal, bigrams))})" if bigrams else "false"


def _find_matches(
    bigrams: Column, positions: Column, templates: Column, threshold: Fraction
) -> Column:
    """Return all matching windows, given the ``positions`` of bigrams found in any template."""

    def match_document(doc_bigrams: Column) -> Column:
        def can_match(template: Column) -> Column:
            return (
                F.exists(
                    template.anchors,
                    lambda anchor: F.array_contains(doc_bigrams, anchor),
                )
                & F.forall(
                    template.keys, lambda key: F.array_contains(doc_bigrams, key)
                )
                & (
                    F.size(F.array_intersect(template.bigrams, doc_bigrams))
                    >= template.least
                )
            )

        def match_template(template: Column) -> Column:
            hits = F.filter(
                positions, lambda pos: F.array_contains(template.bigrams, bigrams[pos])
            )
            windows = let(
                hits, lambda hit_positions: _candidate_windows(hit_positions, template)
            )
            return F.transform(
                windows,
                lambda window: _match_window(bigrams, window, template, threshold),
            )

        return F.array_compact(
            F.flatten(F.transform(F.filter(templates, can_match), match_template))
        )

    return let(
        F.array_distinct(F.transform(positions, lambda pos: bigrams[pos])),
        match_document,
    )


def _candidate_windows(hits: Column, template: Column) -> Column:
    """Return windows that span one or more complete runs of hits and satisfy the size bounds."""

    def build_windows(bounds: Column) -> Column:
        last_run = F.size(bounds) - 2

        def build_windows_from(start_run: Column) -> Column:
            def make_window(end_run: Column) -> Column:
                first = hits[bounds[start_run]]
                last = hits[bounds[end_run + 1] - 1]
                has_enough_hits = (
                    bounds[end_run + 1] - bounds[start_run] >= template.least
                )
                is_valid = has_enough_hits & (
                    (last - first < template.longest) | (end_run == start_run)
                )
                return F.when(
                    is_valid, F.struct(first.alias("first"), last.alias("last"))
                )

            max_end_run = F.least(
                last_run, start_run + F.shiftright(template.longest, 1)
            ).cast("int")
            return F.array_compact(
                F.transform(F.sequence(start_run, max_end_run), make_window)
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), last_run), build_windows_from)
        )

    def is_run_boundary(i: Column) -> Column:
        return ~(F.get(hits, i) - F.get(hits, i - 1)).eqNullSafe(1)

    return let(
        F.filter(F.sequence(F.lit(0), F.size(hits)), is_run_boundary), build_windows
    )


def _match_window(
    bigrams: Column, window: Column, template: Column, threshold: Fraction
) -> Column:
    """Return the window with a ``finding`` field added, or null if it does not match."""

    def compare(window_bigrams: Column) -> Column:
        def score(overlap: Column) -> Column:
            total_size = F.size(window_bigrams) + template["size"]
            meets_threshold = (
                2 * threshold.denominator * overlap >= threshold.numerator * total_size
            )
            has_key_phrases = F.forall(
                template.keys, lambda key: F.array_contains(window_bigrams, key)
            )
            finding = F.struct(
                2 * overlap / total_size, template["size"], template.license
            ).cast(_FINDING_SCHEMA)
            return F.when(
                meets_threshold & has_key_phrases, window.withField("finding", finding)
            )

        return let(
            F.size(F.array_intersect(window_bigrams, template.bigrams)).cast("long"),
            score,
        )

    bigram_slice = F.transform(
        F.sequence(window["first"], window["last"]), lambda pos: bigrams[pos]
    )
    return let(_distinct_bigrams(bigram_slice), compare)


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Return the distinct findings left after non-maximum suppression, in one pass over the text.

    Two matches conflict if their overlap covers more than half of the longer one.
    """

    def merge(acc: Column, candidate: Column) -> Column:
        def conflicts(match: Column) -> Column:
            max_length = (
                F.greatest(
                    match["last"] - match["first"],
                    candidate["last"] - candidate["first"],
                )
                + 1
            )
            return (
                2 * (F.least(match["last"], candidate["last"]) - candidate["first"] + 1)
                > max_length
            )

        finalized = F.filter(acc.open, lambda match: match["last"] < candidate["first"])
        active = F.filter(acc.open, lambda match: match["last"] >= candidate["first"])
        is_suppressed = F.exists(
            active,
            lambda match: conflicts(match) & (match.finding >= candidate.finding),
        )
        with_candidate = F.array_append(
            F.filter(active, lambda match: ~conflicts(match)), candidate
        )
        return F.struct(
            F.array_union(acc.done, finalized.finding).alias("done"),
            F.when(is_suppressed, active).otherwise(with_candidate).alias("open"),
        )

    initial_state = F.struct(F.array(), F.array()).cast(
        f"struct<done: array<{_FINDING_SCHEMA}>, open: {_MATCHES_SCHEMA}>"
    )
    return F.aggregate(
        F.sort_array(matches),
        initial_state,
        merge,
        lambda acc: F.array_union(acc.done, acc.open.finding),
    )
