"""Rule-based document quality filters, run as a cascade that short-circuits on the first failure.

Each rule is profiled on a sample to measure its cost and which documents it rejects. The rule with
the most rejections per unit cost runs first, so expensive rules are evaluated on few documents.
The cascade is a single Spark expression.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.llm import signals
from lotwash.llm.expressions import let
from lotwash.llm.signals import WORD_PATTERN, Signals
from lotwash.operators.columns import require_columns
from lotwash.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Lower bound on a rule's cost on the sample, in seconds, regardless of the measured time.
_MIN_COST = 0.001

_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true when a text should be rejected. Null counts as false."""

    name: str
    rejects: Callable[[Signals], Column]


def _is_short(doc: Signals) -> Column:
    return doc.n_words < MIN_WORDS


def _is_repetitive(doc: Signals) -> Column:
    return 100 * doc.n_repeat_words > MAX_REPEATED_PERCENT * doc.n_words


def _per_word_ratio_exceeds(count: Column, doc: Signals, max_ratio: float) -> Column:
    return let(count, lambda n: (n > 0) & (n > max_ratio * doc.n_words))


def _has_many_symbols(doc: Signals) -> Column:
    return _per_word_ratio_exceeds(doc.n_symbols, doc, 0.1)


def _has_many_letterless_words(doc: Signals) -> Column:
    return _per_word_ratio_exceeds(signals.n_letterless_words(doc.text), doc, 0.2)


def _has_abnormal_word_length(doc: Signals) -> Column:
    return let(
        F.try_divide(doc.word_chars, doc.n_words), lambda mean: ~mean.between(2, 12)
    )


def _has_excess_uppercase(doc: Signals) -> Column:
    return signals.n_characters(doc.text, r"\p{Lu}") > 0.3 * F.length(doc.text)


def _has_duplicate_lines(doc: Signals) -> Column:
    def total_length(lines: Column) -> Column:
        return F.length(F.concat_ws("", lines))

    lines = signals.lines(doc.text)
    return let(
        lines, lambda arr: total_length(F.array_distinct(arr)) < 0.7 * total_length(arr)
    )


def _line_ratio_exceeds(
    predicate: Callable[[Column], Column], max_ratio: float
) -> Callable:
    def exceeds_ratio(lines: Column) -> Column:
        return F.size(
            F.filter(lines, lambda line: predicate(line))
        ) > max_ratio * F.size(lines)

    return lambda doc: let(signals.lines(doc.text), exceeds_ratio)


def _is_bulleted(line: Column) -> Column:
    return line.rlike(r"^\s*[-*•‣▪] ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\n\v\f\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


BASE_RULES = (Rule("too_short", _is_short), Rule("repeated_words", _is_repetitive))

# Mostly based on the filters in Rae et al., "Scaling language models" (2021), appendix A.
STYLE_RULES = (
    Rule("symbols", _has_many_symbols),
    Rule("letterless_words", _has_many_letterless_words),
    Rule("word_length", _has_abnormal_word_length),
    Rule("capitals", _has_excess_uppercase),
    Rule("repeated_lines", _has_duplicate_lines),
    Rule("bullet_lines", _line_ratio_exceeds(_is_bulleted, 0.9)),
    Rule("trailing_dots", _line_ratio_exceeds(_ends_with_ellipsis, 0.3)),
)

RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its runtime on the sample, and its rejection rate among texts that reach it."""

    rule: Rule
    seconds: float
    rejection_rate: float


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order. The order never affects which texts pass."""

    steps: tuple[CascadeStep, ...]

    @classmethod
    def ordered(
        cls,
        rules: Sequence[Rule],
        seconds: Sequence[float],
        outcomes: Counter[tuple[bool, ...]],
    ) -> "Cascade":
        """Order rules greedily by how many of the remaining texts they reject per second.

        ``outcomes`` counts the sampled texts by which rules reject them, so a rule gets no credit
        for texts that an earlier rule already rejected. Ties are broken by lower cost, then by
        input order.
        """
        steps, remaining = [], list(range(len(rules)))
        while remaining:
            n_rejected = {
                i: sum(n for failed, n in outcomes.items() if failed[i])
                for i in remaining
            }
            best = min(
                remaining, key=lambda i: (-n_rejected[i] / seconds[i], seconds[i])
            )
            steps.append(
                CascadeStep(
                    rules[best],
                    seconds[best],
                    n_rejected[best] / max(1, outcomes.total()),
                )
            )
            remaining.remove(best)
            outcomes = Counter(
                {failed: n for failed, n in outcomes.items() if not failed[best]}
            )
        return cls(tuple(steps))

    def first_failure(self, doc: Signals) -> Column:
        """Return the name of the first rule to reject a text, or null. Later rules are skipped."""
        failures = [
            F.when(step.rule.rejects(doc), step.rule.name) for step in self.steps
        ]
        return F.coalesce(*failures, F.lit(None).cast("string"))


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> Cascade:
    """Profile ``rules`` on about ``sample_rows`` texts and order them by rejections per second."""
    require_columns(docs, ["text"])
    n_docs = docs.count()
    if not n_docs or not rules:
        return Cascade.ordered(rules, [_MIN_COST] * len(rules), Counter())
    sampled_texts = docs.select("text").sample(min(1.0, sample_rows / n_docs), seed=0)
    sample = checkpoint(sampled_texts.repartition(_SAMPLE_TASKS))
    predicates = [rule.rejects(_raw_text_signals()).eqNullSafe(True) for rule in rules]
    rows = sample.select(F.array(*predicates)).collect()

    def time_predicate(predicate: Column) -> float:
        writer = sample.select(predicate).write.format("noop").mode("overwrite")
        start = time.perf_counter()
        writer.save()
        return time.perf_counter() - start

    baseline = min(time_predicate(F.isnull("text")) for _ in range(2))
    costs = [
        max(_MIN_COST, time_predicate(predicate) - baseline) for predicate in predicates
    ]
    return Cascade.ordered(rules, costs, Counter(tuple(row[0]) for row in rows))


def evaluate_quality_rules(docs: DataFrame, cascade: Cascade) -> DataFrame:
    """Return each row's ``doc_id``, a ``kept`` flag, and the rule it was ``rejected_by``.

    If several rules would reject a text, the first in cascade order is reported. Under the default
    rules, null and empty texts are rejected as too short. Every row is evaluated independently,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    no rows. Long texts are evaluated in full, with all n words on the heap, in O(n log n) time.
    """
    require_columns(docs, ["doc_id", "text"])
    evaluated = docs.select(
        "doc_id", cascade.first_failure(_raw_text_signals()).alias("rejected_by")
    )
    return evaluated.selectExpr("doc_id", "rejected_by IS NULL AS kept", "rejected_by")


def filter_by_quality(docs: DataFrame, cascade: Cascade) -> DataFrame:
    """Return the rows that pass every rule, with all their columns."""
    return docs.where(cascade.first_failure(_raw_text_signals()).isNull())


def build_quality_report(docs: DataFrame, cascade: Cascade) -> DataFrame:
    """Return each row's ``doc_id``, basic counts, and ``base_failed`` and ``kept`` flags.

    The base rules are evaluated from the counts, so ``cascade`` only needs any additional rules. It
    runs only on texts that pass the base rules. Edge cases are handled as in
    ``evaluate_quality_rules``; all counts are 0 for null text.
    """
    require_columns(docs, ["doc_id", "text"])
    text = F.col("text")
    count_columns = Signals._fields[1:]

    def compute_counts(words: Column) -> Column:
        doc = Signals.of(text, words)
        return F.array(
            F.struct(*(getattr(doc, name).alias(name) for name in count_columns))
        )

    # Use a generator so that predicate pushdown of a later filter cannot duplicate the counting.
    with_counts = docs.select(
        "doc_id",
        text,
        F.inline(let(signals.matches(text, WORD_PATTERN), compute_counts)),
    )
    doc = Signals(*map(F.col, Signals._fields))
    base_failed = reduce(or_, (rule.rejects(doc) for rule in BASE_RULES))
    is_kept = F.when(base_failed, False).otherwise(cascade.first_failure(doc).isNull())
    return with_counts.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        is_kept.alias("kept")
    )


def _raw_text_signals() -> Signals:
    return Signals.of(F.col("text"))
