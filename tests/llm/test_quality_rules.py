"""Test text statistics against a Python reference, the quality rules and cascade ordering."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lotwash.llm.quality_rules import (
    RULES,
    STYLE_RULES,
    Cascade,
    Rule,
    CascadeStep,
    evaluate_quality_rules,
    filter_by_quality,
    plan_cascade,
    build_quality_report,
)
from lotwash.llm.signals import Signals
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)

WORDS = generate_words(random.Random(7), 120)
CLEAN_TEXT = " ".join(WORDS)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_chars = len("".join(words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def reference_rule_failures(text):
    """Return whether each style rule rejects the text, which must contain at least one word."""
    n_words, n_chars, n_symbols, *_ = reference_counts(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        n_symbols > 0.1 * n_words,
        sum(not any(map(str.isalpha, word)) for word in words) > 0.2 * n_words,
        not 2 <= n_chars / n_words <= 12,
        sum(map(str.isupper, text)) > 0.3 * len(text),
        len("".join(set(lines))) < 0.7 * len("".join(lines)),
        sum(line.lstrip()[:2] in ("- ", "* ", "• ") for line in lines)
        > 0.9 * len(lines),
        sum(line.rstrip().endswith(("...", "…")) for line in lines) > 0.3 * len(lines),
    ]


def test_quality_report_matches_reference_on_edge_case_rows(spark):
    rng = random.Random(4)
    # Each function deliberately corrupts a line of synthetic words.
    corruptions = [
        *(
            lambda line, separator=separator: line.replace(" ", separator)
            for separator in ("# ", " 12 ", "")
        ),
        str.upper,
        lambda line: "subscribe-to-our-newsletter now",
        lambda line: f" • {line}",
        lambda line: f"{line}… ",
    ]
    rows = [
        (None, CLEAN_TEXT),
        (-1, None),
        (-2, ""),
        (-3, CLEAN_TEXT),
        (-3, CLEAN_TEXT),
        (-3, CLEAN_TEXT.upper()),
    ]
    for doc_id, corrupt in enumerate(corruptions * 40):
        lines, corruption_rate = [
            " ".join(generate_words(rng, 5)) for _ in range(40)
        ], rng.uniform(0, 1.2)
        rows.append(
            (
                doc_id,
                "\n".join(
                    corrupt(x) if rng.random() < corruption_rate else x for x in lines
                ),
            )
        )
    rule_failures = [
        reference_rule_failures(text)
        for _, text in rows
        if not reference_counts(text)[-1]
    ]
    assert {failed.index(True) for failed in rule_failures if sum(failed) == 1} == set(
        range(7)
    )
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS n_words"
    )
    cascade = plan_cascade(docs, STYLE_RULES)
    assert_same_rows(
        build_quality_report(docs, cascade),
        [
            (
                doc_id,
                *reference_counts(text),
                not (reference_counts(text)[-1] or any(reference_rule_failures(text))),
            )
            for doc_id, text in rows
        ],
    )
    assert build_quality_report(docs.limit(0), cascade).isEmpty()


def test_counts_match_reference(spark):
    rng = random.Random(8)
    alphabet = "aab#😀      \n\n\r\t\v"
    texts = ["".join(rng.choices(alphabet, k=n)) for n in range(0, 900, 5)]
    texts += [None, "a", "a a a", "a a a a", CLEAN_TEXT, "x y\n" * 40_000]
    texts.append(" ".join(generate_words(rng, 200_000)))
    docs = documents(spark, enumerate(texts))
    assert_same_rows(
        build_quality_report(docs, Cascade(())).drop("kept"),
        [(i, *reference_counts(text)) for i, text in enumerate(texts)],
    )


def test_each_rule_rejects_violations_and_accepts_clean_text(spark):
    # Deliberately corrupted versions of the same synthetic text, one per rule.
    violations = {
        "too_short": " ".join(WORDS[:49]),
        "repeated_words": " ".join(WORDS[:30] * 4),
        "symbols": "## ".join(WORDS),
        "letterless_words": " 12 ".join(WORDS),
        "word_length": " ".join(word * 4 for word in WORDS),
        "capitals": CLEAN_TEXT.upper(),
        "repeated_lines": CLEAN_TEXT + "\nsubscribe-to-our-newsletter" * 20,
        "bullet_lines": "".join(f"- {word}\n" for word in WORDS),
        "trailing_dots": "...\n".join(WORDS),
    }
    assert list(violations) == [rule.name for rule in RULES]
    rejection_flags = F.array(
        *(rule.rejects(Signals.of(F.col("text"))) for rule in RULES)
    )
    result = collect_by_id(
        documents(spark, enumerate([*violations.values(), CLEAN_TEXT])).select(
            "doc_id", rejection_flags
        )
    )
    assert all(result[i][1][i] for i in range(len(RULES)))
    assert not any(result[len(RULES)][1])


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, RULES[0].rejects) for name in ("slow", "quick", "twin", "idle")]
    outcomes = {
        (True, True, True, False): 30,
        (True, False, False, False): 35,
        (False,) * 4: 35,
    }
    cascade = Cascade.ordered(rules, [10, 1, 2, 1.5], Counter(outcomes))
    steps = [(step.rule.name, step.rejection_rate) for step in cascade.steps]
    assert steps == [("quick", 0.3), ("slow", 0.5), ("idle", 0), ("twin", 0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("trap", lambda doc: F.raise_error(doc.text).isNull())
    cascade = Cascade((CascadeStep(RULES[0], 1, 1), CascadeStep(raising_rule, 1, 0)))
    docs = documents(spark, [(1, "short")]).repartition(2)
    assert_same_rows(evaluate_quality_rules(docs, cascade), [(1, False, "too_short")])


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, CLEAN_TEXT),
        (3, CLEAN_TEXT),
        (3, CLEAN_TEXT),
        (4, CLEAN_TEXT.upper()),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cascade = plan_cascade(docs)
    assert {step.rule.name for step in cascade.steps[:2]} == {"too_short", "capitals"}
    assert_same_rows(
        evaluate_quality_rules(docs, cascade),
        [(1, False, "too_short"), (2, False, "too_short"), (4, False, "capitals")]
        + [(doc_id, True, None) for doc_id in (None, 3, 3)],
    )
    assert_same_rows(filter_by_quality(docs, cascade), docs.where("nvl(doc_id, 3) = 3"))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert evaluate_quality_rules(docs, plan_cascade(docs)).count() == 0


def test_quality_report_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_physical_plan(
        build_quality_report(docs, plan_cascade(docs.limit(0), STYLE_RULES))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
