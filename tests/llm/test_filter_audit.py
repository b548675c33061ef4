"""Test the audit against running every filter order, plus its tries and range partitioning."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwash.llm import exact_copies
from lotwash.llm.exact_copies import TextRanges, flag_exact_duplicates
from lotwash.llm.filter_audit import audit_filters
from lotwash.llm.text_tries import TextTrie
from lotwash.operators.columns import create_local_frame
from tests.compare import assert_same_rows, shuffle_meter
from tests.llm.corpora import documents, generate_words, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(text, is_duplicate):
    words = text.encode().split()
    failed = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search("[#$%&*|]", text),
        is_duplicate,
    ]
    return {filter_id for filter_id, fails in zip("ABCDE", failed) if fails}


def brute_force(rows, labels):
    rows = [
        (float("inf") if i is None else i, text or "", lang or "")
        for i, text, lang in rows
    ]
    min_ids = {text: doc_id for doc_id, text, _ in sorted(rows, reverse=True)}
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[k] == 1} for k in (1, 2)
    )
    steps, shapley = [], Counter()
    for group in {lang for _, _, lang in rows}:
        evaluated = [
            (i, get_failed_filters(text, i > min_ids[text]))
            for i, text, lang in rows
            if lang == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = evaluated
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in evaluated) - len(
                    removed
                )
                unique = sum(failed == {filter_id} for _, failed in evaluated)
                label_counts = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *label_counts,
                    )
                )
                shapley[group, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 5)), max_size=40))
def test_trie_keeps_rows_with_min_id_per_text(rows):
    trie, duplicates = TextTrie(), Counter()
    for text, doc_id in rows:
        duplicates.update(trie.insert(text.encode(), doc_id, (text, doc_id)))
    min_ids = dict(sorted(rows, reverse=True))
    assert dict(trie.terminals()) == {
        t.encode(): {(t, i): rows.count((t, i))} for t, i in min_ids.items()
    }
    assert duplicates == Counter(row for row in rows if row[1] > min_ids[row[0]])


def test_matches_brute_force_with_edge_case_rows(spark, at_any_size, monkeypatch):
    monkeypatch.setattr(exact_copies, "TRIE_BYTES", 5000)
    monkeypatch.setattr(exact_copies, "MAX_RANGES", 5)
    rng = random.Random(13)
    texts = [
        rng.choice([str, str, str.upper])(
            " ".join(f"w{i % vocab_size}" for i in range(n)) + suffix
        )
        for n in (99, 100, 130)
        for vocab_size in (79, 80, 200)
        for suffix in ("", " #", "|", "\xa0é", *generate_words(rng, 8))
    ]
    texts += [None, "", " ", "A😀cdefghij", "A😀cdefghi", "long text " * 100_000]
    ids = [None, None, 7, 7, *rng.sample(range(-50, 500), 300)]
    rows = [(i, rng.choice(texts), rng.choice(["aa", "bb", "", None])) for i in ids]
    rows += [(600 + i, text, "cc") for i, text in enumerate(texts[-6:])] + [
        (-99, "tie", "dd")
    ] * 2
    label_values = [0, 1, 1, None]
    labels = [
        (i, rng.choice(label_values), rng.choice(label_values))
        for i in rng.choices(ids, k=400)
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS part", "2 AS failed"
    )
    audit = audit_filters(
        docs, with_conflicting_columns(create_local_frame(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(audit, brute_force(rows, labels))


def test_ranges_stay_balanced_when_texts_share_a_long_prefix(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "TRIE_BYTES", 500_000)
    texts = [f"{'preamble ' * 500}{i}" for i in range(2000)]
    ranges = TextRanges.fitted(documents(spark, enumerate(texts)).select("text"))
    sizes = Counter(ranges.place(text.encode())[0] for text in texts)
    assert (
        len(sizes) >= 20
        and max(sizes.values()) < 200
        and max(map(len, ranges.bounds)) <= 20
    )


def test_heavily_duplicated_rows_are_shuffled_without_their_text(spark):
    text = random.Random(0).randbytes(2500).hex()
    docs = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    with shuffle_meter(spark) as shuffle_metrics:
        originals = flag_exact_duplicates(docs).where("NOT is_copy").collect()
    assert originals == [((0,), False, 1)] and shuffle_metrics.n_bytes < 50 * 10_000


def test_custom_filters_and_empty_tables(spark):
    docs = documents(spark, [(1, "x"), (2, "x"), (3, "y")])
    labels = create_local_frame(spark, [], LABELS_SCHEMA)
    audit = audit_filters(
        docs, labels, "source", {"X": lambda text, _: F.when(text == "x", True)}
    )
    assert_same_rows(
        audit.where("part = 'web'").select(
            "filter_order", "step", "removed", "shapley"
        ),
        [("XE", 1, 2, 3), ("XE", 2, 0, 1), ("EX", 1, 1, 1), ("EX", 2, 1, 3)],
    )
    assert audit_filters(docs.limit(0), labels).isEmpty()
    with pytest.raises(ValueError, match="different letters"):
        audit_filters(docs, labels, copies="A")
