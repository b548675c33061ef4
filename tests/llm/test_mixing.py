"""Test source mixing against a Python reference, hand-computed targets and sampling properties."""

import math
import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from lotwash.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_words, with_conflicting_columns


def corpus(spark, sizes_by_source):
    rng = random.Random(0)
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (i, " ".join(generate_words(rng, n)), "aa", source)
        for i, (source, n) in enumerate(doc_specs)
    ]
    return documents(spark, rows)


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                source for source, w in weights.items() if scale * w > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source], _ = 3.0 * sizes[source], weights.pop(source)


def reference_sample(candidates, budget, target):
    """Return the ids sampled to fill `budget`, given (size, id) pairs sorted by sampling key."""
    sampled = []
    while eligible := [doc for doc in candidates if doc[0] <= budget]:
        running_totals = accumulate(size for size, _ in eligible)
        batch = [doc for doc, total in zip(eligible, running_totals) if total <= budget]
        sampled, budget = sampled + batch, budget - sum(size for size, _ in batch)
        candidates = [
            doc
            for doc in candidates
            if doc not in batch and budget > max(target / 200, doc[0] / 2)
        ]
    over_budget = sorted(
        (doc for doc in candidates if doc[0] < 2 * budget), key=lambda doc: doc[0]
    )
    return {doc_id for _, doc_id in sampled + over_budget[:1]}


def test_matches_python_reference_with_tied_documents(spark, at_any_size):
    rng = random.Random(7)
    sources = ["a"] + ["b", "c", None] * 6 + ["d"] * 20
    texts = [
        " ".join(generate_words(rng, rng.choice([3, 20, 400]), "ka lo mi"))
        for _ in range(60)
    ]
    rows = [(i, rng.choice(texts), "aa", rng.choice(sources)) for i in range(300)]
    docs = documents(spark, rows)
    sizes = Counter()
    sampling_keys = {}
    expected = []
    hashes = dict(
        docs.selectExpr("doc_id", "xxhash64(doc_id, xxhash64(text), 0)").collect()
    )
    for doc_id, text, _, source in rows:
        words = text.split()
        uniform = (hashes[doc_id] % 2**64 // 2**12 + 0.5) / 2**52
        quality = (math.log1p(len(set(words))) / math.log(len(words) + 2)) ** 8
        sampling_keys[source, len(words), doc_id] = -math.log(uniform) / quality
        sizes[source] += len(words)
    for source, target in reference_targets(sizes).items():
        candidates = [
            doc[1:]
            for doc in sorted(sampling_keys, key=sampling_keys.get)
            if doc[0] == source
        ]
        n_epochs, remainder = divmod(target, sizes[source])
        sampled_ids = reference_sample(candidates, remainder, target)
        expected += [
            (i, n, sizes[source], target, n * int(n_epochs + (i in sampled_ids)))
            for n, i in candidates
        ]
    assert_same_rows(
        plan_mix(docs, round_robin_weights([5, 2, 1])).drop("copies", "source"),
        expected,
    )


def test_excess_over_cap_is_redistributed_and_full_epochs_precede_sampling(
    spark, at_any_size
):
    docs = corpus(
        spark, {"Z": [10] * 2, "a": [10] * 9, "é": [10] * 69, None: [10] * 20}
    )
    plan = plan_mix(docs, round_robin_weights([5, 2, 1]))
    assert_same_rows(
        plan.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.min("copies"), F.max("copies")
        ),
        [
            ("Z", 20, 60.0, 60, 3, 3),
            ("a", 90, 235.0, 230, 2, 3),
            ("é", 690, 117.5, 120, 0, 1),
            (None, 200, 587.5, 590, 2, 3),
        ],
    )


def test_source_reaches_target_despite_long_documents(spark):
    docs = corpus(spark, {"web": [900] * 10 + [5] * 200})
    plan = plan_mix(docs, weights_by_name({"web": 1}), budget_share=0.08)
    assert plan.agg(F.sum("taken")).first()[0] == 800
    repartitioned_plan = plan_mix(
        docs.repartition(7), weights_by_name({"web": 1}), budget_share=0.08
    )
    assert_same_rows(repartitioned_plan, plan)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = documents(spark, [(i, "good" if i % 2 else "poor") for i in range(20_000)])

    def score_quality(words):
        return F.when(words[0] == "good", 3).otherwise(1)

    plan = plan_mix(
        docs, weights_by_name({"web": 1}), budget_share=0.05, quality=score_quality
    )
    n_sampled, n_good = plan.selectExpr(
        "sum(taken)", "sum(taken * (doc_id % 2))"
    ).first()
    assert n_sampled == 1000 and n_good == pytest.approx(745, abs=45)


def test_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None),
        (2, " "),
        (None, "a b"),
        (3, "c"),
        (3, "c"),
        (4, long_text, None, "ads"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    weighting = weights_by_name({"web": 1})
    assert_same_rows(
        plan_mix(docs, weighting).select(
            "doc_id", "size", "source_size", "target", "taken"
        ),
        [(1, 0, 4, 12.0, 0), (2, 0, 4, 12.0, 0), (None, 2, 4, 12.0, 6)]
        + [(3, 1, 4, 12.0, 3), (3, 1, 4, 12.0, 3), (4, 100_000, 100_000, 0.0, 0)],
    )
    mixed_df = mix_sources(docs.withColumn("epoch", F.lit("old")), weighting)
    assert mixed_df.dtypes == [*docs.dtypes, ("epoch", "int")]
    expected = [(doc_id, epoch) for doc_id in (None, 3, 3) for epoch in (1, 2, 3)]
    assert_same_rows(mixed_df.select("doc_id", "epoch"), expected)


def test_empty_table_and_invalid_weights(spark):
    assert plan_mix(documents(spark, []), round_robin_weights([1])).count() == 0
    with pytest.raises(ValueError, match="Weights"):
        plan_mix(documents(spark, [(1, "a")]), weights_by_name({"web": -1}))
