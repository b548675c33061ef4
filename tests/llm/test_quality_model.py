"""Test that the additive model learns nonlinear effects and interactions and scores unseen text."""

import math
import random
from itertools import product

import numpy as np
import pytest

from lotwash.llm.additive import AdditiveModel
from lotwash.llm.quality_model import score_quality, train_quality_model
from lotwash.llm.text_features import FEATURES, extract_text_features
from lotwash.operators.columns import create_local_frame
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def held_out_accuracy(label_fn, **options):
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    labels = label_fn(features.T)
    model = AdditiveModel.fit(features[:4000], labels[:4000], **options)
    return (
        (model.probabilities(features[4000:]) >= 0.5) == labels[4000:]
    ).mean(), model


def test_learns_nonlinear_effect():
    assert held_out_accuracy(lambda x: abs(x[2]) < 0.5, n_pairs=0)[0] > 0.97


def test_learns_interaction_only_with_pairwise_term():
    def label_fn(x):
        return x[1] * x[3] > 0

    accuracy, model = held_out_accuracy(label_fn, n_pairs=1)
    assert (1, 3) in model.tables
    assert accuracy > 0.95 and held_out_accuracy(label_fn, n_pairs=0)[0] < 0.6


def reference_boosting(rows, labels, thresholds, terms, log_odds):
    """Fit one tree per term by exhaustive split search on the raw rows; return probabilities."""
    for term in terms:
        probs = [1 / (1 + math.exp(-logit)) for logit in log_odds]

        def sum_residuals(leaf):
            return sum(labels[i] - probs[i] for i in leaf)

        def leaf_value(leaf):
            return sum_residuals(leaf) / (
                5 + sum(probs[i] * (1 - probs[i]) for i in leaf)
            )

        def split_rows(indices, split_point):
            leaf_keys = {
                i: tuple(
                    rows[i][f] > threshold for f, threshold in zip(term, split_point)
                )
                for i in indices
            }
            return [
                [i for i in indices if leaf_keys[i] == key]
                for key in set(leaf_keys.values())
            ]

        def find_best_split(indices):
            splits = [
                split_rows(indices, point)
                for point in product(*([*thresholds[f], math.inf] for f in term))
            ]
            candidates = [split for split in splits if len(split) > 1] or splits
            return max(
                candidates,
                key=lambda split: sum(
                    sum_residuals(leaf) * leaf_value(leaf) for leaf in split
                ),
            )

        tree = find_best_split(range(len(rows)))
        for leaf in (
            tree
            if len(term) == 2
            else [leaf for branch in tree for leaf in find_best_split(branch)]
        ):
            for i, step in product(leaf, [0.1 * leaf_value(leaf)]):
                log_odds[i] += step
    return [1 / (1 + math.exp(-logit)) for logit in log_odds]


def test_fit_matches_reference_boosting():
    rows = np.random.default_rng(1).integers(0, 6, (150, 3)).astype(float)
    labels = (rows[:, 0] > 2) ^ (rows[:, 2] > 1) ^ (np.arange(150) % 7 == 0)
    model = AdditiveModel.fit(rows, labels, n_cycles=5, n_pairs=1)
    prior = [math.log((labels.sum() + 1) / (151 - labels.sum()))] * 150
    terms = [(0,), (1,), (2,)] * 5 + [(0, 2)] * 5
    expected = reference_boosting(
        rows.tolist(), labels.tolist(), [range(5)] * 3, terms, prior
    )
    assert model.probabilities(rows) == pytest.approx(expected)


def reference_score(model, text):
    (features,) = extract_text_features([text or ""])
    bins = [
        sum(edge < value for edge in edges)
        for value, edges in zip(features, model.edges)
    ]
    contributions = [
        table[tuple(bins[i] for i in term)] for term, table in model.tables.items()
    ]
    return 1 / (1 + math.exp(-model.intercept - sum(contributions)))


def test_extracts_expected_text_features():
    blank, row = extract_text_features([" \n", "Go go go.\nGo go go.\n12 #"])
    assert not blank.any()
    features = dict(zip(FEATURES, row))
    expected = {
        "n_words": 8,
        "mean_word_length": 17 / 8,
        "letterless_word_share": 2 / 8,
        "capital_share": 2 / 17,
        "symbol_share": 3 / 17,
        "top_word_share": 4 / 8,
        "stutter_share": 2 / 8,
        "repeated_trigram_share": 1 / 6,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_scores_unseen_and_edge_case_rows(spark):
    rng = random.Random(1)
    # Alternate clean synthetic text with two kinds of corruption.
    transforms = [str, str.upper, str, lambda text: text.replace(" ", "$$ ")]
    rows = [
        (i, transforms[i % 4](" ".join(generate_words(rng, 40 + i))))
        for i in range(200)
    ]
    edge_cases = [
        (None, rows[0][1]),
        (201, None),
        (202, ""),
        (203, "SPAM " * 200_000),
        rows[2],
    ]
    labels = [(i, 1 - i % 2) for i in range(120)]
    labels += [(0, 1), (1, 1), (None, 0), (130, None), (999, 1)]
    docs = with_conflicting_columns(documents(spark, rows + edge_cases))
    model = train_quality_model(
        docs, with_conflicting_columns(create_local_frame(spark, labels, LABELS_SCHEMA))
    )
    result = score_quality(docs, model)
    scored = collect_by_id(result)
    assert_same_rows(
        result.drop("predicted"),
        [(i, reference_score(model, t)) for i, t in rows + edge_cases],
    )
    assert [scored[i].predicted for i in range(120, 200)] == [1, 0] * 40
    assert (
        scored[None].score == scored[0].score and scored[201].score == scored[202].score
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored.values()
    )


def test_score_is_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    model = train_quality_model(docs, create_local_frame(spark, [], LABELS_SCHEMA))
    assert_same_rows(score_quality(docs, model), [(1, 0.5, 1)])
    assert score_quality(docs.limit(0), model).count() == 0
