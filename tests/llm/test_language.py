"""Test forward-backward against enumeration, and the tagger on held-out and code-switched text."""

import random
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest

from lotwash.llm.chains import ChainPosterior
from lotwash.llm.language import (
    detect_languages,
    filter_by_language_score,
    train_tagger,
)
from lotwash.llm.tagger import Tagger, tokenize_words
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "ka lo sch ung ei tz",
    "cc": "mi ei é qu ou lle",
}


def generate_sentence(rng, language, n_words):
    return " ".join(generate_words(rng, n_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(3)
    rows = [
        (i, generate_sentence(rng, lang, 60), lang)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [(None, None, "aa"), (90, "kalo", None), (91, "123", "dd"), rows[0]]
    return train_tagger(with_conflicting_columns(documents(spark, rows)))


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5, 2])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        emissions = np.array(
            [sum(scores[step] for step in zip(positions, path)) for path in paths]
        )
        weights = np.exp(
            emissions + [sum(transitions[edge] for edge in pairwise(p)) for p in paths]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            for step in zip(positions, path):
                marginals[step] += weight
            for edge in pairwise(path):
                transition_counts[edge] += weight
    posterior = ChainPosterior(scores, transitions, lengths)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_detects_language_of_unseen_texts(spark, tagger):
    rng = random.Random(4)
    rows = [
        (i, generate_sentence(rng, lang, 8), lang)
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    predictions = collect_by_id(detect_languages(documents(spark, rows), tagger))
    assert [predictions[doc_id].lang_pred for doc_id, _, _ in rows] == [
        lang for _, _, lang in rows
    ]
    assert (np.diag(tagger.transitions) == tagger.transitions.max(axis=1)).all()


def test_code_switched_text_is_segmented_and_context_disambiguates_shared_words(
    spark, tagger
):
    first = "schung tzei kalo eisch ungtz tzsch"
    second = "nupe rape kalo penu"
    (row,) = detect_languages(
        documents(spark, [(1, f"{first} {second}")]), tagger
    ).collect()
    assert row.segments == [
        ("bb", 0, len(first)),
        ("aa", len(first) + 1, len(first) + 20),
    ]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.6, abs=0.05))


def test_predictions_match_sum_over_all_label_sequences(spark, tagger):
    rng = random.Random(8)
    transition_weights = np.exp(tagger.transitions)
    texts = []
    expected = []
    for doc_id in range(40):
        lines = [
            generate_words(rng, rng.randint(1, 5), "ka lo mi ei") for _ in range(2)
        ]
        lang_counts = np.zeros(3)
        for line in lines:
            # The marginals of a word tagged in isolation are its unary potentials.
            unary, paths = tagger.marginals(tokenize_words(line)), list(
                product(range(3), repeat=len(line))
            )
            weights = [
                unary[range(len(p)), p].prod()
                * transition_weights[p[:-1], p[1:]].prod()
                for p in paths
            ]
            for path, weight in zip(paths, weights):
                lang_counts += np.bincount(path, minlength=3) * weight / sum(weights)
        texts.append("\n".join(map(" ".join, lines)))
        best_lang = tagger.languages[lang_counts.argmax()]
        expected.append(
            (doc_id, best_lang, pytest.approx(lang_counts.max() / lang_counts.sum()))
        )
    predictions = detect_languages(documents(spark, enumerate(texts)), tagger).drop(
        "segments"
    )
    assert sorted(map(tuple, predictions.collect())) == expected


def test_learns_from_prose_despite_long_numeric_table(spark):
    rng = random.Random(5)
    table = " ".join(map(str, range(8000)))
    rows = [
        (i, f"{generate_sentence(rng, lang, 100)}\n{table}", lang)
        for i, lang in enumerate([*SYLLABLES] * 9)
    ]
    tagger = train_tagger(documents(spark, rows[:6]))
    predictions = detect_languages(documents(spark, rows[6:]), tagger).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(predictions, [(doc_id, lang) for doc_id, _, lang in rows[6:]])


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(Tagger, "fit", mock_fit := Mock())
    rng = random.Random(7)
    rows = [(i, generate_sentence(rng, "aa", 200), "aa") for i in range(50)]
    rows += [
        (50, generate_sentence(rng, "bb", 5000), "bb"),
        (51, generate_sentence(rng, "bb", 4000), "bb"),
    ]
    rows += [(52, "quoué", "cc")] * 500
    train_tagger(documents(spark, rows), max_examples=30, max_chars=15_000)
    sample = sorted(mock_fit.call_args.args[0])
    assert set(sample) <= {(lang, text) for _, text, lang in rows}
    assert 3500 < sum(len(text) for _, text in sample[:-2]) <= 5000
    assert sample[-2:] == [("bb", rows[51][1]), ("cc", "quoué")]


def test_scales_to_300_languages(spark):
    rng = random.Random(9)
    scripts = [" ".join(chr(0x4E00 + 2 * i + k) for k in range(3)) for i in range(300)]
    train_df, test_df = (
        documents(
            spark,
            [
                (i, " ".join(generate_words(rng, 8, s)), str(i))
                for i, s in enumerate(scripts)
            ],
        )
        for _ in range(2)
    )
    predictions = detect_languages(test_df, train_tagger(train_df))
    assert predictions.where("lang_pred = string(doc_id)").count() >= 297


def test_edge_case_rows(spark, tagger):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!\ń"),
        (4, "nupe " * 50_000),
        (5, "漢字 かな"),
    ]
    rows += [(None, "schung tzei", None, None), (6, "quoué"), (6, "quoué")]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        detect_languages(docs, tagger).selectExpr(
            "doc_id", "lang_pred", "round(score)"
        ),
        [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (4, "aa", 1.0),
            (5, "aa", 0.0),
        ]
        + [(None, "bb", 1.0), (6, "cc", 1.0), (6, "cc", 1.0)],
    )
    assert_same_rows(
        filter_by_language_score(docs, tagger), docs.where("nvl(doc_id, 4) IN (4, 6)")
    )


def test_no_training_examples_and_empty_table(spark, tagger):
    docs = documents(spark, [(1, "kalo", None)])
    assert_same_rows(detect_languages(docs, train_tagger(docs)), [(1, "und", 0.0, [])])
    assert detect_languages(docs.limit(0), tagger).count() == 0


def test_training_does_not_depend_on_ids_or_partitions(spark):
    rng = random.Random(6)
    rows = [
        (i, generate_sentence(rng, lang, 30), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    docs = documents(spark, rows)
    baseline = train_tagger(docs, max_examples=12)
    retrained = train_tagger(docs.drop("doc_id").repartition(5), max_examples=12)
    assert np.array_equal(baseline.weights, retrained.weights)
