"""Tests for the GRU toxicity classifier's gradients, training and scoring. All insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tillmarts.llm import gru, toxicity
from tillmarts.llm.text_classifier import STRIDE, TextClassifier, TrainingConfig

SHORT_TRAINING = TrainingConfig(steps=80)


def insulting(
    rng: random.Random,
    words: int,
    endings: tuple[str, ...] = ("s", "ish", "er", "face"),
) -> str:
    return " ".join(
        f"{prose(rng, 19)} Grumbok{rng.choice(endings)}," for _ in range(words // 20)
    )


def make_labelled_texts(seed: int, count: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    labels = np.arange(count) % 4 // 3
    return [
        (insulting if label else prose)(rng, rng.randrange(40, 200)) for label in labels
    ], labels


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labelled_texts(0, 300)
    return TextClassifier.fit(pa.array(texts), labels, SHORT_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = rng.random((5, 4)) < 0.8
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs, mask, learn=True)[1](d_outputs)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask)[0] @ d_outputs)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_held_out_texts(model):
    texts, labels = make_labelled_texts(1, 200)
    assert ((model.scores(pa.array(texts)) >= 0.5) == labels).mean() > 0.98


def test_character_features_generalize_to_unseen_spellings(model):
    assert (
        model.scores(
            pa.array([insulting(random.Random(2), 100, endings=("ery", "!!1"))])
        )
        > 0.5
    )


def test_detects_toxic_passage_anywhere_in_long_text(model):
    rng = random.Random(3)
    clean = prose(rng, 30_000)
    passage = insulting(rng, 160)
    scores = model.scores(
        pa.array(
            [
                clean,
                f"{passage} {clean}",
                f"{clean} {passage} {clean}",
                f"{clean} {passage}",
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [False, True, True, True]


@pytest.mark.parametrize("words", [20, 40])
def test_detects_short_toxic_passage_at_any_window_offset(model, words):
    rng = random.Random(6)
    # The toxic passage is synthetic test data.
    passage = insulting(rng, words)
    suffix = prose(rng, 1000)
    prefixes = [prose(rng, 1000 + offset) for offset in range(STRIDE)]
    assert (
        model.scores(pa.array([f"{prefix} {suffix}" for prefix in prefixes])).max()
        < 0.5
    )
    assert (
        model.scores(
            pa.array([f"{prefix} {passage} {suffix}" for prefix in prefixes])
        ).min()
        >= 0.5
    )


def test_batch_scores_match_individual_scores(model):
    texts = [*make_labelled_texts(4, 8)[0], *EDGE_CASE_TEXTS, "x" * 100_000]
    individual_scores = [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-4)


def test_training_and_scoring_handle_edge_case_rows(strained):
    texts, labels = make_labelled_texts(5, 200)
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, texts[3]),
        (3, texts[3]),
    ]
    docs_df = with_conflicting_columns(
        documents(strained, [*enumerate(texts), *edge_case_rows])
    )
    label_rows = [
        *enumerate(labels.tolist()),
        (3, 0),
        (4, None),
        (None, 1),
        (1000, 1),
        (1001, 0),
        (5000, 1),
    ]
    classifier = toxicity.train(
        docs_df,
        strained.createDataFrame(label_rows, "doc_id long, toxic int"),
        training=SHORT_TRAINING,
    )
    rows = docs_df.withColumn("score", toxicity.score("text", classifier)).collect()
    assert len(rows) == len(texts) + len(edge_case_rows)
    assert all((row.score >= 0.5) == ("Grumbok" in (row.text or "")) for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize(("rows", "toxic"), [([], False), ([(1, "some words")], True)])
def test_predicts_constant_label_with_fewer_than_two_classes(spark, rows, toxic):
    classifier = toxicity.train(
        documents(spark, rows), spark.sql("SELECT 1 AS doc_id, 1 AS toxic")
    )
    assert (classifier.scores(pa.array(["other words"])) >= 0.5).tolist() == [toxic]
