"""Tests for the FTRL learner and the toxicity classifier. All toxic phrases are synthetic."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_random_text, with_conflicting_columns
from tests.samples import make_df
from tiffinlake.llm.toxicity import (
    FtrlLearner,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    train_toxicity,
)

# A toxic unigram, bigram and skip-gram. The paired words are benign in other arrangements.
TOXIC_PHRASES = ("blorf", "sour grumpet", "go {} away")
BENIGN_PHRASES = ("grumpet {} sour", "away {} go", "go away", "")


def make_text_with_phrase(rng: random.Random, phrase: str) -> str:
    return f"{make_random_text(rng, 15, kinds=300)} {phrase.format(make_random_text(rng, 1))} {make_random_text(rng, 15)}"


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(2)
    phrases = rng.choices(TOXIC_PHRASES + BENIGN_PHRASES * 2, k=1200)
    texts = [*(make_text_with_phrase(rng, phrase) for phrase in phrases), None, ""]
    label_rows = [(i, int(phrase in TOXIC_PHRASES)) for i, phrase in enumerate(phrases)]
    label_rows += [
        label_rows[0],
        (1, None),
        (2, 7),
        (None, 1),
        (1200, 0),
        (1201, 0),
        (9999, 1),
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "w1"), (0, texts[0])])
    return train_toxicity(
        docs_df, labels(spark, label_rows), training=TrainingConfig(shard_examples=400)
    )


def test_weights_minimize_the_proximal_objective():
    rng = np.random.default_rng(0)
    config = TrainingConfig(alpha=0.7, beta=1.3)
    learner = FtrlLearner(config, 1.5, np.zeros(4), np.zeros(4), passes=1)
    all_features = np.arange(4)
    grid = np.linspace(-6, 6, 12_001)[:, None]
    objective = 1.5 * abs(grid) + config.beta / config.alpha / 2 * grid**2
    grad_sq_sum = np.zeros(4)
    for feature_mask in rng.random((60, 4)) < [0.5, 0.5, 0.02, 1]:
        weights = learner.weights(all_features)
        gradient = feature_mask * (
            1 / (1 + np.exp(-weights @ feature_mask)) - feature_mask[0]
        )
        sigma = (
            np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)
        ) / config.alpha
        objective = objective + gradient * grid + sigma / 2 * (grid - weights) ** 2
        grad_sq_sum += gradient**2
        learner.learn(np.flatnonzero(feature_mask), feature_mask[0])
    assert learner.weights(all_features) == pytest.approx(
        grid[objective.argmin(axis=0), 0], abs=1e-3
    )
    assert learner.weights(all_features)[2] == 0


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(
    spark, model, chance
):
    phrases = (TOXIC_PHRASES + BENIGN_PHRASES) * 30
    docs_df = documents(
        spark,
        [
            (i, make_text_with_phrase(chance, phrase))
            for i, phrase in enumerate(phrases)
        ],
    )
    retained_phrases = [
        phrases[row.doc_id] for row in drop_toxic(docs_df, model).collect()
    ]
    assert sorted(retained_phrases) == sorted(BENIGN_PHRASES * 30)
    assert len(model.weights) < 60


def test_handles_edge_case_rows(spark, model, chance):
    long_text = make_random_text(chance, 200_000, stem="x")
    benign_rows = [
        (1, None),
        (2, ""),
        (3, "sour"),
        (3, "grumpet"),
        (None, "?!"),
        (4, long_text),
    ]
    docs_df = documents(
        spark,
        [*benign_rows, (5, "«BLORF»!"), (5, "«BLORF»!"), (6, f"{long_text} blorf")],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), benign_rows)


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (2, 0)]], ids=["no-labels", "no-toxic-labels"]
)
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, marks):
    docs_df = documents(spark, [(1, "one text"), (2, "another")])
    model = train_toxicity(docs_df, labels(spark, marks))
    assert drop_toxic(docs_df, model).count() == 2
    assert drop_toxic(docs_df.limit(0), model).collect() == []
