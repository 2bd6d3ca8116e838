"""Test the hidden Markov model against a reference forward algorithm on synthetic topic data."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_random_text
from tiffinlake.llm.language_model import (
    END,
    TRAINING_SPAN,
    LanguageModel,
    train_language_model,
)
from tiffinlake.storage import scratch


def make_topic_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        f"{make_random_text(rng, 60, 'AbC'[n % 3], 20)} {make_random_text(rng, 2)}"
        for n in range(count)
    ]


def tokens(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [END]


def compute_reference_scores(
    model: LanguageModel, counts: Counter, text: str | None
) -> tuple:
    vocab = model.lexicon.tokens.to_pylist()[: model.lexicon.own]
    shared_mass = 1 + sum(
        count + 1 for token, count in counts.items() if token not in vocab
    )
    state_probs, score = model.chain.start, 0.0
    for token in tokens(text):
        shared_emission = model.chain.emissions[-1] * (counts[token] + 1) / shared_mass
        joint = state_probs * (
            model.chain.emissions[vocab.index(token)]
            if token in vocab
            else shared_emission
        )
        state_probs = joint / joint.sum() @ model.chain.transitions
        score += math.log10(joint.sum())
    freqs = [counts[token] for token in tokens(text)]
    base_score = sum(
        math.log10((count + 1) / (counts.total() + len(counts) + 1)) for count in freqs
    )
    return len(freqs), len(freqs) - freqs.count(0), base_score, score


TRAINING_TEXTS = [*make_topic_texts(0, 150), None, "", "É\u00a0é\vx " * 400]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Train with a small lexicon, so some entries have no symbol and most counts require a join."""
    return train_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)), symbols=58, lexicon_size=70
    )


def test_scores_match_reference_on_typical_and_edge_case_rows(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    texts = [
        *TRAINING_TEXTS[-8:],
        *make_topic_texts(1, 5),
        "END end",
        " ".join(make_topic_texts(2, 500)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    expected = [
        (doc_id, *compute_reference_scores(model, counts, text))
        for doc_id, text in rows
    ]
    assert_same_rows(model.score(documents(spark, rows)), expected)


def test_model_learns_topics_and_probabilities_sum_to_one(spark, model):
    chain = model.chain
    sums = [
        chain.start.sum(),
        *chain.transitions.sum(axis=1),
        *chain.emissions.sum(axis=0),
    ]
    assert sums == pytest.approx([1] * len(sums))
    held_out = model.score(
        documents(spark, enumerate(make_topic_texts(3, 30)))
    ).collect()
    gain = np.mean([(row.score - row.base_score) / row.n_tokens for row in held_out])
    assert gain > 0.5 * math.log10(3)


def test_training_is_independent_of_partitioning(spark, model):
    repartitioned_df = documents(spark, enumerate(TRAINING_TEXTS)).repartition(3)
    retrained = train_language_model(repartitioned_df, symbols=58, lexicon_size=70)
    assert retrained.chain.emissions == pytest.approx(model.chain.emissions)


def test_each_repeated_token_in_large_vocabulary_has_dedicated_emissions(spark):
    text = " ".join(f"w{n}" for n in range(33_000))
    trained = train_language_model(
        documents(spark, [(1, text), (2, text)]), iterations=1
    )
    assert trained.lexicon.own == 33_001


def collect_emissions(model: LanguageModel) -> dict:
    """Return emission probabilities keyed by token, with the shared emission under `None`."""
    vocab = [*model.lexicon.tokens.to_pylist()[: model.lexicon.own], None]
    return dict(zip(vocab, model.chain.emissions)) | dict(model.rare.collect())


def test_out_of_lexicon_tokens_are_trained_and_scored_like_lexicon_tokens(spark):
    texts = [*TRAINING_TEXTS, " ".join(make_topic_texts(4, 20))]
    docs_df = documents(spark, enumerate(texts))
    prev_model, next_model = (
        train_language_model(docs_df, iterations=n, lexicon_size=30) for n in (1, 2)
    )
    counts = Counter(token for text in texts for token in tokens(text))
    masses = {token: count + 1 for token, count in counts.items() if count > 1}
    masses[None] = 2 * (len(counts) - len(masses)) + 1
    prev_emissions = collect_emissions(prev_model)
    next_emissions = collect_emissions(next_model)
    assert next_emissions.keys() == masses.keys()

    def encode_text(text: str | None) -> np.ndarray:
        return np.array(
            [list(masses).index(t if t in masses else None) for t in tokens(text)]
        )

    chain = replace(
        prev_model.chain,
        emissions=np.array([prev_emissions[token] for token in masses]),
    )
    unigram = np.array(list(masses.values())) / sum(masses.values())
    expected = np.outer(unigram, [len(masses) / 8] * 8)
    for text in map(encode_text, texts):
        for span in np.split(text, range(TRAINING_SPAN, len(text), TRAINING_SPAN)):
            e_step = chain.expectations(span, np.array([len(span)]))
            np.add.at(expected, span[e_step.positions], e_step.posteriors.T)
    chain = replace(
        next_model.chain,
        emissions=np.array([next_emissions[token] for token in masses]),
    )
    assert chain.emissions == pytest.approx(expected / expected.sum(axis=0), rel=1e-4)

    texts = [*texts[-6:], *make_topic_texts(5, 3)]
    for row in next_model.score(documents(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        (score,) = chain.log_likelihoods(
            encode_text(text), np.array([row.n_tokens])
        ) / math.log(10)
        oov_probs = [
            (counts[t] + 1) / masses[None] for t in tokens(text) if t not in masses
        ]
        assert row.score == pytest.approx(score + np.log10(oov_probs).sum())


def test_scratch_table_count_does_not_grow_with_iterations(
    spark, tmp_path, monkeypatch
):
    def count_scratch_tables(iterations: int) -> int:
        scratch_dir = tmp_path / str(iterations)
        monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(scratch_dir))
        docs_df = documents(spark, enumerate(TRAINING_TEXTS[:20]))
        train_language_model(docs_df, iterations=iterations, lexicon_size=30)
        return len(list(scratch_dir.iterdir()))

    assert count_scratch_tables(2) == count_scratch_tables(1)


def test_handles_empty_input(spark):
    untrained = train_language_model(documents(spark, []), iterations=1)
    assert_same_rows(
        untrained.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert untrained.score(documents(spark, [])).collect() == []
