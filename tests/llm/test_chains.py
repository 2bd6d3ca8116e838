"""Test forward-backward and Viterbi against brute-force enumeration of all state paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from tiffinlake.llm.chains import Chain, viterbi

NUM_STATES = 3
SEQUENCE_LENGTHS = np.array([3, 0, 1, 5, 5, 2])


def test_likelihoods_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    chain = Chain(
        rng.random(NUM_STATES),
        rng.random((NUM_STATES, NUM_STATES)),
        rng.random((4, NUM_STATES)),
    )
    symbols = rng.integers(4, size=SEQUENCE_LENGTHS.sum())

    likelihoods = []
    posteriors = np.zeros((len(symbols), NUM_STATES))
    transition_counts = np.zeros((NUM_STATES, NUM_STATES))
    for positions in np.split(
        np.arange(len(symbols)), np.cumsum(SEQUENCE_LENGTHS)[:-1]
    ):
        paths = list(product(range(NUM_STATES), repeat=len(positions)))
        weights = [
            np.prod(chain.start[list(path[:1])])
            * np.prod([chain.transitions[transition] for transition in pairwise(path)])
            * np.prod(chain.emissions[symbols[positions], list(path)])
            for path in paths
        ]
        likelihoods.append(sum(weights))
        for path, weight in zip(paths, weights):
            posteriors[positions, list(path)] += weight / likelihoods[-1]
            for transition in pairwise(path):
                transition_counts[transition] += weight / likelihoods[-1]

    assert chain.log_likelihoods(symbols, SEQUENCE_LENGTHS) == pytest.approx(
        np.log(likelihoods)
    )
    actual = chain.expectations(symbols, SEQUENCE_LENGTHS)
    start_positions = np.unique(np.cumsum(SEQUENCE_LENGTHS) - SEQUENCE_LENGTHS)
    assert sorted(actual.positions) == list(range(len(symbols)))
    assert actual.posteriors.T == pytest.approx(posteriors[actual.positions])
    assert actual.starts == pytest.approx(posteriors[start_positions].sum(axis=0))
    assert actual.transitions == pytest.approx(transition_counts)


def test_expected_counts_are_independent_of_batching_with_float32_weights():
    rng = np.random.default_rng(2)
    shapes = (NUM_STATES, (NUM_STATES, NUM_STATES), (4, NUM_STATES))
    chain = Chain(*(rng.random(shape, np.float32) for shape in shapes))
    symbols = rng.integers(4, size=256 * 50)
    lengths = np.full(256, 50)

    full_batch = chain.expectations(symbols, lengths)
    first, second = (
        chain.expectations(half, lengths[:128]) for half in np.split(symbols, 2)
    )
    assert first.starts + second.starts == pytest.approx(full_batch.starts, rel=1e-9)
    assert first.transitions + second.transitions == pytest.approx(
        full_batch.transitions, rel=1e-9
    )


def test_long_sequence_does_not_underflow():
    chain = Chain(np.full(2, 0.5), np.full((2, 2), 0.5), np.full((1, 2), 1e-9))
    (log_likelihood,) = chain.log_likelihoods(np.zeros(20_000, int), np.array([20_000]))
    assert log_likelihood == pytest.approx(20_000 * np.log(1e-9))


def test_viterbi_finds_best_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(SEQUENCE_LENGTHS.sum(), NUM_STATES))
    transitions = 2 * rng.normal(size=(NUM_STATES, NUM_STATES))
    expected = []
    for seq_scores in np.split(scores, np.cumsum(SEQUENCE_LENGTHS)[:-1]):
        path_scores = {
            path: seq_scores[range(len(seq_scores)), list(path)].sum()
            + sum(transitions[pair] for pair in pairwise(path))
            for path in product(range(NUM_STATES), repeat=len(seq_scores))
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi(scores, SEQUENCE_LENGTHS, transitions).tolist() == expected
