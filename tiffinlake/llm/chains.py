"""Forward-backward and Viterbi algorithms for hidden Markov chains, vectorized across sequences.

Sequences are concatenated into one array, and `lengths` gives the length of each.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tiffinlake.llm.batches import iter_time_steps


class Expectations(NamedTuple):
    """`posteriors[state, i]` at `positions[i]`, and expected start and transition counts."""

    positions: np.ndarray
    posteriors: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray


class _Step(NamedTuple):
    """One forward step. Matrices have a row per state so NumPy's inner loops run over sequences."""

    positions: np.ndarray
    emitted: np.ndarray
    alpha: np.ndarray
    scale: np.ndarray


@dataclass(frozen=True)
class Chain:
    """Positive weights: `start[state]`, `transitions[from, to]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log of each sequence's weight, summed over all state paths."""
        order, steps = iter_time_steps(lengths)
        totals = np.zeros(len(lengths))
        for step in self._forward(symbols, steps):
            totals[: len(step.scale)] += np.log(step.scale)
        return totals[np.argsort(order)]

    def expectations(self, symbols: np.ndarray, lengths: np.ndarray) -> Expectations:
        """Compute state posteriors and expected counts with the forward-backward algorithm.

        Sums over sequences use double precision regardless of the weights' dtype, so that the
        counts do not depend on how sequences are batched.
        """
        steps = list(self._forward(symbols, iter_time_steps(lengths)[1]))
        transition_sums = np.zeros(self.transitions.shape)
        backward_message = empty = np.empty((len(self.start), 0), self.start.dtype)
        for step in reversed(steps):
            active = slice(backward_message.shape[1])
            beta = self.transitions @ backward_message
            transition_sums += (
                step.alpha[:, active].astype(float) @ backward_message.astype(float).T
            )
            step.alpha[:, active] *= beta
            backward_message = step.emitted / step.scale
            backward_message[:, active] *= beta
        return Expectations(
            np.concatenate([np.empty(0, np.intp), *(step.positions for step in steps)]),
            np.hstack([empty, *(step.alpha for step in steps)]),
            self.start * backward_message.sum(axis=1, dtype=float),
            self.transitions * transition_sums,
        )

    def _forward(
        self, symbols: np.ndarray, steps: Iterable[np.ndarray]
    ) -> Iterator[_Step]:
        """Run the forward pass, scaling each step's weights to sum to one to prevent underflow."""
        prior = self.start[:, None]
        for positions in steps:
            emission_weights = self.emissions.take(symbols[positions], axis=0).T.copy()
            alpha = prior[:, : len(positions)] * emission_weights
            scale = alpha.sum(axis=0)
            alpha /= scale
            yield _Step(positions, emission_weights, alpha, scale)
            prior = self.transitions.T @ alpha


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Find the paths maximizing the sum of `scores[position, state]` and `transitions[from, to]`."""
    steps = list(iter_time_steps(lengths)[1])
    best_scores = scores.astype(np.float64)
    for positions in steps[1:]:
        best_scores[positions] += (
            best_scores[positions - 1, :, None] + transitions
        ).max(axis=1)
    states = best_scores.argmax(axis=1)
    for positions in reversed(steps[1:]):
        predecessor_scores = (
            best_scores[positions - 1] + transitions.T[states[positions]]
        )
        states[positions - 1] = predecessor_scores.argmax(axis=1)
    return states
