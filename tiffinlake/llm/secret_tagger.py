"""A linear-chain conditional random field (CRF) for begin/inside/outside (BIO) tagging of secrets.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tiffinlake.llm.batches import lengths_to_offsets
from tiffinlake.llm.chains import Chain, viterbi
from tiffinlake.llm.secret_features import FEATURE_SIZES, Tokens, extract_token_features

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


class Example(NamedTuple):
    """A training text with its secret spans as (start, exclusive end) code point offsets."""

    text: str
    secrets: Sequence[tuple[int, int]]


@dataclass(frozen=True)
class SecretTagger:
    """A CRF with one `weights[value, tag]` table per feature and a `transitions[from, to]` matrix.

    The initial state for each text is OUTSIDE.
    """

    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        epochs: int = 8,
        batch_size: int = 250,
        learning_rate: float = 0.3,
        l2: float = 0.01,
    ) -> "SecretTagger":
        """Maximize the conditional likelihood using AdaGrad with forward-backward gradients."""
        sizes = (*FEATURE_SIZES, len(TAGS))
        params = [np.zeros((size, len(TAGS)), np.float32) for size in sizes]
        accumulators = [np.ones_like(param) for param in params]
        tagger = cls(params[:-1], params[-1])
        starts = range(0, len(examples), batch_size)
        batches = [
            _build_training_data(examples[start : start + batch_size])
            for start in starts
        ]
        for batch in batches * epochs:
            for param, accumulator, gradient in zip(
                params, accumulators, tagger.gradients(*batch)
            ):
                gradient += l2 * param
                accumulator += gradient**2
                param -= learning_rate * gradient / np.sqrt(accumulator)
        return tagger

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        return sum(
            table.take(values, axis=0) for table, values in zip(self.weights, features)
        )

    def gradients(
        self, features: Sequence[np.ndarray], lengths: np.ndarray, tags: np.ndarray
    ) -> list[np.ndarray]:
        """Return negative log-likelihood gradients for each weight table, then the transitions."""
        scores = self.scores(features).astype(float)
        factors = np.exp(self.transitions, dtype=float)
        chain = Chain(
            factors[OUTSIDE],
            factors,
            np.exp(scores - scores.max(axis=1, keepdims=True)),
        )
        positions, posteriors, starts, pair_counts = chain.expectations(
            np.arange(len(tags)), lengths
        )

        is_text_start = _text_boundary_mask(lengths)[:-1]
        pair_counts[OUTSIDE] += starts
        np.subtract.at(
            pair_counts, (np.where(is_text_start, OUTSIDE, np.roll(tags, 1)), tags), 1
        )
        errors = posteriors.take(np.argsort(positions), axis=1) - np.equal.outer(
            TAGS, tags
        )
        weight_gradients = (
            np.column_stack(
                [np.bincount(values, error, size) for error in errors]
            ).astype(float)
            for values, size in zip(features, FEATURE_SIZES)
        )
        return [*weight_gradients, pair_counts]

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each text.

        If a token's OUTSIDE score leads by more than its incoming and outgoing transitions can
        offset, it is OUTSIDE on every optimal path. Viterbi therefore only needs to run on the
        segments between such tokens.
        """
        max_gain_in = (self.transitions - self.transitions[:, [OUTSIDE]]).max(axis=0)
        max_gain_out = (self.transitions - self.transitions[OUTSIDE]).max(
            axis=1, initial=0
        )
        upper_bounds = scores + (max_gain_in + max_gain_out)
        secret_upper_bound = np.maximum(upper_bounds[:, BEGIN], upper_bounds[:, INSIDE])
        candidates = np.flatnonzero(secret_upper_bound >= scores[:, OUTSIDE])

        is_boundary = _text_boundary_mask(lengths)
        first_idx = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | is_boundary[candidates]
        )
        segment_lengths = np.diff(first_idx, append=len(candidates))
        last_idx = first_idx + segment_lengths - 1
        scores = scores[candidates]
        scores[first_idx] += self.transitions[OUTSIDE]
        scores[last_idx[~is_boundary[candidates[last_idx] + 1]]] += self.transitions[
            :, OUTSIDE
        ]
        tags = np.full(len(upper_bounds), OUTSIDE, np.int8)
        tags[candidates] = viterbi(scores, segment_lengths, self.transitions)
        return tags

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, exclusive end) for each tagged secret, in code points."""
        tokens = Tokens.of(texts)
        tags = self.decode(self.scores(extract_token_features(tokens)), tokens.per_text)
        is_secret = tags != OUTSIDE
        continues_span = (
            (tags == INSIDE)
            & np.roll(is_secret, 1)
            & ~_text_boundary_mask(tokens.per_text)[:-1]
        )
        starts = tokens.starts[is_secret & ~continues_span]
        ends = tokens.ends[is_secret & ~np.roll(continues_span, -1)]

        text_ids = np.searchsorted(tokens.offsets, starts, side="right") - 1
        byte_offsets = np.stack([tokens.offsets[text_ids], starts, ends])
        text_starts, starts, ends = _to_code_point_offsets(tokens, byte_offsets)
        return zip(
            text_ids.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )


def _build_training_data(
    examples: Sequence[Example],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the features, per-text token counts and ground-truth tags."""
    tokens = Tokens.of(pa.array([example.text for example in examples], pa.string()))
    starts, ends = _to_code_point_offsets(
        tokens, np.stack([tokens.starts, tokens.ends])
    )
    tags = np.full(len(starts), OUTSIDE)
    for text_start, example in zip(
        _to_code_point_offsets(tokens, tokens.offsets), examples
    ):
        for start, end in sorted(example.secrets, reverse=True):
            first_token = np.searchsorted(ends, text_start + start, side="right")
            span_tags = tags[first_token : np.searchsorted(starts, text_start + end)]
            span_tags[:], span_tags[:1] = INSIDE, BEGIN
    return extract_token_features(tokens), tokens.per_text, tags


def _to_code_point_offsets(tokens: Tokens, byte_offsets: np.ndarray) -> np.ndarray:
    continuation_bytes = np.flatnonzero(tokens.data >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)


def _text_boundary_mask(lengths: np.ndarray) -> np.ndarray:
    """Flag tokens directly after a text boundary, with an extra entry for the end of the batch."""
    is_boundary = np.zeros(lengths.sum() + 1, bool)
    is_boundary[lengths_to_offsets(lengths)] = True
    return is_boundary
