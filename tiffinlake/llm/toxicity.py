"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-coordinate learning rates let it learn rare insults as fast as common ones,
and L1 regularization leaves a few hundred non-zero weights, which fit in any executor's memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName
from tiffinlake.llm.batches import (
    Words,
    chain_hash,
    normalize_text,
    to_list_array,
    map_texts,
)
from tiffinlake.llm.frames import collect_most_frequent, materialize_and_count
from tiffinlake.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.3

# Word offsets for each feature type: unigram, bigram and 1-skip bigram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for `train_toxicity`.

    The model is fitted on at most `max_examples` labelled documents, in shards of about
    `shard_examples`. In each of `mixes` rounds of parameter mixing, all shards run `epochs` online
    passes from the same state, and Spark averages the resulting states. `alpha` and `beta` control
    the learning rates, and `l1` is the L1 penalty per pass over the examples.

    Features are 64-bit hashes, so that long texts do not pick up weights through hash collisions.
    A feature must occur in at least `min_toxic_texts` toxic examples. Only the `max_features` most
    frequent are kept, which also bounds the model size.
    """

    max_examples: int = 40_000
    shard_examples: int = 5_000
    mixes: int = 4
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    min_toxic_texts: int = 2
    max_features: int = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores its non-zero weights by feature hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text is toxic. Texts without words use only the bias."""
        return map_texts(self._probabilities, text, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = _lookup_features(texts, self.features)
        return pa.array(
            _sigmoid(
                self.bias + np.bincount(text_idx, self.weights[feature_idx], len(texts))
            )
        )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows that score below `threshold`. Rows are scored independently, even duplicates."""
    return documents.where(model.score(text_col) < threshold)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to the documents that `labels` marks 1 (toxic) or 0.

    Other labels and null IDs are ignored. Duplicate texts are merged into one example with their
    mean label. If there are no toxic examples, the model scores every text 0.
    """
    labelled = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    labelled = labelled.where(F.isnotnull("id") & F.col("label").isin(0, 1)).distinct()
    sampled = labelled.orderBy(F.xxhash64("id"), "label").limit(training.max_examples)
    examples, num_examples = materialize_and_count(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled), "id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )
    if examples.where(F.col("label") > 0).isEmpty():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    features = _select_features(examples, training)
    num_shards = -(-num_examples // training.shard_examples)
    encoded = examples.select(
        F.pmod(F.xxhash64("text"), F.lit(num_shards)).alias("shard"),
        F.xxhash64("text").alias("turn"),
        "label",
        map_texts(
            partial(_encode_feature_indices, features), "text", "array<int>"
        ).alias("coordinates"),
    )
    weights = _fit(encoded, num_shards, len(features) + 1, training)
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_idx], weights[nonzero_idx], float(weights[-1])
    )


def _select_features(examples: DataFrame, training: TrainingConfig) -> np.ndarray:
    hashes = map_texts(_distinct_features, "text", "array<bigint>")
    counts = (
        examples.where(F.col("label") > 0)
        .select(F.explode(hashes).alias("feature"))
        .groupBy("feature")
        .count()
        .where(F.col("count") >= training.min_toxic_texts)
    )
    return collect_most_frequent(materialize(counts), "feature", training.max_features)[
        0
    ].to_numpy()


def _fit(
    encoded: DataFrame, num_shards: int, num_weights: int, training: TrainingConfig
) -> np.ndarray:
    sharded = encoded.repartition(num_shards, "shard").persist()
    learner = FtrlLearner(
        training, training.l1 / num_shards, np.zeros(num_weights), np.zeros(num_weights)
    )

    def compute_deltas(shard: pa.Table) -> pa.Table:
        return _train_shard(learner, shard)

    try:
        for _ in range(training.mixes):
            mean_deltas = (
                sharded.groupBy("shard")
                .applyInArrow(compute_deltas, "place long, z double, n double")
                .groupBy("place")
                .agg(F.sum("z") / num_shards, F.sum("n") / num_shards)
                .toArrow()
            )
            coordinates, delta_z, delta_n = (
                column.to_numpy() for column in mean_deltas.columns
            )
            learner.z[coordinates] += delta_z
            learner.n[coordinates] += delta_n
            learner.passes += training.epochs
    finally:
        sharded.unpersist()
    return learner.weights(np.arange(num_weights))


@dataclass
class FtrlLearner:
    """Per-coordinate FTRL state: adjusted gradient sums `z` and squared gradient sums `n`."""

    training: TrainingConfig
    l1_per_pass: float
    z: np.ndarray
    n: np.ndarray
    passes: int = 0

    def weights(self, coordinates: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized objective, in closed form.

        A weight is exactly 0 if `|z|` does not exceed the accumulated L1 penalty.
        """
        z, n = self.z[coordinates], self.n[coordinates]
        excess = np.maximum(np.abs(z) - self.l1_per_pass * self.passes, 0)
        return (
            -np.sign(z)
            * excess
            * self.training.alpha
            / (self.training.beta + np.sqrt(n))
        )

    def learn(self, coordinates: np.ndarray, label: float) -> None:
        """Update the state with one example, given the distinct coordinates of its features."""
        weights = self.weights(coordinates)
        n = self.n[coordinates]
        gradient = _sigmoid(weights.sum()) - label
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.training.alpha
        self.z[coordinates] += gradient - sigma * weights
        self.n[coordinates] = n + gradient**2


def _train_shard(shared: FtrlLearner, shard: pa.Table) -> pa.Table:
    """Train a local copy of the shared learner on one shard and return the state deltas."""
    local = FtrlLearner(
        shared.training,
        shared.l1_per_pass,
        shared.z.copy(),
        shared.n.copy(),
        shared.passes,
    )
    bias_idx = len(local.z) - 1
    features = shard["coordinates"].to_numpy()
    labels = shard["label"].to_numpy()
    for _ in range(local.training.epochs):
        local.passes += 1
        for example_idx in np.argsort(shard["turn"].to_numpy()):
            local.learn(np.append(features[example_idx], bias_idx), labels[example_idx])
    updated_idx = np.flatnonzero(local.n != shared.n)
    delta_z = (local.z - shared.z)[updated_idx]
    delta_n = (local.n - shared.n)[updated_idx]
    return pa.table({"place": updated_idx, "z": delta_z, "n": delta_n})


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences of each n-gram type."""
    words = Words.of(normalize_text(texts))
    hashes = words.hashes()
    for ngram_type, offsets in enumerate(NGRAM_OFFSETS):
        count = max(len(hashes) - offsets[-1], 0)
        parts = (hashes[offset : offset + count] for offset in offsets)
        ngram_hashes = reduce(chain_hash, parts, np.full(count, ngram_type, np.uint64))
        in_same_text = words.owners[:count] == words.owners[offsets[-1] :]
        yield words.owners[:count][in_same_text], ngram_hashes[in_same_text].view(
            np.int64
        )


def _distinct_features(texts: pa.Array) -> pa.Array:
    text_idx, hashes = map(np.concatenate, zip(*_hash_ngrams(texts)))
    unique_hashes, feature_idx = np.unique(hashes, return_inverse=True)
    text_idx, feature_idx = _distinct_pairs(text_idx, feature_idx)
    return to_list_array(
        unique_hashes[feature_idx], np.bincount(text_idx, minlength=len(texts))
    )


def _lookup_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for the features in each text."""
    text_idx, hashes = map(np.concatenate, zip(*_hash_ngrams(texts)))
    feature_idx = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    return _distinct_pairs(text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0])


def _distinct_pairs(
    text_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | feature_idx)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _encode_feature_indices(features: np.ndarray, texts: pa.Array) -> pa.Array:
    text_idx, feature_idx = _lookup_features(texts, features)
    return to_list_array(
        feature_idx.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
