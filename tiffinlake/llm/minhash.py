"""MinHash sketches of a text's shingle set: size, digest, LSH forest labels and parity bitmap."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tiffinlake.llm.batches import (
    Words,
    chain_hash,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)

# A label's high bits identify its root region (LSH bucket), hashed from the first ROOT_DEPTH
# MinHash values. Its low bits hold one digit for each of the next DEEPER_LEVELS values.
ROOT_DEPTH = 5
DEEPER_LEVELS = 5
DIGIT_BITS = 4

_BITS_PER_SHINGLE = 4
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of `shingle_words`-word shingle sets for an LSH forest of `trees` trees."""

    shingle_words: int
    trees: int

    def sketch(self, text: str) -> Column:
        """Return a struct of `size`, a 128-bit `digest`, `labels` (one per tree) and a `bitmap`.

        Each shingle flips one bit of the bitmap, so the Hamming distance between two equal-width
        bitmaps is a lower bound on the size of their sets' symmetric difference.
        """
        fields = "size:bigint,digest:binary,labels:array<bigint>,bitmap:binary"
        return map_texts(self._sketches, text, f"struct<{fields}>")

    def hashed(self, text: str) -> Column:
        """Return a struct of `digest` (as in `sketch`) and the distinct 64-bit shingle `hashes`."""
        return map_texts(
            self._hashed, text, "struct<digest:binary,hashes:array<bigint>>"
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of a text."""
        words = text.lower().split()
        size = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(size))))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        sets = self._hashed_sets(texts)
        seeds = np.arange(1, self.trees * ROOT_DEPTH + 1, dtype=np.uint64)
        multipliers = chain_hash(seeds, 0).astype(np.uint32) | 1
        signatures = np.array(
            [_compute_signature(hashes, multipliers) for hashes in sets], np.uint64
        )
        labels = self._labels(signatures.reshape(len(sets), len(multipliers)))
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": _compute_digests(sets),
            "labels": to_list_array(
                labels.ravel().view(np.int64), np.full(len(sets), self.trees)
            ),
            "bitmap": pa.array(map(_build_parity_bitmap, sets), pa.binary()),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def _hashed(self, texts: pa.Array) -> pa.Array:
        sets = self._hashed_sets(texts)
        hashes = pa.array(
            (shingle_set.view(np.int64) for shingle_set in sets), pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(
            [_compute_digests(sets), hashes], ["digest", "hashes"]
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        Zero padding after each text separates the texts and completes a short text's only shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.per_text + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
        hashes = reduce(
            chain_hash,
            (padded[offset : offset + starts[-1]] for offset in range(padding + 1)),
        )
        counts = np.maximum(words.per_text - padding, words.per_text > 0)
        return [
            _sorted_unique(hashes[start : start + n])
            for start, n in zip(starts, counts)
        ]

    def _labels(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one label per tree, each from its own signature offset so roots never overlap."""
        levels = [
            np.roll(signatures, -level, axis=1)[:, ::ROOT_DEPTH]
            for level in range(ROOT_DEPTH + DEEPER_LEVELS)
        ]
        labels = reduce(chain_hash, levels[:ROOT_DEPTH])
        for values in levels[ROOT_DEPTH:]:
            labels = labels << np.uint64(DIGIT_BITS) | values % np.uint64(
                1 << DIGIT_BITS
            )
        return labels


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def _compute_signature(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = hashes[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
        np.minimum(signature, (multipliers[:, None] * batch).min(axis=1), out=signature)
    return signature


def _build_parity_bitmap(hashes: np.ndarray) -> bytes:
    width = 1 << (max(_BITS_PER_SHINGLE * len(hashes), 64) - 1).bit_length()
    flip_counts = np.bincount(hashes.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flip_counts.astype(np.uint8) & 1, bitorder="little").tobytes()
