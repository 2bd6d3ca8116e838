"""Arrow and NumPy helpers for processing text in size-bounded chunks within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName

CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 64
_SPACE = ord(" ")
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)


def sanitize_text(text: ColumnOrName) -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of whole texts in an Arrow UDF, producing one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return map_chunks(func, texts, chunk_bytes)

    return F.arrow_udf(process_batch, result_type)(sanitize_text(text))


def map_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, chunk_bytes: int
) -> pa.Array:
    """Apply `func` to each chunk and return the results in input order.

    Texts are bucketed by length, so few chunks need many iterations of `iter_time_steps`.
    """
    results = pa.concat_arrays(
        [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
    )
    return results.take(np.argsort(_argsort_by_length(texts)))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Chunk texts by ascending length; each chunk has one text plus at most `chunk_bytes` more."""
    order = _argsort_by_length(texts)
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy()[order] + _ROW_BYTES) // chunk_bytes
    )
    return map(texts.take, np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1))


def _argsort_by_length(texts: pa.Array) -> np.ndarray:
    return np.argsort(pc.binary_length(texts).to_numpy(), kind="stable")


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    _, offsets, data = (large_strings := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of `texts_to_bytes`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each non-alphanumeric character with a space."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7f]", " ")
    data, offsets = texts_to_bytes(pc.utf8_lower(cleaned))
    return bytes_to_texts(_ASCII_PUNCTUATION_TO_SPACE[data], offsets)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in order: word i is `vocabulary[codes[i]]` in text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        words = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        word_counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            words.dictionary, words.indices.to_numpy(), text_indices, word_counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]


def chain_hash(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine an ordered pair of hashes into a 64-bit hash using SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + np.asarray(second, np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def split_runs(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into blocks of at most `max_length`; return each block's length and run index."""
    block_counts = -(-lengths // max_length)
    run_indices = np.repeat(np.arange(len(lengths)), block_counts)
    return (
        np.minimum(
            lengths[run_indices] - positions_in_runs(block_counts) * max_length,
            max_length,
        ),
        run_indices,
    )


def iter_time_steps(lengths: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Iterate over concatenated runs by time step, to vectorize a recurrence across them.

    Returns the run indices sorted by descending length, and an iterator over each step's positions
    in the active runs. The active runs are always a prefix of that order.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return order, (starts[:count] + step for step, count in enumerate(active_counts))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and run lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
