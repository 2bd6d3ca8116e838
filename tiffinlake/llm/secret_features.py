"""Tokenization and feature extraction for the secret tagger.

A token is a run of ASCII letters and digits, a run of non-ASCII characters, or one punctuation
mark. A key such as `prefix_body` is therefore three tokens, tagged BEGIN, INSIDE, INSIDE.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffinlake.llm.batches import texts_to_bytes, bytes_to_texts

# Cue words for secrets, cue words for benign identifiers, prefixes of well-known key formats,
# and words that connect a name to its value.
SECRET_WORDS = (
    "apikey auth authorization basic bearer credential credentials key pass passphrase passwd "
    "password private pwd secret token"
).split()
BENIGN_WORDS = (
    "build commit example file id model order public request serial version".split()
)
KEY_PREFIXES = "gho ghp glpat hf live npm sk xoxb xoxp".split()
CONNECTING_WORDS = "export http https is to was".split()
_KNOWN_WORDS = [*SECRET_WORDS, *BENIGN_WORDS, *KEY_PREFIXES, *CONNECTING_WORDS]

# Relative positions of the tokens whose words and shapes are used as context features.
NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_CUE_WINDOW = 6

_SPACE, _ALPHANUMERIC, _FOREIGN, _MARK = range(4)
_LOWER, _UPPER, _DIGIT, _NOT_HEX = 1, 2, 4, 8
_LENGTH_CLASS = np.digitize(np.arange(33), [3, 6, 8, 12, 16, 20, 32]).astype(np.int32)

# A coarse shape combines a token's character classes with its length bucket.
_NUM_COARSE_SHAPES = 64
_NUM_SYMBOLS = 2 * (_NUM_COARSE_SHAPES + 128 + len(_KNOWN_WORDS)) + 1

# Cardinality of each feature returned by `extract_token_features`.
FEATURE_SIZES = (
    _NUM_COARSE_SHAPES * 8,
    _NUM_COARSE_SHAPES * 3,
    _NUM_COARSE_SHAPES * 8,
    _NUM_COARSE_SHAPES * 32,
    *[_NUM_SYMBOLS] * len(NEIGHBOUR_OFFSETS),
)


def _byte_kind(byte: bytes) -> int:
    if not byte.isascii():
        return _FOREIGN
    return _ALPHANUMERIC if byte.isalnum() else _SPACE if byte.isspace() else _MARK


def _byte_classes(byte: bytes) -> int:
    not_hex = byte.lower() not in b"0123456789abcdef"
    case_flags = _LOWER * byte.islower() + _UPPER * byte.isupper()
    return case_flags + _DIGIT * byte.isdigit() + _NOT_HEX * not_hex


_BYTE_KINDS = np.array([_byte_kind(bytes([byte])) for byte in range(256)], np.uint8)
_BYTE_CLASSES = np.array(
    [_byte_classes(bytes([byte])) for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, as byte offsets into `data`. `offsets` marks text boundaries."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize whole texts."""
        data, offsets = texts_to_bytes(texts)
        kinds = _BYTE_KINDS[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _MARK)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_token = kinds[boundaries[:-1]] != _SPACE
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )


def extract_token_features(tokens: Tokens) -> list[np.ndarray]:
    """Return one array of per-token values for each feature, all below its `FEATURE_SIZES` entry.

    The features are the token's fine shape; its coarse shape crossed with each of the preceding cue
    word, the document type and the enclosing whitespace-delimited string; and the words or shapes
    of neighbouring tokens.
    """
    text_ids = np.repeat(np.arange(len(tokens.per_text)), tokens.per_text)
    first_bytes = tokens.data[tokens.starts]
    shapes, fine_shapes = _shape_features(tokens)
    word_ids = _known_word_indices(tokens)
    adjoins_prev = np.zeros(len(text_ids), bool)
    adjoins_prev[1:] = (tokens.starts[1:] == tokens.ends[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )

    symbols = np.where(
        _BYTE_KINDS[first_bytes] == _MARK, _NUM_COARSE_SHAPES + first_bytes, shapes
    )
    symbols = (
        np.where(word_ids >= 0, _NUM_COARSE_SHAPES + 128 + word_ids, symbols) * 2
        + adjoins_prev
    )
    return [
        fine_shapes,
        shapes * 3 + _cue_features(word_ids, text_ids),
        shapes * 8
        + _document_features(tokens, first_bytes, word_ids, text_ids)[text_ids],
        shapes * 32 + _string_features(tokens, first_bytes, fine_shapes, adjoins_prev),
        *_neighbour_features(symbols, text_ids, len(tokens.per_text)),
    ]


def _shape_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return coarse and fine shapes. Fine shapes add a hex flag and character class alternation."""
    classes = _BYTE_CLASSES[tokens.data]
    flags = np.bitwise_or.reduceat(classes * (classes != _NOT_HEX), tokens.starts)
    classes &= _NOT_HEX - 1
    changes = np.zeros(len(classes), np.int32)
    changes[:-1] = (
        (classes[1:] != classes[:-1]) & (classes[1:] > 0) & (classes[:-1] > 0)
    )
    changes[tokens.ends - 1] = 0
    alternation = np.minimum(
        np.add.reduceat(changes, tokens.starts, dtype=np.int32) // 2, 3
    )
    shapes = (
        _LENGTH_CLASS.take(tokens.ends - tokens.starts, mode="clip") * 8
        + flags % _NOT_HEX
    )
    return shapes, (shapes * 2 + flags // _NOT_HEX) * 4 + alternation


def _known_word_indices(tokens: Tokens) -> np.ndarray:
    """Return each token's index in `_KNOWN_WORDS` (case-insensitive), or -1 if absent."""
    boundaries = np.append(
        np.column_stack([tokens.starts, tokens.ends]), len(tokens.data)
    )
    tokens_and_gaps = pc.ascii_lower(bytes_to_texts(tokens.data, boundaries))
    indices = pc.index_in(tokens_and_gaps, pa.array(_KNOWN_WORDS, pa.large_string()))
    return indices.fill_null(-1).to_numpy()[::2]


def _cue_features(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Encode the nearest preceding cue word in `_CUE_WINDOW`: 0 = none, 1 = secret, 2 = benign."""
    cue_types = np.zeros(len(word_ids), np.int32)
    cues = np.flatnonzero(
        (word_ids >= 0) & (word_ids < len(SECRET_WORDS) + len(BENIGN_WORDS))
    )
    for distance in range(_CUE_WINDOW, 0, -1):
        valid_cues = cues[cues + distance < len(word_ids)]
        valid_cues = valid_cues[text_ids[valid_cues] == text_ids[valid_cues + distance]]
        cue_types[valid_cues + distance] = 1 + (
            word_ids[valid_cues] >= len(SECRET_WORDS)
        )
    return cue_types


def _document_features(
    tokens: Tokens, first_bytes: np.ndarray, word_ids: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return per-text flags for high assignment density, high bracket density and secret cues."""

    def token_fraction(mask: np.ndarray) -> np.ndarray:
        counts = np.bincount(text_ids[mask], minlength=len(tokens.per_text))
        return counts / np.maximum(tokens.per_text, 1)

    is_config = token_fraction(_byte_mask(first_bytes, b"=:")) > 0.05
    is_code = token_fraction(_byte_mask(first_bytes, b"()[]{};")) > 0.05
    has_secret_cue = (
        token_fraction((word_ids >= 0) & (word_ids < len(SECRET_WORDS))) > 0
    )
    return (4 * is_config + 2 * is_code + has_secret_cue).astype(np.int32)


def _string_features(
    tokens: Tokens,
    first_bytes: np.ndarray,
    fine_shapes: np.ndarray,
    adjoins_prev: np.ndarray,
) -> np.ndarray:
    """Encode the whitespace-delimited string that contains each token.

    The value combines its length bucket with flags for containing an @ or a random-looking token.
    """
    string_starts = np.flatnonzero(~adjoins_prev)
    string_ids = np.cumsum(~adjoins_prev) - 1
    lengths = np.add.reduceat(tokens.ends - tokens.starts, string_starts)
    features = _LENGTH_CLASS.take(lengths, mode="clip") * 4
    features[string_ids[first_bytes == ord("@")]] |= 2
    features[string_ids[fine_shapes % 4 == 3]] |= 1
    return features[string_ids]


def _neighbour_features(
    symbols: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return the symbols at each neighbour offset, using a padding symbol past text boundaries."""
    pad_width = max(map(abs, NEIGHBOUR_OFFSETS))
    positions = np.arange(len(symbols)) + pad_width * text_ids
    padded = np.full(
        len(symbols) + pad_width * (num_texts + 2), _NUM_SYMBOLS - 1, np.int32
    )
    padded[positions + pad_width] = symbols
    return [
        padded[pad_width + offset :].take(positions) for offset in NEIGHBOUR_OFFSETS
    ]


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(target_bytes))[data]
