"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text.
Fewer phrases indicate a better match. A suffix automaton of the reference text finds the phrases
with one table lookup per byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tiffinlake.functions import ColumnOrName
from tiffinlake.llm.batches import (
    split_runs,
    normalize_text,
    iter_time_steps,
    map_texts,
    texts_to_bytes,
)
from tiffinlake.llm.frames import sample_excerpts

UNDETERMINED = "und"

# Parsing is vectorized across blocks of this many bytes. Phrases never cross a block boundary.
BLOCK_BYTES = 512

_EXCERPT_CHARS = 160
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class PhraseCounter:
    """A suffix automaton in which a missing transition starts a new phrase.

    `columns` maps each byte to a column of the transition table `moves`. The first states, one per
    column, are reached only by the first byte of a phrase, so visits to them give the phrase count.
    """

    columns: np.ndarray
    moves: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, reference_text: bytes) -> "PhraseCounter":
        """Build a counter from a reference text. Each unseen byte counts as a separate phrase."""
        alphabet = sorted(set(reference_text))
        num_columns = len(alphabet) + 1
        columns = np.zeros(256, np.intp)
        columns[alphabet] = range(1, num_columns)

        edges = _build_suffix_automaton(columns[list(reference_text)].tolist())
        phrase_starts = [
            {},
            *(edges[edges[0][column]] for column in range(1, num_columns)),
        ]
        num_states = num_columns + len(edges)
        transitions = np.tile(
            np.arange(num_columns, dtype=np.min_scalar_type(num_states)),
            (num_states, 1),
        )
        for state, outgoing_edges in enumerate(phrase_starts + edges):
            for column, target in outgoing_edges.items():
                transitions[state, column] = num_columns + target
        return cls(columns, transitions, float(np.log2(len(reference_text) + 256)))

    def count(self, steps: list[np.ndarray], num_blocks: int) -> np.ndarray:
        """Count the phrases in each block, given the blocks' bytes grouped by time step."""
        num_columns = np.intp(self.moves.shape[1])
        states = np.zeros(num_blocks, np.intp)
        phrase_counts = np.zeros(num_blocks, np.int32)
        for step in steps:
            active_states = states[: len(step)].astype(np.intp)
            states = self.moves.take(
                active_states * num_columns + self.columns.take(step)
            )
            phrase_counts[: len(step)] += states < num_columns
        return phrase_counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one phrase counter per language."""

    counters: dict[str, PhraseCounter]

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted `lang`, a `score` from 0 to 1, and its `bits_per_byte`.

        Phrase counts are scaled by the bits needed to encode an offset into the reference text, so
        longer references have no advantage. Ties go to the language that sorts first. The score is
        the predicted language's softmax probability, with logits scaled by the square root of the
        text length. Returns `und` with score 0 if the text is null or has no letters, or if the
        model has no languages.
        """
        result_type = "struct<lang:string,score:double,bits_per_byte:double>"
        return map_texts(self._identify, text, result_type, _CHUNK_BYTES)

    def _identify(self, texts: pa.Array) -> pa.Array:
        data, lengths = to_normalized_bytes(texts)
        block_lengths, text_indices = split_runs(lengths, BLOCK_BYTES)
        order, positions = iter_time_steps(block_lengths)
        steps = [data[step] for step in positions]
        entropy = np.zeros((max(len(self.counters), 1), len(texts)))
        for lang_index, counter in enumerate(self.counters.values()):
            phrase_counts = np.bincount(
                text_indices[order], counter.count(steps, len(order)), len(texts)
            )
            entropy[lang_index] = (
                phrase_counts * counter.bits_per_phrase / np.maximum(lengths, 1)
            )

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_identifiable = has_letter & bool(self.counters)
        labels = np.array([*self.counters, UNDETERMINED], object)
        min_entropy = entropy.min(axis=0)
        score = 1 / np.exp2((min_entropy - entropy) * np.sqrt(lengths)).sum(axis=0)
        fields = {
            "lang": pa.array(
                labels[np.where(is_identifiable, entropy.argmin(axis=0), -1)],
                pa.string(),
            ),
            "score": pa.array(score * is_identifiable),
            "bits_per_byte": pa.array(min_entropy, mask=~is_identifiable),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)


def train_language_id(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    reference_chars: int = 32_000,
    max_languages: int = 128,
) -> LanguageIdentifier:
    """Train a language identifier on at most `reference_chars` characters per non-null `lang`.

    Each reference text combines short excerpts from many distinct texts, limiting the effect of
    duplicates and label noise. Model size is bounded by `max_languages` and at most two automaton
    states per reference byte. Raises ValueError if there are more than `max_languages` languages.
    """
    max_excerpts = max(reference_chars // _EXCERPT_CHARS, 1)
    excerpts_by_lang = sample_excerpts(
        documents, text, lang, max_excerpts, _EXCERPT_CHARS, max_languages
    )
    reference_texts = {
        name: to_normalized_bytes(pa.array([" ".join(excerpts)]))[0].tobytes()
        for name, excerpts in excerpts_by_lang.items()
    }
    return LanguageIdentifier(
        {name: PhraseCounter.of(data) for name, data in reference_texts.items()}
    )


def to_normalized_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase, single-spaced words without ASCII digits as bytes, and each text's length."""
    data, offsets = texts_to_bytes(normalize_text(texts))
    in_word = data > ord("9")
    ends_word = np.append(False, in_word)
    ends_word[offsets] = False
    keep_indices = np.flatnonzero(in_word | ends_word[:-1])
    normalized = np.where(in_word, data, np.uint8(ord(" ")))
    return normalized[keep_indices], np.diff(np.searchsorted(keep_indices, offsets))


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build per-state transitions with the online algorithm of Blumer et al.; state 0 is the root."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(
        transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges
