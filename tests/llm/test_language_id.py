"""Test phrase counts against a reference greedy parser, and language ID on edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, with_conflicting_columns
from tests.samples import make_df
from tiffinlake.llm.batches import iter_time_steps
from tiffinlake.llm.language_id import (
    PhraseCounter,
    to_normalized_bytes,
    train_language_id,
)

ENGLISH = (
    "The weather is fine today and we will walk through the old town with our friends."
)
GREEK = "Ο καιρός είναι καλός σήμερα και θα περπατήσουμε στην παλιά πόλη με τους φίλους μας."


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


def train_identifier(spark, rows):
    return train_language_id(
        with_conflicting_columns(make_df(spark, rows, "text string, lang string"))
    )


@pytest.mark.parametrize("size", [0, 1, 7, 300, 3000])
def test_phrase_counter_matches_greedy_parser(chance, size):
    reference = bytes(chance.choices(b"aab c", k=size))
    texts = [
        bytes(chance.choices(b"aaabb cz", k=chance.randrange(80))) for _ in range(100)
    ]
    texts.append(reference)
    data = np.frombuffer(b"".join(texts), np.uint8)
    order, steps = iter_time_steps(np.array(list(map(len, texts))))
    counts = PhraseCounter.of(reference).count(
        [data[step] for step in steps], len(texts)
    )
    assert counts.tolist() == [count_greedy_phrases(texts[i], reference) for i in order]


def test_normalization_preserves_text_boundaries():
    data, lengths = to_normalized_bytes(pa.array(["  Ab,  «É» 12c", "", "...", " d."]))
    assert (data.tobytes().decode(), lengths.tolist()) == ("ab é cd ", [7, 0, 0, 2])


def test_handles_edge_case_rows(spark):
    training_rows = [(ENGLISH, "en")] * 50 + [
        (GREEK, "el"),
        (GREEK, "gr"),
        ("abc", None),
        (None, "xx"),
    ]
    expected = [
        *((text, "und") for text in (None, "", " 12 + 34 € ")),
        *[("WE WALK TODAY", "en")] * 2,
        ("με τους φίλους", "el"),
        (ENGLISH * 30 + GREEK * 5000, "el"),
    ]
    prediction = train_identifier(spark, training_rows).identify("text").alias("found")
    rows = (
        documents(spark, [(None, text) for text, _ in expected])
        .select(prediction)
        .collect()
    )
    assert [row.found.lang for row in rows] == [lang for _, lang in expected]
    assert [round(row.found.score, 1) for row in rows] == [0, 0, 0, 1, 1, 0.5, 0.5]


def test_handles_empty_input(spark):
    prediction = train_identifier(spark, []).identify("text")
    assert documents(spark, [(1, ENGLISH)]).select(prediction).first()[0][:2] == (
        "und",
        0,
    )
    assert documents(spark, []).select(prediction).collect() == []
