"""Tests for secret patterns, the tagger and redaction. All keys and passwords are fake."""

import random
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents
from tests.samples import PIZZA
from tiffinlake.llm.secret_examples import make_examples
from tiffinlake.llm.secret_features import FEATURE_SIZES
from tiffinlake.llm.secret_patterns import find_pattern_spans
from tiffinlake.llm.secret_scan import (
    redact_secrets,
    find_secret_spans,
    train_secret_tagger,
)
from tiffinlake.llm.secret_tagger import OUTSIDE, TAGS, SecretTagger

HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
RANDOM_SECRET = "".join(
    random.Random(5).choices(string.ascii_letters + string.digits, k=36)
)


@pytest.fixture(scope="module")
def tagger(spark, small_dir) -> SecretTagger:
    return train_secret_tagger(spark.read.parquet(f"{small_dir}/documents.parquet"))


def brute_force_path_scores(
    tagger: SecretTagger, scores: np.ndarray
) -> dict[tuple, float]:
    return {
        path: scores[range(len(scores)), list(path)].sum()
        + sum(
            tagger.transitions[transition] for transition in pairwise((OUTSIDE, *path))
        )
        for path in product(TAGS, repeat=len(scores))
    }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'{PIZZA}é API_KEY\' : "abc.def"', [("assign", 15, 22)]),
        (f"token={HEX_SECRET}", [("assign", 6, 38), ("hex", 6, 38)]),
        ("token=token:abcdef passwd=short", []),
        ("ſecret=abcdef secret\t=abcdef", []),
        (
            f"x{ACCESS_KEY}x {ACCESS_KEY[:-1]} {HEX_SECRET[:23]} {HEX_SECRET.upper()}",
            [("access", 1, 21)],
        ),
    ],
)
def test_finds_pattern_spans(text, expected):
    assert find_pattern_spans(pa.array(["", text])) == [[], expected]


def test_decode_finds_best_path_despite_skipping_unambiguous_tokens():
    rng = np.random.default_rng(0)
    for _ in range(30):
        tagger, lengths = SecretTagger([], rng.normal(size=(3, 3))), rng.integers(
            6, size=5
        )
        scores = rng.normal(size=(lengths.sum(), 3))
        scores[:, OUTSIDE] += rng.choice([0, 0, 3, 9], len(scores))
        all_path_scores = (
            brute_force_path_scores(tagger, seq)
            for seq in np.split(scores, np.cumsum(lengths)[:-1])
        )
        expected = [
            tag
            for path_scores in all_path_scores
            for tag in max(path_scores, key=path_scores.get)
        ]
        assert tagger.decode(scores, lengths).tolist() == expected


def test_gradients_match_finite_differences_of_negative_log_likelihood():
    rng = np.random.default_rng(1)
    parameters = [rng.normal(size=(size, 3)) / 2 for size in (*FEATURE_SIZES, 3)]
    tagger = SecretTagger(parameters[:-1], parameters[-1])
    features = [rng.integers(3, size=4) for _ in FEATURE_SIZES]
    tags = (1, 2, 0, 1)

    def compute_loss() -> float:
        path_scores = brute_force_path_scores(tagger, tagger.scores(features))
        return np.logaddexp.reduce(list(path_scores.values())) - path_scores[tags]

    gradients = tagger.gradients(features, np.array([4]), np.array(tags))
    for matrix_idx, entry in product((0, 5, -1), product(range(3), repeat=2)):
        base_loss = compute_loss()
        parameters[matrix_idx][entry] += 1e-6
        assert gradients[matrix_idx][entry] == pytest.approx(
            (compute_loss() - base_loss) / 1e-6, abs=1e-4
        )


def test_exact_span_precision_and_recall_on_holdout(tagger):
    filler = (
        "Please keep these notes for the next meeting, and tell nobody else about them."
    )
    examples = make_examples([filler], 2000, seed=99)
    expected = {
        (i, *example.secrets[0])
        for i, example in enumerate(examples)
        if example.secrets
    }
    predicted = set(tagger.spans(pa.array([example.text for example in examples])))
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_tagger_finds_secrets_missed_by_patterns_without_false_positives(spark, tagger):
    secrets = [
        ("Authorization: Bearer {} was sent", RANDOM_SECRET),
        (f"{PIZZA} größer: {{}}, use it", f"ghp_{RANDOM_SECRET}"),
        ("the password is {} for now", "Winter2031x"),
    ]
    benign_texts = [
        "the password is required, and the key is under the mat",
        "write to ann.42@mail1.example.com or call +1 (555) 555-0100 from 192.0.2.7",
        "request 123e4567-e89b-12d3-a456-426614174000 took 1532 ms on 2026-01-05",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT!! ordered 4000000000000002 items",
    ]
    texts = [template.format(secret) for template, secret in secrets] + benign_texts
    redacted_df = documents(spark, enumerate(texts)).select(
        redact_secrets("text", tagger, "*")
    )
    expected = [template.format("*") for template, _ in secrets] + benign_texts
    assert [text for (text,) in redacted_df.collect()] == expected


def test_handles_edge_case_rows(spark, tagger):
    long_text = "é word " * 200_000
    texts = [
        None,
        "",
        " ",
        *[f'token = "{HEX_SECRET}" {ACCESS_KEY}'] * 2,
        long_text + HEX_SECRET,
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    actual = docs_df.select(
        find_secret_spans("text", tagger), redact_secrets("text", tagger, "*")
    ).collect()
    expected_duplicate = (
        [("assign", 9, 41), ("hex", 9, 41), ("access", 43, 63)],
        'token = "*" *',
    )
    expected_long = ([("hex", len(long_text), len(long_text) + 32)], long_text + "*")
    assert actual == [
        ([], None),
        ([], ""),
        ([], " "),
        expected_duplicate,
        expected_duplicate,
        expected_long,
    ]


def test_handles_empty_input(spark):
    tagger = train_secret_tagger(documents(spark, []), examples=100)
    assert (
        documents(spark, []).select(find_secret_spans("text", tagger)).collect() == []
    )
    assert (
        list(tagger.spans(pa.array(["", " "])))
        == list(tagger.spans(pa.array([""])))
        == []
    )
