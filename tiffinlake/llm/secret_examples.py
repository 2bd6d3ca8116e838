"""Synthetic examples for training the secret tagger on unlabelled corpora.

Corpus excerpts provide the background text. Random strings formatted as keys and passwords are
injected into some excerpts, and hard negatives into others. None of them is a real credential.
"""

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa

from tiffinlake.llm.secret_features import BENIGN_WORDS
from tiffinlake.llm.secret_patterns import find_pattern_spans
from tiffinlake.llm.secret_tagger import Example

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Common field names for secrets, and templates for name-value assignments.
_SECRET_NAMES = (
    "access_key api-key apikey auth client_secret credentials db_pass key passphrase password "
    "private_key pwd secret_key token"
).split()
_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = '{value}'",
    "{name}: {value}",
    '{{"{name}": "{value}"}}',
    'connect({name}="{value}");',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
    "set the {name} to {value}.",
    "https://example.com/feed?{name}={value}&page=2",
)
_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://admin:{value}@db.example.com/shop",
)
_PLAIN_WORDS = "changed empty expired missing none required reset stored true unknown wrong".split()


def make_examples(excerpts: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Generate `count` examples. Any regex matches in them are also labelled as secrets."""
    rng = random.Random(seed)
    excerpts = excerpts or [" ".join(_PLAIN_WORDS)]
    examples = [_make_example(rng, excerpts[i % len(excerpts)]) for i in range(count)]
    regex_spans = find_pattern_spans(
        pa.array([example.text for example in examples], pa.string())
    )
    return [
        Example(text, [*secrets, *((span.start, span.end) for span in spans)])
        for (text, secrets), spans in zip(examples, regex_spans)
    ]


def _make_example(rng: random.Random, excerpt: str) -> Example:
    words = excerpt.split(" ")
    if rng.random() < 0.25:
        words = rng.choices(words, k=rng.randint(0, 3))
    for _ in range(rng.choice((0, 0, 1, 1, 3))):
        words.insert(rng.randint(0, len(words)), _make_hard_negative(rng))
    if rng.random() < 0.4:
        return Example(" ".join(words), [])

    insert_at = rng.randint(0, len(words))
    prefix, secret, suffix = _make_secret_in_context(rng)
    before = " ".join([*words[:insert_at], prefix])
    after = " ".join([suffix, *words[insert_at:]])
    return Example(before + secret + after, [(len(before), len(before) + len(secret))])


def _make_secret_in_context(rng: random.Random) -> tuple[str, str, str]:
    """Return (prefix, secret, suffix). Only keys in a known format may appear without context."""
    if rng.random() < 0.25:
        prefix, suffix = rng.choice(
            (("", ""), ("", ""), ("", "."), ("", ","), ('"', '"'), ("(", ")"))
        )
        return prefix, _make_formatted_key(rng), suffix
    secret = rng.choice((_make_formatted_key, _make_random_key, _make_password))(rng)
    name = rng.choice((str.lower, str.lower, str.upper))(rng.choice(_SECRET_NAMES))
    prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES + _CONTEXT_TEMPLATES).split(
        "{value}"
    )
    return prefix.format(name=name), secret, suffix.format()


def _make_formatted_key(rng: random.Random) -> str:
    def make_body(length: int, alphabet: str = _ALPHANUMERIC) -> str:
        return _make_random_string(rng, alphabet, length, length)

    return rng.choice(
        (
            rng.choice(("ghp_", "gho_", "hf_", "npm_")) + make_body(36),
            rng.choice(("sk-", "sk_live_", "glpat-")) + make_body(rng.randint(20, 48)),
            f"{rng.choice(('xoxb', 'xoxp'))}-{make_body(12, string.digits)}-{make_body(24)}",
            "AIza" + make_body(35),
            "AKIA" + make_body(16, string.ascii_uppercase + string.digits),
            f"eyJ{make_body(30)}.eyJ{make_body(50)}.{make_body(43)}",
        )
    )


def _make_random_key(rng: random.Random) -> str:
    alphabet = rng.choice((_ALPHANUMERIC, _ALPHANUMERIC + "+/", _HEX, _HEX.upper()))
    return _make_random_string(rng, alphabet, 16, 64)


def _make_password(rng: random.Random) -> str:
    word = rng.choice((str.lower, str.title))(
        _make_random_string(rng, string.ascii_lowercase, 4, 9)
    )
    return (
        word
        + _make_random_string(rng, string.digits, 1, 4)
        + _make_random_string(rng, _ALPHANUMERIC, 0, 4)
    )


def _make_hard_negative(rng: random.Random) -> str:
    def digits(length: int) -> str:
        return _make_random_string(rng, string.digits, length, length)

    def word() -> str:
        return _make_random_string(rng, string.ascii_lowercase, 3, 14)

    if rng.random() < 0.3:
        name = rng.choice(_SECRET_NAMES)
        value = rng.choice(
            (*_PLAIN_WORDS, f"${{{name.upper()}}}", f"<{name}>", "[REDACTED]")
        )
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(name=name, value=value)
    value = rng.choice(
        (
            str(uuid.UUID(int=rng.getrandbits(128))),
            _make_random_string(rng, _HEX, 7, 12),
            _make_random_string(rng, string.digits, 1, 20),
            f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
            f"v{digits(1)}.{digits(2)}.{digits(1)}rc{digits(1)}",
            f"{word()}{rng.choice(('', '.'))}{digits(2)}@mail{digits(1)}.example.com",
            f"https://example.com/{word()}/{digits(5)}/{word()}-{word()}.html",
            "".join(word().title() for _ in range(rng.randint(2, 3))),
            "".join(word() for _ in range(rng.randint(2, 5))),
            word() + digits(rng.randint(1, 4)),
        )
    )
    value = value.upper() if rng.random() < 0.15 else value
    if rng.random() < 0.6:
        return value
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        name=rng.choice((*BENIGN_WORDS, word())), value=value
    )


def _make_random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
