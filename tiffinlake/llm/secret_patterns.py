"""Regex-based secret detection."""

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
# Entry order breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}


class Span(NamedTuple):
    """A secret's location as zero-based code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per kind that meet the minimum length.

    An assignment's span covers only its value, or starts at its name if `whole_matches` is set.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    for i in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        text = texts[i].as_py()
        spans[i] = [
            Span(kind, *match.span(0 if whole_matches else 1))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
    return spans
