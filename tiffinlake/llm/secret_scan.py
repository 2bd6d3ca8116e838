"""Credential detection and redaction using regex patterns and a context-aware tagger."""

from functools import partial
from itertools import accumulate
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column
from tiffinlake.llm.batches import map_texts
from tiffinlake.llm.frames import sample_excerpts
from tiffinlake.llm.secret_examples import make_examples
from tiffinlake.llm.secret_patterns import Span, find_pattern_spans
from tiffinlake.llm.secret_tagger import SecretTagger

TAGGED = "tagged"
PLACEHOLDER = "[REDACTED]"

_EXCERPT_CHARS = 200


def train_secret_tagger(
    documents: DataFrame, text_col: str = "text", examples: int = 5_000, seed: int = 0
) -> SecretTagger:
    """Train a tagger without manual labels, using short excerpts from at most `examples` texts.

    If labelled examples are available, call `SecretTagger.fit` instead. With an empty corpus, the
    tagger is trained only on synthetic text.
    """
    sample = sample_excerpts(
        documents, text_col, F.lit("any"), examples, _EXCERPT_CHARS, max_labels=1
    )
    return SecretTagger.fit(make_examples(sample.get("any", []), examples, seed))


def find_secret_spans(
    text: ColumnOrName, tagger: SecretTagger, whole_matches: bool = False
) -> Column:
    """Return an array of secret spans (`kind`, `start`, exclusive `end`) in zero-based code points.

    The array contains every regex match, plus any tagger span not covered by one, with kind
    `tagged`. Spans are sorted by start, then by kind in `PATTERNS` order. Null or empty text has no
    spans. With `whole_matches`, an assignment's span starts at its name instead of its value.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_all_spans(tagger, texts, whole_matches), pa.list_(span_type)
        )

    return map_texts(scan_batch, text, "array<struct<kind:string,start:int,end:int>>")


def redact_secrets(
    text: ColumnOrName, tagger: SecretTagger, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each group of overlapping secret spans with `placeholder`.

    Nulls and texts without secrets are returned unchanged.
    """
    redacted = map_texts(partial(_redact_texts, tagger, placeholder), text, "string")
    return F.coalesce(redacted, as_column(text))


def _find_all_spans(
    tagger: SecretTagger, texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_text = find_pattern_spans(texts, whole_matches)
    for text_id, start, end in tagger.spans(texts):
        spans_by_text[text_id].append(Span(TAGGED, start, end))
    return [_drop_covered_spans(spans) if spans else spans for spans in spans_by_text]


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    spans = sorted(spans, key=attrgetter("start"))
    max_ends = accumulate((span.end for span in spans), max, initial=0)
    return [
        span
        for span, end in zip(spans, max_ends)
        if span.kind != TAGGED or span.end > end
    ]


def _redact_texts(tagger: SecretTagger, placeholder: str, texts: pa.Array) -> pa.Array:
    """Redact a batch. Texts without secrets return null to avoid sending them back to the JVM."""

    def redact(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += text[cursor : span.start], placeholder
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    texts_with_spans = zip(texts, _find_all_spans(tagger, texts))
    redacted = (
        redact(text.as_py(), spans) if spans else None
        for text, spans in texts_with_spans
    )
    return pa.array(redacted, pa.string())
