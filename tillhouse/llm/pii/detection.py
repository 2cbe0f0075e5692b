"""Detect and redact PII in a corpus by combining regex matches with tagger predictions."""

import re
from bisect import bisect_left
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.pii.examples import generate_labelled_examples, sample_excerpts
from tillhouse.llm.pii.patterns import PII_KINDS, Span, find_pattern_spans
from tillhouse.llm.pii.tagger import Tagger, train_tagger
from tillhouse.llm.steps import annotate
from tillhouse.llm.words import as_strings

# The shortest PII value is an IP address such as 1.1.1.1. Every kind except secrets needs a digit or an at sign.
MIN_SPAN_LENGTH = 7
_PII_HINT_PATTERN = re.compile(r"[0-9@]|\(at\)")

_SPANS_SCHEMA = (
    "pii array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


def fit_tagger(
    docs: DataFrame, sample_size: int = 2000, num_examples: int = 16_000
) -> Tagger:
    """Train a tagger on `num_examples` labelled windows generated from excerpts of up to `sample_size` documents.

    If you already have labelled spans, call `train_tagger` instead.
    """
    return train_tagger(
        generate_labelled_examples(sample_excerpts(docs, sample_size), num_examples)
    )


def _span_sort_key(span: tuple) -> tuple[int, int]:
    return PII_KINDS.index(span[0]), span[1]


def _is_plausible(span: Span, text: str) -> bool:
    is_valid_for_kind = span.kind == "secret" or bool(
        _PII_HINT_PATTERN.search(text, span.start, span.end)
    )
    return span.end - span.start >= MIN_SPAN_LENGTH and is_valid_for_kind


def _is_new_span(span: Span, pattern_spans: list[Span]) -> bool:
    """Return True unless a regex match contains the predicted span, or overlaps it and has the same kind.

    For each kind, only the last match that starts before the span ends needs to be checked.
    """
    indices = {
        bisect_left(pattern_spans, (kind, span.end), key=_span_sort_key)
        for kind in range(len(PII_KINDS))
    } - {0}
    return not any(
        (
            other.start < span.end and span.start < other.end
            if other.kind == span.kind
            else other.start <= span.start and span.end <= other.end
        )
        for other in (pattern_spans[index - 1] for index in indices)
    )


def _detect_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple]]:
    spans_per_text = []
    for text, predicted_spans in zip(texts, tagger.tag(texts)):
        pattern_spans = find_pattern_spans(text)
        new_spans = [
            span
            for span in predicted_spans
            if _is_plausible(span, text) and _is_new_span(span, pattern_spans)
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in new_spans
        ]
        spans_per_text.append(sorted(spans, key=_span_sort_key))
    return spans_per_text


def _redact_texts(tagger: Tagger, column: pa.Array) -> list:
    texts, redacted = as_strings(column), []
    for text, spans, is_not_null in zip(
        texts, _detect_spans(tagger, texts), column.is_valid().to_pylist()
    ):
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        redacted.append("".join([*parts, text[cursor:]]) if is_not_null else None)
    return [redacted]


def find_personal_data(
    docs: DataFrame, tagger: Tagger, keep_text: bool = True
) -> DataFrame:
    """Add or replace a `pii` column containing each row's PII spans, sorted by kind and then start offset.

    Each span has a `kind`, code point offsets `start` and `end` (exclusive), and a `by_pattern` flag for regex matches.
    Regex matches are always included. The tagger scans every text in full; null texts have no spans.
    """
    return annotate(
        docs,
        lambda texts: [_detect_spans(tagger, as_strings(texts))],
        _SPANS_SCHEMA,
        keep_text,
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span with a placeholder such as `<EMAIL>`, merging overlapping spans into one.

    All rows, other columns and null texts are preserved.
    """
    return annotate(docs, partial(_redact_texts, tagger), "text string")
