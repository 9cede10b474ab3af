"""Detect and redact credentials: known formats by regex, all others by a statistical randomness test.

Each text is processed independently, so there is no shuffle and results do not depend on corpus size.
A null text is treated as empty and contains no secrets.
"""

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.randomness import assess_randomness, benjamini_hochberg
from hitmill.llm.texts import apply_text_udf

FALSE_DISCOVERY_RATE = 0.02
PLACEHOLDER = "[SECRET]"

# Known secret formats by kind: a regex whose last group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}

# Matches any token that could be an encoded key. Shorter tokens carry too little evidence to test.
_TOKEN_RE = re.compile("([A-Za-z0-9+/_-]{20,})={0,2}")

# A key may be a substring of a token (e.g. in a path), so it ends at any character outside its encoding's alphabet.
_KEY_PATTERNS = [
    re.compile(f"([A-Za-z0-9{extra_chars}]{{20,}})={{0,2}}")
    for extra_chars in ("+/", "_-", "")
]

# Matches every text that contains a secret. Arrow evaluates it much faster than the patterns above can run.
_PREFILTER_REGEX = (
    """[A-Za-z0-9+/_-]{20}|AKIA|(?i:password|passwd|secret|token|key)["']? *[:=]"""
)


class Span(NamedTuple):
    """A detected secret, as code point offsets with an exclusive end. The value runs from `value_start` to `end`."""

    kind: str
    start: int
    end: int
    value_start: int
    encoding: str | None = None
    p_value: float | None = None


_SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            ["string", "int64", "int64", "int64", "string", "float64"],
            strict=True,
        )
    )
)


def find_secret_spans(
    text: Column | str, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return every `Span` in a text, ordered by start and then by kind (`SECRET_PATTERNS` first, then `random`).

    Spans of different kinds may overlap. A text's tokens and their substrings form one family of hypothesis tests,
    and `false_discovery_rate` bounds the expected fraction of `random` spans that are actually ordinary text.
    """

    def find_spans_in_chunk(texts: pa.Array) -> list[list[Span]]:
        return [
            _find_spans(candidate, false_discovery_rate) if candidate else []
            for candidate in _prefilter_texts(texts)
        ]

    return apply_text_udf(find_spans_in_chunk, _SPANS_TYPE, text)


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each secret in `text` with `PLACEHOLDER`, and update `n_chars` if that column exists.

    All rows and columns are preserved, and rows without secrets are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> list[str | None]:
        return [
            candidate
            and _redact_text(candidate, _find_spans(candidate, false_discovery_rate))
            for candidate in _prefilter_texts(texts)
        ]

    # The UDF returns null for unchanged texts, so only redacted ones are serialized back from Python.
    redacted_text = apply_text_udf(redact_chunk, pa.string(), "text")
    updates = {"text": redacted_text, "n_chars": F.length(redacted_text)}
    return docs.withColumns(
        {
            name: F.coalesce(new_value, name)
            for name, new_value in updates.items()
            if name in docs.columns
        }
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts that may contain a secret, with None in place of the others."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_REGEX).to_pylist()
    return [
        texts[row].as_py() if is_candidate else None
        for row, is_candidate in enumerate(candidate_mask)
    ]


def _find_spans(text: str, false_discovery_rate: float) -> list[Span]:
    pattern_spans = [
        Span(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    candidate_keys = {
        match.span(): match[1]
        for token in _TOKEN_RE.finditer(text)
        for pattern in _KEY_PATTERNS
        for match in pattern.finditer(text, *token.span())
    }
    candidate_spans = [
        Span("random", start, end, start, *assess_randomness(key))
        for (start, end), key in candidate_keys.items()
    ]
    random_mask = benjamini_hochberg(
        [span.p_value for span in candidate_spans], false_discovery_rate
    )
    spans = pattern_spans + _merged(
        [
            span
            for span, is_random in zip(candidate_spans, random_mask, strict=True)
            if is_random
        ]
    )
    return sorted(spans, key=lambda span: span.start)


def _merged(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the encoding and p-value of the earliest one (the longest on ties)."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _redact_text(text: str, spans: list[Span]) -> str | None:
    """Replace each group of overlapping secrets with one placeholder. Return None if there are no secrets."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= position:
            parts += [text[position : span.value_start], PLACEHOLDER]
        position = max(position, span.end)
    return "".join([*parts, text[position:]]) if spans else None
