"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs twice: on the raw text, and on the text normalised by the transducers in `disguises`.
Spans from the second pass are mapped back to their source characters, so all offsets refer to the
stored text. Each text is processed independently, with no shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import with_arrow_column
from tallymill.llm.columns import text_or_empty
from tallymill.llm.disguises import Normalised, normalise

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents the search from restarting at each digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_NUMBER = re.compile(r"\+?[0-9](?:[ ().-]{0,2}[0-9])++")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match covering the half-open code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Set `pii_spans` to the `Span`s in the full `text`, sorted by start, then in `PII_TYPES` order.

    An empty or null text has no spans. Spans may overlap. Duplicate rows each get their own list,
    and empty input gives empty output.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_spans, texts.to_pylist()), _SPANS_ARROW_TYPE)

    return with_arrow_column(
        docs, "pii_spans", _SPANS_SCHEMA, detect_batch, text_or_empty()
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in `text` with a placeholder for its type, such as `[EMAIL]`.

    Overlapping spans are merged and take the type of the first. A null text becomes an empty
    string. No rows are added or dropped.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist()), pa.string())

    return with_arrow_column(docs, "text", "string", redact_batch, text_or_empty())


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in `text`, including those only detectable after normalisation."""
    normalised = normalise(text)
    spans = []
    for pii_type, detect in _DETECTORS.items():
        raw_spans = list(detect(text))
        spans += (Span(pii_type, start, end, False) for start, end in raw_spans)
        if normalised.text == text:
            continue
        for start, end in map(normalised.source_span, detect(normalised.text)):
            nearest_index = bisect_left(raw_spans, end, key=lambda span: span[1])
            if nearest_index == len(raw_spans) or raw_spans[nearest_index][0] > start:
                spans.append(Span(pii_type, start, end, True))
    if normalised.text != text:
        spans += _find_spelled_phone_numbers(text, normalised)
    return sorted(spans, key=lambda span: span.start)


def _find_spelled_phone_numbers(text: str, normalised: Normalised) -> Iterator[Span]:
    """Find spelled-out phone numbers. Unlike plain digits, these are distinctive without a leading +."""
    for match in _ANY_NUMBER.finditer(normalised.text):
        if 10 <= len(_extract_digits(match[0])) <= 13 and not (
            match[0][0] == "+" or _IP.match(match[0])
        ):
            start, end = normalised.source_span(match.span())
            if any(map(str.isalpha, text[start:end])):
                yield Span("phone", start, end, True)


def _redact(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Find email spans in linear time by matching the local part backwards from each @."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.match(text[min_start : domain.start()][::-1]):
            yield domain.start() - local_part.end(), domain.end()
        min_start = domain.end() if local_part else domain.start()


def _find_ip_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_spans(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 10 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# Each detector yields leftmost non-overlapping matches; a match that fails validation is not retried.
_DETECTORS = {
    "email": _find_email_spans,
    "ip": _find_ip_spans,
    "card": _find_card_spans,
    "phone": _find_phone_spans,
}
PII_TYPES = tuple(_DETECTORS)
