"""Find and redact email addresses, IP addresses, card and phone numbers, plain or obfuscated.

Identifiers are detected in the original text, and again after the transducers in ``disguises`` have
normalised it. Spans from the second pass are mapped back to offsets in the original. Each text is
scanned in full, in linear time and without a shuffle.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from martlet.llm.batches import map_texts
from martlet.llm.corpus import refresh_n_chars
from martlet.llm.disguises import PREFILTER_PATTERN, NormalisedText

PII_KINDS = ("email", "ip", "card", "phone")

# Identifier patterns. An email address is matched outwards from its "@".
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """An identifier at code points ``start`` to ``end`` (exclusive), and its plain ``value``."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace column ``personal_data``: the text's ``Span`` list, sorted by start and kind.

    Spans of different kinds may overlap, and an obfuscated span may contain a plain one. A null or
    empty text has no spans. Rows are processed independently, so duplicate rows and null ids need
    no special handling.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts), pa.list_(_ARROW_SPAN_TYPE))

    return docs.withColumn("personal_data", map_texts(detect_batch, _SPANS_SCHEMA))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each identifier with a placeholder such as ``<EMAIL>``. A null text stays null.

    Overlapping spans are merged and take the placeholder of the first.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), _scan_texts(texts)), pa.string()
        )

    redacted_text = when(isnotnull("text"), map_texts(redact_batch, "string"))
    return refresh_n_chars(docs.withColumn("text", redacted_text))


def find_spans(text: str) -> list[Span]:
    """Return the identifiers in ``text``, including those only detectable after normalisation."""
    spans = {
        key: Span(*key, text[key[1] : key[2]], False)
        for key in _detect_identifiers(text)
    }
    normalised = NormalisedText(text)
    if normalised.text != text:
        for kind, start, end in _detect_identifiers(normalised.text):
            key = (kind, *normalised.source_span(start, end))
            spans.setdefault(key, Span(*key, normalised.text[start:end], True))
    return sorted(
        spans.values(),
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(
        texts, PREFILTER_PATTERN, ignore_case=True
    ).to_pylist()
    return [
        find_spans(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    ]


def _detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = match.start()
        if start < match.start():
            min_start = match.end()
            yield "email", start, match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
