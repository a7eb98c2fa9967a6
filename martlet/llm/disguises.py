"""Transducers that normalise obfuscated addresses and numbers while tracking source offsets.

A transducer reads a text and yields ``(start, end, replacement)`` edits from left to right.
``NormalisedText`` chains them and maps any span of the output back to its span in the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from operator import attrgetter
from typing import NamedTuple

Edit = tuple[int, int, str]

# Letters and punctuation that resemble ASCII but that Unicode normalisation does not map to it.
HOMOGLYPH_MAP = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy")),  # Cyrillic
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αικορυν", "aikopuv")),  # Greek
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}
# Zero to nine in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# A bare "at" is a common word, so it is treated as "@" only before a domain with one of these TLDs.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|nl|ch|ca|au|br|ru|cn|jp"
)

_NON_LATIN = r"[^\x00-\x7F\xC0-\xFF]"
_AT = r"[\[({<] ?(?:at|arobase|arroba|@) ?[\])}>]"
_DOT = r"(?:[\[({<] ?(?:dot|punkt|point|punto|\.) ?[\])}>]| (?:dot|punkt|punto) )"
_DOMAIN = rf"(?:[a-z0-9-]{{1,63}}(?:\.| ?{_DOT} ?)){{1,8}}(?:{TOP_LEVEL_DOMAINS})\b"
_DIGIT_NAME = f"(?:{'|'.join(sorted(DIGIT_BY_NAME, key=len, reverse=True))})"
_DIGIT_SEPARATOR = r"[ ,.()-]{0,3}"

# Applied case-insensitively, this matches any text containing a plain or obfuscated identifier.
PREFILTER_PATTERN = (
    rf"[0-9@]|(?-i:{_NON_LATIN})|{_AT}|{_DOT}|(?:{_DIGIT_NAME}{_DIGIT_SEPARATOR}){{4}}"
)

_NON_LATIN_CHARACTER = re.compile(_NON_LATIN)
_OBFUSCATED_SEPARATOR = re.compile(
    rf"(?=[ \[({{<])(?:(?P<at> ?{_AT} ?| @ (?={_DOMAIN})"
    rf"| at (?={_DOMAIN})(?=[a-z0-9.-]{{1,253}} ?{_DOT}))| ?{_DOT} ?)",
    re.IGNORECASE,
)
_DIGIT_SEQUENCE = re.compile(
    rf"\b(?P<plus>plus )?(?P<body>(?:{_DIGIT_NAME}|[0-9])(?:{_DIGIT_SEPARATOR}(?:{_DIGIT_NAME}|[0-9]))+)\b",
    re.IGNORECASE,
)
_SPELLED_DIGIT = re.compile(
    rf"({_DIGIT_NAME})(?:[ ,-]{{1,2}}(?={_DIGIT_NAME}))?", re.IGNORECASE
)


def homoglyphs(text: str) -> Iterator[Edit]:
    """Map homoglyphs, non-ASCII digits and full-width forms to ASCII; drop format characters."""
    for match in _NON_LATIN_CHARACTER.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(int(character))
        else:
            replacement = HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement


def separators(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)`` and variants with ``@`` and ``.``, removing adjacent spaces."""
    for match in _OBFUSCATED_SEPARATOR.finditer(text):
        yield *match.span(), "@" if match["at"] else "."


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert digit words in a number to digits. A lone word at either end is treated as prose."""
    for number in _DIGIT_SEQUENCE.finditer(text):
        start, end = number.span("body")
        matches = list(_SPELLED_DIGIT.finditer(text, start, end))
        if len(matches) == 1 and (
            matches[0].start() == start or matches[0].end() == end
        ):
            continue
        if number["plus"] and matches:
            yield *number.span("plus"), "+"
        for match in matches:
            yield *match.span(), DIGIT_BY_NAME.get(match[1].lower(), match[0])


TRANSDUCERS = (homoglyphs, separators, spelled_digits)


class _OffsetMapping(NamedTuple):
    """The span of a replacement in a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class NormalisedText:
    """The source ``text`` after all transducers. Offset tracking uses memory only per edit."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._stages = [
            self._apply(transducer(self.text)) for transducer in TRANSDUCERS
        ]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``text[start:end]`` back to its span in the source."""
        for mappings in reversed(self._stages):
            start = _source_range(mappings, start)[0]
            end = _source_range(mappings, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> list[_OffsetMapping]:
        parts, mappings = [], [_OffsetMapping(0, 0, 0, 0)]
        for start, end, replacement in edits:
            previous = mappings[-1]
            parts += self.text[previous.source_end : start], replacement
            out_start = previous.end + start - previous.source_end
            mappings.append(
                _OffsetMapping(out_start, out_start + len(replacement), start, end)
            )
        self.text = "".join([*parts, self.text[mappings[-1].source_end :]])
        return mappings


def _source_range(mappings: list[_OffsetMapping], position: int) -> tuple[int, int]:
    """Return the input range that produced the character at ``position`` in the output."""
    mapping = mappings[bisect_right(mappings, position, key=attrgetter("start")) - 1]
    if position < mapping.end:
        return mapping.source_start, mapping.source_end
    source_position = mapping.source_end + position - mapping.end
    return source_position, source_position + 1
