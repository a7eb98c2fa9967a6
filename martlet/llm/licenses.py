"""Detect licence names and notices in documents, including edited or reflowed copies.

The tokenized templates are compiled into one suffix automaton that is shipped with each task.
Streaming a text through it yields matching statistics, from which the long matches are derived.
Matches that appear in the same order in both the text and a template are chained, and a chain that
covers enough of its template is reported as a finding. No shuffle is required.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from martlet.llm.batches import (
    map_texts,
    find_true_runs,
    split_words,
    window_coverage_mask,
)
from martlet.llm.corpus import unpack_doc
from martlet.llm.license_texts import TEMPLATES
from martlet.llm.suffix_automaton import Match, SuffixAutomaton

MIN_MATCH_WORDS = 3
# Maximum gap between consecutive matches in a chain, in either the text or the template.
MAX_GAP_WORDS = 20
# Shorter templates are treated as licence names and must match exactly, since every word matters.
NOTICE_WORDS = 20

_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SCAN_SCHEMA = """
    n_words long,
    licenses array<struct<label: string, template: long, start: long, end: long, coverage: double>>
"""
_ARROW_FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace ``n_words`` and ``licenses``, an array of findings ordered by position.

    Each finding has the ``label``, the ``template`` index within that label, the word offsets
    ``start`` and ``end`` (zero-based, end-exclusive) and the ``coverage`` of the template. When
    notices overlap, the one with the most matched words is kept; licence names are always reported.

    A null or empty text has no words and no findings. Rows are processed independently, so
    duplicate rows and null ids need no special handling.
    """
    scan = map_texts(_LicenseScanner(templates, min_coverage).scan, _SCAN_SCHEMA)
    rows = docs.select(struct("*").alias("doc"), scan.alias("scan"))
    return unpack_doc(rows, n_words=col("scan.n_words"), licenses=col("scan.licenses"))


class _LicenseScanner:
    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_coverage: float
    ) -> None:
        self._min_coverage = min_coverage
        self._names = [
            (label, i) for label, texts in templates.items() for i in range(len(texts))
        ]
        texts = (templates[label][index] for label, index in self._names)
        sequences = [
            text.encode().translate(_NORMALISATION_TABLE).split() for text in texts
        ]
        self._lengths = [len(sequence) for sequence in sequences]
        if min(self._lengths, default=0) < MIN_MATCH_WORDS:
            raise ValueError(f"give templates of at least {MIN_MATCH_WORDS} words")
        self._vocabulary = sorted({word for sequence in sequences for word in sequence})
        self._automaton = SuffixAutomaton(sequences)

    def scan(self, texts: pa.Array) -> pa.Array:
        normalised = [
            text.translate(_NORMALISATION_TABLE)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        words, row_ids = split_words(pa.array(normalised, pa.large_string()))
        words = words.cast(pa.large_binary())
        row_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))

        matches: list[list[Match]] = [[] for _ in normalised]
        for start, end in self._known_stretches(words, row_ids):
            offset = int(start - row_offsets[row_ids[start]])
            hits = self._automaton.long_matches(
                words[start:end].to_pylist(), MIN_MATCH_WORDS
            )
            matches[row_ids[start]] += (
                match._replace(start=offset + match.start) for match in hits
            )
        findings = pa.array(map(self._findings, matches), pa.list_(_ARROW_FINDING_TYPE))
        return pa.StructArray.from_arrays(
            [np.diff(row_offsets), findings], ["n_words", "licenses"]
        )

    def _known_stretches(
        self, words: pa.Array, row_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate spans for long matches; out-of-vocabulary words reset the automaton."""
        is_known = pc.is_in(words, pa.array(self._vocabulary, pa.large_binary()))
        is_unknown = ~is_known.to_numpy(zero_copy_only=False)
        can_start_match = ~window_coverage_mask(is_unknown[::-1], MIN_MATCH_WORDS)[::-1]
        for start, end in zip(
            *find_true_runs(window_coverage_mask(can_start_match, MIN_MATCH_WORDS))
        ):
            boundaries = [
                start,
                *(start + 1 + np.flatnonzero(np.diff(row_ids[start:end]))),
                end,
            ]
            yield from zip(boundaries, boundaries[1:])

    def _findings(self, matches: list[Match]) -> list[tuple[str, int, int, int, float]]:
        names, notices = [], []
        matches.sort(key=lambda match: (match.sequence, match.start, match.offset))
        for template_id, group in groupby(matches, lambda match: match.sequence):
            size = self._lengths[template_id]
            if size < NOTICE_WORDS:
                exact_starts = (match.start for match in group if match.length == size)
                names += (
                    (_MatchChain(size, start, start + size, size), template_id)
                    for start in exact_starts
                )
            else:
                min_words = self._min_coverage * size
                notices += (
                    (chain, template_id)
                    for chain in _chain_matches(group)
                    if chain.covered >= min_words
                )
        notices.sort(
            key=lambda notice: (-notice[0].covered, self._lengths[notice[1]], notice)
        )
        findings = [
            (
                *self._names[template_id],
                chain.start,
                chain.end,
                chain.covered / self._lengths[template_id],
            )
            for chain, template_id in [*names, *_select_disjoint_chains(notices)]
        ]
        return sorted(findings, key=lambda finding: (finding[2:4], finding))


def _chain_matches(matches: Iterable[Match]) -> Iterator[_MatchChain]:
    """Yield the highest-coverage chain ending at each match.

    ``matches`` must belong to a single template and be sorted by start position.
    """
    active_chains: list[_MatchChain] = []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= MAX_GAP_WORDS
        ]
        ends = match.start + match.length, match.offset + match.length
        best = _MatchChain(match.length, match.start, *ends)
        for chain in active_chains:
            added_words = min(
                match.length, ends[0] - chain.end, ends[1] - chain.template_end
            )
            if added_words > 0 and match.offset - chain.template_end <= MAX_GAP_WORDS:
                best = max(
                    best, _MatchChain(chain.covered + added_words, chain.start, *ends)
                )
        active_chains.append(best)
        yield best


def _select_disjoint_chains(
    ranked: list[tuple[_MatchChain, int]],
) -> Iterator[tuple[_MatchChain, int]]:
    """Greedily select non-overlapping chains in rank order."""
    used_positions: set[int] = set()
    for chain, template_id in ranked:
        if used_positions.isdisjoint(range(chain.start, chain.end)):
            used_positions.update(range(chain.start, chain.end))
            yield chain, template_id
