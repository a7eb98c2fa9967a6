"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm.disguises import PREFILTER_PATTERN, NormalisedText
from martlet.llm.jobs import personal_data_scan
from martlet.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tests.helpers import index_by_key, tuples
from tests.llm.corpus_helpers import (
    assert_conflicting_columns_preserved,
    documents,
    read_source_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab1209.@-+ ()_\n",
    *"4111111111111111 10.0.0.1 256 +4930123456 x@y.org é 😀 о \u200b ４ ﬁ".split(" "),
    *[" at ", " dot ", "[at]", "(dot)", "one ", "two", "plus ", "com", "FÜNF "],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def reference_spans(text):
    """Return ``(kind, start, end)`` for each unobfuscated identifier, using standard regexes."""

    def is_luhn_valid(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda m, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m, d: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m, d: 12 <= len(d) <= 19 and is_luhn_valid(d),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(TEXTS)
def test_unobfuscated_spans_match_reference(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    if spans:
        assert pc.match_substring_regex(
            pa.scalar(text), PREFILTER_PATTERN, ignore_case=True
        ).as_py()


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_normalised_characters_map_to_source_offsets_in_order(text):
    normalised = NormalisedText(text)
    source_spans = [
        normalised.source_span(pos, pos + 1) for pos in range(len(normalised.text))
    ]
    assert source_spans == sorted(source_spans)
    for character, (start, end) in zip(normalised.text, source_spans):
        assert 0 <= start < end <= len(text)
        assert (
            text[start:end] == character or end - start > 1 or not text[start].isascii()
        )


@pytest.mark.parametrize(
    ("disguised", "kind", "value"),
    [
        ("jane [at] example [dot] org", "email", "jane@example.org"),
        ("jane(AT)mail.example(.)org", "email", "jane@mail.example.org"),
        ("jane dot doe at example dot com", "email", "jane.doe@example.com"),
        ("jane @ example.com", "email", "jane@example.com"),
        ("jаnе＠ехаmple.org", "email", "jane@example.org"),
        ("ﬁona\u200b@\u200bexample.org", "email", "fiona@example.org"),
        ("one nine two dot zero dot two dot four four", "ip", "192.0.2.44"),
        ("192[.]0[.]2[.]44", "ip", "192.0.2.44"),
        ("４１１１ 1111 one one one one ١١١١", "card", "4111 1111 1111 1111"),
        ("plus vier neun drei null fünf fünf fünf null eins", "phone", "+493055501"),
        ("+1 (202) five55-0143", "phone", "+1 (202) 555-0143"),
    ],
)
def test_detects_obfuscated_identifier_at_source_offsets(disguised, kind, value):
    text = f"😀 ﬁrst\u00ad, write: {disguised} – thanks"
    matches = [
        (s.kind, text[s.start : s.end], s.value)
        for s in find_spans(text)
        if s.disguised
    ]
    assert matches == [(kind, disguised, value)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com or at the dot product.",
        "One or two, maybe three: someone often weighs nine.",
        "Привет, как дела? Un deux trois, soleil.",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_digit_word_is_not_merged_with_adjacent_number():
    assert [span.disguised for span in find_spans("zero 4111111111111111")] == [False]


def test_scans_adversarial_inputs_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "1",
        "a",
        "@",
        "1.",
        "1 ",
        "+1 ",
        "a.",
        " at a",
        "one ",
        "a@a",
        "[",
        " dot ",
    ):
        find_spans(fragment * 40_000 + "x")
    assert time.process_time() - start_time < 20


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = "word " * 400_000 + "a@b.org"
    rows = [(1, None), (2, ""), (3, "x jоe@example.org, 10.0.0.1"), (None, long_text)]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[2]]))
    result_df = find_personal_data(docs.withColumn("personal_data", docs.doc_id))
    assert tuples(result_df.selectExpr("doc_id", "personal_data.start")) == [
        (None, [2_000_000]),
        (1, []),
        (2, []),
        *[(3, [2, 4, 19])] * 2,
    ]
    assert_conflicting_columns_preserved(result_df)
    redacted = tuples(
        redact_personal_data(docs).filter("doc_id > 0"), "text", "n_chars"
    )
    assert redacted == [(None, None), ("", 0), *[("x <EMAIL>, <IP>", 15)] * 2]


def test_report_matches_reference(spark, sample_dir):
    report = index_by_key(personal_data_scan(spark, sample_dir), "doc_id")
    for doc in read_source_rows(sample_dir, "documents"):
        spans, row = reference_spans(doc["text"]), report.pop(doc["doc_id"])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialised,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            serialised.count(f"{kind}:") for kind in PII_KINDS
        ]
    assert not report
