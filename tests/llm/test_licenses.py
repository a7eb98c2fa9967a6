import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm.jobs import BASE_PHRASES, license_scan
from martlet.llm.license_texts import TEMPLATES
from martlet.llm.licenses import scan_licenses
from martlet.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import index_by_key, tuples
from tests.llm.corpus_helpers import (
    assert_conflicting_columns_preserved,
    documents,
    write_corpus_tables,
    read_source_rows,
    plain_words,
    prose,
    with_conflicting_columns,
)

STRINGS = st.text("abc", max_size=12)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(STRINGS, max_size=4), st.text("abcd", max_size=20), st.integers(1, 4))
def test_suffix_automaton_matches_brute_force_search(sequences, query, min_length):
    automaton = SuffixAutomaton(sequences)
    expected_lengths = [
        max(n for n in range(end + 1) if query[end - n : end] in " ".join(sequences))
        for end in range(1, len(query) + 1)
    ]
    assert [
        length for length, _ in automaton.matching_statistics(query)
    ] == expected_lengths

    def common_prefix_length(left, right):
        return next(
            (n for n, (a, b) in enumerate(zip(left + "$", right + "#")) if a != b)
        )

    maximal_matches = [
        (start, length, sequence_index, offset)
        for sequence_index, sequence in enumerate(sequences)
        for start in range(len(query))
        for offset in range(len(sequence))
        if not (start and offset and query[start - 1] == sequence[offset - 1])
        and (length := common_prefix_length(query[start:], sequence[offset:]))
        >= min_length
    ]
    assert sorted(automaton.long_matches(query, min_length)) == sorted(maximal_matches)


def test_each_template_matches_only_its_own_label(spark):
    cases = [(label, text) for label, texts in TEMPLATES.items() for text in texts]
    rows = [
        (n, f"{prose(n, 7)} {text.upper()} {prose(n, 9)}")
        for n, (_, text) in enumerate(cases)
    ]
    rows_by_id = index_by_key(scan_licenses(documents(spark, rows)), "doc_id")
    for doc_id, (label, text) in enumerate(cases):
        findings = rows_by_id[doc_id].licenses
        assert {finding.label for finding in findings} == {label}
        assert (7, 7 + len(plain_words(text)), 1.0) in [
            finding[2:] for finding in findings
        ]


def test_chains_matches_across_edits_only_in_template_order(spark):
    words = plain_words(TEMPLATES["mit"][1])
    edited = [*words[:20], "our", "fine", "tool", *words[22:50], *words[53:]]
    texts = [
        edited,
        edited * 2,
        words[40:] + words[:40],
        words[:40] + ["filler"] * 30 + words[40:],
        words[:30],
    ]
    result_df = scan_licenses(documents(spark, list(enumerate(map(" ".join, texts)))))
    n_words = len(edited)
    coverage = (len(words) - 5) / len(words)
    first_match = ("mit", 1, 0, n_words, coverage)
    second_match = ("mit", 1, n_words, 2 * n_words, coverage)
    expected = [[first_match], [first_match, second_match], [], [], []]
    assert [
        findings for _, findings in tuples(result_df, "doc_id", "licenses")
    ] == expected


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "keep it"),
        (4, "private"),
        *[(None, "Keep it, private")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(1)
    result_df = scan_licenses(
        docs.withColumn("N_WORDS", docs.text), {"own": ["keep it private"]}
    )
    expected = [
        *[(None, 3, ["own"])] * 2,
        (1, 0, []),
        (2, 0, []),
        (3, 2, []),
        (4, 1, []),
    ]
    assert tuples(result_df, "doc_id", "n_words", "licenses.label") == expected
    assert_conflicting_columns_preserved(result_df)
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(docs, {"own": ["too short"]})


def test_report_counts_all_base_phrase_occurrences(spark, sample_dir, tmp_path):
    texts = [doc["text"] for doc in read_source_rows(sample_dir, "documents")] + [
        None,
        "cc by cc-BY_nc cc by nc\u00a0cc by ncé",
        "under the MIT License under the Apache License, Version 2.0; Apache License version 20",
        TEMPLATES["apache-2"][1],
        "of the to " * 200_000 + "cc by nc",
    ]
    source_dir = write_corpus_tables(tmp_path, documents=list(enumerate(texts)))
    report = index_by_key(license_scan(spark, source_dir), "doc_id")
    phrases = {label: plain_words(phrase) for label, phrase in BASE_PHRASES.items()}
    for doc_id, words in enumerate(map(plain_words, texts)):
        occurrences = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        row = report[doc_id]
        labels = sorted(set(occurrences.values()))
        position_bounds = min(occurrences, default=None), max(occurrences, default=None)
        assert row[1:6] == (
            len(words),
            len(occurrences),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
