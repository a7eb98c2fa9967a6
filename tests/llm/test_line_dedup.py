import random
from collections import Counter

import pytest

from martlet.llm.jobs import line_dedup
from martlet.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.helpers import tuples
from tests.llm.corpus_helpers import (
    assert_conflicting_columns_preserved,
    documents,
    read_source_rows,
    with_conflicting_columns,
)


def reference_dedup(texts, width=3):
    """Yield ``(doc_id, text, n_chars, n_lines, n_removed_lines)``, deduplicating sequentially."""
    seen = set()
    for doc_id, text in sorted(texts):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(*(non_blank_indices[shift:] for shift in range(width))):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, deduped_text, len(deduped_text), len(lines), len(removed)


def report(df):
    return tuples(df, "doc_id", "text", "n_chars", "n_lines", "n_removed_lines")


@pytest.mark.parametrize("width", [1, 3])
def test_random_corpora_match_reference(spark, width):
    rng = random.Random(width)
    lines = [*"abcdefgh", " a", "b\r", "", "\t"]
    texts = [
        (-n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(300)
    ]
    assert report(dedup_lines(documents(spark, texts), width)) == list(
        reference_dedup(texts, width)
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_source_rows(sample_dir, "documents")
    ]
    assert report(line_dedup(spark, sample_dir)) == list(reference_dedup(texts))


def test_deduplicates_long_text_in_linear_time(spark):
    passage = "\n".join(map(str, range(100_000)))
    deduped_df = dedup_lines(documents(spark, [(1, f"{passage}\n{passage}")]))
    assert report(deduped_df) == [(1, passage, len(passage), 200_000, 100_000)]


def test_handles_edge_case_rows_and_fully_duplicated_documents(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\n"), (None, "a\nb\nc\nd")]
    rows += [(3, None), (4, ""), (5, "a\nb"), (5, "x\na\nb\nc\ny")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [*rows[:2], (None, "d"), *rows[4:7], (5, "x\ny")]
    assert Counter(tuples(deduped_df, "doc_id", "text")) == Counter(expected)
    assert_conflicting_columns_preserved(deduped_df)
    report_rows = report(
        dedup_lines(docs.withColumn("n_lines", docs.text)).filter("doc_id IN (2, 3)")
    )
    assert report_rows == [(2, "", 0, 4, 3), (3, None, None, 0, 0)]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    texts = [
        (n, f"own {n}\n" + ("a\nb\nc" if n % 3 == 0 else f"{n}\nb\nc"))
        for n in range(3000)
    ]
    report_rows = report(dedup_lines(documents(spark, texts)))
    assert report_rows == list(reference_dedup(texts))
    assert [row[0] for row in report_rows if "a\nb\nc" in row[1]] == [0]
