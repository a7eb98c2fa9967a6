import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martlet.llm.decontamination import (
    measure_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from martlet.llm.jobs import benchmark_decontamination
from tests.helpers import make_df, tuples
from tests.llm.corpus_helpers import (
    assert_conflicting_columns_preserved,
    documents,
    read_source_rows,
    plain_words,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_ngram_search(texts, items, ngram_size):
    """Yield ``(doc_id, n_words, hit positions, item ids)`` using a brute-force n-gram search."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(str(item_id))
    for doc_id, text in sorted(texts):
        words = plain_words(text)
        hits = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), sorted(hits), sorted(item_ids)


def random_texts(seed, count, lengths):
    rng = random.Random(seed)
    words = ["a ", "A, ", "b_", "c\n", "é ", "É-", "7 ", "😀 "]
    return [
        (n, "".join(rng.choices(words, k=rng.choice(lengths)))) for n in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4000])
def test_hits_match_reference_with_single_or_multiple_broadcast_blocks(
    spark, broadcast_bytes
):
    texts = [*random_texts(1, 200, range(40)), (200, None)]
    items = [*random_texts(2, 25, [0, 2, 3, 4, 9]), (25, None), (100, "😀")]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items + items[:5])
    result_df = measure_contamination(
        documents(spark, texts), benchmark, 4, broadcast_bytes
    )
    rows = sorted(result_df.collect())
    positions = [
        [pos for span in row.hit_spans for pos in range(*span)] for row in rows
    ]
    assert [
        (row.doc_id, row.n_words, hits, row.item_ids)
        for row, hits in zip(rows, positions)
    ] == list(reference_ngram_search(texts, items, 4))
    assert [row.n_hit for row in rows] == list(map(len, positions))


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") % 2
    )
    texts = random_texts(3, 50, [12])
    items = random_texts(4, 10, [3])
    result_df = measure_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = [
        (doc_id, len(hits))
        for doc_id, _, hits, _ in reference_ngram_search(texts, items, 10)
    ]
    assert tuples(result_df, "doc_id", "n_hit") == expected


def test_removes_contaminated_spans_or_documents(spark):
    filler = "Some filler, " * 100_000
    rows = [
        (1, "> Well: What IS six times\nseven? Easy."),
        (1, "what is six"),
        (2, None),
    ]
    rows += [
        *[(None, "what is six times seven")] * 2,
        (3, f"{filler}what is six times seven"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, [(None, "What is six times seven?")])
    )

    cleaned_df = remove_contaminated_spans(docs, benchmark)
    filtered_df = drop_contaminated(docs, benchmark)
    assert tuples(cleaned_df, "doc_id", "text", "n_chars") == [
        *[(None, "", 0)] * 2,
        (1, "> Well: Easy.", 13),
        (1, "what is six", 11),
        (2, None, None),
        (3, filler, len(filler)),
    ]
    assert tuples(filtered_df, "doc_id", "text") == rows[1:3]
    assert cleaned_df.dtypes == filtered_df.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(filtered_df)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    with pytest.raises(ValueError, match="broadcast_bytes"):
        drop_contaminated(docs, benchmark, broadcast_bytes=100)


def test_report_matches_reference(spark, sample_dir):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in read_source_rows(sample_dir, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_source_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in reference_ngram_search(texts, items, 10)
    ]
    assert (
        tuples(benchmark_decontamination(spark, sample_dir).drop("hit_spans"))
        == expected
    )
    assert any(row[-1] for row in expected)
