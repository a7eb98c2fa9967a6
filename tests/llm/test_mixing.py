import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from martlet.llm.corpus import document_key
from martlet.llm.jobs import source_mixing
from martlet.llm.mixing import mix_sources, build_mixing_plan
from tests.helpers import tuples
from tests.llm.corpus_helpers import (
    assert_conflicting_columns_preserved,
    documents,
    read_source_rows,
    split_on_whitespace,
    with_conflicting_columns,
)


def reference_targets(sizes, max_copies=3):
    """Assign weights 1, 2, 3 round-robin, then cap targets and redistribute until all fit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * scale > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = max_copies * sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_targets(sizes)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / row.source_size if row.size else 0
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    plan_rows = source_mixing(spark, sample_dir).collect()
    docs = read_source_rows(sample_dir, "documents")
    sizes = [(doc["doc_id"], len(split_on_whitespace(doc["text"]))) for doc in docs]
    assert sorted((row.doc_id, row.size) for row in plan_rows) == sorted(sizes)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
    assert_meets_targets(plan_rows, 0.02)


def test_small_sources_are_capped_and_mix_is_independent_of_partitioning(spark):
    counts = {"a": 900, "B": 3, "é": 80, "😀": 150, "\uffff": 200, "": 40, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * (5 + n * 7 % 90), "en", source) for n, source in enumerate(sources)
    ]
    rows += [(None, "w w", "en", "a"), (-1, None, "en", "blank"), (-2, " ", "en", "B")]
    docs = documents(spark, rows + [rows[0]] * 3)
    plan_df = build_mixing_plan(docs, (1, 2, 3))
    assert_meets_targets(plan_df.collect(), 0.01)
    assert plan_df.count() == docs.count()
    assert tuples(build_mixing_plan(docs.repartition(5), (1, 2, 3))) == tuples(plan_df)
    assert tuples(build_mixing_plan(docs, (1, 2, 3), seed=1)) != tuples(plan_df)


def test_counts_all_words_in_long_text(spark):
    plan_df = build_mixing_plan(documents(spark, [(1, "w " * 300_000)]), [1])
    assert tuples(plan_df, "size", "copies") == [(300_000, 1)]


def test_selects_fixed_size_sample_with_smallest_pareto_ranks(spark):
    docs = documents(spark, [(n, "w w") for n in range(6000)])
    priority = 1 + col("doc_id") % 3
    plan_df = build_mixing_plan(docs, {"web": 1}, budget=1.4, priority=priority)
    sampled_ids = {row.doc_id for row in plan_df.filter("copies = 2").collect()}

    ranks = {}
    hashes_df = docs.select("doc_id", xxhash64(lit(0), document_key("source")))
    for doc_id, hash_value in hashes_df.collect():
        uniform = hash_value % 2**64 / 2**64
        inclusion_prob = 0.2 * (1 + doc_id % 3)
        ranks[doc_id] = (
            uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))
        )
    assert sampled_ids == set(sorted(ranks, key=ranks.get)[:2400])
    sampling_rates = [
        sum(doc_id % 3 == level for doc_id in sampled_ids) / 2000 for level in range(3)
    ]
    assert sampling_rates == pytest.approx([0.2, 0.4, 0.6], abs=0.03)


def test_mix_emits_one_full_row_per_copy(spark):
    rows = [(1, "a b", "en", "x"), (1, "a b", "en", "x"), (None, "c d", None, None)]
    rows += [(1, "e f g h i j", "en", "unlisted"), (4, None, "en", "x")]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(
        docs.withColumn("copy", docs.text), {"x": 2, None: 1, "absent": 5}
    )
    copies = defaultdict(list)
    for text, copy in tuples(mixed_df, "text", "copy"):
        copies[text].append(copy)
    assert copies == {"a b": [1, 1, 2, 2], "c d": [1, 2]}
    assert_conflicting_columns_preserved(mixed_df)
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs, [-1])
