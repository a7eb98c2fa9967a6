import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm import hamming_join
from martlet.llm.hamming_join import find_close_pairs, hamming_links
from martlet.llm.jobs import simhash_dedup
from martlet.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from tests.helpers import make_df, tuples
from tests.llm.corpus_helpers import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    write_corpus_tables,
    prose,
    split_on_whitespace,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_similar_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_values(seed, count, flippable_bits):
    """Generate unsigned values around a few centers by randomly flipping some of ``flippable_bits``."""
    rng = random.Random(seed)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(flippable_bits, rng.randrange(7)) for _ in range(count))
    return sorted(
        {rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abAÉé \t\n\x1c\u00a0😀", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_fingerprint_uses_all_shingles_of_long_text():
    text = "a b c d " * 20_000 + "x " * 90_000
    assert fingerprint(text.encode()) == fingerprint(b"x x x")


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once(budget, monkeypatch):
    monkeypatch.setattr(hamming_join, "_PAIRS_AT_ONCE", 500)
    values = make_clustered_values(budget, 400, range(0, 64, 3))
    fingerprints = np.array(values, np.uint64)
    close_pairs = [
        (a, b) for a, b in reference_similar_pairs(values, budget) if a >> 60 == b >> 60
    ]

    def collect_pairs(left, right):
        batches = find_close_pairs(left, right, 4, budget)
        return sorted(
            p for i, j in batches for p in zip(left[i].tolist(), right[j].tolist())
        )

    assert collect_pairs(fingerprints, fingerprints) == [
        (a, b) for a, b in close_pairs if a < b
    ]
    left_values = set(values[::2])
    cross_pairs = [
        (a, b) for a, b in close_pairs if a in left_values and b not in left_values
    ]
    assert collect_pairs(fingerprints[::2], fingerprints[1::2]) == cross_pairs


@pytest.mark.parametrize(("budget", "task_rows"), [(2, 10_000), (3, 10_000), (2, 90)])
def test_hamming_links_match_brute_force_components_with_bounded_task_size(
    spark, monkeypatch, budget, task_rows
):
    original_task_links = hamming_join._task_links

    def task_links_with_row_limit(task, *args):
        if task.num_rows > task_rows:
            raise MemoryError("a task got too many fingerprints")
        return original_task_links(task, *args)

    monkeypatch.setattr(hamming_join, "_task_links", task_links_with_row_limit)
    unsigned = {
        *make_clustered_values(1, 600, range(30)),
        *make_clustered_values(2, 200, range(64)),
    }
    values = [value - (value >> 63 << 64) for value in unsigned]
    df = make_df(spark, "fingerprint long", [(value,) for value in values])
    expected = connected_components(values, reference_similar_pairs(values, budget))
    assert (
        connected_components(values, hamming_links(df, budget, task_rows).collect())
        == expected
    )
    assert 10 < len(set(expected.values())) < len(values) - 100


def test_simhash_dedup_report_matches_brute_force(spark, tmp_path):
    texts = [None, "", " \n", "one", "ONE", "one two", *map(prose, range(30))]
    words = prose(99, 1500).split()
    for step in range(60):
        words[step * 20] = f"edit{step}"
        texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    components = connected_components(
        fingerprints, reference_similar_pairs(fingerprints, 2)
    )
    expected = [
        (
            n,
            f"{fp:016x}",
            min(
                m
                for m, other_fp in enumerate(fingerprints)
                if other_fp in components[fp]
            ),
        )
        for n, fp in enumerate(fingerprints)
    ]
    assert max((a ^ b).bit_count() for a in fingerprints for b in components[a]) > 2
    source_dir = write_corpus_tables(tmp_path, documents=list(enumerate(texts))[::-1])
    assert tuples(simhash_dedup(spark, source_dir)) == expected


def test_duplicates_in_large_group_share_component_id(spark):
    rows = [(n, prose(0 if n % 3 == 0 else n, 30)) for n in range(3000)]
    groups = simhash_groups(documents(spark, rows))
    expected = [(n, 0 if n % 3 == 0 else n) for n in range(3000)]
    assert tuples(groups, "doc_id", "component_id") == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = prose(1, 5000)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (5, text_a),
        (2, f"{text_a} more"),
        (None, text_a),
        (7, text_b),
        (7, text_b, "de"),
        (7, text_b.upper()),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (8, ""), (2, prose(4))]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert tuples(deduplicated_df, "doc_id") == [(None,), (2,), (2,), (7,), (8,)]
    assert_conflicting_columns_preserved(deduplicated_df)
