import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from martlet.llm import robust_covariance
from martlet.llm.jobs import quality_rules
from martlet.llm.quality_rules import assess_quality, drop_low_quality
from martlet.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from martlet.llm.text_statistics import text_counts
from tests.helpers import index_by_key, make_df, tuples
from tests.llm.corpus_helpers import (
    assert_conflicting_columns_preserved,
    documents,
    read_source_rows,
    prose,
    split_on_whitespace,
    with_conflicting_columns,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def table_row(seed):
    return prose(seed).replace(" ", "| ")


def test_text_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\x1c",
        "a b a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "", "a b", "c a b c", "a a a a", prose(2, 200_000)]
    counts_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", text_counts().alias("counts")
    )
    actual = tuples(counts_df, "doc_id", *(f"counts.{name}" for name in BASE_COUNTS))
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_mcd_is_robust_to_one_third_outliers(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(3)
    covariance = np.array([[400.0, 270], [270, 225]])
    inliers = rng.multivariate_normal([100, -50], covariance, 4000)
    outliers = rng.multivariate_normal([130, -110], 100 * np.eye(2), 2000)
    rows = [("mixed", vector) for vector in [*inliers.tolist(), *outliers.tolist()]]
    rows += [("mixed", [0.0, 0.0])] * 7000 + [("single", [1.0, 2.0])]
    vectors = make_df(spark, "group string, vector array<double>", rows)

    estimates = fit_mcd(vectors, 2)
    by_group = index_by_key(estimates, "group")
    whitening = np.array(by_group["mixed"].whitening)
    assert by_group["mixed"].center == pytest.approx([100, -50], abs=1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.08)
    assert by_group["single"][1:] == ([1, 2], [[1, 0], [0, 1]], 0)

    distance = squared_mahalanobis_distance(
        lit([130.0, -110.0]), col("center"), col("whitening")
    )
    expected = (
        (whitening @ (np.array([130, -110]) - by_group["mixed"].center)) ** 2
    ).sum()
    assert estimates.filter("group = 'mixed'").select(distance).first()[
        0
    ] == pytest.approx(expected)


def test_mcd_large_group_plan_matches_default_plan(spark, monkeypatch):
    points = np.random.default_rng(3).standard_t(3, (600, 2)).tolist()
    rows = [("ab"[n % 2], point) for n, point in enumerate(points)]
    vectors = make_df(spark, "group string, vector array<double>", rows)

    def fit_estimates():
        estimates = sorted(fit_mcd(vectors, 2).collect())
        return np.array([[row.center, *row.whitening] for row in estimates])

    baseline = fit_estimates()
    monkeypatch.setattr(robust_covariance, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(robust_covariance, "BLOCKS_PER_TASK", 0)
    assert baseline.shape == (2, 3, 2)
    assert fit_estimates() == pytest.approx(baseline)


def test_per_row_floors_override_covariance_floors(spark):
    rng = np.random.default_rng(5)
    vector = rng.normal(size=3)
    center = rng.normal(size=3)
    factor = rng.normal(size=(3, 3))
    scatter = factor @ factor.T
    whitening = np.linalg.inv(np.linalg.cholesky(scatter + np.eye(3)))
    columns = (lit(values.tolist()) for values in (vector, center, whitening))
    distance = squared_mahalanobis_distance(*columns, {0: lit(0.4), 2: lit(2.5)})
    inverse = np.linalg.inv(scatter + np.diag([0.4, 1, 2.5]) ** 2)
    expected = (vector - center) @ inverse @ (vector - center)
    assert spark.range(1).select(distance).first()[0] == pytest.approx(expected)


def test_chi_square_quantiles_approximate_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, rel=0.01)
    assert chi_square_quantile(0.999, 9) == pytest.approx(27.877, rel=0.01)


@pytest.fixture(scope="module")
def mixed_sources():
    """Return (row, should_keep) pairs. Tabular text is typical in one source and an outlier elsewhere."""
    cases = [((n, prose(n), "en", "web"), True) for n in range(150)]
    cases += [((200 + n, table_row(n), "en", "tables"), True) for n in range(60)]
    return cases + [
        ((300, table_row(300), "en", "web"), False),
        ((301, prose(301), "en", "tables"), False),
        ((302, prose(302).upper(), "en", None), False),
        ((303, f"{prose(303)} Call 0123 456789 & ask.", "en", None), True),
        ((304, prose(304, 50_000), None, None), True),
        ((305, prose(305, 49), "en", "web"), False),
        ((306, "buy this now " * 30, "en", "web"), False),
        ((307, None, "xx", "none"), False),
        ((307, prose(307), "en", "web"), True),
        ((None, "", "en", "web"), False),
        *[((None, prose(308), "en", "web"), True)] * 2,
    ]


def test_quality_is_assessed_within_peer_groups(spark, mixed_sources):
    docs = with_conflicting_columns(documents(spark, [row for row, _ in mixed_sources]))
    assessments = assess_quality(docs).collect()
    assert Counter((row.doc_id, row.kept) for row in assessments) == Counter(
        (row[0], should_keep) for row, should_keep in mixed_sources
    )
    peer_groups = {row.doc_id: row.peers for row in assessments}
    assert [peer_groups[n] for n in (300, 302, 304, 305)] == [
        '["en","web"]',
        '["en"]',
        "[]",
        None,
    ]


def test_repetition_alone_rejects_long_text_but_not_short_text(spark):
    lines = [prose(500 + n, 60) for n in range(20)]
    texts = {
        "mostly duplicate lines": "\n".join(
            f"{line}\nthere\nthere\nthere" for line in lines
        ),
        "many repeated words": " ".join([prose(600, 1080), *[prose(601, 456)] * 2]),
        "short with a duplicate line": "\n".join(
            [prose(602, 12), lines[0], prose(602, 12)]
        ),
        "long with a duplicate line": "\n".join(
            [prose(602, 12), *lines, prose(602, 12)]
        ),
    }
    rows = list(enumerate([*texts.values(), *map(prose, range(100))]))
    assessments = index_by_key(assess_quality(documents(spark, rows)), "doc_id")
    assert not any(row.base_failed for row in assessments.values())
    rejected = [
        name for doc_id, name in enumerate(texts) if not assessments[doc_id].kept
    ]
    assert rejected == ["mostly duplicate lines", "many repeated words"]


def test_drop_low_quality_preserves_all_columns(spark, mixed_sources):
    docs = with_conflicting_columns(documents(spark, [row for row, _ in mixed_sources]))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(
        r for r, keep in mixed_sources if keep
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_sample_report_matches_reference_counts_and_quality_labels(spark, sample_dir):
    report = index_by_key(quality_rules(spark, sample_dir), "doc_id")
    for doc in read_source_rows(sample_dir, "documents"):
        row = report[doc["doc_id"]]
        assert row[1:6] == reference_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in read_source_rows(sample_dir, "labels"):
        row = report[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
