import zlib

import numpy as np
import pytest

from martlet.llm.jobs import quality_classification
from martlet.llm.quality_classifier import (
    RIDGE_PENALTY,
    fit_quality_model,
    quality_features,
)
from tests.helpers import index_by_key, make_df
from tests.llm.corpus_helpers import (
    documents,
    write_corpus_tables,
    read_source_rows,
    prose,
    with_conflicting_columns,
)


def make_two_clusters(prior, n_rows, seed):
    """Return feature vectors and labels; the first ``prior`` fraction of rows is positive."""
    is_positive = np.arange(n_rows) < prior * n_rows
    points = (
        np.random.default_rng(seed).normal(size=(n_rows, 2))
        + np.where(is_positive, 2, -2)[:, None]
    )
    return np.column_stack([np.ones(n_rows), points]), is_positive


def table(spark, features):
    return make_df(
        spark, "features array<double>", [(row,) for row in features.tolist()]
    )


@pytest.mark.parametrize("prior", [0.2, 0.7])
def test_recovers_prior_and_classes_without_negative_labels(spark, prior):
    (positives, _), (unlabelled, is_positive) = make_two_clusters(
        1, 1000, 1
    ), make_two_clusters(prior, 4000, 2)
    model = fit_quality_model(table(spark, positives), table(spark, unlabelled))
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ model.weights > 0) == is_positive) > 0.98


def test_fit_minimises_non_negative_pu_risk(spark):
    (positives, _), (unlabelled, _) = make_two_clusters(1, 300, 3), make_two_clusters(
        0.5, 900, 4
    )
    inflated_prior = 0.6
    model = fit_quality_model(
        table(spark, positives), table(spark, unlabelled), inflated_prior
    )

    def compute_risk(weights):
        losses = [
            np.logaddexp(0, x @ weights).mean()
            for x in (-positives, positives, unlabelled)
        ]
        penalty = RIDGE_PENALTY * (unlabelled.var(axis=0) + 0.01) @ weights**2 / 2
        return (
            inflated_prior * losses[0]
            + max(0, losses[2] - inflated_prior * losses[1])
            + penalty
        )

    fitted_weights = np.array(model.weights)
    perturbed_weights = fitted_weights + np.random.default_rng(5).normal(
        scale=0.2, size=(2000, 3)
    )
    assert (
        compute_risk(fitted_weights) <= min(map(compute_risk, perturbed_weights)) + 1e-3
    )


def test_held_out_accuracy(spark, sample_dir):
    report = index_by_key(quality_classification(spark, sample_dir), "doc_id")
    assert len(report) == len(read_source_rows(sample_dir, "documents"))
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_labels = [
        row
        for row in read_source_rows(sample_dir, "labels")
        if report[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            report[row["doc_id"]].predicted
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions)


def test_held_out_and_negative_labels_do_not_affect_scores(spark, tmp_path):
    texts = [prose(n) if n % 4 else "BUY!! " * (60 + n) for n in range(80)]
    docs = [*enumerate([*texts, None, ""]), (None, texts[1], None, None)]
    held_out_ids = [n for n in range(80) if zlib.crc32(str(n).encode()) % 5 == 0]
    positive_labels = [(n, 1) for n in range(80) if n % 4 and n not in held_out_ids]
    ignored_labels = [
        *((n, 1) for n in held_out_ids),
        (4, 0),
        (8, None),
        (None, 1),
        positive_labels[0],
    ]

    def compute_scores(subdir, labels):
        source_dir = write_corpus_tables(
            tmp_path / subdir, documents=docs, labels=labels
        )
        return dict(
            quality_classification(spark, source_dir)
            .select("doc_id", "score")
            .collect()
        )

    baseline = compute_scores("plain", positive_labels)
    assert compute_scores("noisy", positive_labels + ignored_labels) == pytest.approx(
        baseline
    )
    assert baseline[None] == baseline[1] > 0.5 > baseline[4]
    assert 0 <= baseline[80] == baseline[81] <= 1


def test_features_ignore_extra_columns_and_score_is_neutral_without_positives(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, prose(1, 200_000)), (2, None), (2, None)])
    )
    features_df = quality_features(docs, "doc_id", "counts")
    model = fit_quality_model(features_df.limit(0), features_df)
    scored_df = features_df.select("counts", model.score(features_df.features))
    assert list(map(tuple, scored_df.collect())) == [("own counts", 0.5)] * 3
