"""Score text quality with positive-unlabelled (PU) learning, which needs no labelled negatives.

The risk on negatives is estimated as the risk on unlabelled text minus the positives' contribution,
clamped at zero (Kiryo et al., 2017). This requires the class prior, which is estimated first from
the top-scoring bin of a positive-versus-unlabelled model (Garg et al., 2021).

Both models are linear in a text's style features and use the logistic loss. They are fitted on all
rows by Newton's method; each pass sums losses, gradients and Hessians over a narrow feature table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    lit,
    log1p,
    posexplode,
    struct,
    tanh,
    var_pop,
)

from martlet.llm.text_statistics import style_features, text_counts
from martlet.sources.scratch import RollingCheckpoint

RIDGE_PENALTY = 1e-3
# Fitting stops when the next step is predicted to reduce the risk by less than this.
TOLERANCE = 1e-4
SCORE_BINS = 1000
# Failure probability of the confidence bound on a bin's sampling error.
PRIOR_RISK = 0.1

_LINE_SEARCH_STEPS = np.array([2.0, 1.0, 0.5, 0.1, 0.01])


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log odds of good quality. The first weight is the intercept."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability of good quality for a column from ``quality_features``."""
        margin = sum(
            weight * features[index] for index, weight in enumerate(self.weights)
        )
        return 0.5 + 0.5 * tanh(margin / 2)


def quality_features(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` and the ``features`` of each full text. A null text counts as empty."""
    with_counts = docs.select(
        struct(*keep_cols).alias("kept"), text_counts().alias("counts")
    )
    features = array(
        lit(1.0),
        log1p("n_words"),
        col("n_distinct_words") / greatest("n_words", lit(1)),
        *style_features().values(),
    )
    return with_counts.select("kept", "counts.*").select(
        "kept.*", features.alias("features")
    )


def fit_quality_model(
    positives: DataFrame, unlabelled: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model by minimising the non-negative PU risk over two tables with a ``features`` column.

    ``unlabelled`` should be representative of the text to be scored, including good documents.
    ``prior``, its fraction of good documents, is estimated unless given. Rows are not deduplicated.
    If either table is empty there is nothing to learn, and the model scores every text 0.5.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("the class prior lies above 0 and is at most 1")
    checkpoint = RollingCheckpoint(positives.sparkSession)
    examples = checkpoint.save(
        positives.select(lit(True).alias("positive"), "features")
        .union(unlabelled.select(lit(False), "features"))
        .hint("rebalance")
    )
    variances = _feature_variances(examples)
    model = QualityModel((0.0,), 0.5)
    if variances is not None:
        # Coefficient columns weight the loss of classifying positives as good, positives as bad,
        # and unlabelled rows as bad.
        if prior is None:
            ranking_model = QualityModel(
                _minimise_risk(examples, np.array([[1.0, 0, 1]]), variances), 0.5
            )
            prior = _estimate_class_prior(examples, ranking_model)
        risk_coefficients = np.array([[prior, 0, 0], [prior, -prior, 1]])
        model = QualityModel(
            _minimise_risk(examples, risk_coefficients, variances), prior
        )
    checkpoint.discard()
    return model


def _feature_variances(examples: DataFrame) -> np.ndarray | None:
    """Return each feature's variance in the unlabelled rows, or None if either class is empty."""
    feature_values = examples.select(
        "positive", posexplode("features").alias("axis", "value")
    )
    variances = (
        feature_values.groupBy("positive", "axis").agg(var_pop("value")).collect()
    )
    if len({is_positive for is_positive, _, _ in variances}) < 2:
        return None
    return np.array(
        [variance for is_positive, _, variance in sorted(variances) if not is_positive]
    )


def _minimise_risk(
    examples: DataFrame, risk_coefficients: np.ndarray, variances: np.ndarray
) -> tuple[float, ...]:
    """Return the weights that minimise the largest of the given risks.

    Each row of ``risk_coefficients`` combines the three losses into a convex risk. Clamping the
    negatives' risk at zero is equivalent to taking the larger of the unbiased risk and the
    positives' risk alone. Each pass evaluates several step sizes at once.
    """
    penalty = RIDGE_PENALTY * (variances + 0.01)
    candidates = np.zeros((1, len(variances)))
    best_objective = np.inf
    while True:
        losses, gradients, hessians = _mean_losses(examples, candidates)
        objectives = (losses @ risk_coefficients.T).max(
            axis=1
        ) + candidates**2 @ penalty / 2
        best_index = objectives.argmin()
        if objectives[best_index] >= best_objective:
            break
        weights = candidates[best_index]
        best_objective = objectives[best_index]
        step, predicted_objective = _newton_step(
            risk_coefficients @ losses[best_index] + weights**2 @ penalty / 2,
            risk_coefficients @ gradients[best_index] + penalty * weights,
            np.tensordot(risk_coefficients, hessians[best_index], 1) + np.diag(penalty),
        )
        if best_objective - predicted_objective < TOLERANCE:
            break
        candidates = weights + np.outer(_LINE_SEARCH_STEPS, step)
    return tuple(weights.tolist())


def _newton_step(
    values: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of one or two quadratics, and the value there.

    By duality, this is the Newton step of the convex combination with the highest minimum.
    """
    dual_weights = (
        np.ones((1, 1)) if len(values) == 1 else np.linspace([1, 0], [0, 1], 1001)
    )
    gradient = dual_weights @ gradients
    steps = -np.linalg.solve(
        np.tensordot(dual_weights, hessians, 1), gradient[..., None]
    )[..., 0]
    minima = dual_weights @ values + (gradient * steps).sum(axis=1) / 2
    return steps[minima.argmax()], minima.max()


def _mean_losses(
    examples: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean value, gradient and Hessian of the three losses per candidate weight vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().reshape(-1, candidates.shape[1])
            )
            is_positive = batch["positive"].to_numpy(zero_copy_only=False)
            loss_inputs = (
                -features[is_positive],
                features[is_positive],
                features[~is_positive],
            )
            sums += np.array(
                [
                    [_loss_sums(x, weights) for x in loss_inputs]
                    for weights in candidates
                ]
            )
        if np.ndim(sums):
            yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    totals = (
        examples.mapInArrow(compute_partial_sums, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(totals.collect())]).reshape(
        len(candidates), 3, -1
    )
    means = sums[..., 1:] / sums[..., :1]
    n_features = candidates.shape[1]
    hessians = means[..., 1 + n_features :].reshape(
        len(candidates), 3, n_features, n_features
    )
    return means[..., 0], means[..., 1 : 1 + n_features], hessians


def _loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count and the summed loss, gradient and Hessian with every row labelled bad."""
    margin = features @ weights
    probabilities = 0.5 + 0.5 * np.tanh(margin / 2)
    hessian = features.T @ (features * (probabilities * (1 - probabilities))[:, None])
    loss = np.logaddexp(0, margin).sum()
    return np.concatenate(
        [[len(features), loss], probabilities @ features, hessian.ravel()]
    )


def _estimate_class_prior(examples: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the class prior by best bin estimation.

    Above a score that only good text reaches, the fraction of unlabelled rows divided by the
    fraction of positives equals the prior.
    """
    score_bin = floor(ranking_model.score(col("features")) * SCORE_BINS)
    counts = np.zeros((2, SCORE_BINS + 1))
    for is_positive, bin_index, count in (
        examples.groupBy("positive", score_bin).count().collect()
    ):
        counts[int(is_positive), bin_index] = count
    totals = counts.sum(axis=1)
    tail_fractions = np.cumsum(counts[:, ::-1], axis=1) / totals[:, None]
    unlabelled_tail, positive_tail = tail_fractions[:, tail_fractions[1] > 0]
    error_bound = np.sqrt(np.log(4 / PRIOR_RISK) / (2 * totals)).sum()
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 1 / totals[0], 1)
    )
