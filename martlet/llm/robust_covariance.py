"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

Each concentration step (Rousseeuw and Van Driessen, 1999) refits an estimate on the closest half of
its group, which never increases the determinant. Steps run from two initial estimates, the median
ball and the classical estimate; the result with the smaller determinant is selected and reweighted.

A step needs no global sort and never loads a whole group into one task. Each block of vectors emits
its moments per shell (a narrow distance bucket), Spark sums them, and the new estimate is computed
from the inner shells. The shell containing the cutoff is weighted proportionally. Estimates are
kept in a table, so the number of groups is not limited by driver memory.

The identity matrix is added to each covariance, as in the regularised estimator of Boudt et al.
(2020). Callers should scale each coordinate by its minimum assumed standard deviation.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    median,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from martlet.operators.keyed import latest_per_key, lookup_join
from martlet.sources.scratch import RollingCheckpoint, checkpoint_table

BLOCK_ROWS = 4096
SHELLS_PER_DOUBLING = 16
REWEIGHT_QUANTILE = 0.975
# An estimate has converged when a step lowers its log determinant by no more than this.
TOLERANCE = 0.01
# Estimates up to this size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = 16 << 20
# Maximum blocks whose moments are summed in one task. Larger groups are pre-aggregated by shell.
BLOCKS_PER_TASK = 1024

_ESTIMATE = """
    group string, start string, center array<double>, whitening array<array<double>>,
    log_det double, gain double"""


class _PlanStats(NamedTuple):
    """Size statistics used to choose a step's query plan. They do not affect the estimates."""

    most_blocks: int
    estimate_bytes: int


def fit_mcd(vectors: DataFrame, dimension: int) -> DataFrame:
    """Fit an MCD estimate per ``group`` and return ``(group, center, whitening, log_det)``.

    ``whitening`` is the inverse Cholesky factor of the covariance. The input columns ``group`` and
    ``vector`` must not contain nulls. Vectors are deduplicated first, so that copies of one
    document cannot dominate the estimate.
    """
    data = RollingCheckpoint(vectors.sparkSession)
    state = RollingCheckpoint(vectors.sparkSession)
    distinct = data.save(vectors.select("group", "vector").distinct())
    # An exact median keeps a count per distinct value, so round to bound the cardinality.
    medians = [median(F.round(col("vector")[axis], 1)) for axis in range(dimension)]
    groups = checkpoint_table(
        distinct.groupBy("group").agg(
            count("*").alias("rows"), array(*medians).alias("center")
        )
    )
    blocks = data.save(_pack_vector_blocks(distinct, groups.select("group", "rows")))
    step = partial(_step, blocks, dimension, _compute_plan_stats(groups, dimension))

    is_improving = f"gain > {TOLERANCE}"
    updated = step(_initial_estimates(groups, dimension), reweight=False)
    while True:
        estimates, improving_count = state.save_and_count(updated, is_improving)
        if not improving_count:
            break
        converged = estimates.where(f"NOT {is_improving}")
        updated = step(estimates.where(is_improving), reweight=False).union(converged)
    min_log_det_order = struct(-F.round("log_det", 9), "start")
    estimates = state.save(latest_per_key(estimates, ["group"], min_log_det_order))
    # Reweight twice: with many outliers, the first pass starts from an inflated covariance.
    for _ in range(2):
        estimates = state.save(step(estimates, reweight=True))
    data.discard()
    return estimates.select("group", "center", "whitening", "log_det")


def squared_mahalanobis_distance(
    vector: Column,
    center: Column,
    whitening: Column,
    floors: Mapping[int, Column] | None = None,
) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from a ``fit_mcd`` estimate.

    ``floors`` maps coordinate indices to a positive per-row minimum standard deviation, replacing
    the default of 1 used for regularisation. The group's scatter matrix is unchanged.
    """

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def project(axis: Column, index: int | None) -> Column:
        if index is not None:
            return axis[index]
        return array_sum(
            transform(axis, lambda weight, i: weight * (vector[i] - center[i]))
        )

    def inner(
        left: int | None, right: int | None, floored_indices: list[int]
    ) -> Column:
        """Return the inner product of two basis vectors under the inverse covariance.

        An index of None selects the row's deviation from the center instead of a basis vector.
        """

        def mul(factor: Callable[[int | None], Column]) -> Column:
            return (
                F.pow(factor(left), 2)
                if left == right
                else factor(left) * factor(right)
            )

        if not floored_indices:
            return array_sum(
                transform(whitening, lambda axis: mul(partial(project, axis)))
            )
        # Changing one variance is a rank-one update of the inverse (Sherman-Morrison formula).
        *rest, last = floored_indices
        variance_reduction = 1 - F.pow(floors[last], 2)
        scale = variance_reduction / (1 - variance_reduction * inner(last, last, rest))
        return inner(left, right, rest) + scale * mul(
            lambda index: inner(index, last, rest)
        )

    return inner(None, None, list(floors or ()))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return dof * _cube_root_distribution(dof).inv_cdf(probability) ** 3


def _cube_root_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def _consistency_factor(fraction: float, dimension: int) -> float:
    """Return the covariance correction for a normal sample trimmed to its inner ``fraction``."""
    cutoff = chi_square_quantile(fraction, dimension) / (dimension + 2)
    return fraction / _cube_root_distribution(dimension + 2).cdf(cutoff ** (1 / 3))


def _pack_vector_blocks(vectors: DataFrame, sizes: DataFrame) -> DataFrame:
    block_id = pmod(xxhash64("vector"), ceil(col("rows") / BLOCK_ROWS))
    grouped = lookup_join(vectors, sizes, "group").groupBy(
        "group", block_id.alias("block")
    )
    return grouped.agg(flatten(collect_list("vector")).alias("vectors")).drop("block")


def _compute_plan_stats(groups: DataFrame, dimension: int) -> _PlanStats:
    max_blocks = ceil(F.max("rows") / BLOCK_ROWS)
    bytes_per_estimate = octet_length("group") + 8 * (dimension + 4) ** 2
    return _PlanStats(
        *groups.agg(max_blocks, F.sum(2 * bytes_per_estimate)).fillna(0).first()
    )


def _initial_estimates(groups: DataFrame, dimension: int) -> DataFrame:
    """Return the median-ball and classical initial estimates for each group.

    A zero whitening matrix makes all distances equal, so its first step gives the classical
    estimate.
    """
    whitenings = {
        "median ball": np.eye(dimension),
        "classical": np.zeros((dimension, dimension)),
    }
    starts = [
        struct(lit(name).alias("start"), lit(matrix.tolist()).alias("whitening"))
        for name, matrix in whitenings.items()
    ]
    initial_log_det = lit(float("inf")).alias("log_det")
    return groups.select("group", "center", inline(array(*starts)), initial_log_det)


def _step(
    blocks: DataFrame,
    dimension: int,
    sizes: _PlanStats,
    estimates: DataFrame,
    reweight: bool,
) -> DataFrame:
    """Refit each estimate on the closest half of its group, or on all inliers if ``reweight``."""

    def fit_group(shells: pd.DataFrame) -> pd.DataFrame:
        return _estimate_from_moments(shells.sort_values("shell"), dimension, reweight)

    if sizes.estimate_bytes <= BROADCAST_BYTES:
        estimates = broadcast(estimates)
    moments = lookup_join(blocks, estimates, "group", "inner").mapInPandas(
        _shell_moments,
        "group string, start string, log_det double, shell int, sums array<double>",
    )
    if sizes.most_blocks <= BLOCKS_PER_TASK:
        # Repartition once so that both groupBy calls below share a single shuffle.
        moments = moments.repartition("group", "start")
    indices = range((dimension + 1) * (dimension + 2) // 2)
    sums = expr(f"array({', '.join(f'sum(get(sums, {index}))' for index in indices)})")
    shells = moments.groupBy("group", "start", "log_det", "shell").agg(
        sums.alias("sums")
    )
    return shells.groupBy("group", "start").applyInPandas(fit_group, _ESTIMATE)


def _shell_index(squared_distance: np.ndarray | float) -> np.ndarray:
    return np.floor(np.log2(squared_distance + 1e-3) * SHELLS_PER_DOUBLING).astype(
        np.int32
    )


def _shell_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the outer products of ``(1, vector)`` per block and shell, keeping the upper triangle."""
    for batch in batches:
        for block in batch.itertuples():
            vectors = block.vectors.reshape(-1, len(block.center))
            whitened = (vectors - block.center) @ np.stack(block.whitening).T
            shell_ids = _shell_index((whitened**2).sum(axis=1))
            order = np.argsort(shell_ids)
            shells, offsets = np.unique(shell_ids[order], return_index=True)
            augmented = np.column_stack([np.ones(len(vectors)), vectors[order]])
            left, right = np.triu_indices(augmented.shape[1])
            sums = np.add.reduceat(augmented[:, left] * augmented[:, right], offsets)
            keys = {
                "group": block.group,
                "start": block.start,
                "log_det": block.log_det,
            }
            yield pd.DataFrame({**keys, "shell": shells, "sums": list(sums)})


def _estimate_from_moments(
    shells: pd.DataFrame, dimension: int, reweight: bool
) -> pd.DataFrame:
    sums = np.stack(shells["sums"])
    counts = sums[:, 0]
    row_count = counts.sum()
    support_size = min(row_count, (row_count + dimension + 1) // 2)
    fraction = min(support_size / row_count, REWEIGHT_QUANTILE)
    if reweight:
        fraction = REWEIGHT_QUANTILE
        is_inlier = shells["shell"] <= _shell_index(
            chi_square_quantile(fraction, dimension)
        )
        support_size = max(support_size, counts[is_inlier].sum())
    weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)

    upper = np.zeros((dimension + 1, dimension + 1))
    upper[np.triu_indices(dimension + 1)] = weights @ sums / support_size
    moments = upper + np.triu(upper, 1).T
    center = moments[0, 1:]
    cov = (moments[1:, 1:] - np.outer(center, center)) * _consistency_factor(
        fraction, dimension
    )
    cholesky_factor = np.linalg.cholesky(cov + np.eye(dimension))
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()

    previous = shells.iloc[0]
    estimate = {
        "group": previous["group"],
        "start": previous["start"],
        "center": center,
        "whitening": np.linalg.inv(cholesky_factor).tolist(),
        # Track the lowest value so far, so that rounding errors cannot cause an infinite loop.
        "log_det": log_det if reweight else min(log_det, previous["log_det"]),
        "gain": previous["log_det"] - log_det,
    }
    return pd.DataFrame([estimate])
