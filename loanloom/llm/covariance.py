"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the `support` fraction of a group's vectors whose
covariance has the lowest determinant. As in FAST-MCD (Rousseeuw and Van Driessen, 1999), random
starts are evaluated on a small sample, and the best is refined on all vectors by concentration
steps (C-steps), each of which refits on the vectors closest under the previous fit. A variance
floor keeps the matrix invertible when most vectors share a coordinate value (Boudt et al., 2020).

Each step is one aggregation. It sums moments per shell (a narrow distance bucket), so a group's
task processes a few hundred rows regardless of the group's size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.selection import join_lookup_by_size, sample_per_class
from loanloom.sources.scratch import materialize

_INITIAL_SAMPLE_ROWS = 500
_NUM_RANDOM_STARTS = 24
_STEPS_PER_START = 8
_SHELLS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.02

_ESTIMATE_SCHEMA = (
    "scope string, center array<double>, whitening array<double>, log_determinant double,"
    " settled boolean"
)


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return a chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3
    )


def _chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


@dataclass(frozen=True)
class ConcentrationConfig:
    """MCD settings: each coordinate's minimum standard deviation, and the support fraction."""

    floors: Sequence[float]
    support: float = 0.75

    def __post_init__(self):
        if not 0.5 <= self.support < 1 or min(self.floors) <= 0:
            raise ValueError(
                "support must be from 0.5 to below 1, and floors must be positive"
            )

    def scatter(self, covariance: np.ndarray) -> np.ndarray:
        """Scale a trimmed covariance by the Gaussian consistency factor and add variance floors."""
        squared_radius = chi_squared_quantile(self.support, len(self.floors))
        consistency_factor = self.support / _chi_squared_cdf(
            squared_radius, len(self.floors) + 2
        )
        return consistency_factor * covariance + np.diag(np.square(self.floors))


def squared_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector`, given `center` and `whitening`."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{row * num_dims + col}] * (vector[{col}] - center[{col}])"
            for col in range(row + 1)
        )
        for row in range(num_dims)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened_exprs))


def _build_estimate(
    scope: str, center: np.ndarray, scatter: np.ndarray, prev_log_det: float
) -> pd.DataFrame:
    whitening = np.linalg.inv(np.linalg.cholesky(scatter))
    log_det = np.linalg.slogdet(scatter)[1]
    return pd.DataFrame(
        [
            [
                scope,
                center,
                whitening.ravel(),
                log_det,
                prev_log_det - log_det < _CONVERGENCE_TOLERANCE,
            ]
        ]
    )


def _fit_initial_estimate(
    sample_pdf: pd.DataFrame, config: ConcentrationConfig
) -> pd.DataFrame:
    """Run vectorized C-steps on a sample from random starts; return the lowest-determinant fit."""
    vectors = np.stack(sample_pdf.sort_values("place")["vector"])
    num_rows, num_dims = vectors.shape
    support_idx = np.random.default_rng(0).integers(
        num_rows, size=(_NUM_RANDOM_STARTS, num_dims + 1)
    )
    for _ in range(_STEPS_PER_START):
        centers = vectors[support_idx].mean(axis=1, keepdims=True)
        centered_support = vectors[support_idx] - centers
        centered_vectors = vectors - centers
        scatters = config.scatter(
            centered_support.transpose(0, 2, 1)
            @ centered_support
            / support_idx.shape[1]
        )
        distances = (centered_vectors @ np.linalg.inv(scatters) * centered_vectors).sum(
            axis=2
        )
        support_idx = np.argsort(distances, axis=1)[
            :, : int(np.ceil(config.support * num_rows))
        ]
    best_start = np.argmin(np.linalg.slogdet(scatters)[1])
    return _build_estimate(
        sample_pdf["scope"].iloc[0],
        centers[best_start, 0],
        scatters[best_start],
        np.inf,
    )


def _compute_shell_moments(
    vectors_df: DataFrame, estimates_df: DataFrame, num_dims: int
) -> DataFrame:
    """Aggregate the vector count, coordinate sums and cross-product sums per scope and shell."""
    coordinates = [f"vector[{i}]" for i in range(num_dims)]
    products = [
        f"vector[{i}] * vector[{j}]" for i, j in zip(*np.triu_indices(num_dims))
    ]
    sums_sql = ", ".join(f"sum({term})" for term in ["1D", *coordinates, *products])
    shell = F.floor(F.log2(1 + squared_distance(num_dims)) * _SHELLS_PER_DOUBLING)
    return (
        join_lookup_by_size(vectors_df, estimates_df, "scope")
        .groupBy("scope", "log_determinant", shell.alias("shell"))
        .agg(F.expr(f"array({sums_sql})").alias("moments"))
    )


def _refit(shells_pdf: pd.DataFrame, config: ConcentrationConfig) -> pd.DataFrame:
    """Refit on the innermost shells, weighting the last fractionally so the support is exact."""
    num_dims = len(config.floors)
    moments = np.stack(shells_pdf.sort_values("shell")["moments"])
    counts = moments[:, 0]
    remaining_support = np.ceil(config.support * counts.sum()) - (
        np.cumsum(counts) - counts
    )
    support_moments = np.clip(remaining_support / counts, 0, 1) @ moments
    center, mean_products = np.split(
        support_moments[1:] / support_moments[0], [num_dims]
    )
    second_moment = np.empty((num_dims, num_dims))
    upper_idx = np.triu_indices(num_dims)
    second_moment[upper_idx] = second_moment.T[upper_idx] = mean_products
    scatter = config.scatter(second_moment - np.outer(center, center))
    return _build_estimate(
        shells_pdf["scope"].iloc[0],
        center,
        scatter,
        shells_pdf["log_determinant"].iloc[0],
    )


def fit_robust_covariance(
    vectors_df: DataFrame, config: ConcentrationConfig, min_rows: int
) -> DataFrame:
    """Fit `center`, `whitening` and `log_determinant` for each scope with at least `min_rows` rows.

    `vectors_df` needs a string `scope`, a `vector` of finite numbers and a sampling key `lot` that
    is uniform in [0, 1). It is scanned once per step, until every scope's determinant decreases by
    less than 2%.
    """
    counts_df = materialize(
        vectors_df.groupBy("scope").count().where(f"count >= {min_rows}"), "scopes"
    )
    sample_df = sample_per_class(
        vectors_df, counts_df, "scope", F.col("lot"), _INITIAL_SAMPLE_ROWS
    )
    initial_estimates_df = sample_df.groupBy("scope").applyInPandas(
        lambda pdf: _fit_initial_estimate(pdf, config), _ESTIMATE_SCHEMA
    )
    estimates_df = materialize(initial_estimates_df, "estimates")
    while not (unconverged_df := estimates_df.where("NOT settled")).isEmpty():
        shells_by_scope = _compute_shell_moments(
            vectors_df, unconverged_df, len(config.floors)
        ).groupBy("scope")
        refitted_df = shells_by_scope.applyInPandas(
            lambda pdf: _refit(pdf, config), _ESTIMATE_SCHEMA
        )
        estimates_df = materialize(
            refitted_df.unionByName(estimates_df.where("settled")), "estimates"
        )
    return estimates_df.drop("settled")
