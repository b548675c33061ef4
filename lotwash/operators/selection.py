"""Numeric feature selection with linear models.

Least squares and the lasso depend on the data only through its means and covariances. Spark
aggregates these per fold in one scan, and all fits then run on a matrix with one row per feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.functions.names import quote_identifiers
from lotwash.functions.numbers import is_finite
from lotwash.operators.columns import create_local_frame, require_columns
from lotwash.operators.folds import with_folds

# Candidate penalties are log-spaced from the smallest that selects no features down to 1/1000 of it.
N_PENALTIES = 100
MIN_PENALTY_RATIO = 1e-3

# A penalty is ineligible if its squared error exceeds this multiple of the least-squares error.
MAX_ERROR_RATIO = 1.1

_TOLERANCE = 1e-10
_MAX_SWEEPS = 10_000


@dataclass(frozen=True)
class Moments:
    """Row count, means, population covariances, minima and maxima; the target is the last column."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def pooled(cls, parts: Sequence["Moments"]) -> "Moments":
        """Merge ``parts`` into the moments of their combined rows."""
        n = sum(part.n for part in parts)
        mean = sum(part.n * part.mean for part in parts) / n
        covariance = sum(part.n * part.products_around(mean) for part in parts) / n
        minima = np.min([part.lowest for part in parts], axis=0)
        return cls(
            n,
            mean,
            covariance,
            minima,
            np.max([part.highest for part in parts], axis=0),
        )

    def products_around(self, center: np.ndarray) -> np.ndarray:
        """Return the second-moment matrix about ``center``."""
        return self.covariance + np.outer(self.mean - center, self.mean - center)

    @property
    def scale(self) -> np.ndarray:
        """Factors that scale features to unit variance, or 0 if constant. The target is unscaled."""
        std = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        has_variance = (self.lowest < self.highest) & (std > 0)
        std[-1] = 1
        return np.divide(1, std, out=np.zeros_like(std), where=has_variance)

    def normal_equations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram matrix of the scaled features and their covariances with the target."""
        scaled = self.covariance * np.outer(self.scale, self.scale)
        return scaled[:-1, :-1], scaled[:-1, -1]

    def squared_errors(
        self, coefficients: np.ndarray, eval_moments: "Moments"
    ) -> np.ndarray:
        """Return the MSE on ``eval_moments`` of each row of ``coefficients`` fitted on ``self``."""
        residual = np.column_stack(
            [-coefficients * self.scale[:-1], np.ones(len(coefficients))]
        )
        errors = np.einsum(
            "ai,ij,aj->a", residual, eval_moments.products_around(self.mean), residual
        )
        return np.maximum(errors, 0)


def fold_moments(df: DataFrame, columns: Sequence[str], key: str) -> list[Moments]:
    """Compute the moments of each non-empty fold, using rows where all ``columns`` are finite.

    Values are shifted by a reference row. This leaves the slopes unchanged and avoids precision
    loss for large values with low variance.
    """
    require_columns(df, [key, *columns])
    finite_df = df.where(" AND ".join(map(is_finite, quote_identifiers(columns))))
    reference_row = finite_df.select(*quote_identifiers(columns)).first()
    if reference_row is None:
        return []
    shifted = [
        f"({name} - {value}D)"
        for name, value in zip(quote_identifiers(columns), reference_row)
    ]
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(shifted, 2)]
    statistics = [
        ("avg", products),
        ("avg", shifted),
        ("min", shifted),
        ("max", shifted),
    ]
    agg_exprs = [
        f"array({', '.join(f'{f}({x})' for x in terms)})" for f, terms in statistics
    ]
    fold_stats = (
        with_folds(finite_df, key)
        .groupBy("fold_no")
        .agg(*map(F.expr, ["count(*)", *agg_exprs]))
    )
    moments = []
    for _, n, mean_products, mean, minima, maxima in sorted(fold_stats.collect()):
        if not np.isfinite(mean_products).all():
            raise OverflowError(
                f"Some values of {list(columns)} are too large to square."
            )
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = mean_products
        covariance = upper + np.triu(upper, 1).T - np.outer(mean, mean)
        moments.append(
            Moments(n, np.array(mean), covariance, np.array(minima), np.array(maxima))
        )
    return moments


def eliminate_features(
    df: DataFrame, features: Sequence[str], target: str, key: str
) -> DataFrame:
    """Rank scaled features by recursive feature elimination with least squares.

    Each round drops the smallest absolute coefficient, so rank 1 is the last feature remaining.
    Ties drop the alphabetically last feature. Collinear features get the minimum-norm solution.
    """
    names = sorted(features)
    folds = fold_moments(df, [*names, target], key)
    ranking = []
    if folds:
        moments = Moments.pooled(folds)
        gram, covariances = moments.normal_equations()
        tie_tolerance = 10 * _TOLERANCE * np.sqrt(moments.covariance[-1, -1])
        remaining = list(range(len(names)))
        while remaining:
            coefs = _least_squares(
                gram[np.ix_(remaining, remaining)], covariances[remaining]
            )
            drop_idx = np.flatnonzero(
                np.abs(coefs) <= np.abs(coefs).min() + tie_tolerance
            )[-1]
            ranking.append(
                (
                    names[remaining[drop_idx]],
                    len(remaining),
                    float(coefs[drop_idx]),
                    moments.n,
                )
            )
            del remaining[drop_idx]
    schema = "feature string, feature_rank int, coefficient double, n_rows bigint"
    return create_local_frame(df.sparkSession, ranking[::-1], schema)


def lasso(
    df: DataFrame, features: Sequence[str], target: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Fit a cross-validated lasso on scaled features; return coefficients and per-penalty errors.

    The objective is half the mean squared error plus ``alpha`` times the L1 norm of the
    coefficients. No features are selected if there are no valid rows.
    """
    folds = fold_moments(df, [*features, target], key)
    coef_rows = [(name, 0.0, False, 1.0, 0) for name in features]
    cv_rows = []
    if folds:
        moments = Moments.pooled(folds)
        alphas, path, eligible = _fit_candidate_penalties(moments)
        errors = _validation_errors(folds, alphas)
        best_idx = int(np.argmin(np.where(eligible, errors, np.inf)))
        coef_rows = [
            (name, value, value != 0, float(alphas[best_idx]), moments.n)
            for name, value in zip(features, path[best_idx].tolist())
        ]
        cv_rows = list(
            zip(alphas.tolist(), errors.tolist(), (alphas == alphas[best_idx]).tolist())
        )
    spark = df.sparkSession
    schema = "feature string, coefficient double, selected boolean, alpha double, n_rows bigint"
    return (
        create_local_frame(spark, coef_rows, schema),
        create_local_frame(
            spark, cv_rows, "alpha double, validation_mse double, chosen boolean"
        ),
    )


def _fit_candidate_penalties(
    moments: Moments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate penalties, their coefficients and a mask of the eligible fits.

    The grid is extended if even the smallest default penalty exceeds ``MAX_ERROR_RATIO`` times the
    least-squares error, as happens on nearly noise-free data.
    """
    gram, covariances = moments.normal_equations()
    alphas = (np.abs(covariances).max() or 1) * np.geomspace(
        1, MIN_PENALTY_RATIO, N_PENALTIES
    )
    path = _lasso_path(moments, alphas)
    (ols_error,) = moments.squared_errors(
        _least_squares(gram, covariances)[None], moments
    )
    max_error = MAX_ERROR_RATIO * ols_error
    while (
        moments.squared_errors(path, moments)[-1] > max_error
        and alphas[-1] > 1e-15 * alphas[0]
    ):
        alphas = np.append(alphas, alphas[-1] / 10)
        path = np.vstack(
            [path, _coordinate_descent(gram, covariances, alphas[-1], path[-1])]
        )
    errors = moments.squared_errors(path, moments)
    return alphas, path, errors <= max(max_error, errors[-1])


def _validation_errors(folds: Sequence[Moments], alphas: np.ndarray) -> np.ndarray:
    """Return each penalty's mean error across folds, or its training error if there is one fold."""
    errors = []
    for held_out in folds:
        training = Moments.pooled(
            [fold for fold in folds if fold is not held_out] or folds
        )
        errors.append(training.squared_errors(_lasso_path(training, alphas), held_out))
    return np.mean(errors, axis=0)


def _least_squares(gram: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ covariances


def _lasso_path(moments: Moments, alphas: np.ndarray) -> np.ndarray:
    """Compute the coefficients for decreasing ``alphas``, warm-starting from the previous fit."""
    gram, covariances = moments.normal_equations()
    path = [np.zeros(len(covariances))]
    for alpha in alphas:
        path.append(_coordinate_descent(gram, covariances, alpha, path[-1]))
    return np.array(path[1:])


def _coordinate_descent(
    gram: np.ndarray, covariances: np.ndarray, alpha: float, initial_coefs: np.ndarray
) -> np.ndarray:
    """Run coordinate descent, solving exactly on the active set once the signs are stable."""
    coefs = initial_coefs.copy()
    tolerance = _TOLERANCE * np.abs(covariances).max()
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(np.diag(gram)):
            residual_cov = covariances[j] - gram[j] @ coefs + gram[j, j] * coefs[j]
            coefs[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - alpha, 0) / gram[j, j]
                + 0.0
            )
        active = np.flatnonzero(coefs)
        exact_coefs = np.zeros_like(coefs)
        penalized_cov = covariances - alpha * np.sign(coefs)
        exact_coefs[active] = _least_squares(
            gram[np.ix_(active, active)], penalized_cov[active]
        )
        for candidate in (exact_coefs, coefs):
            gradient = covariances - gram @ candidate
            kkt_violation = np.abs(gradient - alpha * np.sign(candidate)) - alpha * (
                candidate == 0
            )
            if kkt_violation.max() <= tolerance:
                return candidate
    raise ArithmeticError(
        f"The lasso did not converge in {_MAX_SWEEPS} sweeps at alpha {alpha}."
    )
