"""Fit multiple linear models in a few shared passes over a table.

Cross-validating two classifiers takes ten fits. Run sequentially in MLlib, each fit caches its own
copy of the data and scans it dozens of times. With few features, Newton's method converges in a few
iterations, and a single pass can aggregate the gradients and Hessians of all models.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwash.workspace import checkpoint

SQUARED = "squared"
LOGISTIC = "logistic"
SQUARED_HINGE = "squared_hinge"

# L2 penalty on the mean loss. Keeps the fit solvable with collinear features or separable classes.
RIDGE = 1e-5

# A model has converged when its next step would reduce the mean loss by less than this.
TOLERANCE = 1e-3
MAX_PASSES = 50

# From zero weights, the first Newton step undershoots for classifiers. Scaling it up saves passes.
FIRST_STRIDE = 2.5


@dataclass(frozen=True)
class ModelSpec:
    """A model that predicts ``label`` from ``features``, trained on the rows matching ``where``.

    All three are SQL expressions. For classification losses, the label is boolean and a positive
    score predicts true.
    """

    loss: str
    label: str
    features: Sequence[str]
    where: str = "true"


def fit_linear(df: DataFrame, specs: Sequence[ModelSpec]) -> list[list[float]]:
    """Return each model's intercept followed by its weights, all 0 if it has no training rows."""
    spec_exprs = [[spec.where, spec.label, "1", *spec.features] for spec in specs]
    unique_exprs = list(dict.fromkeys(expr for exprs in spec_exprs for expr in exprs))
    numeric_df = df.selectExpr(
        *(f"double({expr}) AS x{i}" for i, expr in enumerate(unique_exprs))
    )
    if any(spec.loss != SQUARED for spec in specs):
        numeric_df = checkpoint(numeric_df)
    solvers = [_NewtonSolver(spec.loss, len(spec.features) + 1) for spec in specs]
    for _ in range(MAX_PASSES):
        pending = {
            fit_no: (
                solver.loss,
                [unique_exprs.index(expr) for expr in spec_exprs[fit_no]],
                solver.weights,
            )
            for fit_no, solver in enumerate(solvers)
            if not solver.done
        }
        if not pending:
            return [solver.weights.tolist() for solver in solvers]
        sums = (
            numeric_df.mapInArrow(
                _make_aggregation_task(pending), "fit_no long, cell long, total double"
            )
            .groupBy("fit_no", "cell")
            .sum("total")
            .collect()
        )
        for fit_no in pending:
            fit_sums = sorted(
                (idx, total) for row_fit_no, idx, total in sums if row_fit_no == fit_no
            )
            solvers[fit_no].step(np.array([total for _, total in fit_sums]))
    raise ArithmeticError(
        f"No convergence in {MAX_PASSES} passes; are all features finite?"
    )


class _NewtonSolver:
    """Newton's method for one model, halving any step that increases the objective."""

    def __init__(self, loss: str, n_weights: int):
        if loss not in (SQUARED, LOGISTIC, SQUARED_HINGE):
            raise ValueError(f"Unknown loss {loss!r}.")
        self.loss = loss
        self.weights = self._best_weights = np.zeros(n_weights)
        self.done = False
        self._best_objective = np.inf
        self._ridge = np.r_[0, np.full(n_weights - 1, RIDGE)]

    def step(self, sums: np.ndarray) -> None:
        """Update the weights from the row count and the summed loss, gradient and Hessian."""
        if not len(sums) or not sums[0]:
            self.done = True
            return
        n_weights = len(self.weights)
        loss, gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + n_weights])
        objective = loss[0] + self._ridge @ self.weights**2 / 2
        if not objective <= self._best_objective:
            self.weights = (self.weights + self._best_weights) / 2
            return
        is_first = self._best_objective == np.inf
        self._best_weights, self._best_objective = self.weights, objective
        gradient = gradient + self._ridge * self.weights
        delta = np.linalg.lstsq(
            hessian.reshape(n_weights, n_weights) + np.diag(self._ridge), gradient
        )[0]
        self.done = self.loss == SQUARED or delta @ gradient / 2 < TOLERANCE
        self.weights = self.weights - delta * (
            FIRST_STRIDE if is_first and not self.done else 1
        )


def _make_aggregation_task(
    pending: Mapping[int, tuple[str, list[int], np.ndarray]],
) -> Callable:
    """Build a ``mapInArrow`` function that computes partial sums for ``_NewtonSolver.step``.

    ``pending`` maps each model's index to its loss, column indices and current weights. The closure
    depends only on NumPy and Arrow, so this package does not need to be installed on executors.
    """

    def compute_loss_and_derivatives(
        loss: str, score: np.ndarray, label: np.ndarray
    ) -> tuple:
        if loss == SQUARED:
            return (score - label) ** 2 / 2, score - label, np.ones_like(score)
        sign = 2 * label - 1
        if loss == LOGISTIC:
            prob = (1 + np.tanh(score / 2)) / 2
            return np.logaddexp(0, -sign * score), prob - label, prob * (1 - prob)
        hinge = np.maximum(0, 1 - sign * score)
        return hinge**2, -2 * sign * hinge, 2.0 * (hinge > 0)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            matrix = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            for fit_no, (
                loss,
                (filter_idx, *column_indices),
                weights,
            ) in pending.items():
                training_data = matrix[column_indices].compress(
                    matrix[filter_idx] == 1, axis=1
                )
                label, x = training_data[0], training_data[1:]
                losses, grad, hess = compute_loss_and_derivatives(
                    loss, weights @ x, label
                )
                sums = np.r_[
                    len(label), losses.sum(), x @ grad, ((x * hess) @ x.T).ravel()
                ]
                totals[fit_no] = totals.get(fit_no, 0) + sums
        for fit_no, sums in totals.items():
            indices = np.arange(len(sums))
            fit_nos = np.full_like(indices, fit_no)
            yield pa.record_batch({"fit_no": fit_nos, "cell": indices, "total": sums})

    return aggregate_partition
