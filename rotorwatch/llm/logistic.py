"""Logistic regression on a document's feature view, fitted in memory on a bounded sample and scored in Spark SQL.

A view is a struct of ``values``, a fixed number of dense features, and ``flags``, the indices of the active binary
features. Flags are stored sparsely and the solver is Hessian-free, so fitting scales with the number of active flags.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW_SCHEMA = "struct<values: array<float>, flags: array<int>>"

_TOLERANCE = 1e-4
# Solve each Newton step until the residual norm is this fraction of the gradient norm. The next step corrects the rest.
_STEP_RESIDUAL = 0.05


class ViewShape(NamedTuple):
    values: int
    flags: int


class SparseMatrix:
    """Design matrix with one row per view: its dense values, then a 0/1 column for every flag.

    Supports ``matrix @ vector`` and ``vector @ matrix``. If a ``wanted`` mask is given, all other flags are zeroed.
    """

    # Makes NumPy defer ``vector @ matrix`` to this class.
    __array_ufunc__ = None

    def __init__(
        self, shape: ViewShape, views: pa.ChunkedArray, wanted: np.ndarray | None = None
    ):
        views = views.combine_chunks()
        self._shape = shape
        self._values = (
            views.field("values")
            .flatten()
            .to_numpy()
            .reshape(len(views), shape.values)
            .astype(float)
        )
        flags = views.field("flags").flatten().to_numpy()
        rows = pc.list_parent_indices(views.field("flags")).to_numpy()
        selection = slice(None) if wanted is None else wanted[flags]
        self._flags = flags[selection].astype(np.intp)
        self._counts = np.bincount(rows[selection], minlength=len(views))
        self._starts = (np.cumsum(self._counts) - self._counts)[self._counts > 0]

    def __len__(self) -> int:
        return len(self._values)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        sums = self._values @ weights[: self._shape.values]
        sums[self._counts > 0] += np.add.reduceat(
            weights[self._shape.values :][self._flags], self._starts
        )
        return sums

    def __rmatmul__(self, weights: np.ndarray) -> np.ndarray:
        flag_sums = np.bincount(
            self._flags, np.repeat(weights, self._counts), self._shape.flags
        )
        return np.concatenate([weights @ self._values, flag_sums])


Matrix = np.ndarray | SparseMatrix


class Linear(NamedTuple):
    """Linear model that maps a feature view to log-odds."""

    shape: ViewShape
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        shape: ViewShape,
        matrix: Matrix,
        labels: np.ndarray,
        penalty: float,
        prior: float = 0.0,
    ) -> "Linear":
        """Fit 0/1 labels. An L2 penalty on standardised values shrinks predictions towards the ``prior`` log-odds."""
        num_features = sum(shape)
        if not len(labels):
            return cls(shape, np.zeros(num_features), prior)
        means = np.ones(len(labels)) @ matrix / len(labels)
        scales = np.ones(num_features)
        for index in range(shape.values):
            column = matrix @ np.eye(1, num_features, index)[0]
            scales[index] = 1 / column.std() if np.ptp(column) else 0

        def matvec(coefficients: np.ndarray) -> np.ndarray:
            weights = coefficients[:-1] * scales
            return matrix @ weights + coefficients[-1] - means @ weights

        def rmatvec(row_weights: np.ndarray) -> np.ndarray:
            return np.append(
                (row_weights @ matrix - row_weights.sum() * means) * scales,
                row_weights.sum(),
            )

        coefficients = _fit_newton(
            matvec, rmatvec, num_features + 1, labels, prior, penalty
        )
        weights = coefficients[:-1] * scales
        return cls(shape, weights, float(prior + coefficients[-1] - means @ weights))

    def calibrated(self, matrix: Matrix, labels: np.ndarray) -> "Linear":
        """Apply Platt scaling using held-out examples. Regularisation limits the adjustment on small samples."""
        margins = matrix @ self.weights + self.bias
        design = np.column_stack([margins, np.ones(len(labels))])
        slope_delta, intercept = _fit_newton(
            design.dot, design.T.dot, 2, labels, margins, penalty=1.0
        )
        return Linear(
            self.shape,
            self.weights * (1 + slope_delta),
            float(self.bias * (1 + slope_delta) + intercept),
        )

    def log_odds(self, view: Column) -> Column:
        weights = F.expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights.tolist())})"
        )
        terms = F.concat(
            F.transform(view["values"], lambda value, index: value * weights[index]),
            F.transform(
                view["flags"],
                lambda flag_index: weights[flag_index + self.shape.values],
            ),
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)


def _fit_newton(
    matvec: Callable,
    rmatvec: Callable,
    size: int,
    labels: np.ndarray,
    offset: np.ndarray | float,
    penalty: float,
) -> np.ndarray:
    """Fit ``size`` weights with Newton-CG. ``matvec`` multiplies by the design matrix, ``rmatvec`` by its transpose."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (offset + matvec(weights))).sum()
            + penalty / 2 * weights @ weights
        )

    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        return (
            rmatvec(probabilities * (1 - probabilities) * matvec(vector))
            + penalty * vector
        )

    weights = np.zeros(size)
    best_loss = compute_loss(weights)
    while True:
        probabilities = (1 + np.tanh((offset + matvec(weights)) / 2)) / 2
        gradient = rmatvec(probabilities - labels) + penalty * weights
        step = _conjugate_gradients(hessian_matvec, gradient)
        while (
            gradient @ step > _TOLERANCE
            and (new_loss := compute_loss(weights - step)) >= best_loss
        ):
            step /= 2
        if gradient @ step <= _TOLERANCE:
            return weights
        weights, best_loss = weights - step, new_loss


def _conjugate_gradients(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs``, where ``matvec`` is a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > _STEP_RESIDUAL**2 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
