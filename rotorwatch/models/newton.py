"""Newton's method for the one-class objective: per-task partial sums and the solver update that uses their totals.

A row's *violation* is ``offset - weights . row``. The hinge loss max(0, violation) is smoothed quadratically within
``width`` of 0; only rows in that smoothing band contribute to the Hessian.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The band is narrowed until it holds this fraction of the outliers, or too few rows to estimate the Hessian.
_BAND_SHARE = 0.25
_BAND_ROWS = 40
# Rows exactly on the decision boundary never leave the band, however many there are. Narrowing therefore also stops
# once the width is small relative to both the kernel values, which lie in [0, 1], and the offset.
_FINE_WIDTH = 2e-4
_FINE_SHARE = 0.01
# A step whose predicted decrease is below this fraction of the band width has a negligible effect on the boundary.
_TOLERANCE = 1e-3
# Line search: every pass also evaluates these fractions of the last step, so an overshoot costs only one extra pass.
_STEP_FRACTIONS = np.append(0.5 ** np.arange(16), 0)

# One matrix per trial, holding the rows in its smoothing band.
Bands = list[np.ndarray]


class Trial(NamedTuple):
    """A candidate solution (weights, then offset), the step that produced it, and the smoothing band's half-width."""

    point: np.ndarray
    step: np.ndarray
    width: float

    def along_step(self) -> np.ndarray:
        """Return one line search point per step fraction, from the full step down to zero."""
        return self.point - np.outer(1 - _STEP_FRACTIONS, self.step)


def invert_lower_triangular(lower: np.ndarray) -> np.ndarray:
    """Return the inverse of a lower triangular matrix.

    ``np.linalg.inv`` is avoided on purpose: some OpenBLAS builds deadlock in its LU factorisation after a fork, and
    PySpark forks to start its JVM.
    """
    if len(lower) == 1:
        return 1 / lower
    half = len(lower) // 2
    inverse = np.zeros_like(lower)
    inverse[:half, :half], inverse[half:, half:] = invert_lower_triangular(
        lower[:half, :half]
    ), invert_lower_triangular(lower[half:, half:])
    inverse[half:, :half] = (
        -inverse[half:, half:] @ lower[half:, :half] @ inverse[:half, :half]
    )
    return inverse


def hinge_sums(
    features: np.ndarray, trials: Sequence[Trial]
) -> tuple[np.ndarray, Bands]:
    """Return, for each trial, a row of sums and the rows in its smoothing band.

    The sums are the row count, the band row count, the hinge loss at each line search point and the loss gradient.
    """
    design_matrix = np.column_stack([-features, np.ones(len(features))])
    sums, bands = [], []
    for trial in trials:
        violations = trial.along_step() @ design_matrix.T
        width = trial.width
        slopes = np.clip((violations + width) / (2 * width), 0, 1)
        losses = np.where(
            violations >= width, violations, width * np.square(slopes)
        ).sum(axis=1)
        bands.append(
            design_matrix[np.abs(violations[0]) < width].astype(features.dtype)
        )
        sums.append(
            np.concatenate(
                [[len(features), len(bands[-1])], losses, slopes[0] @ design_matrix]
            )
        )
    return np.array(sums), bands


def band_products(chunks: Sequence[Bands]) -> np.ndarray:
    """Return each trial's unscaled Hessian: the sum of outer products of its band rows across all ``chunks``."""
    return np.array(
        [
            band.T @ band
            for band in (
                np.vstack(trial_bands, dtype=float) for trial_bands in zip(*chunks)
            )
        ]
    )


class NewtonSolver:
    """Damped Newton solver. Evaluate :func:`hinge_sums` at ``trial`` and call :meth:`advance` until ``done``."""

    def __init__(self, sample: np.ndarray, nu: float):
        self.nu = nu
        weights = sample.mean(axis=0)
        margins = sample @ weights
        self._stand_at(
            np.append(weights, np.quantile(margins, nu)),
            max(margins.std(), _FINE_WIDTH),
        )

    @property
    def weights(self) -> np.ndarray:
        return self.trial.point[:-1]

    def restart(self, num_features: int) -> None:
        """Warm-start on new data from the current trial, zero-padding the weights to ``num_features``."""
        point = np.insert(
            self.trial.point, -1, np.zeros(num_features - len(self.weights))
        )
        self._stand_at(point, self.trial.width)

    def advance(self, sums: np.ndarray, hessian: np.ndarray) -> None:
        points = self.trial.along_step()
        width = self.trial.width
        point, num_params = points[0], points.shape[1]
        (num_rows, num_band_rows), losses, gradient = np.split(
            sums, [2, 2 + len(points)]
        )
        num_outliers = self.nu * num_rows
        objectives = (
            np.square(points[:, :-1]).sum(axis=1) / 2
            - points[:, -1]
            + losses / num_outliers
        )
        if self.trial.step.any() and objectives[0] > objectives[-1]:
            self._stand_at(points[objectives[:-1].argmin()], width)
            return

        gradient = gradient / num_outliers + np.append(self.weights, -1)
        # With an empty band the offset has zero curvature, so substitute the curvature of a single row.
        diagonal = np.append(
            np.ones(num_params - 1),
            0 if num_band_rows else 1 / (2 * width * num_outliers),
        )
        inv_cholesky = invert_lower_triangular(
            np.linalg.cholesky(hessian / (2 * width * num_outliers) + np.diag(diagonal))
        )
        step = -inv_cholesky.T @ (inv_cholesky @ gradient)
        band_too_large = num_band_rows > max(_BAND_ROWS, _BAND_SHARE * num_outliers)
        if -gradient @ step > _TOLERANCE * width:
            self.trial = Trial(point + step, step, width)
        elif band_too_large and width > min(_FINE_WIDTH, _FINE_SHARE * abs(point[-1])):
            self._stand_at(point + step, width / 2)
        else:
            self.done = True

    def _stand_at(self, point: np.ndarray, width: float) -> None:
        self.trial, self.done = Trial(point, np.zeros_like(point), width), False
