"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, "Matrix Computations", chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds only the requested
eigenvalues, and inverse iteration computes their eigenvectors.
"""

import math
from typing import NamedTuple

import numpy as np

from rotorwatch.functions.draws import make_rng

_EPSILON = np.finfo(float).eps
_MIN_PIVOT = 1e-280
_BISECTIONS = 110
_INVERSE_ITERATIONS = 4
# Eigenvalues closer than this fraction of the norm form a cluster, whose eigenvectors must be reorthogonalized.
_CLUSTER_GAP = 1e-3


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``) entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """Upper bound on the magnitude of any eigenvalue, by Gershgorin's theorem."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, as the number of negative terms in its Sturm sequence."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for entry, off_diag_squared in zip(self.diagonal, [0, *np.square(self.beside)]):
            pivots = entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < _MIN_PIVOT] = -_MIN_PIVOT
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        ranks = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -self.norm)
        high = np.full(count, self.norm)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            too_high = self.count_below(middle) > ranks
            low = np.where(too_high, low, middle)
            high = np.where(too_high, middle, high)
        return (low + high) / 2

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return one unit eigenvector per row for ``eigenvalues``, which must be in descending order."""
        vectors = make_rng(0, "inverse iteration").normal(
            size=(len(eigenvalues), len(self.diagonal))
        )
        cluster_start = 0
        for index, eigenvalue in enumerate(eigenvalues):
            if index and eigenvalues[index - 1] - eigenvalue > _CLUSTER_GAP * self.norm:
                cluster_start = index
            cluster = vectors[cluster_start:index]
            for _ in range(_INVERSE_ITERATIONS):
                vector = self._solve_shifted(eigenvalue, vectors[index])
                # The second Gram-Schmidt pass removes the rounding error left by the first.
                for _ in range(2):
                    vector -= (cluster @ vector) @ cluster
                vectors[index] = vector / np.linalg.norm(vector)
        return vectors

    def _solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system by Gaussian elimination with partial pivoting.

        The matrix is singular by design, so tiny pivots are clamped to a minimum magnitude.
        """
        min_pivot, size = _EPSILON * self.norm, len(rhs)
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]

        def clamp_pivot(pivot: float, *rest: float) -> tuple[float, ...]:
            return math.copysign(max(abs(pivot), min_pivot), pivot), *rest

        upper_rows = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for i in range(1, size):
            next_row = off_diagonal[i - 1], diagonal[i], off_diagonal[i], rhs[i]
            pivot_row, other = (
                (clamp_pivot(*next_row), row)
                if abs(next_row[0]) > max(abs(row[0]), min_pivot)
                else (clamp_pivot(*row), next_row)
            )
            factor = other[0] / pivot_row[0]
            upper_rows.append(pivot_row)
            row = (
                other[1] - factor * pivot_row[1],
                other[2] - factor * pivot_row[2],
                0.0,
                other[3] - factor * pivot_row[3],
            )
        reversed_solution = [0.0, 0.0]
        for pivot, upper1, upper2, value in reversed([*upper_rows, clamp_pivot(*row)]):
            reversed_solution.append(
                (
                    value
                    - upper1 * reversed_solution[-1]
                    - upper2 * reversed_solution[-2]
                )
                / pivot
            )
        return np.array(reversed_solution[:1:-1])


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, np.ndarray]:
    """Return the tridiagonal form of a symmetric matrix and the unit Householder vectors used, one per row."""
    work = matrix.astype(float)
    reflectors = np.zeros((max(len(matrix) - 2, 0), len(matrix)))
    for col, padded_reflector in enumerate(reflectors):
        subcolumn = work[col + 1 :, col]
        submatrix = work[col + 1 :, col + 1 :]
        reflector = padded_reflector[col + 1 :]
        if np.linalg.norm(subcolumn[1:]) > _EPSILON**2 * np.abs(work.diagonal()).max():
            signed_norm = math.copysign(np.linalg.norm(subcolumn), subcolumn[0])
            reflector[:] = subcolumn
            reflector[0] += signed_norm
            reflector /= np.linalg.norm(reflector)
            product = submatrix @ reflector
            update = np.outer(
                reflector, 2 * (product - (reflector @ product) * reflector)
            )
            submatrix -= update + update.T
            subcolumn[0] = -signed_norm
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(eigenvalues)
    for reflector in reflectors[::-1]:
        vectors -= np.outer(2 * (vectors @ reflector), reflector)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return scale * eigenvalues, np.sign(largest_entries) * vectors
