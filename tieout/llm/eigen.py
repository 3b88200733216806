"""Compute the leading eigenpairs of a symmetric matrix to double precision.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then
isolates only the requested eigenvalues, and inverse iteration finds their eigenvectors.
"""

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Eigenvalues closer than this fraction of the norm need their eigenvectors reorthogonalised.
CLUSTER_GAP = 1e-3
INVERSE_ITERATIONS = 5


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, scaled to a norm of at most 1."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift, as the negative pivots of its Sturm sequence."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for entry, off_diagonal_sq in zip(self.diagonal, [0, *self.beside**2]):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < EPSILON**3] = -(EPSILON**3)
            counts += pivots < 0
        return counts

    def leading_values(self, count: int) -> np.ndarray:
        """Return the `count` largest eigenvalues in descending order."""
        n_below = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2.0)
        high = np.full(count, 2.0)
        while np.any(high - low > 2 * EPSILON * np.abs(high) + EPSILON**2):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > n_below
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return (low + high) / 2

    def vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as columns, given `eigenvalues` in descending order."""
        # Perturb the shifts so all directions in a repeated eigenvalue's eigenspace grow equally.
        shifts = eigenvalues + 8 * EPSILON
        gaps = np.flatnonzero(-np.diff(eigenvalues) > CLUSTER_GAP)
        clusters = np.split(np.arange(len(eigenvalues)), gaps + 1)
        vectors = np.random.default_rng(0).uniform(
            -1, 1, (len(self.diagonal), len(eigenvalues))
        )
        for _ in range(INVERSE_ITERATIONS):
            vectors = self._solve(shifts, vectors)
            for cluster in clusters:
                vectors[:, cluster] = _orthonormalise(vectors[:, cluster])
        return vectors

    def _solve(self, shifts: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve `(T - shift) x = b` for each shift and `rhs` column `b`, with partial pivoting."""
        size = len(self.diagonal)
        ones = np.ones(len(shifts))
        off_diagonal = np.append(self.beside, 0)
        # Each row stores three entries starting at the diagonal, followed by its right-hand side.
        row = np.stack(
            [self.diagonal[0] - shifts, off_diagonal[0] * ones, 0 * ones, rhs[0]]
        )
        upper = []
        for i in range(1, size):
            entries = (
                off_diagonal[i - 1] * ones,
                self.diagonal[i] - shifts,
                off_diagonal[i] * ones,
            )
            next_row = np.stack([*entries, rhs[i]])
            should_swap = np.abs(next_row[0]) > np.abs(row[0])
            pivot_row = _with_safe_pivot(np.where(should_swap, next_row, row))
            other_row = np.where(should_swap, row, next_row)
            reduced_row = other_row - other_row[0] / pivot_row[0] * pivot_row
            upper.append(pivot_row)
            row = np.stack([reduced_row[1], reduced_row[2], 0 * ones, reduced_row[3]])
        upper.append(_with_safe_pivot(row))

        solution = np.zeros((size + 2, len(shifts)))
        for i, (diag, superdiag1, superdiag2, b) in reversed(list(enumerate(upper))):
            solution[i] = (
                b - superdiag1 * solution[i + 1] - superdiag2 * solution[i + 2]
            ) / diag
        return solution[:size]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` eigenvalues in descending order, and their unit eigenvectors as columns.

    Signs are normalised so that each eigenvector's largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    norm = np.abs(matrix).sum(axis=1).max() or 1.0
    tridiagonal, reflectors = tridiagonalise(matrix / norm)
    eigenvalues = tridiagonal.leading_values(count)
    eigenvectors = tridiagonal.vectors(eigenvalues)
    for reflector in reversed(reflectors):
        tail = eigenvectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    signs = np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(count)])
    return eigenvalues * norm, eigenvectors * signs


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors of the reduction."""
    work, reflectors = matrix.astype(np.float64), []
    for i in range(len(work) - 2):
        column = work[i + 1 :, i]
        submatrix = work[i + 1 :, i + 1 :]
        column_norm = np.linalg.norm(column)
        if column_norm < EPSILON**2:
            continue
        alpha = -np.copysign(column_norm, column[0])
        reflector = column.copy()
        reflector[0] -= alpha
        reflector /= np.linalg.norm(reflector)
        update = 2 * (submatrix @ reflector)
        update -= (reflector @ update) * reflector
        submatrix -= np.stack([reflector, update], axis=1) @ np.stack(
            [update, reflector]
        )
        column[0] = alpha
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work).copy(), np.diag(work, -1).copy()), reflectors


def _with_safe_pivot(row: np.ndarray) -> np.ndarray:
    row[0] = np.copysign(np.maximum(np.abs(row[0]), EPSILON), row[0])
    return row


def _orthonormalise(columns: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt in place, left to right. A second pass corrects rounding error."""
    for i, column in enumerate(columns.T):
        for _ in range(2):
            column -= columns[:, :i] @ (column @ columns[:, :i])
            column /= np.linalg.norm(column)
    return columns
