"""Matrix-free iterative solvers. They only need matrix products, so the item matrix can stay distributed."""

from collections.abc import Callable

import numpy as np

from pickpost.operators.matrix.items import ItemMatrix
from pickpost.sources.catalogue import require_vectors_fit_in_memory

MAX_ITERATIONS = 2_000

# Extra vectors in the iteration block, which speed up convergence when eigenvalues are clustered.
GUARD_VECTORS = 10


def leading_eigenpairs(
    matrix: ItemMatrix, count: int, tolerance: float = 1e-9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of a symmetric matrix and their eigenvectors (LOBPCG; Knyazev, 2001).

    Each eigenvector's sign is chosen so that its largest-magnitude loading is positive.
    """
    require_vectors_fit_in_memory(matrix.cells.sparkSession, matrix.size)
    count = min(count, matrix.size)
    if count == 0:
        return np.zeros(0), np.zeros((matrix.size, 0))
    block_size = min(count + GUARD_VECTORS, matrix.size)
    subspace = vectors = np.random.default_rng(0).standard_normal(
        (matrix.size, block_size)
    )
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(subspace).Q
        product = matrix.times(basis)
        values, coefficients = (
            part[..., ::-1][..., :block_size]
            for part in np.linalg.eigh(basis.T @ product)
        )
        prev_vectors = vectors
        vectors = basis @ coefficients
        residuals = product @ coefficients - vectors * values
        if (
            np.linalg.norm(residuals[:, :count], axis=0).max()
            <= tolerance * np.abs(values).max()
        ):
            leading = vectors[:, :count]
            signs = np.sign(leading[np.abs(leading).argmax(axis=0), np.arange(count)])
            return values[:count], leading * signs
        subspace = np.hstack([vectors, residuals, prev_vectors])
    raise ArithmeticError(
        f"the eigenvectors did not converge in {MAX_ITERATIONS} iterations"
    )


def conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float = 1e-13,
) -> np.ndarray:
    """Solve a positive definite system, using its approximate ``diagonal`` as a Jacobi preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = initial_rho = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if rho <= tolerance**2 * initial_rho:
            return solution
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
    raise ArithmeticError(
        f"the solution did not converge in {MAX_ITERATIONS} iterations"
    )
