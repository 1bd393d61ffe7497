"""The largest eigenvalues of a symmetric matrix by contour integration.

A circle in the complex plane encloses the wanted interval of the real line. The
integral of (z - V)^-1 Y around it, taken at a few points, keeps of Y only what
lies in the eigenvectors of that interval; projecting V on the result gives them
(Rayleigh-Ritz). How many there must be is known beforehand from the inertia of
V - shift: the number of negative pivots is the number of eigenvalues below it.
"""

from __future__ import annotations

import numpy as np

POINTS = 8
ROUNDS = 40
NEIGHBOURS = 8
CLUSTER = 1e-6  # of the largest eigenvalue, about
NEGLIGIBLE = 1e-13  # of the largest eigenvalue: such directions hold rounding errors only


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same inertia for every shift."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        norm = np.linalg.norm(x)
        if norm:
            x[0] += np.copysign(norm, x[0])
            x /= np.linalg.norm(x)
            below = a[k + 1:, k + 1:]
            p = below @ x
            p -= (x @ p) * x
            below -= 2 * (np.outer(x, p) + np.outer(p, x))
            a[k + 1:, k] -= 2 * x * (x @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues above the shift: positive pivots of the shifted matrix."""
    least = np.finfo(float).tiny ** 0.5
    pivot, above = 1.0, 0
    for d, b in zip(diagonal.tolist(), [0.0, *off.tolist()]):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _interval(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that ends in the widest gap next to the wanted eigenvalues, and how many eigenvalues it holds.

    All eigenvalues lie between 0 and 1. Those closer together than ``CLUSTER`` are never parted.
    """
    size = len(diagonal)

    def place(k: int) -> float:
        """The k-th largest eigenvalue, roughly."""
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, off, middle) >= k else (low, middle)
        return low

    highest, gaps, k = place(1), [], wanted
    for _ in range(NEIGHBOURS):
        inside = count_above(diagonal, off, place(k) - CLUSTER)
        if inside == size:
            break
        end, after = place(inside), place(inside + 1)
        gaps.append((end - after, (end + after) / 2, inside))
        k = inside + 1
    if not gaps:
        return -1.0, 1.0, size
    gap, low, inside = max(gaps)
    return low, highest + gap / 2, inside


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` is symmetric without negative eigenvalues. Directions without any variance are left out.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01 if size else 0.0
    if top == 0:
        return np.zeros(0), np.zeros((size, 0))
    scaled = matrix / top
    diagonal, off = tridiagonal(scaled)
    wanted = min(wanted, count_above(diagonal, off, NEGLIGIBLE))
    low, high, inside = _interval(diagonal, off, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(1j * np.pi / 2 * (1 + nodes))
    identity = np.eye(size)
    resolvents = [np.linalg.inv((centre + turn) * identity - scaled) for turn in turns]
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + NEIGHBOURS)))
    last = np.inf
    for _ in range(ROUNDS):
        basis = sum(w / 2 * (turn * (resolvent @ basis)).real
                    for w, turn, resolvent in zip(weights, turns, resolvents))
        basis, _ = np.linalg.qr(basis)
        values, mix = np.linalg.eigh(basis.T @ scaled @ basis)  # of the small projected matrix
        basis = basis @ mix
        found = values > low
        errors = np.linalg.norm(scaled @ basis[:, found] - basis[:, found] * values[found], axis=0)
        error = errors.max(initial=0)
        if found.sum() == inside and (error < 1e-15 or error >= last / 2 and error < 1e-12):
            order = np.argsort(-values[found])[:wanted]
            return values[found][order] * top, basis[:, found][:, order]
        last = error
    raise ArithmeticError(f"{inside} eigenvalues lie in the interval, {int(found.sum())} were found")
