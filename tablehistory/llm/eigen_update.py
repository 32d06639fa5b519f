"""Keep the eigenvectors of a sum of squares up to date while vectors are added to it one at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    """Vectors seen so far: their number, exact integer sums, and the eigenvalues (ascending) and
    eigenvectors (columns) of their squared deviations from the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray


def empty_spectrum(width: int) -> Spectrum:
    return Spectrum(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))


def with_vector(s: Spectrum, x: np.ndarray) -> Spectrum:
    """Add one integer vector: a rank-one update along its deviation from the mean so far."""
    values, basis = s.values, s.basis
    if s.n:
        values, basis = updated(values, basis, (x - s.sums / s.n) * np.sqrt(s.n / (s.n + 1)))
    return Spectrum(s.n + 1, s.sums + x, values, basis)


def merged(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors: one update for each eigenvector of ``b`` and one between the means."""
    if not a.n or not b.n:
        return a if a.n else b
    between = (b.sums / b.n - a.sums / a.n) * np.sqrt(a.n * b.n / (a.n + b.n))
    values, basis = a.values, a.basis
    for column in [between, *(b.basis * np.sqrt(np.maximum(b.values, 0))).T]:
        values, basis = updated(values, basis, column)
    return Spectrum(a.n + b.n, a.sums + b.sums, values, basis)


def updated(values: np.ndarray, basis: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding the outer product of ``added`` with itself.

    Directions that the new vector does not touch, and all but one of a set of equal eigenvalues, are left as
    they are (deflation); the others move to the roots of the secular equation.
    """
    z = added @ basis
    size = np.sqrt(z @ z)
    small = 8 * EPS * max(values[-1], size * size)
    if size * size <= EPS * small:
        return values, basis
    basis = basis.copy()
    moved = np.flatnonzero(np.abs(z) * size > small)
    for i, j in zip(moved, moved[1:]) if (np.diff(values[moved]) <= small).any() else ():
        if values[j] - values[i] <= small:  # turn both eigenvectors so that only the second is touched
            length = np.hypot(z[i], z[j])
            c, s = z[j] / length, z[i] / length
            basis[:, i], basis[:, j] = c * basis[:, i] - s * basis[:, j], s * basis[:, i] + c * basis[:, j]
            z[i], z[j] = 0, length
    moved = moved[z[moved] != 0]
    roots, turn = secular(values[moved], z[moved])
    values = values.copy()
    values[moved], basis[:, moved] = roots, basis[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + z z', for ascending, different d and z without zeros.

    Each root of 1 + sum(z^2 / (d - root)) lies between two neighbouring poles.  All roots are searched at once,
    as distances from their nearer pole, by fitting one fraction to the poles on either side.
    """
    k, z2 = len(d), z * z
    ends = np.append(d, d[-1] + z2.sum())
    middle = (ends[1:] - ends[:-1]) / 2
    at_middle = 1 + (z2 / (d - d[:, None] - middle[:, None])).sum(1)
    right = (at_middle < 0) & (np.arange(k) < k - 1)  # the root is nearer to the pole on its right
    pole = np.where(right, ends[1:], d)
    to_poles = d - pole[:, None]
    left_pole, right_pole = d - pole, ends[1:] - pole
    low, high = np.where(right, -middle, 0.0), np.where(right, 0.0, np.where(at_middle < 0, 2 * middle, middle))
    low = np.where((at_middle < 0) & ~right, middle, low)
    near, far, weight = np.where(right, right_pole, left_pole), np.where(right, left_pole, right_pole), np.where(right, np.roll(z2, -1), z2)
    root = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (to_poles - root[:, None])
        f, slope = 1 + inverse @ z2, (inverse * inverse) @ z2
        low, high = np.where(f < 0, root, low), np.where(f < 0, high, root)
        # The fraction keeps the weight of the nearer pole, and the value and the slope at this point.
        a, b = near - root, far - root
        p, q, r = f - b * slope - (a - b) * weight / (a * a), (a + b) * f - a * b * slope, a * b * f
        with np.errstate(all="ignore"):
            spread = np.sqrt(np.maximum(q * q - 4 * p * r, 0))
            after = root + np.where(q <= 0, (q - spread) / (2 * p), 2 * r / (q + spread))
        # A root much closer to its pole than this point may come out as the pole itself, which it never is.
        before, root = root, np.where((after >= low) & (after <= high) & (after != 0), after, (low + high) / 2)
        if (np.abs(root - before) <= 1e-6 * np.abs(root)).all():  # steps shrink quadratically
            break
    gaps = to_poles - root[:, None]  # d - eigenvalue, free of cancellation
    # The vector for which these roots are exact; it gives orthogonal eigenvectors even where roots are close.
    others = np.where(np.arange(k)[:, None] < np.arange(k), d[:, None], ends[1:, None])
    others[-1] = d - 1
    fitted = np.sqrt(np.abs(np.prod(gaps / (d - others), axis=0)))
    turn = (np.copysign(fitted, z) / gaps).T
    return pole + root, turn / np.sqrt((turn * turn).sum(0))
