"""Compute the leading eigenvectors of a symmetric matrix by spectral divide and conquer.

Based on Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the Symmetric
Eigenvalue Decomposition and the SVD" (2013). The polar factor of ``A - shift * I`` is +1 on the eigenspace above the
shift and -1 on the one below, so it gives a projector onto each. Each subspace is then solved as a smaller eigenproblem.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ROUNDING = np.finfo(float).eps
# Six iterations are enough for a singular value as small as machine epsilon to converge to 1.
_POLAR_STEPS = 6
_SHIFTS_TO_TRY = 30


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a non-singular symmetric matrix's polar factor by QR-based dynamically weighted Halley (QDWH) iteration."""
    factor = matrix / np.linalg.norm(matrix)
    identity = np.eye(len(matrix))
    sigma_min = _ROUNDING
    for _ in range(_POLAR_STEPS):
        gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
        a = np.sqrt(1 + gamma) + np.sqrt(
            2 - gamma + 2 * (2 - sigma_min**2) / (sigma_min**2 * np.sqrt(1 + gamma))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q1, q2 = np.split(np.linalg.qr(np.vstack([np.sqrt(c) * factor, identity])).Q, 2)
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q1 @ q2.T
        factor = (factor + factor.T) / 2
        sigma_min = min(
            sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2), 1.0
        )
    return factor


def eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield eigenvalues in descending order, each with a unit eigenvector whose largest-magnitude entry is positive.

    Subspaces are split lazily, so the first few pairs cost a fraction of the full decomposition.
    """
    tolerance = 4 * len(matrix) * _ROUNDING * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    stack = [(np.eye(len(matrix)), matrix)]
    while stack:
        basis, block = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) > tolerance:
            stack += [
                (basis @ subspace, subspace.T @ block @ subspace)
                for subspace in _split_spectrum(block, tolerance, rng)
            ]
            continue
        for i in np.argsort(-diagonal, kind="stable"):
            vector = basis[:, i]
            yield diagonal[i], vector * np.sign(vector[np.abs(vector).argmax()])


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift within the spectrum.

    The diagonal's median tends to bisect the spectrum. If it hits an eigenvalue, random shifts near the mean are tried.
    """
    size, identity = len(block), np.eye(len(block))
    centred = (block + block.T) / 2 - np.trace(block) / size * identity
    fallback_shifts = (
        rng.uniform(-1, 1, _SHIFTS_TO_TRY) * np.linalg.norm(centred) / size
    )
    for shift in (np.median(np.diag(centred)), *fallback_shifts):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            approx_basis = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
            upper, lower = np.split(
                np.linalg.qr(projector @ approx_basis, mode="complete").Q,
                [rank],
                axis=1,
            )
            if np.linalg.norm(lower.T @ centred @ upper) <= tolerance:
                return lower, upper
    raise np.linalg.LinAlgError("no shift splits the spectrum")
