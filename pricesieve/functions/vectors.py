"""Locality-sensitive hashing (LSH) of correlated unit vectors, and connected components of matched pairs."""

from __future__ import annotations

import math

import numpy as np

_SEED = 0
_ROUNDING_SLACK = 1e-12


def hashed_cells(
    vectors: np.ndarray, halvings: int, correlation: float, miss_rate: float
) -> np.ndarray:
    """Return each vector's cell in each LSH table, using ``halvings`` random hyperplanes per table (Charikar, 2002).

    Uses enough tables that a pair at ``correlation`` fails to share any cell with probability
    at most ``miss_rate``. More highly correlated pairs are missed less often.
    """
    collision_prob = (1 - math.acos(correlation) / math.pi) ** halvings
    n_tables = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    planes = np.random.default_rng(_SEED).standard_normal(
        (n_tables, vectors.shape[1], halvings)
    )
    hashes = np.column_stack(
        [(vectors @ table > 0) @ (1 << np.arange(halvings)) for table in planes]
    )
    return hashes + (np.arange(n_tables) << halvings)


def covering_cells(
    vectors: np.ndarray, halvings: int, correlation: float
) -> list[np.ndarray]:
    """Assign cells to each vector so that any pair with at least ``correlation`` is guaranteed to share one.

    Such a pair has a squared distance of at most ``2 - 2 * correlation``. Each table uses a disjoint set of
    orthogonal axes, so in at least one table the projected squared distance is at most that bound divided by the
    number of tables. A table's cells are its orthants. Each vector is assigned to every orthant within half the
    corresponding distance, so both vectors are assigned to the orthant containing their midpoint.
    """
    n_dims = vectors.shape[1]
    # Vectors are replicated to neighbouring orthants, so it takes four axes to halve the cell size three times.
    n_bits = math.ceil(halvings * 4 / 3)
    n_tables = min(n_bits // 3, n_dims // n_bits) if n_bits >= 3 else 1
    axes, _ = np.linalg.qr(
        np.random.default_rng(_SEED).standard_normal((n_dims, n_dims))
    )
    projections = (vectors @ axes[:, : n_tables * n_bits]).reshape(
        len(vectors) * n_tables, n_bits
    )

    rows = np.arange(len(projections))
    cells = (rows % n_tables) << n_bits
    budgets = np.full(
        len(projections), (2 - 2 * correlation) / n_tables / 4 + _ROUNDING_SLACK
    )
    for bit, projection in enumerate(projections.T):
        cells |= (projection[rows] > 0).astype(np.int64) << bit
        remaining = budgets - projection[rows] ** 2
        crosses = remaining >= 0
        rows = np.concatenate([rows, rows[crosses]])
        cells = np.concatenate([cells, cells[crosses] ^ (1 << bit)])
        budgets = np.concatenate([budgets, remaining[crosses]])
    return np.split(
        cells[np.argsort(rows)], np.cumsum(np.bincount(rows // n_tables))[:-1]
    )


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its component. ``adjacency[i, j]`` links ``src[i]`` to ``dst[j]``.

    One edge per node is merged first. For groups of duplicates, this allows nearly all other edges to be skipped.
    """
    roots = np.arange(n_nodes)
    if adjacency.any():
        for nodes, neighbours, edges in (
            (src, dst, adjacency),
            (dst, src, adjacency.T),
        ):
            has_edge = edges.any(axis=1)
            roots = _union_roots(
                roots, nodes[has_edge], neighbours[edges[has_edge].argmax(axis=1)]
            )
        rows, columns = np.nonzero(adjacency & (roots[src, None] != roots[dst]))
        roots = _union_roots(roots, src[rows], dst[columns])
    return roots


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find with path compression, attaching each edge's higher root to its lower root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
