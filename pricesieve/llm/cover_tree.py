"""A cover tree over one block of integer points, built and searched level by level.

Based on Lang and Schubert, "Accelerating k-Means Clustering with Cover Trees" (2023). Each node is a ball centred on one
of its points. If the centre is closer to one codebook entry than to any other by more than the ball's diameter, then by
the triangle inequality all of the node's points can be assigned to that entry without computing their distances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pricesieve.llm.arrays import segment_offsets

# Ratio of a parent's radius to the covering radius of its children.
_SCALE = 1.3
_LEAF_POINTS = 16
# In high dimensions a ball covers few points, so any points still uncovered after this many children form one leaf.
_MAX_CHILDREN = 32
# Square roots introduce rounding error. This margin defers near ties to the exact integer comparison.
_MARGIN = 1 + 1e-12


class CoverTree(NamedTuple):
    """An array-backed cover tree. Node ``i`` spans ``sizes[i]`` of ``points`` from ``starts[i]``, centre first.

    Node 0 is the root. A node's children are the ``n_children`` nodes starting at ``first_child``; the first shares
    its parent's centre. ``sums`` holds the sum of all points in each node's subtree.
    """

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    sums: np.ndarray

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return one row per codebook entry: the count of its assigned points, followed by their coordinate sums."""
        (nodes, node_labels), (indices, labels), _ = self._search(codebook)
        totals = np.zeros((len(codebook), 1 + codebook.shape[1]), np.int64)
        np.add.at(
            totals, node_labels, np.column_stack([self.sizes[nodes], self.sums[nodes]])
        )
        label_order = np.argsort(labels)
        unique_labels, offsets, counts = np.unique(
            labels[label_order], return_index=True, return_counts=True
        )
        totals[unique_labels, 0] += counts
        totals[unique_labels, 1:] += np.add.reduceat(
            self.points[indices[label_order]], offsets, dtype=np.int64
        )
        return totals

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, int]:
        """Return each point's nearest codebook entry (lowest index on ties) and the number of distances computed."""
        (nodes, node_labels), (indices, labels), n_distances = self._search(codebook)
        assignments = np.empty(len(self.points), np.int64)
        assignments[_expand_ranges(self.starts[nodes], self.sizes[nodes])] = np.repeat(
            node_labels, self.sizes[nodes]
        )
        assignments[indices] = labels
        return assignments, n_distances

    def _search(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return subtree and per-point assignments, each as two rows (indices, labels), and the distance count."""
        subtrees, single_points, n_distances = [], [], 0
        nodes = np.zeros(1, np.int64)
        candidates = np.ones((1, len(codebook)), bool)
        while len(nodes):
            n_distances += int(candidates.sum())
            squared = _candidate_distances(
                self.points[self.starts[nodes]], codebook, candidates
            )
            best = squared.argmin(axis=1)
            distances = np.sqrt(squared)
            candidates &= (
                distances
                <= ((distances.min(axis=1) + 2 * self.radii[nodes]) * _MARGIN)[:, None]
            )
            resolved = (candidates.sum(axis=1) == 1) | (self.radii[nodes] == 0)
            subtrees.append([nodes[resolved], best[resolved]])
            nodes = nodes[~resolved]
            candidates = candidates[~resolved]

            leaf_sizes = np.where(self.n_children[nodes] == 0, self.sizes[nodes], 0)
            indices = _expand_ranges(self.starts[nodes], leaf_sizes)
            point_candidates = np.repeat(candidates, leaf_sizes, axis=0)
            single_points.append(
                [
                    indices,
                    _candidate_distances(
                        self.points[indices], codebook, point_candidates
                    ).argmin(axis=1),
                ]
            )
            n_distances += int(point_candidates.sum())

            candidates = np.repeat(candidates, self.n_children[nodes], axis=0)
            nodes = _expand_ranges(self.first_child[nodes], self.n_children[nodes])
        return np.hstack(subtrees), np.hstack(single_points), n_distances


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from non-empty ``points``. Return the tree and the original row index of each of its points."""
    points, order = points.astype(np.int64), np.arange(len(points))
    starts = np.zeros(1, np.int64)
    sizes = np.array([len(points)])
    levels = []
    while len(starts):
        indices = _expand_ranges(starts, sizes)
        offsets = np.cumsum(sizes) - sizes
        members = points[order[indices]]
        node_ids = np.repeat(np.arange(len(starts)), sizes)
        squared_radii = np.maximum.reduceat(
            squared_distances(members, members[offsets][node_ids]), offsets
        )
        sums = np.add.reduceat(members, offsets)

        split_mask = ((sizes > _LEAF_POINTS) & (squared_radii > 0))[node_ids]
        indices = indices[split_mask]
        node_ids = node_ids[split_mask]
        child_ids = node_ids * (_MAX_CHILDREN + 1) + _assign_children(
            members[split_mask], node_ids, squared_radii / _SCALE**2
        )
        child_order = np.argsort(child_ids, kind="stable")
        order[indices] = order[indices[child_order]]
        _, child_offsets, child_sizes = np.unique(
            child_ids[child_order], return_index=True, return_counts=True
        )
        levels.append(
            (
                starts,
                sizes,
                np.sqrt(squared_radii),
                np.bincount(node_ids[child_offsets], minlength=len(starts)),
                sums,
            )
        )
        starts = indices[child_offsets]
        sizes = child_sizes
    starts, sizes, radii, n_children, sums = map(np.concatenate, zip(*levels))
    first_child = 1 + np.cumsum(n_children) - n_children
    return (
        CoverTree(points[order], starts, sizes, radii, first_child, n_children, sums),
        order,
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared Euclidean distances between integer points."""
    differences = np.subtract(left, right, dtype=np.int64)
    return np.einsum("ij,ij->i", differences, differences)


def _assign_children(
    points: np.ndarray, node_ids: np.ndarray, squared_radii: np.ndarray
) -> np.ndarray:
    """Greedily assign points to children: each node's first uncovered point covers all others within the radius."""
    child_ids = np.full(len(points), _MAX_CHILDREN)
    uncovered = np.arange(len(points))
    for child_id in range(_MAX_CHILDREN):
        if not len(uncovered):
            break
        centre_indices = np.flatnonzero(np.diff(node_ids, prepend=-1))
        centres = np.repeat(
            points[centre_indices],
            np.diff(centre_indices, append=len(node_ids)),
            axis=0,
        )
        outside = squared_distances(points, centres) > squared_radii[node_ids]
        child_ids[uncovered[~outside]] = child_id
        uncovered = uncovered[outside]
        points = points.compress(outside, axis=0)
        node_ids = node_ids[outside]
    return child_ids


def _candidate_distances(
    points: np.ndarray, codebook: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute each point's squared distance to its candidate entries. Other entries get the maximum int64 value."""
    squared = np.full(candidates.shape, np.iinfo(np.int64).max)
    for label, centroid in enumerate(codebook):
        rows = np.flatnonzero(candidates[:, label])
        squared[rows, label] = squared_distances(points.take(rows, axis=0), centroid)
    return squared


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts, sizes) + segment_offsets(sizes)
