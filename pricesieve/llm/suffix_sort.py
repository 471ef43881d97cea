"""Deep-shallow suffix sorting for the buckets within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004). Most
suffixes differ within a few bytes, so multikey quicksort orders them cheaply. The remaining groups share long
prefixes and are sorted with a blind trie, which skips straight to the bytes at which they differ.

The order is represented as ranks: a suffix's rank is the number of suffixes known to sort before it. Suffixes
that are still tied share a rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

SHALLOW_BYTES = 32
_KEY_BYTES = 8

# A blind trie stores no text. A leaf lists the indices of equal suffixes; a branch is (depth, children keyed by byte).
Node = list[int] | tuple[int, dict[int, "Node"]]


def rank_suffixes(
    data: bytes,
    starts: np.ndarray,
    bucket_ids: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_BYTES,
) -> np.ndarray:
    """Rank the suffixes of ``data`` at ``starts`` by bucket id, then by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Sorting ``starts`` by rank gives the suffix array.
    """
    bucket_sizes = np.bincount(bucket_ids)
    ranks = (np.cumsum(bucket_sizes) - bucket_sizes)[bucket_ids]
    _multikey_quicksort(data, starts, ranks, min(shallow_depth, depth))
    if depth > shallow_depth:
        _sort_deep(data, starts + shallow_depth, ranks, depth - shallow_depth)
    return ranks


def _filter_tied_members(ranks: np.ndarray, members: np.ndarray) -> np.ndarray:
    groups = ranks[members]
    return members[np.bincount(groups)[groups] > 1]


def _pick_group_representatives(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pick one value from each group and return it for every member of that group."""
    representatives = np.empty(groups.max() + 1, values.dtype)
    representatives[groups] = values
    return representatives[groups]


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Three-way partition every group on its pivot's next eight bytes; only the equal partition advances in depth."""
    uint64_view = np.ndarray(len(data), ">u8", data + bytes(_KEY_BYTES), strides=(1,))
    bytes_compared = np.zeros(len(starts), np.int64)
    # Shuffle the members to randomize the pivots. The resulting ranks do not depend on the choice of pivot.
    members = np.random.default_rng(0).permutation(
        _filter_tied_members(ranks, np.arange(len(ranks)))
    )
    while len(members := members[bytes_compared[members] < depth]):
        groups, offsets = ranks[members], bytes_compared[members]
        excess_bits = (8 * np.maximum(offsets + _KEY_BYTES - depth, 0)).astype(
            np.uint64
        )
        keys = uint64_view[starts[members] + offsets] >> excess_bits
        pivots = _pick_group_representatives(groups, keys)
        less, equal, greater = keys < pivots, keys == pivots, keys > pivots
        n_less, n_equal = (
            np.bincount(groups[mask], minlength=len(ranks))[groups]
            for mask in (less, equal)
        )
        ranks[members] = groups + ~less * n_less + greater * n_equal
        bytes_compared[members[equal]] += _KEY_BYTES
        members = _filter_tied_members(ranks, members)


def _sort_deep(data: bytes, starts: np.ndarray, ranks: np.ndarray, width: int) -> None:
    """Break remaining ties on the ``width`` bytes at ``starts``, using one blind trie per tied group."""
    members = _filter_tied_members(ranks, np.arange(len(ranks)))
    members = members[np.argsort(ranks[members])]
    keys = [data[start : start + width] for start in starts[members].tolist()]
    rank_offsets = [0] * len(members)
    for group_start, group_end in pairwise(
        np.flatnonzero(np.diff(ranks[members], prepend=-1, append=-1)).tolist()
    ):
        root = [group_start]
        for member in range(group_start + 1, group_end):
            root = _insert_into_blind_trie(root, member, keys)
        n_preceding = 0
        for leaf in _iter_leaves(root):
            for member in leaf:
                rank_offsets[member] = n_preceding
            n_preceding += len(leaf)
    ranks[members] += np.array(rank_offsets, np.int64)


def _insert_into_blind_trie(root: Node, member: int, keys: list[bytes]) -> Node:
    """Insert a member into the trie and return the root.

    The descent inspects only the bytes at branch depths. The leaf it reaches shares the longest common prefix
    with the new key, so a single full comparison determines where to insert the new branch.
    """
    key, node, path = keys[member], root, []
    while type(node) is tuple:
        path.append(node)
        depth, children = node
        node = children.get(key[depth]) or next(iter(children.values()))
    leaf_key = keys[node[0]]
    if leaf_key == key:
        node.append(member)
        return root
    prefix_len = (
        len(key)
        - ((int.from_bytes(key) ^ int.from_bytes(leaf_key)).bit_length() + 7) // 8
    )

    sentinel = siblings = {0: root}
    edge = 0
    for depth, children in path:
        if depth == prefix_len:
            children[key[depth]] = [member]
            return root
        if depth < prefix_len:
            siblings, edge = children, key[depth]
    siblings[edge] = (
        prefix_len,
        {leaf_key[prefix_len]: siblings[edge], key[prefix_len]: [member]},
    )
    return sentinel[0]


def _iter_leaves(root: Node) -> Iterator[list[int]]:
    """Yield the leaves of a trie in lexicographic order."""
    stack = [root]
    while stack:
        if type(node := stack.pop()) is tuple:
            stack += map(node[1].get, sorted(node[1], reverse=True))
        else:
            yield node
