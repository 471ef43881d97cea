"""Mine association rules by extending a token prefix within its conditional pattern base.

The search space is partitioned as in FP-growth, but frequent itemsets are not fully enumerated, because their number
doubles with each token that URLs share. A branch is pruned as soon as it cannot contain a minimal rule. Sets of URLs
are stored as integer bitsets with one bit per distinct path, regardless of how many URLs have that path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import product
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class _Item(NamedTuple):
    """Tokens that occur in exactly the same URLs and are therefore interchangeable in a rule."""

    tokens: list[str]
    unwanted: int
    wanted: int


def grow_rules(
    pattern_base: pa.Table, min_support: Callable[[int], float], min_confidence: float
) -> Iterator[tuple[tuple[str, ...], int, float]]:
    """Yield the tokens that extend a prefix (not itself a rule) into a rule, with that rule's support and confidence.

    Each row of ``pattern_base`` has a ``path`` of additional tokens, the number of ``urls`` with that path, and their
    ``support``, the number that are unwanted (positive). All minimal rules are yielded, plus some non-minimal ones.
    ``min_support`` maps a number of additional tokens to the required support and must be non-decreasing.
    """
    support, url_counts = (
        pattern_base[name].to_numpy() for name in ("support", "urls")
    )
    count_positives = _make_support_counter(support)
    count_negatives = _make_support_counter(url_counts - support)
    items = _find_frequent_items(
        pattern_base["path"], support, url_counts - support, min_support(1)
    )
    stack = [((), _to_bitset(support > 0), _to_bitset(url_counts > support), [], items)]
    while stack:
        itemset, parent_positives, parent_negatives, parent_exclusions, items = (
            stack.pop()
        )
        candidates, rule_support, extension_support = (
            [],
            min_support(len(itemset) + 1),
            min_support(len(itemset) + 2),
        )
        for item in items:
            positives = parent_positives & item.unwanted
            negatives = parent_negatives & item.wanted
            if (n_positives := count_positives(positives)) < rule_support:
                continue
            # Each item must uniquely exclude some negative URL; otherwise confidence is at least as high without it.
            unique_exclusions = [
                *(excluded & item.wanted for excluded in parent_exclusions),
                parent_negatives ^ negatives,
            ]
            if not all(unique_exclusions):
                continue
            if (
                confidence := n_positives / (n_positives + count_negatives(negatives))
            ) >= min_confidence:
                yield from (
                    (tokens, n_positives, confidence)
                    for tokens in product(*itemset, item.tokens)
                )
            elif n_positives >= extension_support:
                candidates.append((item, positives, negatives, unique_exclusions))

        for idx, (item, positives, negatives, unique_exclusions) in enumerate(
            candidates
        ):
            remaining_items = [candidate[0] for candidate in candidates[idx + 1 :]]
            # Upper bound on confidence: keep all positives and only the negatives that contain every remaining item.
            unavoidable_negatives = reduce(
                and_, (other.wanted for other in remaining_items), negatives
            )
            if (n_positives := count_positives(positives)) / (
                n_positives + count_negatives(unavoidable_negatives)
            ) >= min_confidence:
                stack.append(
                    (
                        (*itemset, item.tokens),
                        positives,
                        negatives,
                        unique_exclusions,
                        remaining_items,
                    )
                )


def _find_frequent_items(
    paths: pa.ChunkedArray,
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    min_support: float,
) -> list[_Item]:
    """Return the frequent items in ``paths``, weighted by per-path URL counts, with the fewest positive paths first."""
    postings = pa.table(
        {"token": pc.list_flatten(paths), "row": pc.list_parent_indices(paths)}
    )
    postings = (
        postings.group_by("token", use_threads=False)
        .aggregate([("row", "list")])
        .sort_by("token")
    )
    tokens_by_bitsets: dict[tuple[int, int], list[str]] = {}
    for token, rows in zip(postings["token"].to_pylist(), postings["row_list"]):
        rows = rows.values.to_numpy()
        if positive_counts[rows].sum() >= min_support:
            has_token = np.zeros(len(paths), bool)
            has_token[rows] = True
            tokens_by_bitsets.setdefault(
                (
                    _to_bitset(has_token & (positive_counts > 0)),
                    _to_bitset(has_token & (negative_counts > 0)),
                ),
                [],
            ).append(token)
    return sorted(
        (_Item(tokens, *bitsets) for bitsets, tokens in tokens_by_bitsets.items()),
        key=lambda item: item.unwanted.bit_count(),
    )


def _make_support_counter(url_counts: np.ndarray) -> Callable[[int], int]:
    """Return a function that sums ``url_counts`` over a bitset of paths, using one popcount per bit plane."""
    bit_planes = [
        _to_bitset(url_counts >> power & 1)
        for power in range(int(url_counts.max()).bit_length())
    ]
    if len(bit_planes) <= 1:
        return int.bit_count
    return lambda paths: sum(
        (paths & plane).bit_count() << power for power, plane in enumerate(bit_planes)
    )


def _to_bitset(mask: np.ndarray) -> int:
    return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")
