"""Distinguish bad prints from stock splits in a price series before fitting."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

# Beyond these close-to-close ratios, a split or a bad print is more likely than a real price move.
JUMP_UP = 1.5
JUMP_DOWN = 0.6

# A close that deviates from the centred rolling median by more than this fraction is treated as a bad print.
BAD_PRINT_SHARE = 0.5
BAD_PRINT_WINDOW = 7


class Splits(NamedTuple):
    """Detected splits: their effective ``days`` and the ``ratios`` of post-split to pre-split prices."""

    days: np.ndarray
    ratios: np.ndarray

    def to_latest_scale(self, days: np.ndarray) -> np.ndarray:
        """Return the adjustment factor that makes each day's price comparable with prices after the last split."""
        factors = np.append(np.cumprod(self.ratios[::-1])[::-1], 1.0)
        return factors[np.searchsorted(self.days, days, side="right")]


def sound_closes(closes: np.ndarray) -> np.ndarray:
    """Return a mask of valid closes, excluding bad prints. A series too short or noisy to judge is all valid.

    The last two closes are always valid if they are consistent with each other, since they may follow a recent split.
    ``closes`` is a single series or a 2-D array with one series per row.
    """
    if (length := closes.shape[-1]) < BAD_PRINT_WINDOW:
        return np.ones(closes.shape, bool)
    radius = BAD_PRINT_WINDOW // 2
    padded = np.concatenate(
        [closes[..., radius:0:-1], closes, closes[..., -2 : -radius - 2 : -1]], axis=-1
    )
    shifted = [padded[..., shift : shift + length] for shift in range(BAD_PRINT_WINDOW)]
    # A close near both the window minimum and maximum is also near the median, so few windows need sorting.
    valid = _is_near(closes, reduce(np.minimum, shifted)) & _is_near(
        closes, reduce(np.maximum, shifted)
    )
    if valid.all():
        return valid
    suspects = np.nonzero(~valid)
    valid[suspects] = _is_near(
        closes[suspects], np.sort([view[suspects] for view in shifted], axis=0)[radius]
    )
    previous = closes[..., -2:-1]
    last = closes[..., -1:]
    valid[..., -2:] |= (JUMP_DOWN * previous < last) & (last < JUMP_UP * previous)
    return valid | (2 * valid.sum(axis=-1, keepdims=True) <= length)


def _is_near(closes: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return np.abs(closes - reference) <= BAD_PRINT_SHARE * np.abs(reference)


def argsort_valid_first(valid: np.ndarray) -> np.ndarray:
    """Return indices that stably sort each series with its valid closes first."""
    return np.argsort(~valid, kind="stable")


def find_splits_by_row(
    days: np.ndarray, closes: np.ndarray, valid: np.ndarray
) -> dict[int, Splits]:
    """Return splits by row index, omitting series with none. Only the few series with a jump are searched."""
    packed = np.take_along_axis(
        np.where(valid & (closes > 0), closes, np.nan),
        argsort_valid_first(valid),
        axis=1,
    )
    ratios = packed[:, 1:] / packed[:, :-1]
    jump_rows = np.flatnonzero(
        ((ratios >= JUMP_UP) | (ratios <= JUMP_DOWN)).any(axis=1)
    ).tolist()
    splits_by_row = {
        row: find_splits(days[row, valid[row]], closes[row, valid[row]])
        for row in jump_rows
    }
    return {row: splits for row, splits in splits_by_row.items() if len(splits.days)}


def find_splits(days: np.ndarray, closes: np.ndarray) -> Splits:
    """Detect splits as isolated jumps between valid, positive closes, with ordinary moves on both sides.

    A jump that continues an adjacent slope, as a linear trend does near zero or across a long halt, is not a split.
    """
    if len(closes) < 3 or closes.min() <= 0:
        return Splits(days[:0], closes[:0])
    ratios = closes[1:] / closes[:-1]
    slopes = np.diff(closes) / np.diff(days)
    jumps = (ratios >= JUMP_UP) | (ratios <= JUMP_DOWN)
    isolated = jumps.copy()
    for current, neighbour in ((np.s_[1:], np.s_[:-1]), (np.s_[:-1], np.s_[1:])):
        isolated[current] &= ~jumps[neighbour] & (
            np.abs(slopes[current] - slopes[neighbour]) > np.abs(slopes[current]) / 2
        )
    return Splits(days[1:][isolated], ratios[isolated])
