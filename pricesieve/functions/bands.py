"""In-sample error bands and prediction intervals for fitted price models.

Prediction intervals are conformal. The model is refitted at several earlier forecast origins, and each refit's
out-of-sample errors are divided by its estimated band width. The quantile of these scores, with a finite-sample
correction, then scales the band estimated from the full fit. Each series is calibrated on its own training data only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pricesieve.functions.fitting import (
    Model,
    ModelSettings,
    fit_in_batches,
    stack_series,
    predict_batch,
    batch_indexes_by_shape,
)
from pricesieve.functions.jumps import (
    sound_closes,
    argsort_valid_first,
    find_splits_by_row,
)

BAND_SHARE = 0.8
# Backtest horizon after each origin. It also caps the spacing between origins, which keeps them recent.
HORIZON_DAYS = 30
ORIGINS = 8

# Minimum training size per fold, as a count and a fraction of the series, so that refits resemble the full fit.
_MIN_CLOSES = 8
_MIN_SHARE = 0.4
# Factors outside this range only indicate that prices were flat or exactly linear before or after the origins.
_FACTOR_RANGE = (0.05, 20.0)
# Keeps floating-point error inside the band when the model fits a series exactly.
_MIN_WIDTH = 1e-7


class Band(NamedTuple):
    """Interval half-width around a model: ``band`` in sample, and ``ahead`` after the last training day.

    A ``relative`` band is in log space, so it scales with the price, including across splits, and stays above zero.
    """

    relative: bool
    band: float
    start_band: float
    daily_band: float

    def ahead(self, days: np.ndarray) -> np.ndarray:
        """Return the half-width ``days`` days after the last training day."""
        return np.hypot(self.start_band, self.daily_band * np.sqrt(days))


class _BacktestFold(NamedTuple):
    """Valid, split-adjusted closes of one ``series``: training data before an origin, test data up to its horizon."""

    series: int
    days: np.ndarray
    closes: np.ndarray
    later_days: np.ndarray
    later_closes: np.ndarray


def calibrate_bands(
    days: Sequence[np.ndarray],
    closes: Sequence[np.ndarray],
    models: Sequence[Model],
    settings: Sequence[ModelSettings],
) -> list[Band]:
    """Return a calibrated band per series. Series too short to backtest get an uncalibrated random-walk band."""
    days, closes = list(days), list(closes)
    folds = [
        fold
        for series in _clean_series(days, closes)
        for fold in _generate_backtest_folds(*series)
    ]
    train_data = [fold.days for fold in folds], [fold.closes for fold in folds]
    refits = {}
    for batch in fit_in_batches(*train_data, [settings[fold.series] for fold in folds]):
        estimated_bands = _estimate_batch_bands(
            batch.days, batch.closes, batch.sound, batch.fitted
        )
        refits.update(zip(batch.rows, zip(batch.models, estimated_bands)))
    scores: list[list[np.ndarray]] = [[] for _ in models]
    for rows in batch_indexes_by_shape([fold.later_days.shape for fold in folds]):
        batch_folds = [folds[row] for row in rows]
        for fold, fold_scores in zip(
            batch_folds,
            _compute_normalized_errors(
                batch_folds, *zip(*(refits[row] for row in rows))
            ),
        ):
            scores[fold.series].append(fold_scores)
    return list(map(_scale_band, _estimate_bands(models, days, closes), scores))


def _clean_series(
    days: Sequence[np.ndarray], closes: Sequence[np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each series' index, days and split-adjusted closes, with outliers removed."""
    for rows in batch_indexes_by_shape([series_days.shape for series_days in days]):
        prices = stack_series(closes, rows)
        valid_mask = sound_closes(prices)
        splits = find_splits_by_row(stack_series(days, rows), prices, valid_mask)
        for i, row in enumerate(rows):
            valid_days = days[row][valid_mask[i]]
            valid_closes = closes[row][valid_mask[i]]
            yield row, valid_days, valid_closes * (
                splits[i].to_latest_scale(valid_days) if i in splits else 1.0
            )


def _generate_backtest_folds(
    series_index: int, days: np.ndarray, closes: np.ndarray
) -> Iterator[_BacktestFold]:
    """Yield a fold for each evenly spaced forecast origin that has enough training data."""
    recent_start = int(days.searchsorted(days[-1] - ORIGINS * HORIZON_DAYS))
    first_origin = max(_MIN_CLOSES, math.ceil(_MIN_SHARE * len(days)), recent_start)
    if first_origin >= len(days):
        return
    for origin in sorted(
        {
            first_origin + step * (len(days) - first_origin) // ORIGINS
            for step in range(ORIGINS)
        }
    ):
        end = max(
            days.searchsorted(days[origin - 1] + HORIZON_DAYS, side="right"), origin + 1
        )
        yield _BacktestFold(
            series_index,
            days[:origin],
            closes[:origin],
            days[origin:end],
            closes[origin:end],
        )


def _estimate_bands(
    models: Sequence[Model], days: Sequence[np.ndarray], closes: Sequence[np.ndarray]
) -> list[Band]:
    """Estimate bands that cover ``BAND_SHARE`` of the training closes and widen with the daily residual changes."""
    bands = {}
    for rows in batch_indexes_by_shape([series_days.shape for series_days in days]):
        fitted = np.array([models[row].values(days[row], days[row][0]) for row in rows])
        prices = stack_series(closes, rows)
        bands.update(
            zip(
                rows,
                _estimate_batch_bands(
                    stack_series(days, rows), prices, sound_closes(prices), fitted
                ),
            )
        )
    return [bands[row] for row in range(len(bands))]


def _estimate_batch_bands(
    days: np.ndarray, closes: np.ndarray, valid_mask: np.ndarray, fitted: np.ndarray
) -> list[Band]:
    is_positive = closes > 0
    is_relative = ((is_positive | ~valid_mask) & (fitted > 0)).all(axis=1) & (
        is_positive.mean(axis=1) >= BAND_SHARE
    )
    errors = _compute_residuals(closes, fitted, is_relative[:, None])
    max_abs_close = np.abs(closes).max(axis=1)
    min_width = _MIN_WIDTH * np.where(
        is_relative | (max_abs_close == 0), 1, max_abs_close
    )
    width = np.maximum(_band_widths(errors, days.shape[1]), min_width)
    # Outliers are masked as NaN, which sorts last.
    order = argsort_valid_first(valid_mask)
    error_diffs, day_gaps = (
        np.diff(np.take_along_axis(np.where(valid_mask, arr, np.nan), order, 1))
        for arr in (errors, days)
    )
    daily_width = _band_widths(
        error_diffs / np.sqrt(day_gaps), valid_mask.sum(axis=1) - 1
    )
    return list(
        map(Band, *(arr.tolist() for arr in (is_relative, width, width, daily_width)))
    )


def _band_widths(errors: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Return the ``BAND_SHARE`` quantile of each row's absolute errors, given ``counts`` errors per row."""
    return np.sort(np.abs(errors))[
        np.arange(len(errors)), np.ceil(BAND_SHARE * counts).astype(int) - 1
    ]


def _compute_normalized_errors(
    folds: Sequence[_BacktestFold],
    refits: Sequence[Model],
    estimated_bands: Sequence[Band],
) -> np.ndarray:
    """Return each fold's test errors divided by its estimated half-width. Folds must have equal test lengths."""
    days = np.array([fold.later_days for fold in folds])
    closes = np.array([fold.later_closes for fold in folds])
    first_days, last_days = np.array(
        [(fold.days[0], fold.days[-1]) for fold in folds]
    ).T
    bands = Band(*(np.array(field)[:, None] for field in zip(*estimated_bands)))
    errors = _compute_residuals(
        closes, predict_batch(refits, days, first_days), bands.relative
    )
    return errors / bands.ahead(days - last_days[:, None])


def _scale_band(band: Band, scores: Sequence[np.ndarray]) -> Band:
    if not scores:
        return band
    pooled = np.concatenate(scores)
    factor = np.clip(
        _abs_error_quantile(pooled, min(BAND_SHARE * (1 + 1 / len(pooled)), 1)),
        *_FACTOR_RANGE,
    )
    return band._replace(
        start_band=factor * band.start_band, daily_band=factor * band.daily_band
    )


def _compute_residuals(
    closes: np.ndarray, fitted: np.ndarray, is_relative: np.ndarray
) -> np.ndarray:
    """Return residuals. Relative rows use log ratios, which are infinite for a non-positive close or fitted value."""
    is_positive = (closes > 0) & (fitted > 0)
    ratios = np.divide(
        closes,
        fitted,
        out=np.full(closes.shape, np.inf),
        where=is_positive & is_relative,
    )
    return np.where(is_relative, np.log(ratios), closes - fitted)


def _abs_error_quantile(errors: np.ndarray, quantile: float) -> float:
    return float(np.sort(np.abs(errors))[math.ceil(quantile * len(errors)) - 1])
