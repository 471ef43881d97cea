"""NumPy solvers for the changepoint and least absolute deviation fits, neither of which has a closed form.

Spark passes in one row per series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np

from pricesieve.functions.jumps import (
    Splits,
    sound_closes,
    argsort_valid_first,
    find_splits_by_row,
)

# Default settings of the Prophet model (Taylor and Letham, "Forecasting at Scale", 2018).
BENDS = 25
BEND_RANGE = 0.8
FLEXIBILITY = 0.05
SEASON_SCALE = 10.0

# Maximum ratio of a model's RMSE to the least-squares line's, over all closes including outliers.
MAX_ERROR_OVER_LINE = 1.04

# Lower bounds that keep the system solvable when the model fits a series exactly.
_MIN_VARIANCE = 1e-10
_MIN_RIDGE = 1e-6
_ROUNDING = 1e-13

# Sized so that one batch fits in the CPU cache and one changepoint search uses about 50 MB.
_POINTS_PER_STACK = 8192
_POINTS_PER_SEARCH = 250_000
# The search pads its linear systems to a multiple of this size, so that many can be solved in one call.
_SYSTEM_STEP = 5


class Season(NamedTuple):
    """A Fourier seasonality with a period of ``days``, fitted only to series spanning at least ``min_span`` days."""

    days: float
    harmonics: int
    min_span: int

    def waves(self, days: np.ndarray, enabled: bool) -> np.ndarray:
        """Return the Fourier features (sines, then cosines) for the given epoch days, or no columns if disabled."""
        cycle = _compute_fourier_cycle(self)
        return (
            cycle.take(days % len(cycle), axis=0)
            if enabled
            else np.empty((*days.shape, 0))
        )


@cache
def _compute_fourier_cycle(season: Season) -> np.ndarray:
    """Compute a seasonality's Fourier features for each day from the epoch until they repeat."""
    days = np.arange(season.days.as_integer_ratio()[0])
    angles = np.outer(days % season.days, np.arange(1, season.harmonics + 1)) * (
        2 * np.pi / season.days
    )
    return np.hstack([np.sin(angles), np.cos(angles)])


YEARLY = Season(days=365.25, harmonics=10, min_span=730)
WEEKLY = Season(days=7.0, harmonics=3, min_span=14)


class ModelSettings(NamedTuple):
    """Changepoint prior scale (with time and price scaled to 1) and the seasonalities to fit if the span allows."""

    flexibility: float = FLEXIBILITY
    yearly: bool = True
    weekly: bool = False


class Model(NamedTuple):
    """A piecewise linear trend plus seasonality. The trend starts as ``intercept + slope * t``, for ``t`` elapsed days.

    At each changepoint in ``bend_days``, the slope changes by the matching entry of ``bend_sizes``. Changepoints on and
    just before each of ``split_days`` are not market trend changes: they form a one-day ramp to the post-split price.
    ``season`` and ``week_season`` hold the yearly and weekly Fourier coefficients, or are empty if not fitted.
    """

    intercept: float
    slope: float
    bend_days: np.ndarray
    bend_sizes: np.ndarray
    split_days: np.ndarray
    season: np.ndarray
    week_season: np.ndarray
    train_rmse: float = 0.0

    def trend(self, elapsed: np.ndarray) -> np.ndarray:
        """Evaluate the trend ``elapsed`` days after the first observation."""
        changepoint_effect = (
            np.maximum(elapsed[:, None] - self.bend_days, 0) @ self.bend_sizes
        )
        return self.intercept + self.slope * elapsed + changepoint_effect

    def values(self, days: np.ndarray, first_day: int) -> np.ndarray:
        """Evaluate trend plus seasonality on the given epoch days."""
        values = self.trend(days - first_day)
        for season, weights in ((YEARLY, self.season), (WEEKLY, self.week_season)):
            if len(weights):
                values += season.waves(days, True) @ weights
        return values


class FitBatch(NamedTuple):
    """Fit results for equal-length series, one row each: indexes, models, inputs, validity mask and fitted values."""

    rows: Sequence[int]
    models: list[Model]
    days: np.ndarray
    closes: np.ndarray
    sound: np.ndarray
    fitted: np.ndarray


def predict_batch(
    models: Sequence[Model], days: np.ndarray, first_days: np.ndarray
) -> np.ndarray:
    """Evaluate each model on its row of ``days``. This is the batched equivalent of ``Model.values``."""
    counts = np.array([len(model.bend_days) for model in models])
    mask = np.arange(counts.max()) < counts[:, None]
    changepoint_days, deltas = np.zeros((2, *mask.shape))
    changepoint_days[mask] = np.concatenate([model.bend_days for model in models])
    deltas[mask] = np.concatenate([model.bend_sizes for model in models])
    linear_coefs = np.array([(model.intercept, model.slope) for model in models])
    elapsed = days - first_days[:, None]
    values = linear_coefs[:, :1] + linear_coefs[:, 1:] * elapsed
    for day, delta in zip(changepoint_days.T, deltas.T):
        values += np.maximum(elapsed - day[:, None], 0) * delta[:, None]
    for row, model in enumerate(models):
        for season, weights in ((YEARLY, model.season), (WEEKLY, model.week_season)):
            if len(weights):
                values[row] += season.waves(days[row], True) @ weights
    return values


def batch_indexes_by_shape(shapes: Sequence[tuple]) -> Iterator[tuple[int, ...]]:
    """Yield indexes of same-shape series in batches of bounded point count. Each shape starts with the series length."""
    for shape, rows in groupby(
        sorted(range(len(shapes)), key=shapes.__getitem__), shapes.__getitem__
    ):
        yield from batched(rows, math.ceil(_POINTS_PER_STACK / shape[0]))


def stack_series(series: Sequence[np.ndarray], rows: Sequence[int]) -> np.ndarray:
    """Stack the selected equal-length series into a matrix with one row per series."""
    return np.array([series[row] for row in rows])


class _SeriesBatch:
    """Equal-length series, with time and price scaled to 1, reduced to the statistics the changepoint search needs.

    Closes are split-adjusted to the latest scale. The base trend and seasonalities are linear in their coefficients,
    so they are partialled out once from the valid closes and from every candidate changepoint. Changepoints can then be
    selected from the small ``moments`` matrices alone. Every array has one row per series, and rows are independent.
    """

    def __init__(
        self, days: np.ndarray, closes: np.ndarray, has_yearly: bool, has_weekly: bool
    ) -> None:
        self.days = days
        self.elapsed = days - days[:, :1]
        self.closes = closes
        self.sound = valid_mask = sound_closes(closes)
        self.n_sound, self.splits = valid_mask.sum(axis=1), find_splits_by_row(
            self.elapsed, closes, valid_mask
        )
        adjusted = closes.astype(float)
        for row, splits in self.splits.items():
            adjusted[row] *= splits.to_latest_scale(self.elapsed[row])
        self.span = self.elapsed[:, -1:].astype(float)
        max_abs, max_abs_valid = (
            np.abs(arr).max(axis=1, keepdims=True)
            for arr in (adjusted, adjusted * valid_mask)
        )
        self.scale = np.where(
            max_abs_valid > 0, max_abs_valid, np.where(max_abs > 0, max_abs, 1)
        )
        time = self.elapsed / self.span
        values = adjusted / self.scale
        self.bend_days = np.take_along_axis(
            self.elapsed, _place_changepoints(valid_mask), axis=1
        )

        # One hinge per changepoint, then the closes. Time is the last axis, as NumPy is fastest along a long last axis.
        targets = np.empty((len(days), BENDS + 1, days.shape[1]))
        hinges = np.subtract(
            time[:, None], (self.bend_days / self.span)[..., None], out=targets[:, :-1]
        )
        hinges.clip(0, 1, out=hinges)
        targets[:, -1] = values

        yearly = YEARLY.waves(days, has_yearly)
        weekly = WEEKLY.waves(days, has_weekly)
        self.n_yearly = yearly.shape[-1]
        design = np.dstack([np.ones(days.shape), time, yearly, weekly])
        season_penalty = np.maximum(
            values.var(axis=1, where=valid_mask) / SEASON_SCALE**2, _MIN_RIDGE
        )
        ridge = (
            np.diag(np.arange(design.shape[-1]) >= 2) * season_penalty[:, None, None]
        )

        masked = design if valid_mask.all() else design * valid_mask[..., None]
        self.explained = np.linalg.solve(
            masked.mT @ masked + ridge, (targets @ masked).mT
        )
        self.left_over = np.subtract(
            targets, self.explained.mT @ design.mT, out=targets
        )
        masked = (
            self.left_over if valid_mask.all() else self.left_over * valid_mask[:, None]
        )
        self.moments = masked @ masked.mT + self.explained.mT @ ridge @ self.explained

    def fits(self, rows: Sequence[int], deltas: np.ndarray) -> FitBatch:
        """Build models from the changepoint slope changes ``deltas``, rescaled to units of price and days."""
        target_coefs = np.column_stack([-deltas, np.ones(len(deltas))])[..., None]
        weights = (self.explained @ target_coefs)[..., 0] * self.scale
        errors = (target_coefs.mT @ self.left_over)[:, 0]
        slopes = weights[:, 1] / self.span[:, 0]
        slope_changes = deltas * self.scale / self.span
        yearly, weekly = np.split(weights[:, 2:], [self.n_yearly], axis=1)
        rmse = np.sqrt(np.mean(errors**2, axis=1)) * self.scale[:, 0]
        no_splits = np.empty(0, self.elapsed.dtype)
        models = []
        for row, active in enumerate(deltas != 0):
            changepoints = self.bend_days[row][active], slope_changes[row][active]
            models.append(
                Model(
                    weights[row, 0],
                    slopes[row],
                    *changepoints,
                    no_splits,
                    yearly[row],
                    weekly[row],
                    rmse[row],
                )
            )
        for row in {
            *self.splits,
            *np.flatnonzero(self.n_sound < errors.shape[1]).tolist(),
        }:
            models[row], errors[row] = self._with_jumps(row, models[row], errors[row])
        return FitBatch(
            rows,
            models,
            self.days,
            self.closes,
            self.sound,
            self.closes - errors * self.scale,
        )

    def _with_jumps(
        self, row: int, model: Model, errors: np.ndarray
    ) -> tuple[Model, np.ndarray]:
        """Return the adjusted model and residuals for a series with splits or outliers.

        Adds split ramps, then blends with the least-squares line as needed to stay within ``MAX_ERROR_OVER_LINE``.
        """
        days = self.days[row]
        elapsed = self.elapsed[row]
        closes = self.closes[row]
        scale = self.scale[row, 0]
        if splits := self.splits.get(row):
            model = _add_split_ramps(model._replace(split_days=splits.days), splits)
            errors = (closes - model.values(days, days[0])) / scale
        intercept, slope = np.polynomial.polynomial.polyfit(elapsed, closes / scale, 1)
        line_errors = closes / scale - intercept - slope * elapsed
        weight = _max_blend_weight(errors, line_errors)
        errors = weight * errors + (1 - weight) * line_errors
        blended_model = model._replace(
            intercept=weight * model.intercept + (1 - weight) * intercept * scale,
            slope=weight * model.slope + (1 - weight) * slope * scale,
            **{
                field: weight * getattr(model, field)
                for field in ("bend_sizes", "season", "week_season")
            },
            train_rmse=np.sqrt(np.mean(errors**2)) * scale,
        )
        return blended_model, errors


def _place_changepoints(valid_mask: np.ndarray) -> np.ndarray:
    """Return candidate changepoint indexes, evenly spaced over each series' valid closes.

    Surplus candidates in a short series are placed on its last day, where they have no effect.
    """
    last = np.maximum(
        (valid_mask.sum(axis=1, keepdims=True) * BEND_RANGE).astype(int) - 1, 0
    )
    ordinals = np.arange(1, BENDS + 1)
    positions = np.minimum(
        (ordinals * (last / np.clip(last, 1, BENDS))).round().astype(int), last
    )
    return np.where(
        ordinals <= last,
        np.take_along_axis(argsort_valid_first(valid_mask), positions, axis=1),
        -1,
    )


def _add_split_ramps(model: Model, splits: Splits) -> Model:
    """Convert a split-adjusted trend back to unadjusted prices. Each split is a one-day ramp, so it stays continuous."""
    segment_starts = np.unique(
        np.concatenate([[0], model.bend_days, splits.days - 1, splits.days])
    )
    knots = np.append(segment_starts, segment_starts[-1] + 1)
    levels = model.trend(knots) / splits.to_latest_scale(knots)
    slopes = np.diff(levels) / np.diff(knots)
    return model._replace(
        intercept=levels[0],
        slope=slopes[0],
        bend_days=segment_starts[1:],
        bend_sizes=np.diff(slopes),
    )


def _max_blend_weight(errors: np.ndarray, line_errors: np.ndarray) -> float:
    """Return the model's maximum weight in a blend with the least-squares line. It is below 1 only for short series."""
    error_budget = (MAX_ERROR_OVER_LINE**2 - 1) * (line_errors @ line_errors)
    if errors @ errors <= line_errors @ line_errors + error_budget:
        return 1.0
    diff = errors - line_errors
    return (
        math.sqrt((diff @ line_errors) ** 2 + (diff @ diff) * error_budget)
        - diff @ line_errors
    ) / (diff @ diff)


def fit_trend_and_season(
    days: Sequence[np.ndarray],
    closes: Sequence[np.ndarray],
    settings: Sequence[ModelSettings],
) -> list[Model]:
    """Fit each series with a piecewise linear trend plus the Fourier seasonalities it is long enough for.

    Outliers are excluded from the fit but count towards its error, and splits are modelled as ramps rather than trends.
    Slope changes have a Laplace prior and are estimated jointly with the noise level. The solution is exact, so results
    do not depend on how the series are batched.
    """
    models = {}
    for batch in fit_in_batches(list(days), list(closes), settings):
        models.update(zip(batch.rows, batch.models))
    return [models[row] for row in range(len(models))]


def fit_in_batches(
    days: Sequence[np.ndarray],
    closes: Sequence[np.ndarray],
    settings: Sequence[ModelSettings],
) -> Iterator[FitBatch]:
    """Yield the fits described in ``fit_trend_and_season``, one batch of series at a time."""
    flexibility = np.array([config.flexibility for config in settings])
    for batches in _iter_search_batches(days, closes, settings):
        moments = np.concatenate([batch.moments for _, batch in batches])
        sample_sizes = np.concatenate([batch.n_sound for _, batch in batches])
        deltas = solve_changepoint_lasso(
            moments,
            sample_sizes,
            flexibility[[row for rows, _ in batches for row in rows]],
        )
        for rows, batch in batches:
            yield batch.fits(rows, deltas[: len(rows)])
            deltas = deltas[len(rows) :]


def _iter_search_batches(
    days: Sequence[np.ndarray],
    closes: Sequence[np.ndarray],
    settings: Sequence[ModelSettings],
) -> Iterator[list[tuple[Sequence[int], _SeriesBatch]]]:
    """Yield lists of ``(indexes, batch)`` pairs, each list sized for one changepoint search."""
    shapes = []
    for series_days, config in zip(days, settings):
        span = int(series_days[-1] - series_days[0])
        season_flags = (
            config.yearly and span >= YEARLY.min_span,
            config.weekly and span >= WEEKLY.min_span,
        )
        shapes.append((len(series_days), *season_flags))
    batches, n_points = [], 0
    for rows in batch_indexes_by_shape(shapes):
        length, *season_flags = shapes[rows[0]]
        batches.append(
            (
                rows,
                _SeriesBatch(
                    stack_series(days, rows), stack_series(closes, rows), *season_flags
                ),
            )
        )
        # Regardless of series length, the moment matrix and its copy use as much memory as 2 * BENDS points.
        n_points += len(rows) * (length + 2 * BENDS)
        if n_points >= _POINTS_PER_SEARCH:
            yield batches
            batches, n_points = [], 0
    if batches:
        yield batches


def _solve_active_set(
    moments: np.ndarray, rows: np.ndarray, sign: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the active changepoints against the closes and their signs; return both solutions and their moments.

    Few changepoints are active at once, so each system includes only those, and its size depends only on its series.
    """
    active = sign != 0
    solutions, solution_moments = np.zeros((2, 2, len(rows), BENDS))
    padded_sizes = -(-active.sum(axis=1) // _SYSTEM_STEP) * _SYSTEM_STEP
    for size in np.unique(padded_sizes[padded_sizes > 0]):
        group = np.flatnonzero(padded_sizes == size)
        selected = group[:, None], np.argsort(~active[group], kind="stable")[:, :size]
        mask = active[selected]
        flat_rows = rows[group, None] * (BENDS + 1) + selected[1]
        moment_rows = moments.reshape(-1, BENDS + 1).take(flat_rows, axis=0)
        gram = moments.take(
            flat_rows[..., None] * (BENDS + 1) + selected[1][:, None]
        ) * (mask[:, None] & mask[..., None])
        np.einsum("sii->si", gram)[:] += ~mask + _ROUNDING
        coefs = np.linalg.solve(
            gram, np.stack([moment_rows[..., -1] * mask, sign[selected]], axis=-1)
        )
        solutions[:, *selected] = np.moveaxis(coefs, -1, 0)
        solution_moments[:, group] = np.moveaxis(coefs.mT @ moment_rows, 1, 0)[..., :-1]
    return solutions, solution_moments


def solve_changepoint_lasso(
    moments: np.ndarray, sample_sizes: np.ndarray, flexibility: np.ndarray
) -> np.ndarray:
    """Solve the lasso for each series, with the penalty equal to its residual variance divided by ``flexibility``.

    The solution is linear in the penalty between the points where a changepoint enters or leaves the active set (Efron
    et al., "Least Angle Regression", 2004). Each series follows this regularisation path from an empty active set until
    it reaches its target penalty.
    """
    deltas, signs = np.zeros((2, len(moments), BENDS))
    path_penalty = np.full(len(moments), np.finfo(float).max)
    tolerance = np.full(len(moments), _ROUNDING)
    rows = np.arange(len(moments))
    while len(rows):
        xty = moments[rows, -1, :-1]
        yty = moments[rows, -1, -1]
        sign = signs[rows]
        active = sign != 0
        # At penalty p, the coefficients are ols - p * shrinkage and the residual correlations are corr + p * corr_slope.
        (ols, shrinkage), (fitted_corr, corr_slope) = _solve_active_set(
            moments, rows, sign
        )
        corr = xty - fitted_corr
        with np.errstate(divide="ignore", invalid="ignore"):
            exit_penalties = np.where(ols * sign < 0, ols / shrinkage, 0)
            event_penalties = np.fmax(
                np.where(
                    active,
                    exit_penalties,
                    np.abs(corr) / (1 - np.sign(corr) * corr_slope),
                ),
                0,
            )
            rss, weight = (
                np.maximum(yty - (xty * ols).sum(axis=1), 0),
                sample_sizes[rows] * flexibility[rows],
            )
            penalty = (
                2
                * rss
                / (
                    weight
                    + np.sqrt(
                        np.maximum(
                            weight**2 - 4 * rss * (sign * shrinkage).sum(axis=1), 0
                        )
                    )
                )
            )
        penalty = np.minimum(
            np.fmax(penalty, _MIN_VARIANCE / flexibility[rows]), path_penalty[rows]
        )
        deltas[rows] = ols - penalty[:, None] * shrinkage

        # Double the tolerance while events tie within rounding error, to prevent the path from cycling.
        max_penalty = path_penalty[rows] * (1 - tolerance[rows])
        tolerance[rows] = np.where(
            event_penalties.max(axis=1) > max_penalty, 2 * tolerance[rows], _ROUNDING
        )
        path_penalty[rows] = np.minimum(event_penalties.max(axis=1), max_penalty)
        next_event = np.arange(len(rows)), event_penalties.argmax(axis=1)
        signs[rows, next_event[1]] = np.where(
            active[next_event], 0, np.sign(corr[next_event])
        )
        rows = rows[path_penalty[rows] > penalty]
    return np.where(deltas**2 > _MIN_VARIANCE, deltas, 0)


def least_absolute_line(
    days: np.ndarray, closes: np.ndarray
) -> tuple[float, float, float]:
    """Fit a least absolute deviation line and return its first-day intercept, daily slope and mean absolute error.

    For a given slope the optimal intercept is the median residual, and the resulting loss is convex and
    piecewise linear in the slope. Tangents on either side of the minimum intersect at a lower bound,
    so this cutting-plane search evaluates each intersection until the loss reaches the bound.
    """
    scale = float(np.abs(closes).max()) or 1.0
    time = (days - days[0]).astype(float)
    values = closes / scale
    half = len(days) // 2

    def compute_tangent(slope: float) -> tuple[float, float, float]:
        residuals = values - slope * time
        order = np.argpartition(residuals, half)
        lower, upper = order[:half], order[-half:]
        return (
            residuals[upper].sum() - residuals[lower].sum(),
            time[lower].sum() - time[upper].sum(),
            slope,
        )

    # Scaled closes differ by at most 2 and are at least a day apart, so these slopes bracket the optimum.
    left = compute_tangent(-3.0)
    right = compute_tangent(3.0)
    while True:
        (low_error, low_gradient, low), (high_error, high_gradient, high) = left, right
        intersection = (
            high_error - low_error + low_gradient * low - high_gradient * high
        ) / (low_gradient - high_gradient)
        error, _, slope = min(left, right)
        if (
            error - (low_error + low_gradient * (intersection - low))
            <= 1e-10 * len(days)
            or not low < intersection < high
        ):
            return (
                float(np.median(values - slope * time)) * scale,
                slope * scale,
                max(error, 0.0) / len(days) * scale,
            )
        candidate = compute_tangent(intersection)
        left, right = (candidate, right) if candidate[1] < 0 else (left, candidate)
