"""Test that equal-length series are fitted in batches without affecting each other. All prices are synthetic."""

from unittest.mock import Mock

import numpy as np

from pricesieve.functions import bands, fitting, jumps
from pricesieve.functions.fitting import ModelSettings, fit_trend_and_season


def generate_random_walks(count, length):
    return np.exp(
        np.random.default_rng(length).normal(0, 0.01, (count, length)).cumsum(axis=1)
    )


def fitted(series):
    """Fit each series and return its model and prediction band as one flat list of numbers."""
    days = [3 * np.arange(len(closes)) for closes in series]
    settings = [ModelSettings(weekly=True)] * len(series)
    models = fit_trend_and_season(days, series, settings)
    models_with_bands = zip(
        models, bands.calibrate_bands(days, series, models, settings)
    )
    return [np.hstack(model + band).tolist() for model, band in models_with_bands]


def spy_on(monkeypatch, target, name):
    monkeypatch.setattr(target, name, spy := Mock(wraps=getattr(target, name)))
    return spy


def test_solver_calls_are_batched_across_series(monkeypatch):
    solve_spy = spy_on(monkeypatch, np.linalg, "solve")
    assert len(fitted(generate_random_walks(500, 40))) == 500
    assert solve_spy.call_count < 1000


def test_batched_fits_match_individual_fits_with_splits_outliers_and_mixed_lengths(
    monkeypatch,
):
    series = [
        closes
        for length in (300, 2, 40, 7)
        for closes in generate_random_walks(4, length)
    ]
    # Inject a stock split, an outlier, an all-zero series and a negative close.
    series[1][200:] /= 10
    series[2][50] *= 100
    series[9][:] = 0
    series[10][5] = -1
    individual_fits = [fitted([closes])[0] for closes in series]
    assert fitted(series) == individual_fits
    monkeypatch.setattr(fitting, "_POINTS_PER_STACK", 100)
    monkeypatch.setattr(fitting, "_POINTS_PER_SEARCH", 500)
    assert fitted(series) == individual_fits


def test_split_detection_runs_only_on_series_with_a_price_jump(monkeypatch):
    series = generate_random_walks(20, 40)
    find_splits_spy = spy_on(monkeypatch, jumps, "find_splits")
    series[7, 30:] /= 10
    splits_by_row = jumps.find_splits_by_row(
        np.tile(np.arange(40), (20, 1)), series, jumps.sound_closes(series)
    )
    assert {row: splits.days.tolist() for row, splits in splits_by_row.items()} == {
        7: [30]
    }
    assert find_splits_spy.call_count == 1


def test_band_calibration_is_batched_for_earlier_forecast_origins(monkeypatch):
    sound_closes_spy = spy_on(monkeypatch, bands, "sound_closes")
    fitted(generate_random_walks(100, 40))
    assert sound_closes_spy.call_count < 200


def test_solver_includes_only_active_changepoints(monkeypatch):
    solve_spy = spy_on(monkeypatch, np.linalg, "solve")
    days = np.arange(100)
    (model,) = fit_trend_and_season(
        [days],
        [(100 + np.abs(days - 40)) * generate_random_walks(1, 100)[0]],
        [ModelSettings()],
    )
    assert len(model.bend_days) > 0
    assert (
        max(call.args[0].shape[-1] for call in solve_spy.call_args_list) < fitting.BENDS
    )


def test_seasonal_fourier_terms_are_cached_for_all_days(monkeypatch):
    days = np.arange(-2000, 20_000, 7)
    angles = np.outer(days % 365.25, np.arange(1, 11)) * (2 * np.pi / 365.25)
    expected = np.hstack([np.sin(angles), np.cos(angles)])
    fitting.YEARLY.waves(days[:1], True)
    sin_spy = spy_on(monkeypatch, np, "sin")
    assert np.array_equal(fitting.YEARLY.waves(days, True), expected)
    assert not sin_spy.called


def test_model_evaluation_is_batched_for_earlier_forecast_origins(monkeypatch):
    calls, original_values = [], fitting.Model.values
    monkeypatch.setattr(
        fitting.Model, "values", lambda *args: calls.append(1) or original_values(*args)
    )
    fitted(generate_random_walks(100, 40))
    assert len(calls) == 100


def test_batch_predictions_match_per_model_predictions():
    days = 3 * np.arange(300)
    series = generate_random_walks(4, 300)
    # Inject a stock split, an outlier and a constant series.
    series[1, 200:] /= 10
    series[2, 50] *= 100
    series[3] = 7.0
    (fits,) = fitting.fit_in_batches(
        [days] * 4, series, [ModelSettings(weekly=True)] * 4
    )
    expected = [model.values(days, 0) for model in fits.models]
    np.testing.assert_allclose(fits.fitted, expected, rtol=1e-10)
    np.testing.assert_allclose(
        fitting.predict_batch(fits.models, fits.days, fits.days[:, 0]),
        expected,
        rtol=1e-10,
    )


def test_batch_residuals_are_contiguous_along_day_axis():
    batch = fitting._SeriesBatch(
        np.tile(np.arange(800), (3, 1)), generate_random_walks(3, 800), True, False
    )
    assert (
        batch.left_over.shape == (3, fitting.BENDS + 1, 800)
        and batch.left_over.flags.c_contiguous
    )
    assert np.abs(batch.left_over @ np.vander(np.arange(800) / 800, 2)).max() < 1e-9


def test_only_windows_around_outlier_candidates_are_sorted(monkeypatch):
    series = generate_random_walks(50, 200)
    sort_spy = spy_on(monkeypatch, np, "sort")
    # Inject an outlier.
    series[3, 100] *= 100
    assert np.argwhere(~jumps.sound_closes(series)).tolist() == [[3, 100]]
    assert (
        sum(np.size(call.args[0]) for call in sort_spy.call_args_list)
        == jumps.BAD_PRINT_WINDOW**2
    )


def test_close_is_valid_iff_near_rolling_median():
    closes = np.random.default_rng(0).choice(
        [6.0, 4.0, 9.0, 3.0, 12.0, 0.0, -6.0], 5000, p=[0.7, *[0.05] * 6]
    )
    for signed_closes in (closes, -closes):
        rolling_median = np.median(
            np.lib.stride_tricks.sliding_window_view(signed_closes, 7), axis=1
        )
        assert np.array_equal(
            jumps.sound_closes(signed_closes)[3:-3],
            np.abs(signed_closes[3:-3] - rolling_median) <= np.abs(rolling_median) / 2,
        )
