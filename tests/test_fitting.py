import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.functions.fitting import (
    BENDS,
    MAX_ERROR_OVER_LINE,
    ModelSettings,
    fit_trend_and_season,
    solve_changepoint_lasso,
)
from pricesieve.functions.jumps import find_splits


def fit(closes):
    return fit_trend_and_season(
        [np.arange(len(closes))], [np.array(closes)], [ModelSettings()]
    )[0]


@pytest.mark.parametrize("flexibility", [0.001, 0.05, 5.0])
def test_changepoint_lasso_satisfies_kkt_conditions(flexibility):
    time = np.linspace(0, 1, 300)
    walks = 1 + np.random.default_rng(0).normal(0, 0.01, (200, 300)).cumsum(axis=1)
    hinges = np.maximum(time[:, None] - np.linspace(0.03, 0.8, BENDS), 0)
    linear_basis = np.vander(time, 2)
    targets = np.stack([np.column_stack([hinges, walk]) for walk in walks])
    detrended = targets - linear_basis @ np.linalg.pinv(linear_basis) @ targets

    slope_deltas = solve_changepoint_lasso(
        detrended.mT @ detrended, np.full(200, 300), np.full(200, flexibility)
    )

    residuals = detrended[:, :, -1:] - detrended[:, :, :-1] @ slope_deltas[:, :, None]
    subgradient = (detrended[:, :, :-1].mT @ residuals)[:, :, 0] / (
        (residuals**2).mean(axis=1) / flexibility
    )
    assert np.abs(subgradient).max() <= 1 + 1e-5
    assert subgradient[slope_deltas != 0] == pytest.approx(
        np.sign(slope_deltas[slope_deltas != 0]), abs=1e-5
    )


@pytest.mark.parametrize("place", [0, 50, 98, 99])
def test_outlier_is_excluded_from_fit_but_included_in_rmse(place):
    closes = 100 + 0.5 * np.arange(100)
    # Deliberately inject a 100x outlier.
    model = fit(np.where(np.arange(100) == place, 100 * closes, closes))
    assert (model.intercept, model.slope, len(model.bend_days)) == pytest.approx(
        (100, 0.5, 0)
    )
    assert model.train_rmse == pytest.approx(99 * closes[place] / 10)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([0.0, -3.0, 1.0, 1.0, 1.1, 1.2, 100.0]), min_size=2, max_size=40
    )
)
def test_train_rmse_is_within_tolerance_of_linear_baseline(closes):
    days = np.arange(len(closes))
    baseline_rmse = np.sqrt(
        np.mean((np.polyval(np.polyfit(days, closes, 1), days) - closes) ** 2)
    )
    assert fit(closes).train_rmse <= MAX_ERROR_OVER_LINE * baseline_rmse + 1e-9


@pytest.mark.parametrize(
    "ratios",
    [{50: 0.1}, {97: 0.1}, {98: 0.1}, {4: 0.5}, {90: 8.0}, {30: 0.5, 70: 0.2}],
    ids=str,
)
def test_stock_split_is_one_day_ramp_and_forecast_continues_from_new_price(ratios):
    days = np.arange(130)
    closes = 100 + 0.2 * days + np.random.default_rng(0).normal(0, 0.3, 130)
    for day, ratio in ratios.items():
        closes[day:] *= ratio
    model = fit(closes[:100])
    assert model.split_days.tolist() == list(ratios)
    assert model.values(days, 0) == pytest.approx(closes, rel=0.02)
    assert model.train_rmse == pytest.approx(
        np.sqrt(np.mean((model.values(days, 0) - closes)[:100] ** 2))
    )
    for day in ratios:
        before, midpoint, after = model.trend(day - np.array([1, 0.5, 0]))
        assert midpoint == pytest.approx((before + after) / 2)


@pytest.mark.parametrize(
    ("days", "closes"),
    [
        ([0, 1, 2, 3], [1, 3, 5, 7]),
        ([0, 1, 200, 201], [100, 101, 300, 301]),
        ([0, 1, 2, 3, 4], [5, 5, 500, 5, 5]),
        ([0, 1, 2, 3], [5, 5, 0, 0]),
    ],
    ids=["a line near zero", "a line across a halt", "a bad print", "no price"],
)
def test_find_splits_ignores_other_price_jumps(days, closes):
    assert not len(find_splits(np.array(days), np.array(closes, float)).days)
