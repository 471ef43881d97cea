"""Check that prediction intervals cover about 80% of future closes across different types of series."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.functions import bands
from pricesieve.functions.bands import calibrate_bands
from pricesieve.functions.fitting import ModelSettings, fit_trend_and_season

TRAIN, AHEAD = np.arange(400), np.arange(400, 430)
SHOCKS = np.random.default_rng(0).normal(0, 0.01, (300, 430))
SERIES = {
    "random walk": np.exp(SHOCKS.cumsum(axis=1)),
    "noise around a line": 1 + np.arange(430) / 1000 + SHOCKS,
    "with a split": np.exp(SHOCKS.cumsum(axis=1))
    / np.where(np.arange(430) < 350, 1, 10),
    "below zero": SHOCKS.cumsum(axis=1) - 1,
}


def fitted(days, closes):
    model_settings = [ModelSettings()] * len(closes)
    models = fit_trend_and_season([days] * len(closes), closes, model_settings)
    return zip(
        models, calibrate_bands([days] * len(closes), closes, models, model_settings)
    )


def coverage(series):
    within_band = []
    for closes, (model, band) in zip(series[:, AHEAD], fitted(TRAIN, series[:, TRAIN])):
        predicted = model.values(AHEAD, 0)
        errors = np.log(closes / predicted) if band.relative else closes - predicted
        within_band.append(np.abs(errors) <= band.ahead(AHEAD - TRAIN[-1]))
    return np.mean(within_band)


@pytest.mark.parametrize("kind", SERIES)
def test_held_out_coverage(kind):
    assert coverage(SERIES[kind]) == pytest.approx(0.8, abs=0.05)


def test_band_is_too_wide_for_trend_stationary_series_without_forecast_origins(
    monkeypatch,
):
    monkeypatch.setattr(bands, "ORIGINS", 0)
    assert coverage(SERIES["noise around a line"]) > 0.99


def test_band_is_independent_of_other_series():
    walks = SERIES["random walk"][:3, TRAIN]
    assert [band for _, band in fitted(TRAIN, walks)][2:] == [
        band for _, band in fitted(TRAIN, walks[2:])
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([0.0, -3.0, 1.0, 1.0, 1.0, 1.1, 1.2, 0.1, 100.0]),
        min_size=2,
        max_size=40,
    )
)
def test_band_is_always_finite_and_positive(closes):
    ((_, band),) = fitted(np.arange(len(closes)), [np.array(closes)])
    assert np.isfinite(band).all() and min(band.band, band.start_band) > 0
