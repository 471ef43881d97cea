from datetime import date
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.functions.fitting import least_absolute_line
from pricesieve.plans import forecasts
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import make_daily_candles, make_catalog_rows, write_tables

CLOSES = st.one_of(
    st.integers(-2, 2).map(float), st.floats(-1e6, 1e6, allow_subnormal=False)
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.one_of(st.integers(0, 12), st.integers(0, 1460)),
        CLOSES,
        min_size=2,
        max_size=12,
    )
)
def test_least_absolute_line_matches_brute_force_minimum_error(points):
    days, closes = map(np.array, zip(*sorted(points.items())))
    intercept, slope, mae = least_absolute_line(days, closes)
    min_mae = min(
        np.abs(
            closes
            - closes[i]
            - (closes[j] - closes[i]) / (days[j] - days[i]) * (days - days[i])
        ).mean()
        for i, j in combinations(range(len(days)), 2)
    )
    tolerance = 1e-8 * np.abs(closes).max()
    assert mae == pytest.approx(min_mae, abs=tolerance)
    assert mae == pytest.approx(
        np.abs(closes - intercept - slope * (days - days[0])).mean(), abs=tolerance
    )


def test_robust_trend_is_unaffected_by_outlier(spark, tmp_path):
    candles = make_daily_candles(
        "A", [None, 10.0, 12.0, 1400.0, 16.0, 18.0]
    ) + make_daily_candles("B", [1.0, None])
    trends_df = forecasts.robust_trend(
        spark,
        write_tables(
            tmp_path, instruments=make_catalog_rows("A", "B"), candles=candles
        ),
    )
    assert_rows_equal(
        collect_sorted_rows(trends_df),
        [("A", 5, date(2021, 10, 19), 10.0, 2.0, 1386 / 5)],
    )


def test_constant_closes_have_exactly_zero_slope_and_train_rmse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        instruments=make_catalog_rows("A"),
        candles=make_daily_candles("A", [0.1] * 4),
    )
    assert collect_sorted_rows(
        forecasts.linear_trend(spark, data_dir), "slope", "train_rmse", "test_rmse"
    ) == [(0.0, 0.0, None)]
