import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesieve.operators.growth import compute_series_stats, compute_rolling_stats
from pricesieve.operators.segments import build_month_segments, merge_month_segments
from pricesieve.plans import statistics
from tests.comparing import assert_rows_equal, assert_results_equal, collect_sorted_rows
from tests.made_up import (
    DAY,
    INF,
    NAN,
    make_daily_candles,
    make_df,
    make_catalog_rows,
    write_tables,
)

# Each case is (closes, expected ratios, expected volatility, expected growth).
GROWTH_CASES = {
    "final growth is not the peak": ([100, 110, 99], [1, 1.1, 0.9], 0.1, 0.99),
    "flat": ([50, 50, 50], [1, 1, 1], 0, 1),
    "the opening 1 counts": ([10, 20], [1, 2], math.sqrt(1 / 2), 2),
    "there and back": ([10, 20, 10], [1, 2, 0.5], math.sqrt(7 / 12), 1),
    "missing close": ([10, NAN, 20, 40], [1, 1, 1, 2], 0.5, 2),
    "ends at zero": ([10, 5, 0], [1, 0.5, 0], 0.5, 0),
    "zero over zero": ([10, 0, 0], [1, 0, 1], math.sqrt(1 / 3), 0),
    "starts at zero": ([0, 5, 10], [1, INF, 2], None, INF),
    "falls from zero": ([0, -5], [1, -INF], None, -INF),
    "passes through zero": ([10, 0, 5], [1, 0, INF], None, None),
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    candles = [
        row
        for figi, (closes, *_) in GROWTH_CASES.items()
        for row in reversed(make_daily_candles(figi, map(float, closes)))
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        instruments=make_catalog_rows(*GROWTH_CASES),
        candles=candles,
    )
    return (
        {row.figi: row for row in statistics.period_stats(spark, data_dir).collect()},
        statistics.enriched_history(spark, data_dir).orderBy("dt").collect(),
    )


@pytest.mark.parametrize("case", GROWTH_CASES)
def test_stats_match_hand_computed_values(worked, case):
    stats, history = worked
    closes, ratios, volatility, growth = GROWTH_CASES[case]
    assert stats[case][-3:] == pytest.approx((volatility, growth, len(closes)))
    rows = [row for row in history if row.figi == case]
    assert [row.incr_rate for row in rows] == pytest.approx(ratios)
    assert (
        {row.total_incr for row in rows}
        == {rows[-1].cum_incr}
        == {stats[case].total_incr}
    )


def make_closes_df(spark, series, step=DAY):
    rows = [
        (str(series_id), date(2021, 1, 1) + index * step, close)
        for series_id, closes in enumerate(series)
        for index, close in enumerate(closes)
    ]
    return make_df(spark, rows, "figi string, dt date, closed double")


def one_by_one(closes):
    with np.errstate(all="ignore"):
        values = np.array(closes, dtype=float)
        ratios = np.nan_to_num(
            [1.0, *(values[1:] / values[:-1])], nan=1.0, posinf=INF, neginf=-INF
        )
        return *(
            None if pd.isna(value) else float(value)
            for value in (ratios.std(ddof=1), ratios.prod())
        ), len(closes)


CLOSES = st.one_of(st.floats(0.01, 1000), st.sampled_from([None, 0.0, -2.0]))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(CLOSES, min_size=2, max_size=12), min_size=10, max_size=20))
def test_series_stats_and_merged_month_segments_match_numpy_reference(spark, series):
    closes_df = make_closes_df(spark, series, step=11 * DAY)
    expected = [
        (str(series_id), *one_by_one(values)) for series_id, values in enumerate(series)
    ]
    for stats_df in (
        compute_series_stats(closes_df),
        merge_month_segments(build_month_segments(closes_df)),
    ):
        assert_rows_equal(
            collect_sorted_rows(
                stats_df, "figi", "std_incr_rate", "total_incr", "count"
            ),
            expected,
        )


def test_stats_are_scale_invariant(spark):
    series = np.random.default_rng(0).uniform(1, 9, (20, 15))
    assert_results_equal(
        *(
            compute_series_stats(make_closes_df(spark, (series * scale).tolist()))
            for scale in (1, 73.5)
        )
    )


def test_rolling_stats_ignore_closes_before_window(spark):
    stats = collect_sorted_rows(
        compute_rolling_stats(
            make_closes_df(spark, [[0.0, 1e6, 0.3, 0.3, 0.3]]), days=3
        )
    )
    assert stats[0][2:] == (None, INF, 2)
    assert stats[-1][2:] == (0.0, 1.0, 3)
