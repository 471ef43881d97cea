import random

import pytest

from pricesieve.operators.frontier import compute_pareto_layers
from pricesieve.operators.screens import Screen, apply_screens
from pricesieve.plans.screens import research_screens
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    INF,
    make_daily_candles,
    make_df,
    make_catalog_rows,
    write_tables,
)

STATS_SCHEMA = (
    "figi string, kind string, currency string, std_incr_rate double, total_incr double"
)

EXPECTED_PICKS = {
    Screen("null is not calm", 1, 2, ascending_std=True): "B",
    Screen("growth is ranked within the shortlist", 2, 2): "CD",
    Screen("best", 2): "CB",
    Screen("worst", 1, ascending_incr=True): "D",
    Screen("null growth is last going up", 9, ascending_incr=True): "DEABCN",
    Screen("null growth is last going down", 9, 9): "CBAEDN",
    Screen("wider than a rank limit reaches", 3, 5000): "CBA",
}


@pytest.mark.parametrize("screen", EXPECTED_PICKS, ids=lambda screen: screen.screen)
def test_screen_returns_expected_ranking(spark, screen):
    stats_by_figi = {
        "A": (0.01, 1.02),
        "B": (0.02, 1.05),
        "C": (0.03, 1.3),
        "D": (0.04, 0.9),
        "E": (None, 1.0),
        "N": (None, None),
    }
    stats_df = make_df(
        spark,
        [(figi, "etf", "usd", *stats) for figi, stats in stats_by_figi.items()],
        STATS_SCHEMA,
    )
    assert collect_sorted_rows(
        apply_screens(stats_df, [screen], ["currency"]), "rank", "figi"
    ) == list(enumerate(EXPECTED_PICKS[screen], 1))


def test_values_equal_to_nine_decimals_are_tie_broken_by_lowest_figi(spark):
    growth_by_figi = {
        "G": 2.0 + 1e-12,
        "F": 2.0,
        "H": 2.0 + 1e-8,
        "I": INF,
        "X": -1e-12,
        "Y": 0.0,
        "Z": -0.0,
    }
    stats_df = make_df(
        spark,
        [(figi, "etf", "rub", 0.01, value) for figi, value in growth_by_figi.items()],
        STATS_SCHEMA,
    )
    screened_df = apply_screens(stats_df, [Screen("growth", 9)], ["currency"])
    assert collect_sorted_rows(screened_df, "rank", "figi") == list(
        enumerate("IHFGXYZ", 1)
    )


def test_screen_titles():
    screens = [
        Screen("", 5, 20, ascending_std=True),
        Screen("", 5, 7, ascending_incr=True),
        Screen("", 5),
    ]
    assert [screen.title for screen in screens] == [
        "Min std 20, max incr",
        "Max std 7, min incr",
        "Max incr",
    ]


def test_research_screens_keep_instrument_with_one_close_after_trimming(
    spark, tmp_path
):
    candles = (
        make_daily_candles("A", [5.0, 10.0], "2021-09-26")
        + make_daily_candles("B", [5.0, 10.0], "2021-09-25")
        + make_daily_candles("C", [5.0])
    )
    data_dir = write_tables(
        tmp_path,
        instruments=make_catalog_rows("A", "B", "C", kind="etf"),
        candles=candles,
    )
    screened_df = research_screens(spark, data_dir)
    assert (
        collect_sorted_rows(screened_df, "figi", "std_incr_rate", "total_incr", "count")
        == [("A", None, 1.0, 1)] * 3
    )


@pytest.mark.parametrize("rows_per_task", [10_000, 0], ids=["in one task", "in slices"])
def test_pareto_layers_match_brute_force(spark, many_partitions, rows_per_task):
    rng = random.Random(0)
    rows = [
        (f"R{index}", "etf", "usd", rng.randrange(20) / 8, rng.randrange(20) / 8)
        for index in range(200)
    ]
    rows += [
        (f"L{index}", "etf", "rub", float(index // 2), float(index // 2 - index % 2))
        for index in range(60)
    ]
    expected, remaining = [], rows
    for layer in (1, 2, 3):
        dominated = [
            b
            for b in remaining
            if any(
                a[2] == b[2] and a[3] <= b[3] and a[4] >= b[4] and a[3:] != b[3:]
                for a in remaining
            )
        ]
        expected += [(row[0], layer) for row in remaining if row not in dominated]
        remaining = dominated
    stats_df = make_df(
        spark,
        [*rows, ("X", "etf", "usd", None, 9.0), ("Y", "etf", "usd", 0.0, INF)],
        STATS_SCHEMA,
    )
    assert collect_sorted_rows(
        compute_pareto_layers(stats_df, 3, rows_per_task), "figi", "layer"
    ) == sorted(expected)
