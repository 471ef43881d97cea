"""Check every stage and simple screen against hand-computed results on a small dataset."""

from datetime import date

import pytest

from pricesieve.cli import JOBS
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import NAN, at, make_candle, write_tables

AUGUST = date(2021, 8, 2)
MONDAY = date(2021, 10, 25)
TUESDAY = date(2021, 10, 26)
INSTRUMENTS = [
    (1, None, "Nameless", "usd", "stock"),
    (2, "A", "Riser", "USD", "stock"),
    (3, "B", "Faller", "usd", "stock"),
    (4, "C", "Fund", "eur", "etf"),
    (5, "D", "Newcomer", "usd", "bond"),
]
CANDLES = [
    make_candle("A", "2021-08-02T07:00", 5.0),
    make_candle("A", "2021-10-25T07:00", 10.0),
    make_candle("A", "2021-10-26T07:00", 99.0),
    make_candle("A", "2021-10-26T07:00", 30.0, "2021-10-28"),
    make_candle("B", "2021-10-25T07:00", 8.0),
    make_candle("B", "2021-10-26T07:00", 4.0),
    make_candle("B", "2021-10-27T07:00", 1.0, resolution="hour"),
    make_candle("C", "2021-08-02T07:00", 2.0),
    make_candle("C", "2021-10-25T07:00", NAN),
    make_candle("D", "2021-10-25T07:00", 7.0),
    make_candle("D", "2021-11-01T06:00", 14.0),
]
# Job name -> (job options, columns to compare, expected rows).
EXPECTED = {
    "scan_instruments": ({}, "catalog_pos", [(1,), (2,), (3,), (4,)]),
    "project_instruments": ({}, "currency", [("eur",), *[("usd",)] * 4]),
    "drop_incomplete": ({}, "catalog_pos", [(2,), (3,), (4,), (5,)]),
    "scan_candles": ({}, "figi", list(zip("AAAABBCCD"))),
    "project_closes": (
        {},
        "closed",
        list(zip([None, 2.0, 4.0, 5.0, 7.0, 8.0, 10.0, 14.0, 30.0, 99.0])),
    ),
    "min_history": (
        {},
        "figi closed",
        list(zip("AAABBCC", [5.0, 10.0, 30.0, 8.0, 4.0, 2.0, None])),
    ),
    "attach_candles": ({"kind": "bond"}, "name dt closed", [("Newcomer", MONDAY, 7.0)]),
    "filter_currency": (
        {"currencies": ["eur"]},
        "figi dt",
        [("C", AUGUST), ("C", MONDAY)],
    ),
    "filter_recent": (
        {},
        "figi dt",
        [*zip("ABC", [MONDAY] * 3), *zip("AB", [TUESDAY] * 2)],
    ),
    "distinct_instruments": ({}, "figi", list(zip("ABC"))),
    "row_count": ({}, "figi n_rows", [("A", 3), ("B", 2), ("C", 2)]),
    "row_position": (
        {},
        "dt position",
        list(zip([AUGUST] * 2 + [MONDAY] * 3 + [TUESDAY] * 2, [0, 0, 0, 1, 1, 1, 2])),
    ),
    "month_label": ({}, "month", [("2021-08",)] * 2 + [("2021-10",)] * 5),
    "lookback_bounds": (
        {"lookbacks": [5]},
        "figi date_from",
        list(
            zip(
                "ABCD",
                map(
                    at,
                    [
                        "2021-10-23",
                        "2021-10-21T19:00",
                        "2021-10-20T19:00",
                        "2021-10-27T18:00",
                    ],
                ),
            )
        ),
    ),
    "growth_ratio": (
        {},
        "figi incr_rate",
        list(zip("AAABBCC", [1.0, 2.0, 3.0, 1.0, 0.5, 1.0, 1.0])),
    ),
    "cumulative_growth": (
        {},
        "figi cum_incr",
        list(zip("AAABBCC", [1.0, 2.0, 6.0, 1.0, 0.5, 1.0, 1.0])),
    ),
    "total_growth": ({}, "figi total_incr", [("A", 6.0), ("B", 0.5), ("C", 1.0)]),
    "instrument_stats": (
        {},
        "figi std_incr_rate",
        [("A", 1.0), ("B", 0.125**0.5), ("C", 0.0), ("D", 0.5**0.5)],
    ),
    "model_frame": ({}, "figi y", list(zip("AAABB", [5.0, 10.0, 30.0, 8.0, 4.0]))),
    "train_complement": (
        {"test_share": 0.5},
        "figi ds",
        [("A", AUGUST), ("A", MONDAY), ("B", MONDAY)],
    ),
    "tail_rows": (
        {"rows": 1},
        "figi closed from_end",
        [("A", 30.0, 1), ("B", 4.0, 1), ("C", None, 1)],
    ),
    "limit_universe": ({"entries": 2}, "catalog_pos figi", [(2, "A")] * 3),
    "history_coverage": ({}, "figi n_dt position", [("B", 2, 0), ("A", 3, 1)]),
    "append_chunks": ({}, "source figi", [("feed", figi) for figi in "AAAABBCCDD"]),
    "top_growth": (
        {"size": 1},
        "side figi total_incr",
        [("best", "A", 3.0), ("worst", "B", 0.5)],
    ),
    "top_volatility": ({"size": 1}, "side figi", [("calm", "B"), ("volatile", "A")]),
    "two_stage_screen": (
        {"top_std": 1},
        "std_side incr_side figi",
        [
            ("calm", "best", "B"),
            ("calm", "worst", "B"),
            ("volatile", "best", "A"),
            ("volatile", "worst", "A"),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("market"), instruments=INSTRUMENTS, candles=CANDLES
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    options, columns, expected = EXPECTED[name]
    assert_rows_equal(
        collect_sorted_rows(JOBS[name](spark, data_dir, **options), *columns.split()),
        expected,
    )
