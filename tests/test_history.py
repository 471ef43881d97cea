from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pricesieve import Period
from pricesieve.operators.history import explode_points, filter_valid_assets
from pricesieve.plans import history, quality
from pricesieve.sinks.csv import read_history_csv, write_history_csv
from pricesieve.sources.schemas import SCHEMAS
from pricesieve.sources.tables import MissingColumnsError
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.made_up import (
    EDGE_CASE_NAMES,
    INF,
    NAN,
    make_arrow_table,
    at,
    make_candle,
    make_daily_candles,
    make_df,
    make_catalog_rows,
    write_tables,
)


def test_deduplicates_by_latest_time_then_latest_load_then_highest_close(
    spark, tmp_path
):
    candles = [
        make_candle("A", "2021-10-01T07:00", 9.0, "2021-10-09"),
        make_candle("A", "2021-10-01T08:00", 1.0, "2021-10-02"),
        make_candle("A", "2021-10-02T07:00", 9.0, "2021-10-03"),
        make_candle("A", "2021-10-02T07:00", None, "2021-10-04"),
        *(
            make_candle("A", "2021-10-03T07:00", close)
            for close in (NAN, INF, None, -3.0, -4.0)
        ),
    ]
    data_dir = write_tables(
        tmp_path, instruments=make_catalog_rows("A"), candles=candles
    )
    closes = collect_sorted_rows(history.price_history(spark, data_dir), "dt", "closed")
    assert [closed for _, closed in closes] == [1.0, None, -3.0]


def test_period_is_half_open_and_single_close_instruments_are_dropped(spark, tmp_path):
    candles = (
        make_daily_candles("A", [1.0, 2.0, 3.0, 4.0], "2021-10-01")
        + make_daily_candles("B", [1.0, 2.0], "2021-10-01") * 2
    )
    data_dir = write_tables(
        tmp_path, instruments=make_catalog_rows("A", "B"), candles=candles
    )
    history_df = history.price_history(
        spark, data_dir, period=Period(at("2021-10-02"), at("2021-10-04"))
    )
    assert collect_sorted_rows(history_df, "figi", "closed") == [("A", 2.0), ("A", 3.0)]


def test_first_complete_catalog_entry_determines_kind(spark, tmp_path):
    entries = [
        (1, "A", None, "usd", "stock"),
        (2, "A", "", "RUB", "etf"),
        (3, "A", "Again", "usd", "stock"),
    ]
    data_dir = write_tables(
        tmp_path, instruments=entries, candles=make_daily_candles("A", [1.0, 2.0])
    )
    assert (
        collect_sorted_rows(
            history.price_history(spark, data_dir, kind="etf"), "name", "currency"
        )
        == [("", "rub")] * 2
    )
    assert history.price_history(spark, data_dir, kind="stock").isEmpty()


@pytest.mark.parametrize("job", [history.price_history, history.history_csv_export])
def test_rerun_overwrites_output(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "data",
        instruments=make_catalog_rows("A"),
        candles=make_daily_candles("A", [1.0, 2.0, 3.0]),
    )
    output = str(tmp_path / "out")
    assert job(spark, data_dir, output=output).count() == 3
    assert (
        job(
            spark, data_dir, period=Period(start=at("2021-10-19")), output=output
        ).count()
        == 2
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic names with characters that CSV writers and readers tend to mangle.
    names = [
        *EDGE_CASE_NAMES,
        "name",
        "﻿mark",
        "a\x00b",
        "\t",
        "\n",
        "\r",
        '"',
        "\\",
        '\\"',
        " ",
        "x" * 50_000,
    ]
    closes = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None]
    rows = [
        (name, name, name, close, date(2021, 1, 2))
        for name in names
        for close in closes
    ]
    source_df = make_df(
        spark, rows, "name string, figi string, currency string, closed double, dt date"
    )
    write_history_csv(source_df, str(tmp_path))
    assert sorted(
        map(repr, read_history_csv(spark, str(tmp_path)).collect())
    ) == sorted(map(repr, source_df.collect()))
    assert all(
        path.read_bytes().startswith(b"name,figi,currency,closed,dt\n")
        for path in tmp_path.glob("*.csv")
    )


def test_exploded_nested_series_matches_price_history(spark, awkward_dir):
    columns = ["figi", "dt", "name", "currency", "closed"]
    exploded_df = explode_points(
        filter_valid_assets(history.nest_series(spark, awkward_dir))
    )
    assert_results_equal(
        exploded_df.select(columns),
        history.price_history(spark, awkward_dir).select(columns),
    )


def test_decimal_prices_are_read_as_doubles(spark, tmp_path):
    data_dir = write_tables(tmp_path, instruments=make_catalog_rows("A"))
    schema = SCHEMAS["candles"].replace("c double", "c decimal(9, 2)")
    pq.write_table(
        make_arrow_table(
            make_daily_candles("A", [Decimal("1.25"), Decimal("2.10")]), schema
        ),
        tmp_path / "candles.parquet",
    )
    assert collect_sorted_rows(history.price_history(spark, data_dir), "closed") == [
        (1.25,),
        (2.1,),
    ]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (quality.catalog_validation, "instruments", "currency"),
        (quality.candle_validation, "candles", "loaded_at"),
    ],
)
def test_missing_column_is_named_in_error(spark, tmp_path, job, table, column):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table([], table).drop_columns(column), tmp_path / f"{table}.parquet"
    )
    with pytest.raises(MissingColumnsError, match=f"{table}.parquet lacks .* {column}"):
        job(spark, data_dir)


def test_validation_quarantines_invalid_rows(spark, tmp_path):
    entries = [*make_catalog_rows("A", "A"), (7, "B", "B", None, "etf")]
    candles = make_daily_candles("A", [1.0, 0.0, NAN]) * 2 + make_daily_candles(
        "B", [1.0]
    )
    data_dir = write_tables(tmp_path / "data", instruments=entries, candles=candles)
    output = str(tmp_path / "out")
    quality.catalog_validation(spark, data_dir, output=output)
    quality.candle_validation(spark, data_dir, output=output)

    def read_output(table, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{output}/{table}"), *columns)

    assert read_output("clean_catalog", "catalog_pos") == [(0,)]
    assert read_output("catalog_quarantine", "catalog_pos", "verdict") == [
        (1, "duplicate"),
        (7, "missing_currency"),
    ]
    assert read_output("candles_for_review", "verdict") == [
        ("missing_close",),
        ("not_positive",),
        ("unknown_instrument",),
    ]
