"""Test that the report stream keeps open report windows in Spark's state store and never drops candles silently."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_join, col, sort_array

from pricesieve.operators import editions
from pricesieve.plans import streams, streams_sql
from pricesieve.streaming import reports
from pricesieve.streaming.reports import get_missed_delivery_table
from tests.comparing import (
    assert_results_equal,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
)
from tests.landing import LandingZone
from tests.made_up import at, make_candle, make_daily_candles, make_catalog_rows


def read_state_rows(spark, landing):
    state_df = spark.read.format("statestore").load(
        f"{landing.output}/checkpoints/editions"
    )
    # All seven aggregates share one field name in the state store, so cast the struct to rename them by position.
    day_cols = [f"day{index}" for index in range(7)]
    fields_ddl = ", ".join(
        f"{day}: struct<time: timestamp, loaded_at: timestamp, closed: double>"
        for day in day_cols
    )
    flattened_df = state_df.withColumn(
        "value", col("value").cast(f"struct<{fields_ddl}>")
    ).select("key.*", "value.*")
    closes = sort_array(array_compact(array(*day_cols)))["closed"].cast("array<string>")
    return collect_sorted_rows(
        flattened_df.select("figi", "due", array_join(closes, " "))
    )


@pytest.fixture
def by_instrument(spark, tmp_path):
    """A backlog with one file per instrument, each covering the same three days."""
    landing = LandingZone(tmp_path, "candles", make_catalog_rows(*"ABC"))
    for growth, figi in enumerate("ABC", 2):
        landing.land(
            make_daily_candles(
                figi, [1.0, float(growth), float(growth)], "2021-10-18T07:00"
            )
        )
    return landing


def test_state_keeps_one_close_per_day_for_open_windows_and_evicts_closed_windows(
    spark, tmp_path
):
    landing = LandingZone(tmp_path, "candles", make_catalog_rows("A"))
    landing.land(make_daily_candles("A", [1.0, 2.0], "2021-01-04T07:00"))
    landing.land(
        [
            make_candle(figi, "2021-10-04T07:00", float(close))
            for close in range(900)
            for figi in ("A", "unlisted")
        ]
    )
    assert landing.run(spark, streams.streaming_reports).count() == 4
    assert read_state_rows(spark, landing) == [
        ("A", at(f"2021-10-0{day}T05:30"), "899.0") for day in range(5, 10)
    ]


def test_short_window_stores_all_days_in_one_state_row(spark, tmp_path):
    landing = LandingZone(tmp_path, "candles", make_catalog_rows("A"))
    landing.land(make_daily_candles("A", [1.0, 2.0, 3.0], "2021-10-18T07:00"))
    landing.run(spark, streams.streaming_reports)
    closes_by_due_day = {
        21: "1.0 2.0 3.0",
        22: "1.0 2.0 3.0",
        23: "1.0 2.0 3.0",
        24: "2.0 3.0",
        25: "3.0",
    }
    assert read_state_rows(spark, landing) == [
        ("A", at(f"2021-10-{day}T05:30"), closes)
        for day, closes in closes_by_due_day.items()
    ]


def test_future_dated_candle_is_buffered_without_closing_windows(spark, tmp_path):
    landing = LandingZone(tmp_path, "candles", make_catalog_rows("A"))
    landing.land([make_candle("A", "2021-10-20T07:00", 4.0, "2021-01-01")])
    for batch in (
        [],
        make_daily_candles("A", [1.0, 2.0], "2021-10-18T07:00"),
        make_daily_candles("clock", [1.0], "2021-10-30"),
    ):
        landing.land(batch)
    expected = run_sql(landing.data_dir, streams_sql.STREAMING_REPORTS)
    assert (4.0,) in collect_sorted_rows(expected, "total_incr")
    assert_results_equal(landing.run(spark, streams.streaming_reports), expected)


def test_out_of_order_files_fail_stream_until_accept_missed_is_set(
    spark, by_instrument
):
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
            by_instrument.run(spark, streams.streaming_reports)
    published_df = by_instrument.run(
        spark, partial(streams.streaming_reports, accept_missed=True)
    )
    assert collect_sorted_rows(published_df, "figi") == [("A",), ("B",)]
    missed_df = (
        get_missed_delivery_table(spark, by_instrument.output)
        .read()
        .select(F.day("period_to"), "figi", "closed")
    )
    assert collect_sorted_rows(missed_df) == [
        (19, "C", 1.0),
        (20, "C", 1.0),
        (20, "C", 4.0),
    ]

    by_instrument.land(make_daily_candles("clock", [1.0], "2021-10-21"))
    top_ranked_df = by_instrument.run(spark, streams.streaming_reports).where(
        "rank = 1"
    )
    assert collect_sorted_rows(top_ranked_df.select(F.day("period_to"), "figi")) == [
        (20, "B"),
        (21, "C"),
    ]


def test_out_of_order_files_are_accepted_within_grace_period(spark, by_instrument):
    job_with_grace_period = partial(
        streams.streaming_reports, grace_minutes=3 * 24 * 60
    )
    assert by_instrument.run(spark, job_with_grace_period).isEmpty()
    by_instrument.land(make_daily_candles("clock", [1.0], "2021-10-30"))
    assert_results_equal(
        by_instrument.run(spark, job_with_grace_period),
        run_sql(by_instrument.data_dir, streams_sql.STREAMING_REPORTS),
    )


def test_backfill_adds_only_open_windows_to_state(spark, tmp_path):
    landing = LandingZone(tmp_path, "candles", make_catalog_rows("A"))
    landing.land(make_daily_candles("A", map(float, range(1, 31)), "2021-09-01T07:00"))
    assert_results_equal(
        landing.run(spark, streams.streaming_reports),
        run_sql(landing.data_dir, streams_sql.STREAMING_REPORTS),
    )
    assert (
        spark.read.load(
            f"{landing.output}/checkpoints/editions", "statestore", batchId=0
        ).count()
        == 5
    )


def test_interrupted_backfill_resumes_and_merges_backlog_with_state(spark, tmp_path):
    landing = LandingZone(
        tmp_path,
        "candles",
        make_catalog_rows("A") + make_catalog_rows("E", kind="etf", first_pos=1),
    )
    landing.land(
        [
            row
            for figi in "AE"
            for row in make_daily_candles(figi, [1.0, 2.0, 3.0], "2021-03-01T07:00")
        ]
    )
    landing.run(spark, streams.streaming_reports)
    landing.land(
        [
            row
            for figi in "AE"
            for row in make_daily_candles(figi, [5.0, 7.0], "2021-03-03T08:00")
        ]
    )
    landing.land(make_daily_candles("clock", [1.0], "2021-10-30"))
    landing.crash(spark, streams.streaming_reports)
    assert_results_equal(
        landing.run(spark, streams.streaming_reports),
        run_sql(landing.data_dir, streams_sql.STREAMING_REPORTS),
    )


def test_new_stream_backfills_old_candles_without_loading_them_into_state(
    spark, tmp_path, monkeypatch
):
    min_event_times = []

    def drain_spy(writer):
        (query := writer.trigger(availableNow=True).start()).awaitTermination()
        min_event_times.append(query.recentProgress[0].eventTime["min"])

    monkeypatch.setattr(streams, "drain", drain_spy)
    landing = LandingZone(
        tmp_path,
        "candles",
        make_catalog_rows("A") + make_catalog_rows("E", kind="etf", first_pos=1),
    )
    for first_day in ("2021-03-01T07:00", "2021-09-02T05:00"):
        landing.land(
            [
                row
                for figi in ("A", "E", None)
                for row in make_daily_candles(figi, [1.0, 2.0, None, 3.0], first_day)
                * 2
            ]
        )
    # The last candle to arrive is dated long before any open window, but its arrival must still close the other windows.
    landing.land([make_candle("A", "2021-03-02T07:00", 9.0, "2021-10-30")])
    published_df = streams.streaming_reports(
        spark, landing.data_dir, output=landing.output
    )
    assert_results_equal(
        published_df, run_sql(landing.data_dir, streams_sql.STREAMING_REPORTS)
    )
    assert min_event_times[0].startswith("2021-09-0")

    # Boundary case: the next ETF report window starts exactly at the ETF's first September candle.
    landing.land(make_daily_candles("clock", [1.0], "2021-11-02"))
    published_df = landing.run(spark, streams.streaming_reports)
    assert_results_equal(
        published_df, run_sql(landing.data_dir, streams_sql.STREAMING_REPORTS)
    )
    assert set(
        collect_sorted_rows(
            published_df.where("period_to = '2021-11-01'"), "figi", "count"
        )
    ) == {("E", 4)}


@pytest.fixture
def flooded(tmp_path, monkeypatch):
    """A skewed backlog in which one stock is a hot key, with duplicates, null closes and null figis."""
    monkeypatch.setattr("pricesieve.operators.closes._UNCOUNTED_FEED_BYTES", 0)
    monkeypatch.setattr("pricesieve.operators.closes._ROWS_PER_PARTITION", 20)
    landing = LandingZone(tmp_path, "candles", make_catalog_rows("calm", "flood"))
    closes_by_figi = {
        "calm": [1.0, 2.0, None, 3.0] * 2,
        "flood": [1.0, 3.0, 9.0, 4.0],
        None: [1.0, 2.0],
    }
    copies_by_figi = {"calm": 2, "flood": 30, None: 30}
    landing.land(
        [
            row
            for figi in closes_by_figi
            for row in make_daily_candles(
                figi, closes_by_figi[figi], "2021-10-18T07:00"
            )
            * copies_by_figi[figi]
        ]
    )
    return landing


def test_new_stream_isolates_hot_keys_without_counting_backlog(
    spark, flooded, plan_of, monkeypatch
):
    plans = []
    original_with_floods = editions.with_floods

    def with_floods_spy(delivered):
        plans.append(plan_of(delivered.where("flooding")))
        return original_with_floods(delivered)

    monkeypatch.setattr(editions, "with_floods", with_floods_spy)
    assert_results_equal(
        flooded.run(spark, streams.streaming_reports),
        run_sql(flooded.data_dir, streams_sql.STREAMING_REPORTS),
    )
    assert len(plans) == 1 and "EqualTo(flooding,true)" in plans[0]
    backlog_tables = [
        pq.ParquetFile(path).read()
        for path in list_parquet_files(f"{flooded.output}/checkpoints/report_backlog")
    ]
    assert [set(table["figi"].to_pylist()) for table in backlog_tables] == [
        {None},
        {"calm"},
        {"flood"},
    ]


def test_interrupted_stream_resumes_from_backlog_with_isolated_hot_keys(spark, flooded):
    flooded.crash(spark, streams.streaming_reports)
    flooded.land(
        make_daily_candles("flood", [5.0], "2021-10-26T07:00")
        + make_daily_candles("clock", [1.0], "2021-10-30")
    )
    assert_results_equal(
        flooded.run(spark, streams.streaming_reports),
        run_sql(flooded.data_dir, streams_sql.STREAMING_REPORTS),
    )


def test_closes_emitted_from_state_are_not_broadcast(
    spark, tmp_path, plan_of, monkeypatch
):
    plans = []
    original_edition_rows = reports.edition_rows

    def edition_rows_spy(catalog, stats, published):
        plans.append(plan_of(stats))
        return original_edition_rows(catalog, stats, published)

    landing = LandingZone(tmp_path, "candles", make_catalog_rows("A"))
    landing.land(make_daily_candles("A", [1.0], "2021-10-18T07:00"))
    landing.run(spark, streams.streaming_reports)
    landing.land(make_daily_candles("A", [2.0, 3.0], "2021-10-19T07:00"))
    monkeypatch.setattr(reports, "edition_rows", edition_rows_spy)
    assert collect_sorted_rows(
        landing.run(spark, streams.streaming_reports), "total_incr"
    ) == [(2.0,)]
    assert [re.findall(r"\w+Join", plan) for plan in plans] == [["SortMergeJoin"]]
