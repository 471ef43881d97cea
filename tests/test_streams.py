"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import random
from datetime import date

import pytest

from pricesieve.plans import forecasts, ingestion_sql, streams, streams_sql
from pricesieve.sources.tables import Inputs
from pricesieve.streaming.batches import drain, build_foreach_batch_writer
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
)
from tests.landing import LandingZone
from tests.made_up import (
    HOUR,
    TICK,
    at,
    generate_edge_case_tables,
    make_candle,
    make_daily_candles,
    make_catalog_rows,
    response,
)


@pytest.mark.parametrize(
    ("name", "table", "in_order"),
    [
        ("streaming_reports", "candles", True),
        ("stream_feed_silences", "candles", True),
        ("stream_feed_silences", "candles", False),
        ("stream_close_store", "candles", False),
        ("stream_running_stats", "candles", False),
        ("stream_ingest_responses", "responses", False),
        ("stream_request_rates", "responses", False),
    ],
)
def test_output_matches_sql_across_batches_restarts_and_replays(
    spark, tmp_path, name, table, in_order
):
    tables = generate_edge_case_tables(seed=2)
    rows = random.Random(0).sample(tables[table], len(tables[table]))
    if in_order:
        rows.sort(key=lambda row: row[-1])
    job = getattr(streams, name)
    landing = LandingZone(tmp_path, table, tables["instruments"])
    batch_size = len(rows) // 3
    landing.land(rows[:batch_size])
    landing.run(spark, job)
    for batch_rows in (
        rows[batch_size : 2 * batch_size],
        [],
        rows[2 * batch_size - 20 :],
    ):
        landing.land(batch_rows)
    landing.crash(spark, job)
    assert_results_equal(
        landing.run(spark, job),
        run_sql(landing.data_dir, getattr(streams_sql, name.upper())),
    )
    if name == "stream_ingest_responses":
        failures_df = spark.read.parquet(f"{landing.output}/failed_responses").drop(
            "day"
        )
        assert_results_equal(
            failures_df, run_sql(landing.data_dir, ingestion_sql.INGEST_FAILURES)
        )


def test_partitioned_source_matches_single_file_source(spark, awkward_dir, tmp_path):
    candles_df = spark.read.parquet(f"{awkward_dir}/candles.parquet")
    candles_df.write.partitionBy("resolution").parquet(f"{tmp_path}/candles.parquet")
    assert_results_equal(
        streams.stream_close_store(spark, str(tmp_path)),
        run_sql(awkward_dir, streams_sql.STREAM_CLOSE_STORE),
    )


def test_backlog_is_fully_processed_in_size_limited_batches(spark, tmp_path):
    landing = LandingZone(tmp_path, "candles")
    batch_sizes = []
    for figi in "ABC":
        landing.land(make_daily_candles(figi, [1.0, 2.0]))
    stream_df = Inputs(spark, landing.data_dir).stream("candles", bytes_per_batch=1)
    drain(
        build_foreach_batch_writer(
            stream_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            landing.output,
            "sizes",
        )
    )
    assert batch_sizes == [2, 2, 2]


def test_request_rates_prune_state_partitions_to_batch_days(spark, tmp_path):
    def make_response_on_day(response_id, day):
        return (
            *response(response_id, None)[:5],
            at(f"2021-10-{day}T05:00:30"),
            "ok",
            None,
        )

    landing = LandingZone(tmp_path, "responses")
    landing.land([make_response_on_day(1, 11), make_response_on_day(2, 25)])
    landing.run(spark, streams.stream_request_rates)
    (pruned_file,) = list_parquet_files(
        f"{landing.output}/request_rates_state/seen/day=2021-10-25"
    )
    pruned_file.write_bytes(b"corrupted on purpose, so that reading it would fail")
    landing.land([make_response_on_day(1, 11), make_response_on_day(3, 11)])
    rates = collect_sorted_rows(
        landing.run(spark, streams.stream_request_rates), "minute_start", "n_requests"
    )
    assert rates == [(at("2021-10-11T05:00"), 2), (at("2021-10-25T05:00"), 1)]


def test_report_is_published_when_due_and_never_updated(spark, tmp_path):
    landing = LandingZone(tmp_path, "candles", make_catalog_rows("A"))
    landing.land(make_daily_candles("A", [1.0, 2.0], "2021-10-18T07:00"))
    assert landing.run(spark, streams.streaming_reports).isEmpty()

    landing.land(
        [
            make_candle(
                "other", "2021-10-20T05:00", 1.0, "2021-10-20T05:30", resolution="1min"
            )
        ]
    )
    reports = collect_sorted_rows(
        landing.run(spark, streams.streaming_reports), "period_to", "total_incr"
    )
    assert reports == [(date(2021, 10, 20), 2.0)]
    published_files = list_parquet_files(f"{landing.output}/reports")

    corrections = {3.0: "2021-10-20T05:30", 4.0: "2021-10-21T05:30"}
    landing.land(
        [
            make_candle("A", "2021-10-19T07:00", close, loaded_at)
            for close, loaded_at in corrections.items()
        ]
    )
    reports = collect_sorted_rows(
        landing.run(spark, streams.streaming_reports), "period_to", "total_incr"
    )
    assert reports == [(date(2021, 10, 20), 2.0), (date(2021, 10, 21), 3.0)]
    assert set(published_files) < set(list_parquet_files(f"{landing.output}/reports"))


def test_alert_opens_during_feed_gap_and_closes_when_feed_resumes(spark, tmp_path):
    landing = LandingZone(tmp_path, "candles")
    last_seen = at("2021-10-01T20:00")
    steps = [
        (
            [
                make_candle("A", last_seen, 1.0, last_seen),
                make_candle("A", last_seen, 1.0, last_seen + 120 * HOUR, "hour"),
            ],
            [],
        ),
        (
            [make_candle("B", last_seen, 1.0, last_seen + 120 * HOUR + TICK)],
            [("A", last_seen, None)],
        ),
        (
            [make_candle("A", last_seen, None, last_seen + 130 * HOUR)],
            [("A", last_seen, last_seen + 130 * HOUR)],
        ),
    ]
    for batch_rows, expected_alerts in steps:
        landing.land(batch_rows)
        assert (
            collect_sorted_rows(landing.run(spark, streams.stream_feed_silences))
            == expected_alerts
        )


def test_forecast_alerts_score_closes_without_refitting_models(spark, tmp_path):
    landing = LandingZone(
        tmp_path, "candles", make_catalog_rows("line", "flat", "short")
    )
    linear_candles = make_daily_candles("line", map(float, range(10, 20)), "2021-10-01")
    landing.land(
        linear_candles
        + make_daily_candles("flat", [0.3] * 5, "2021-10-01")
        + make_daily_candles("short", [1.0, None, None], "2021-10-01")
    )
    forecast_df = forecasts.forecast_predict(
        spark, landing.data_dir, output=landing.output
    ).where("is_future")
    forecast_cols = ("figi", "ds", "yhat", "yhat_lower", "yhat_upper")
    assert collect_sorted_rows(
        landing.run(spark, streams.stream_forecast_alerts), *forecast_cols
    ) == collect_sorted_rows(forecast_df, *forecast_cols)

    corrected_closes = {"2021-10-02": 99.0, "2021-10-09": 99.0, "2021-10-10": None}
    corrections = [
        make_candle("line", day, close, "2021-10-20")
        for day, close in corrected_closes.items()
    ]
    landing.land(corrections + make_daily_candles("line", [71.0], "2021-12-01"))
    landing.land(linear_candles)
    landing.crash(spark, streams.stream_forecast_alerts)
    assert_rows_equal(
        collect_sorted_rows(
            landing.run(spark, streams.stream_forecast_alerts),
            "figi",
            "ds",
            "y",
            "yhat",
            "outside",
        ),
        [
            ("flat", date(2021, 10, 5), 0.3, 0.3, False),
            ("line", date(2021, 10, 9), 99.0, 18.0, True),
            ("line", date(2021, 10, 10), None, 19.0, None),
            ("line", date(2021, 12, 1), 71.0, 71.0, False),
        ],
    )
