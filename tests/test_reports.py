from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricesieve.operators.reports import ETF_REPORT, STOCK_REPORT
from pricesieve.periods import as_utc
from pricesieve.plans import reports, reports_sql
from pricesieve.stores.reports import ReportTable
from tests.comparing import (
    assert_results_equal,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import (
    at,
    body,
    make_candle,
    make_daily_candles,
    make_catalog_rows,
    response,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def two_stocks(spark, tmp_path):
    """Write two stocks where B overtakes A on 2021-10-23, but B's candle for that day arrives a week late."""
    candles = make_daily_candles(
        "A", [1.0, 2.0, 2.0], "2021-10-21T07:00"
    ) + make_daily_candles("B", [1.0, 1.0], "2021-10-21T07:00")
    candles.append(make_candle("B", "2021-10-23T07:00", 3.0, "2021-10-30"))
    runs = [
        (1, "stock", at("2021-10-23T05:30"), at("2021-10-23T06:00")),
        (2, "stock", at("2021-10-24T05:29"), at("2021-10-24T06:00")),
        (3, "stock", at("2021-10-25T05:31"), None),
        (4, "stock", at("2021-10-25T09:00"), None),
    ]
    return write_tables(
        tmp_path / "data",
        instruments=make_catalog_rows("A", "B"),
        candles=candles,
        job_runs=runs,
    )


def list_edition_files(output_dir, day):
    return list_parquet_files(
        f"{output_dir}/reports/report=stock/period_to=2021-10-{day}"
    )


def test_last_due_returns_latest_scheduled_time():
    assert ETF_REPORT.last_due(at("2021-11-01T05:00")) == as_utc(at("2021-11-01T05:00"))
    assert ETF_REPORT.last_due(at("2021-11-01T07:59+03:00")) == as_utc(
        at("2021-10-25T05:00")
    )
    assert STOCK_REPORT.last_due(at("2021-10-31T05:29")) == as_utc(
        at("2021-10-30T05:30")
    )


def test_rerun_overwrites_only_its_own_edition(spark, two_stocks, output, tmp_path):
    reports.stock_report(spark, two_stocks, end=at("2021-10-23T05:30"), output=output)
    earlier_edition_files = list_edition_files(output, 23)
    for _ in range(2):
        reports.stock_report(
            spark, two_stocks, end=at("2021-10-24T05:30"), output=output
        )
    assert ReportTable(spark, output).read().count() == 4

    reports.stock_report(
        spark,
        write_tables(tmp_path / "empty"),
        end=at("2021-10-24T05:30"),
        output=output,
    )
    assert (
        collect_sorted_rows(ReportTable(spark, output).read(), "period_to")
        == [(date(2021, 10, 23),)] * 2
    )
    assert list_edition_files(output, 23) == earlier_edition_files


def test_scheduled_job_publishes_each_edition_once(spark, two_stocks, output):
    reports.publish_due_reports(
        spark, two_stocks, as_of=at("2021-10-23T05:30"), output=output
    )
    original_files = list_edition_files(output, 23)
    for as_of, expected_days in [
        ("2021-10-24T05:29", {23}),
        ("2021-10-24T05:30", {23, 24}),
    ]:
        published_df = reports.publish_due_reports(
            spark, two_stocks, as_of=at(as_of), output=output
        )
        assert {
            day.day for (day,) in collect_sorted_rows(published_df, "period_to")
        } == expected_days
    assert list_edition_files(output, 23) == original_files


def test_backfill_completes_table_and_matches_individually_published_editions(
    spark, awkward_dir, output
):
    individual_editions = reports.publish_due_reports(
        spark, awkward_dir, output=output
    ).toArrow()
    backfilled_df = reports.recurring_reports(spark, awkward_dir, output=output)
    stored_df = ReportTable(spark, output).read()
    assert_results_equal(stored_df.drop("revision"), backfilled_df)
    assert_results_equal(
        stored_df.where(col("period_to") == date(2021, 11, 1)), individual_editions
    )


def test_repeated_backfill_writes_only_changed_editions(
    spark, two_stocks, output, tmp_path
):
    reports.recurring_reports(spark, two_stocks, output=output)
    original_files = list_parquet_files(output)
    reports.recurring_reports(spark, two_stocks, output=output)
    assert list_parquet_files(output) == original_files

    # Only the closes for the 21st and 22nd remain, so the edition for the 27th has no candidates.
    candles = make_daily_candles(
        "A", [1.0, 2.0], "2021-10-21T07:00"
    ) + make_daily_candles("B", [1.0, 1.0], "2021-10-21T07:00")
    candles.append(make_candle("clock", "2021-10-30", 1.0))
    unchanged_files = list_edition_files(output, 23)
    data_dir = write_tables(
        tmp_path, instruments=make_catalog_rows("A", "B"), candles=candles
    )
    backfilled_df = reports.recurring_reports(spark, data_dir, output=output)
    assert_results_equal(
        ReportTable(spark, output).read().drop("revision"), backfilled_df
    )
    assert list_edition_files(output, 23) == unchanged_files
    assert not list_edition_files(output, 27)


def test_repeated_catch_up_publishes_nothing(spark, two_stocks, output):
    published_df = reports.report_catch_up(spark, two_stocks, output=output)
    assert set(collect_sorted_rows(published_df, "period_to", "cause")) == {
        (date(2021, 10, 24), "missed"),
        (date(2021, 10, 25), "crashed"),
    }
    original_files = list_parquet_files(f"{output}/reports")
    assert reports.report_catch_up(spark, two_stocks, output=output).isEmpty()
    assert list_parquet_files(f"{output}/reports") == original_files
    assert collect_sorted_rows(spark.read.parquet(f"{output}/caught_up"), "report") == [
        ("etf",),
        ("stock",),
        ("stock",),
    ]


def test_catch_up_skips_already_published_edition(spark, two_stocks, output):
    reports.stock_report(spark, two_stocks, end=at("2021-10-24T05:30"), output=output)
    manual_run_files = list_edition_files(output, 24)
    assert set(
        collect_sorted_rows(
            reports.report_catch_up(spark, two_stocks, output=output), "cause"
        )
    ) == {("crashed",)}
    assert list_edition_files(output, 24) == manual_run_files


def test_republish_corrects_only_recent_editions(spark, two_stocks, output):
    first_result = reports.report_republish(spark, two_stocks, output=output).toArrow()
    older_edition_files = list_edition_files(output, 24)
    republished_df = reports.report_republish(spark, two_stocks, output=output)
    assert_results_equal(republished_df, first_result)
    assert list_edition_files(output, 24) == older_edition_files
    top_ranked_rows = collect_sorted_rows(
        republished_df.where("rank = 1").select(F.day("period_to"), "figi", "revision")
    )
    assert top_ranked_rows == [
        (23, "A", 1),
        (24, "A", 1),
        (25, "B", 2),
        (26, "B", 2),
        (27, "B", 2),
    ]


def test_republish_clears_edition_with_no_remaining_candidates(
    spark, two_stocks, output
):
    backfilled_df = reports.recurring_reports(spark, two_stocks, output=output)
    table = ReportTable(spark, output)
    table.republish(
        backfilled_df.where(col("period_to") != date(2021, 10, 26)),
        col("period_to") >= date(2021, 10, 25),
        2,
    )
    assert {day.day for (day,) in collect_sorted_rows(table.read(), "period_to")} == {
        23,
        24,
        25,
        27,
    }


def test_messages_match_report_layout_and_rankings(spark, awkward_dir, output):
    for _ in range(2):
        messages = (
            reports.report_messages(spark, awkward_dir, output=output)
            .orderBy("report", "seq")
            .collect()
        )
    assert spark.read.parquet(f"{output}/outbox").count() == 12

    def build_section_layout(currency):
        return [
            ("section", currency, None),
            *(("table", currency, screen) for screen in ("calm", "volatile", "growth")),
        ]

    heading = ("heading", None, None)
    expected_layout = [
        heading,
        *build_section_layout("rub"),
        *build_section_layout("usd"),
        heading,
        build_section_layout("rub")[-1],
        build_section_layout("usd")[-1],
    ]
    assert [
        (row.message_type, row.currency, row.screen) for row in messages
    ] == expected_layout
    assert [row.seq for row in messages] == [*range(1, 10), 1, 2, 3]
    assert "2021-09-02 - 2021-11-01" in messages[0].message
    assert "2021-10-27 - 2021-11-01" in messages[9].message
    assert "rub" in messages[1].message

    rankings = collect_sorted_rows(
        run_sql(awkward_dir, reports_sql.PUBLISH_DUE_REPORTS),
        "report",
        "caption",
        "rank",
        "figi",
    )
    for row in messages:
        if row.message_type == "table":
            assert row.figis == [
                figi
                for report, caption, _, figi in rankings
                if (report, caption) == (row.report, row.caption)
            ]
            assert row.figis and all(
                text in row.message for text in [row.caption, *row.figis]
            )
        else:
            assert row.caption is None and row.figis is None


def test_empty_screen_still_produces_message(spark, tmp_path):
    table_messages = (
        reports.report_messages(spark, write_tables(tmp_path))
        .where("message_type = 'table'")
        .collect()
    )
    assert [(row.figis, row.message == row.caption) for row in table_messages] == [
        ([], True)
    ] * 8


def test_rebuilding_reports_from_responses_is_idempotent(spark, awkward_dir, output):
    for _ in range(2):
        rebuilt_df = reports.reports_from_responses(spark, awkward_dir, output=output)
    assert_results_equal(
        rebuilt_df, run_sql(awkward_dir, reports_sql.REPORTS_FROM_RESPONSES)
    )
    failures = collect_sorted_rows(
        spark.read.parquet(f"{output}/failed_responses"), "response_id"
    )
    assert failures and len(set(failures)) == len(failures)


def test_first_catalog_entry_in_run_determines_currency(spark, tmp_path):
    started_at = at("2021-10-25T05:30")
    listings = [("A", "EUR"), ("A", "USD"), ("B", "RUB"), ("B", "EUR")]
    catalog_body = body(
        "instruments",
        [
            {"figi": figi, "name": figi, "currency": currency}
            for figi, currency in listings
        ],
    )
    candles_body = body(
        "candles", [{"time": f"2021-10-2{day}T07:00:00Z", "c": day} for day in (1, 2)]
    )
    data_dir = write_tables(
        tmp_path,
        job_runs=[(7, "stock", started_at, started_at)],
        catalog_pages=[(1, 7, "stock", started_at, catalog_body)],
        responses=[
            response(response_id, candles_body, figi, run_id=7)
            for response_id, figi in enumerate("AB")
        ],
    )
    assert collect_sorted_rows(
        reports.reports_from_responses(spark, data_dir), "figi", "currency"
    ) == [("B", "rub")]
