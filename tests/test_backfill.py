"""Check that an incremental backfill recomputes only the affected report periods and produces correct results."""

from datetime import date

from pricesieve import Period
from pricesieve.operators.reports import ETF_REPORT, STOCK_REPORT
from pricesieve.periods import as_utc, merge_periods
from pricesieve.plans import reports, reports_sql
from pricesieve.stores.reports import ReportTable
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.made_up import (
    at,
    make_candle,
    make_daily_candles,
    make_catalog_rows,
    write_tables,
)

JUNE_CANDLES = make_daily_candles("A", [1.0, 2.0, 3.0], "2021-06-07T07:00")
OCTOBER_CANDLES = make_daily_candles("B", [1.0, 2.0, 3.0, 4.0], "2021-10-18T07:00")


def test_finds_affected_report_periods_and_merges_overlaps():
    day = Period(at("2021-10-18T05:30"), at("2021-10-19T05:30"))
    assert [end.day for end in STOCK_REPORT.dues_over(day)] == [19, 20, 21, 22, 23]
    assert ETF_REPORT.dues_over(day)[::7] == [
        as_utc(at("2021-10-25T05:00")),
        as_utc(at("2021-12-13T05:00")),
    ]
    periods = [
        Period(at(f"2021-01-0{start}"), at(f"2021-01-0{end}"))
        for start, end in ("78", "14", "23", "45")
    ]
    assert [
        (period.start.day, period.end.day) for period in merge_periods(periods)
    ] == [(1, 5), (7, 8)]


def test_recomputes_only_affected_report_periods(spark, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    computed_dates = set()
    original_republish = ReportTable.republish

    def spy_republish(table, rows, scope, revision):
        computed_dates.update(
            f"{day:%m-%d}" for (day,) in collect_sorted_rows(rows, "period_to")
        )
        return original_republish(table, rows, scope, revision)

    def run_backfill(name, instruments, candles):
        computed_dates.clear()
        data_dir = write_tables(
            tmp_path / name, instruments=instruments, candles=candles
        )
        expected = run_sql(data_dir, reports_sql.RECURRING_REPORTS)
        assert_results_equal(
            reports.recurring_reports(spark, data_dir, output=output), expected
        )
        return sorted(computed_dates)

    run_backfill("first", make_catalog_rows("A", "B"), JUNE_CANDLES + OCTOBER_CANDLES)
    monkeypatch.setattr(ReportTable, "republish", spy_republish)
    assert (
        run_backfill(
            "reordered", make_catalog_rows("B", "A"), OCTOBER_CANDLES + JUNE_CANDLES
        )
        == []
    )

    # Changes are tracked at day granularity, so the period ending early that day also counts as affected.
    updated_candles = [
        *JUNE_CANDLES,
        *OCTOBER_CANDLES,
        make_candle("A", "2021-06-10T07:00", 9.0, "2021-10-21"),
    ]
    assert run_backfill(
        "late candle", make_catalog_rows("A", "B"), updated_candles
    ) == ["06-10", "06-11", "06-12", "06-13", "06-14"]
    updated_candles.append(
        make_candle("B", "2021-10-22", 1.0, "2021-10-22T06:00", "hour")
    )
    assert run_backfill(
        "a day later", make_catalog_rows("A", "B"), updated_candles
    ) == ["10-22"]
    updated_catalog = make_catalog_rows("A") + make_catalog_rows(
        "B", currency="rub", first_pos=1
    )
    assert run_backfill("other currency", updated_catalog, updated_candles) == [
        "10-20",
        "10-21",
        "10-22",
    ]

    reports.stock_report(
        spark,
        write_tables(tmp_path / "empty"),
        end=at("2021-06-09T05:30"),
        output=output,
    )
    assert (date(2021, 6, 9),) not in collect_sorted_rows(
        ReportTable(spark, output).read(), "period_to"
    )
    assert run_backfill("lost edition", updated_catalog, updated_candles) == ["06-09"]
