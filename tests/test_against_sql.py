"""Check that every job with a SQL equivalent returns the same rows as that query does in DuckDB."""

import importlib

import pytest

from pricesieve.cli import JOBS
from tests.comparing import assert_results_equal, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, SQL_STATEMENTS[name])
    assert expected.num_rows
    assert_results_equal(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "price_history",
        "period_stats",
        "etf_report",
        "stock_report",
        "research_screens",
        "requested_screens",
        "report_catch_up",
        "reports_from_responses",
        "fund_families",
        "linear_trend",
    ],
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_results_equal(
        JOBS[name](spark, sample_dir), run_sql(sample_dir, SQL_STATEMENTS[name])
    )
