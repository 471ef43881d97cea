"""Test the physical plan properties that determine whether a job scales to large inputs."""

import re
from datetime import date

import pytest

from pricesieve import Period
from pricesieve.cli import JOBS
from pricesieve.operators import closes, joins
from pricesieve.operators.editions import (
    compute_final_stats,
    compute_first_known_stats,
    filter_on_time_deliveries,
)
from pricesieve.operators.many_periods import compute_requested_stats
from pricesieve.operators.reports import REPORTS
from pricesieve.plans import history, screens, statistics
from pricesieve.plans.loaders import load_market
from pricesieve.sources.tables import Inputs
from pricesieve.stores.closes import get_closes_for_months
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    at,
    make_daily_candles,
    make_df,
    make_catalog_rows,
    write_tables,
)
from tests.plans import get_candle_pushed_filters, get_operators_above_candle_scan


def test_period_resolution_and_figi_filters_are_pushed_down(
    spark, awkward_dir, plan_of
):
    pushed_filters = get_candle_pushed_filters(
        plan_of(history.instrument_series(spark, awkward_dir))
    )
    for predicate in (
        "EqualTo(resolution,day)",
        "GreaterThanOrEqual(time",
        "LessThan(time",
        "EqualTo(figi",
    ):
        assert predicate in pushed_filters


def test_single_stock_forecast_pushes_down_figi_filter(spark, awkward_dir, plan_of):
    assert "EqualTo(figi,F01)" in get_candle_pushed_filters(
        plan_of(JOBS["forecast_errors"](spark, awkward_dir, figi="F01"))
    )


def test_non_skewed_instruments_are_shuffled_once(
    spark, awkward_dir, plan_of, many_partitions
):
    plan = plan_of(statistics.period_stats(spark, awkward_dir))
    operator_names = [
        operator.split()[0] for operator in get_operators_above_candle_scan(plan)
    ]
    assert (
        plan.count("BroadcastExchange")
        == len(re.findall(r"BroadcastExchange(?:.*\n){1,2}.*bit_or", plan))
        == 1
    )
    assert operator_names.count("Exchange") == 1


def test_feed_is_sorted_once_with_small_catalog(spark, awkward_dir, plan_of):
    operator_names = [
        operator.split()[0]
        for operator in get_operators_above_candle_scan(
            plan_of(statistics.period_stats(spark, awkward_dir))
        )
    ]
    assert (operator_names.count("Exchange"), operator_names.count("Sort")) == (1, 1)


@pytest.mark.parametrize("listed", [1000, 0], ids=["listed", "too many to list"])
def test_hot_key_is_aggregated_before_any_shuffle(
    spark, tmp_path, plan_of, many_partitions, monkeypatch, listed
):
    monkeypatch.setattr(closes, "_UNCOUNTED_FEED_BYTES", 0)
    monkeypatch.setattr(closes, "_MAX_LISTED_FLOODS", listed)
    candles = (
        make_daily_candles("flood", [1.0, 2.0]) * 50
        + make_daily_candles("calm", [3.0, 4.0]) * 2
    )
    catalog, feed = load_market(
        spark,
        write_tables(
            tmp_path, instruments=make_catalog_rows("flood", "calm"), candles=candles
        ),
    )
    deduplicated_df = closes.deduplicate_by_instrument(
        closes.prepare_deliveries(feed), catalog, flood_rows=10
    )
    plan = plan_of(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "figi", "closed") == [
        ("calm", 3.0),
        ("calm", 4.0),
        ("flood", 1.0),
        ("flood", 2.0),
    ]
    pre_shuffle_plan = plan[: plan.rindex("candles.parquet")].rpartition("Exchange")[2]
    assert "partial_max" in pre_shuffle_plan
    assert bool(re.search(r"NOT \(figi#\d+ = flood\)", plan)) == bool(listed)


@pytest.mark.parametrize("name", ["research_screens", "filter_recent"])
def test_only_recent_days_are_shuffled_and_rest_of_year_is_preaggregated(
    spark, awkward_dir, plan_of, many_partitions, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert plan.count("candles.parquet") == 2
    assert re.search(
        r"GreaterThanOrEqual\(time,2021-09-2[67]", get_candle_pushed_filters(plan)
    )
    pre_shuffle_plan = plan[: plan.rindex("candles.parquet")].rpartition("Exchange")[2]
    assert "partial_min(dt" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_requests_are_sized_once_and_never_materialized(spark, sample_dir, monkeypatch):
    monkeypatch.delattr(joins, "computed_once")
    monkeypatch.delattr(joins, "measured_bytes")
    assert "rank" in screens.requested_screens(spark, sample_dir).columns


def test_gaps_are_not_shuffled_by_currency_and_date(
    spark, awkward_dir, plan_of, many_partitions
):
    assert "hashpartitioning" not in plan_of(JOBS["history_gaps"](spark, awkward_dir))


def test_unrequested_markets_are_filtered_before_window_and_requests_join_on_time_bucket(
    spark, awkward_dir, plan_of, many_partitions
):
    requests = (
        Inputs(spark, awkward_dir).read("screen_requests").where("date_from < date_to")
    )
    operators = get_operators_above_candle_scan(
        plan_of(compute_requested_stats(*load_market(spark, awkward_dir), requests))
    )
    first_window_index = next(
        index
        for index, operator in enumerate(operators)
        if operator.startswith("Window")
    )
    assert any("LeftSemi" in operator for operator in operators[:first_window_index])
    assert any(
        re.match(r"BroadcastHashJoin \[kind#\d+, currency#\d+, stretch#", operator)
        for operator in operators
    )


def test_refresh_does_not_scan_months_between_changed_months(
    spark, awkward_dir, plan_of, many_partitions
):
    changed_months_df = make_df(
        spark,
        [("A", date(2018, 3, 1)), ("A", date(2021, 10, 1))],
        "figi string, first_day date",
    )
    pushed_filters = get_candle_pushed_filters(
        plan_of(
            get_closes_for_months(Inputs(spark, awkward_dir).candles, changed_months_df)
        )
    )
    assert (
        "Or(And(GreaterThanOrEqual(time" in pushed_filters
        and pushed_filters.count("LessThan(time") == 2
    )


def test_small_catalog_filters_feed_before_shuffle_and_edition_rows_are_not_shuffled(
    spark, awkward_dir, plan_of
):
    stats = compute_final_stats(
        *load_market(spark, awkward_dir), REPORTS, Period(end=at("2021-11-15"))
    )
    operator_names = [
        operator.split()[0].split("(")[0]
        for operator in get_operators_above_candle_scan(plan_of(stats))
    ]
    assert operator_names.index("BroadcastHashJoin") < operator_names.index("Exchange")
    assert not {"Exchange", "Sort"} & set(
        operator_names[operator_names.index("Generate") :]
    )


def test_screen_applies_partial_window_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    operators = get_operators_above_candle_scan(
        plan_of(screens.research_screens(spark, awkward_dir))
    )
    (shuffle_index,) = [
        index
        for index, operator in enumerate(operators)
        if operator.startswith("Exchange hashpartitioning(currency")
    ]
    assert re.fullmatch(
        r"WindowGroupLimit .* 100, Partial", operators[shuffle_index - 1]
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_errors",
        "forecast_cross_validation",
        "forecast_tuning",
        "trend_changepoints",
        "robust_trend",
    ],
)
def test_models_are_fitted_once(spark, awkward_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, awkward_dir)).count("EvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "two_stage_screen",
        "rolling_stats",
        "market_index",
        "report_revisions",
        "source_reconciliation",
        "linear_trend",
    ],
)
def test_plan_has_no_nested_loop_join_single_partition_or_python_udf(
    spark, awkward_dir, plan_of, many_partitions, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        plan_of(JOBS[name](spark, awkward_dir)),
    )


def test_edition_stats_reuse_deduplication_sort(spark, awkward_dir, plan_of):
    stats = compute_final_stats(
        *load_market(spark, awkward_dir), REPORTS, Period(end=at("2021-11-15"))
    )
    assert [
        operator.split()[0]
        for operator in get_operators_above_candle_scan(plan_of(stats))
    ].count("Sort") == 1


def test_stats_include_market_columns_without_extra_sort_or_join(
    spark, awkward_dir, plan_of, many_partitions
):
    (catalog, candles), end_time = load_market(spark, awkward_dir), at("2021-11-15")
    on_time_deliveries = filter_on_time_deliveries(
        catalog, closes.prepare_deliveries(candles), REPORTS
    )
    first_known_stats = compute_first_known_stats(
        catalog, on_time_deliveries, REPORTS, end_time
    )
    for stats in (
        first_known_stats,
        compute_final_stats(catalog, candles, REPORTS, Period(end=end_time)),
    ):
        post_aggregate_plan, aggregate_match, _ = plan_of(stats).partition(
            "stddev_samp"
        )
        assert aggregate_match and not re.search(
            "Sort|Join|Exchange", post_aggregate_plan
        )
        markets = collect_sorted_rows(
            stats.select("figi", "report", "currency").distinct()
        )
        assert markets and set(markets) <= set(
            collect_sorted_rows(catalog, "figi", "kind", "currency")
        )
