"""Check that the Bloom filter has no false negatives, has few false positives, and runs before the shuffle."""

import pytest
from pyspark.sql.functions import format_string

from pricesieve.operators.bloom import apply_bloom_filter
from pricesieve.plans import reports, reports_sql, stages, stages_sql, statistics
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.made_up import make_daily_candles, make_catalog_rows, write_tables
from tests.plans import collect_operator_metrics


def figis(spark, *bounds):
    return spark.range(*bounds).select(format_string("F%d", "id").alias("figi"))


def test_false_positive_rate_is_about_one_percent_at_ten_bits_per_key(spark):
    keys_df, num_blocks = figis(spark, 51_200), 1000
    assert apply_bloom_filter(keys_df, keys_df, num_blocks).count() == 51_200
    assert (
        500
        < apply_bloom_filter(
            figis(spark, 100_000, 200_000), keys_df, num_blocks
        ).count()
        < 1500
    )


def test_saturated_filter_has_fixed_size_and_no_false_negatives(spark, fixed_plans):
    keys_df = figis(spark, 20_000)
    filtered_df = apply_bloom_filter(keys_df, keys_df, blocks=4)
    assert collect_operator_metrics(
        filtered_df, "BroadcastExchange", "numOutputRows"
    ) == [4]
    assert filtered_df.count() == 20_000


def test_supports_composite_and_null_keys_and_preserves_other_columns(spark):
    df = spark.createDataFrame(
        [("A", 1, "x"), ("A", 2, "y"), (None, 1, "z")] * 2, ["figi", "run", "note"]
    )
    keys_df = df.where("run = 1").select("figi", "run")
    assert (
        collect_sorted_rows(apply_bloom_filter(df, keys_df))
        == [(None, 1, "z")] * 2 + [("A", 1, "x")] * 2
    )
    assert apply_bloom_filter(df, keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("job", "choice"),
    [
        (statistics.period_stats, {"kind": "etf"}),
        (stages.attach_candles, {"kind": "etf"}),
        (stages.filter_currency, {"currencies": ["rub"]}),
    ],
)
def test_filters_candles_before_shuffle_when_catalog_is_not_broadcast(
    spark, tmp_path, many_partitions, fixed_plans, job, choice
):
    funds = [f"E{n}" for n in range(30)]
    stocks = [f"S{n}" for n in range(270)]
    instruments = make_catalog_rows(
        *funds, kind="etf", currency="rub"
    ) + make_catalog_rows(*stocks, first_pos=30)
    candles = [
        row
        for figi in funds + stocks
        for row in make_daily_candles(figi, [1.0] * 20, "2021-10-01")
    ]
    result_df = job(
        spark,
        write_tables(tmp_path, instruments=instruments, candles=candles),
        **choice,
    )
    assert (
        max(collect_operator_metrics(result_df, "Exchange", "shuffleRecordsWritten"))
        == len(candles) / 10
    )
    assert {figi for (figi,) in collect_sorted_rows(result_df, "figi")} == set(funds)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (reports.etf_report, reports_sql.ETF_REPORT),
        (stages.attach_candles, stages_sql.ATTACH_CANDLES),
    ],
    ids=["etf_report", "attach_candles"],
)
def test_bloom_filter_does_not_change_results(
    spark, awkward_dir, many_partitions, job, statement
):
    assert_results_equal(job(spark, awkward_dir), run_sql(awkward_dir, statement))
