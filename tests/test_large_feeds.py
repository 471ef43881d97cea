"""Test that task count, not task size, grows with the feed, and that jobs avoid unnecessary shuffles."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from pricesieve.cli import JOBS
from pricesieve.operators import closes, ordering, screens
from pricesieve.plans.loaders import load_market
from pricesieve.session import session_setting
from pricesieve.sources.tables import Inputs
from pricesieve.stores.feed import FeedStore
from tests.comparing import assert_results_equal, run_sql
from tests.made_up import (
    generate_edge_case_tables,
    make_candle,
    make_daily_candles,
    make_catalog_rows,
    write_tables,
)
from tests.test_against_sql import SQL_STATEMENTS


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Force a row count of every feed regardless of size, and target 20 rows per partition."""
    monkeypatch.setattr(closes, "_UNCOUNTED_FEED_BYTES", 0)
    monkeypatch.setattr(closes, "_ROWS_PER_PARTITION", 20)


def write_feed(directory, num_pairs, flood=0):
    """Write ``num_pairs`` fund/stock pairs with 20 closes each, plus ``flood`` extra copies of the first fund's."""
    funds = [f"E{n}" for n in range(num_pairs)]
    stocks = [f"S{n}" for n in range(num_pairs)]
    candles = []
    for slope, figi in enumerate(funds + stocks, 1):
        candles += make_daily_candles(
            figi, [100.0 + slope * day for day in range(20)], "2021-10-01T07:00"
        )
    instruments = make_catalog_rows(*funds, kind="etf") + make_catalog_rows(
        *stocks, first_pos=num_pairs
    )
    return write_tables(
        directory, instruments=instruments, candles=candles + candles[:20] * flood
    )


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write a feed that needs 12 partitions, more than the session's 8."""
    return write_feed(tmp_path_factory.mktemp("feed"), 6)


def get_feed_partition_counts(plan):
    return {
        int(count)
        for count in re.findall(
            r"hashpartitioning\(figi#\d+, (\d+)\), REPARTITION", plan
        )
    }


def assert_distributed_and_correct(spark, feed_dir, plan_of, job_name):
    result = JOBS[job_name](spark, feed_dir)
    assert get_feed_partition_counts(plan_of(result)) == {12}
    assert_results_equal(result, run_sql(feed_dir, SQL_STATEMENTS[job_name]))


@pytest.mark.parametrize(
    ("pairs", "flood", "partitions"), [(10, 0, 20), (30, 0, 60), (10, 50, 19)]
)
def test_partition_count_scales_with_shuffled_rows(
    spark, tmp_path, plan_of, pairs, flood, partitions
):
    catalog, candles = load_market(spark, write_feed(tmp_path, pairs, flood))
    deduplicated_df = closes.deduplicate_by_instrument(
        closes.prepare_deliveries(candles), catalog, flood_rows=100
    )
    assert get_feed_partition_counts(plan_of(deduplicated_df)) == {partitions}
    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40 * pairs and max(partition_sizes) <= 120


def test_row_position_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "row_position")


def test_forecast_predict_partitions_scale_with_feed(spark, feed_dir, plan_of):
    predictions_df = JOBS["forecast_predict"](spark, feed_dir)
    assert get_feed_partition_counts(plan_of(predictions_df)) == {12}
    assert (
        predictions_df.where(
            col("yhat").between(col("yhat_lower"), col("yhat_upper"))
        ).count()
        == 120
    )


def test_future_frame_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "future_frame")


def test_month_label_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "month_label")


def test_row_count_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "row_count")


def test_distinct_instruments_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "distinct_instruments")


def test_catalog_counts_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "catalog_counts")


def test_screen_streaks_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "screen_streaks")


def test_screen_turnover_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "screen_turnover")


def test_report_captions_partitions_scale_with_feed(spark, feed_dir, plan_of):
    assert_distributed_and_correct(spark, feed_dir, plan_of, "report_captions")


@pytest.fixture
def shuffles(plan_of, monkeypatch):
    """Record the partition count of each feed shuffle by instrument, for jobs that materialize the shuffled data."""
    partition_counts = []
    original_by_instrument = closes._by_instrument

    def spy_by_instrument(*args):
        partition_counts.extend(
            get_feed_partition_counts(
                plan_of(shuffled_df := original_by_instrument(*args))
            )
        )
        return shuffled_df

    monkeypatch.setattr(closes, "_by_instrument", spy_by_instrument)
    return partition_counts


def test_backfill_partitions_scale_with_feed(spark, feed_dir, shuffles):
    assert_results_equal(
        JOBS["recurring_reports"](spark, feed_dir),
        run_sql(feed_dir, SQL_STATEMENTS["recurring_reports"]),
    )
    assert shuffles == [12]


def test_report_revisions_shuffles_feed_once_per_version(spark, feed_dir, plan_of):
    assert not re.search(
        r"hashpartitioning\(figi#\d+, dt#",
        plan_of(JOBS["report_revisions"](spark, feed_dir)),
    )
    assert_distributed_and_correct(spark, feed_dir, plan_of, "report_revisions")


@pytest.fixture
def scans(plan_of, monkeypatch):
    """Return a function that runs a job and counts candle and catalog scans in its intermediate and final plans."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(plan_of(df))
            return action(df, *args)

        return wrapper

    def count_scans(job_name, spark, data_dir):
        with monkeypatch.context() as patch:
            for action in ("collect", "checkpoint"):
                patch.setattr(
                    DataFrame, action, with_plan_capture(getattr(DataFrame, action))
                )
            plans.append(plan_of(result := JOBS[job_name](spark, data_dir)))
        assert_results_equal(result, run_sql(data_dir, SQL_STATEMENTS[job_name]))
        return [
            "".join(plans).count(f"/{table}.parquet")
            for table in ("candles", "instruments")
        ]

    return count_scans


@pytest.mark.parametrize(
    "partitions", [8, 2], ids=["ranked in one query", "ranked apart"]
)
def test_report_versions_share_row_count_hot_key_aggregation_and_catalog(
    spark, tmp_path, scans, partitions
):
    with session_setting(spark, "spark.sql.shuffle.partitions", partitions):
        assert scans("report_revisions", spark, write_feed(tmp_path, 6, flood=3)) == [
            4,
            1,
        ]


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    """Write skewed edge-case tables with duplicate rows, null FIGIs, and a non-daily candle as the latest load."""
    tables = generate_edge_case_tables(seed=3)
    hot_key_candles = [
        make_candle(None, "2021-10-05", 1.0),
        make_candle("unlisted", "2021-10-05", 1.0, "2022-06-01", "hour"),
    ]
    candles = tables["candles"] + tables["candles"][::3] + hot_key_candles * 200
    return write_tables(
        tmp_path_factory.mktemp("flooded"),
        instruments=tables["instruments"],
        candles=candles,
    )


@pytest.mark.parametrize("listed", [1000, 0], ids=["listed", "too many to list"])
def test_hot_key_preaggregation_preserves_revisions(
    spark, flooded_dir, monkeypatch, listed
):
    monkeypatch.setattr(closes, "_ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(closes, "_MAX_LISTED_FLOODS", listed)
    expected = run_sql(flooded_dir, SQL_STATEMENTS["report_revisions"])
    assert len(expected)
    assert_results_equal(JOBS["report_revisions"](spark, flooded_dir), expected)


def test_profile_feed_matches_separate_hot_key_and_load_time_scans(
    spark, flooded_dir, monkeypatch
):
    monkeypatch.setattr(closes, "_ROWS_PER_PARTITION", 100)
    candles = Inputs(spark, flooded_dir).candles
    (hot_key_flag, latest_load_time), day_candles = closes.profile_feed(
        candles
    ), closes.filter_day_candles(candles)
    flagged_df = day_candles.select("*", hot_key_flag)
    expected = closes.with_floods(day_candles)
    assert latest_load_time == closes.get_latest_load_time(candles)
    assert (
        closes.get_required_partitions(flagged_df)
        == closes.get_required_partitions(expected)
        > 0
    )
    assert_results_equal(
        flagged_df.select("figi", "flooding").distinct(),
        expected.select("figi", "flooding").distinct(),
    )


def test_feed_store_with_hot_keys_preserves_revisions(spark, flooded_dir, tmp_path):
    inputs = Inputs(spark, flooded_dir)
    store = FeedStore(spark, str(tmp_path), flood_rows=100)
    store.absorb(inputs.candles, 0)
    store.complete(inputs.instruments)
    assert_results_equal(
        JOBS["report_revisions"](spark, str(tmp_path)),
        run_sql(flooded_dir, SQL_STATEMENTS["report_revisions"]),
    )


def test_profiled_empty_feed_has_no_revisions(spark, tmp_path):
    assert JOBS["report_revisions"](
        spark, write_tables(tmp_path, instruments=make_catalog_rows("A"))
    ).isEmpty()


def test_original_and_corrected_editions_each_shuffle_feed_once(
    spark, feed_dir, shuffles
):
    assert_results_equal(
        JOBS["report_republish"](spark, feed_dir),
        run_sql(feed_dir, SQL_STATEMENTS["report_republish"]),
    )
    assert shuffles == [12, 12]


def test_parameter_sweep_partitions_scale_with_feed(spark, feed_dir, shuffles):
    sweep_df = JOBS["screen_parameter_sweep"](spark, feed_dir)
    assert_results_equal(
        sweep_df, run_sql(feed_dir, SQL_STATEMENTS["screen_parameter_sweep"])
    )
    assert shuffles == [12]


def test_forecast_alert_batch_is_partitioned_like_training_feed(
    spark, feed_dir, shuffles
):
    assert JOBS["stream_forecast_alerts"](spark, feed_dir).count() == 24
    assert shuffles == [12, 12]


@pytest.fixture
def ranking_tasks(spark, monkeypatch):
    """Return a function that verifies a job with two shuffle partitions and returns each ranking's task count."""
    task_counts = []
    original_top_rows = screens.top_rows

    def spy_top_rows(*args):
        task_counts.append(
            (ranked_df := original_top_rows(*args)).rdd.getNumPartitions()
        )
        return ranked_df

    def run_job(job_name, data_dir):
        with session_setting(spark, "spark.sql.shuffle.partitions", 2):
            result = JOBS[job_name](spark, data_dir)
            assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
            assert (
                spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
                == "true"
            )
            assert_results_equal(result, run_sql(data_dir, SQL_STATEMENTS[job_name]))
        return task_counts

    monkeypatch.setattr(screens, "top_rows", spy_top_rows)
    return run_job


@pytest.mark.parametrize(("pairs", "tasks"), [(6, 3), (24, 12)])
def test_ranking_tasks_scale_with_feed(spark, tmp_path, ranking_tasks, pairs, tasks):
    full_ranking_tasks, shortlist_tasks = ranking_tasks(
        "screen_turnover", write_feed(tmp_path, pairs)
    )
    assert full_ranking_tasks == tasks and shortlist_tasks <= 2


def test_ranking_tasks_scale_with_feed_for_both_report_versions(
    feed_dir, ranking_tasks
):
    assert ranking_tasks("report_revisions", feed_dir)[::2] == [3, 3]


def test_instrument_exceeding_partition_size_is_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    rows_per_instrument = []
    original_by_instrument = closes._by_instrument

    def spy_by_instrument(df, required_partitions):
        rows_per_instrument.extend(
            size for _, size in df.groupBy("figi").count().collect()
        )
        return original_by_instrument(df, required_partitions)

    monkeypatch.setattr(closes, "_by_instrument", spy_by_instrument)
    data_dir = write_feed(tmp_path, 6, flood=3)
    assert_results_equal(
        JOBS["report_captions"](spark, data_dir),
        run_sql(data_dir, SQL_STATEMENTS["report_captions"]),
    )
    assert rows_per_instrument == [20] * 12


@pytest.fixture
def scan_tasks(spark, tmp_path, monkeypatch):
    """Record how many tasks Spark would use to scan 100 small files at each checkpoint of a ranking or its input."""
    task_counts = []
    original_checkpoint = ordering.checkpoint
    files_dir = str(tmp_path / "files")
    spark.range(100).write.option("maxRecordsPerFile", 1).parquet(files_dir)

    def spy_checkpoint(df):
        task_counts.append(spark.read.parquet(files_dir).rdd.getNumPartitions())
        return original_checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", spy_checkpoint)
    return task_counts


def test_backfill_scan_and_ranking_tasks_scale_with_feed(
    spark, tmp_path, ranking_tasks, scan_tasks
):
    assert ranking_tasks("recurring_reports", write_feed(tmp_path, 40))[0] == 20
    assert len(scan_tasks) == 1 and scan_tasks[0] >= 20
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None


def test_large_ranking_is_not_coalesced_when_session_has_enough_partitions(spark):
    df = ordering.with_source_tasks(
        spark.range(100).withColumn("key", col("id") % 10), "key", 80
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", 24):
        top_df = ordering.top_rows(df, ["key"], ["id"], 2, "place")
    assert top_df.rdd.getNumPartitions() == 24
    assert sorted((row.id, row.place) for row in top_df.collect()) == [
        (n, n // 10 + 1) for n in range(20)
    ]


@pytest.mark.parametrize("name", ["screen_parameter_sweep", "screen_forward_growth"])
def test_screen_evaluation_tasks_scale_with_feed(
    spark, tmp_path, ranking_tasks, scan_tasks, name
):
    assert ranking_tasks(name, write_feed(tmp_path, 40))[0] == 20
    stats_scan_tasks, ranking_scan_tasks = scan_tasks[:2]
    assert stats_scan_tasks >= 20 and ranking_scan_tasks >= 20
