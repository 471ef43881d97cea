"""Test that multi-step jobs keep only deterministically recomputable data on executors."""

import pytest
from pyspark.sql.functions import expr

from pricesieve.plans import (
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    peers,
    peers_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.losses import evict_executor_data, run_with_executor_data_loss


@pytest.mark.parametrize("held_in", ["cache", "shuffle"])
def test_evicting_executor_data_forces_recomputation(spark, held_in):
    random_df = spark.range(4).select(expr("reflect('java.util.UUID', 'randomUUID')"))
    materialized_df = (
        random_df.cache() if held_in == "cache" else random_df.repartition(2)
    )
    original_rows = collect_sorted_rows(materialized_df)
    assert collect_sorted_rows(materialized_df) == original_rows
    evict_executor_data(spark)
    assert set(collect_sorted_rows(materialized_df)).isdisjoint(original_rows)
    materialized_df.unpersist()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            history.price_history, history_sql.PRICE_HISTORY, id="bucketed table"
        ),
        pytest.param(
            history.sort_history, history_sql.SORT_HISTORY, id="global row numbers"
        ),
        pytest.param(
            ingestion.close_store_upsert, ingestion_sql.CLOSE_STORE_UPSERT, id="upsert"
        ),
        pytest.param(
            peers.fund_families, peers_sql.FUND_FAMILIES, id="connected components"
        ),
        pytest.param(
            streams.streaming_reports,
            streams_sql.STREAMING_REPORTS,
            id="stream with state",
        ),
    ],
)
def test_job_returns_complete_result_after_executor_data_loss(
    spark, awkward_dir, job, statement
):
    assert_results_equal(
        run_with_executor_data_loss(job, spark, awkward_dir),
        run_sql(awkward_dir, statement),
    )
