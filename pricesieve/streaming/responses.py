"""Closes, failures and request rates from a stream of responses that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from pricesieve.functions.times import MICROS_PER_MINUTE, floor_div
from pricesieve.operators.closes import winners
from pricesieve.scratch import checkpoint
from pricesieve.sinks.appending import AppendOnlyTable
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.loads import LoadPartitionedTable
from pricesieve.sinks.partitioning import partition_by_day, partition_by_month
from pricesieve.sources.answers import (
    extract_response_candles,
    failed_responses,
    parse_responses,
)
from pricesieve.stores.answers import get_failed_response_table
from pricesieve.streaming.batches import build_foreach_batch_writer


def get_response_close_table(spark: SparkSession, output: str) -> LoadPartitionedTable:
    """Return ``<output>/answered_closes``: the latest close per instrument and day. ``loaded_at`` is the request time."""
    schema = "figi string, dt date, time timestamp, closed double, loaded_at timestamp, response_id bigint"
    return LoadPartitionedTable(
        spark,
        f"{output}/answered_closes",
        schema,
        partition_by_month("dt"),
        _get_latest_response_closes,
    )


def _get_latest_response_closes(answers: DataFrame) -> DataFrame:
    """Deduplicate closes, breaking ties by lowest ``response_id``. Bitwise NOT reverses the order without overflow."""
    inverted_id = {"response_id": bitwise_not("response_id")}
    return winners(answers.withColumns(inverted_id), carry=["response_id"]).withColumns(
        inverted_id
    )


def build_response_closes_writer(responses: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that parses each batch once, merges its candles into the close table and inserts new failures."""
    close_table = get_response_close_table(responses.sparkSession, output)
    failure_table = get_failed_response_table(responses.sparkSession, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = checkpoint(parse_responses(batch_df))
        close_table.add(
            _get_latest_response_closes(extract_response_candles(parsed_df))
        )
        failure_table.insert(failed_responses(parsed_df))

    return build_foreach_batch_writer(
        responses, process_batch, output, "answered_closes"
    )


def get_request_rate_table(spark: SparkSession, output: str) -> DerivedTable:
    """Return ``<output>/request_rates``: request counts per minute, by status."""
    schema = "minute_start timestamp, n_requests bigint, n_ok bigint, n_throttled bigint, n_errors bigint"
    return DerivedTable(
        spark,
        f"{output}/request_rates",
        schema,
        ["minute_start"],
        partition_by_day("minute_start"),
    )


def build_request_rates_writer(responses: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that deduplicates responses and recomputes the request counts for the days in each batch.

    Responses can be arbitrarily late, so seen IDs are stored in a table partitioned by day instead of streaming state.
    Duplicates of a response are identical, so a batch only needs to read the partitions for its own days.
    """
    spark = responses.sparkSession
    rate_table = get_request_rate_table(spark, output)
    schema = "response_id bigint, minute_start timestamp, status string"
    seen_table = AppendOnlyTable(
        spark,
        f"{output}/request_rates_state/seen",
        schema,
        ["response_id"],
        partition_by_day("minute_start"),
    )
    minute_start = timestamp_micros(
        floor_div(unix_micros("requested_at"), MICROS_PER_MINUTE) * MICROS_PER_MINUTE
    )
    status = col("status")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = checkpoint(
            batch_df.select(
                "response_id", minute_start.alias("minute_start"), "status"
            ).distinct()
        )
        seen_table.insert(deduplicated_df)
        counts = (
            seen_table.read(seen_table.partitioning.of_rows(deduplicated_df))
            .groupBy("minute_start")
            .agg(
                count("*").alias("n_requests"),
                count_if(status == "ok").alias("n_ok"),
                count_if(status == "too_many_requests").alias("n_throttled"),
                count_if(~status.isin("ok", "too_many_requests")).alias("n_errors"),
            )
        )
        rate_table.overwrite(counts)

    return build_foreach_batch_writer(responses, process_batch, output, "request_rates")
