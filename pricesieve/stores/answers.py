"""Output tables for parsed candle responses."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pricesieve.sinks.appending import AppendOnlyTable
from pricesieve.sinks.partitioning import partition_by_day


def get_response_candle_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return ``<output_dir>/answered_candles``, the table of valid candles from successful responses."""
    schema = (
        "response_id bigint, pos bigint, run_id bigint, figi string, "
        "requested_at timestamp, time timestamp, dt date, c double"
    )
    return AppendOnlyTable(
        spark,
        f"{output_dir}/answered_candles",
        schema,
        ["response_id", "pos"],
        partition_by_day("requested_at"),
    )


def get_quarantine_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """``<output>/answered_candles_quarantine``: the elements that had no valid time."""
    schema = "response_id bigint, pos bigint, figi string, requested_at timestamp, element string"
    path = f"{output_dir}/answered_candles_quarantine"
    return AppendOnlyTable(
        spark, path, schema, ["response_id", "pos"], partition_by_day("requested_at")
    )


def get_failed_response_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """``<output>/failed_responses``: the requests that failed or whose answer could not be read."""
    schema = (
        "response_id bigint, run_id bigint, figi string, "
        "chunk_from timestamp, chunk_to timestamp, requested_at timestamp, reason string"
    )
    return AppendOnlyTable(
        spark,
        f"{output_dir}/failed_responses",
        schema,
        ["response_id"],
        partition_by_day("requested_at"),
    )
