"""Closes, running statistics and forecast scores from a candle stream that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pricesieve.functions.times import month_label
from pricesieve.operators.closes import (
    prepare_deliveries,
    deduplicate_by_instrument,
    winners,
)
from pricesieve.operators.forecasting import predict
from pricesieve.operators.segments import build_month_segments, merge_month_segments
from pricesieve.scratch import checkpoint
from pricesieve.sinks.derived import DerivedTable
from pricesieve.sinks.loads import LoadPartitionedTable
from pricesieve.sinks.partitioning import (
    partition_by_column,
    partition_by_hash,
    partition_by_month,
)
from pricesieve.stores.closes import CloseStore, get_instrument_months
from pricesieve.streaming.batches import build_foreach_batch_writer

SCORE_COLUMNS = ("yhat", "yhat_lower", "yhat_upper", "outside")


def build_closes_writer(candles: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that merges each batch into the close store."""
    return build_foreach_batch_writer(
        candles, CloseStore(candles.sparkSession, output).absorb, output, "closes"
    )


def get_running_stats_table(spark: SparkSession, output: str) -> DerivedTable:
    """Return ``<output>/running_stats``: each instrument's all-time statistics and latest close."""
    schema = (
        "figi string, currency string, kind string, std_incr_rate double, total_incr double, count bigint, "
        "last_dt date, last_closed double"
    )
    return DerivedTable(
        spark, f"{output}/running_stats", schema, ["figi"], partition_by_hash("figi")
    )


def get_running_close_store(spark: SparkSession, output: str) -> CloseStore:
    """Return the close store that the running statistics are computed from."""
    return CloseStore(spark, f"{output}/running_stats_state")


def build_running_stats_writer(
    candles: DataFrame, catalog: DataFrame, output: str
) -> DataStreamWriter:
    """Build a writer that updates the statistics of the instruments in each batch.

    A late candle changes the ratios before and after it, so totals cannot simply be incremented. Instead,
    the affected months are re-aggregated and each instrument's monthly segments are merged again. A batch
    reads only its own instruments, and only one row per month of their history. A month with no segments
    yet is needed for every instrument, so it is aggregated in full without a join.
    """
    spark = candles.sparkSession
    close_store = get_running_close_store(spark, output)
    month_schema = (
        "figi string, month string, n_rows bigint, first_closed double, last_closed double, last_dt date, "
        "growth double, excess double, excess_squared double"
    )
    month_keys = ["figi", "month"]
    segment_table = DerivedTable(
        spark,
        f"{output}/running_stats_state/months",
        month_schema,
        month_keys,
        partition_by_column("month"),
    )
    stats_table = get_running_stats_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = checkpoint(get_instrument_months(batch_df, "first_day", "count"))
        close_store.absorb(batch_df, batch_id, counts)
        stale_keys = segment_table.outdated(counts.select(*month_keys), catalog)
        segment_table.upsert(recompute_segments(stale_keys))
        segments = segment_table.read().join(
            stats_table.outdated(stale_keys.select("figi"), catalog),
            "figi",
            "left_semi",
        )
        stats_table.upsert(merge_month_segments(segments).join(catalog, "figi"))

    def recompute_segments(stale_keys: DataFrame) -> DataFrame:
        affected_months = segment_table.partitioning.of_rows(stale_keys)
        existing_months = segment_table.partitions(among=affected_months)
        new_segments = build_month_segments(
            close_store.table.read(
                [month for month in affected_months if month not in existing_months]
            )
        )
        keys_to_update = stale_keys.where(col("month").isin(existing_months))
        stored_closes = close_store.table.read(
            existing_months, among=keys_to_update.select("figi")
        )
        stored_closes = stored_closes.withColumn("month", month_label("dt")).join(
            keys_to_update, month_keys, "left_semi"
        )
        return new_segments.unionByName(build_month_segments(stored_closes))

    return build_foreach_batch_writer(candles, process_batch, output, "running_stats")


def get_score_table(spark: SparkSession, output: str) -> LoadPartitionedTable:
    """Return ``<output>/forecast_scores``: each close after a model's training period, with its prediction interval."""
    schema = (
        "figi string, dt date, time timestamp, loaded_at timestamp, closed double, "
        "yhat double, yhat_lower double, yhat_upper double, outside boolean"
    )
    deduplicate = partial(winners, carry=SCORE_COLUMNS)
    return LoadPartitionedTable(
        spark,
        f"{output}/forecast_scores",
        schema,
        partition_by_month("dt"),
        deduplicate,
    )


def build_scores_writer(
    candles: DataFrame, models: DataFrame, output: str
) -> DataStreamWriter:
    """Build a writer that scores each batch's closes against fixed models. Corrections replace superseded scores."""
    score_table = get_score_table(candles.sparkSession, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        closes = deduplicate_by_instrument(prepare_deliveries(batch_df), models)
        scored_df = predict(closes, models, "dt").where(col("dt") > col("last_ds"))
        is_outside_interval = ~col("closed").between(
            col("yhat_lower"), col("yhat_upper")
        )
        score_table.add(scored_df.withColumn("outside", is_outside_interval))

    return build_foreach_batch_writer(candles, process_batch, output, "forecast_scores")
