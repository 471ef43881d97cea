"""Plan candle requests for the initial load and find the time spans that need a backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from pricesieve.functions.times import MICROS_PER_DAY, floor_div, micros_between
from pricesieve.operators.ordering import accumulate_before, number_rows
from pricesieve.periods import Period

# Broker API limits: the maximum time span per request and the number of requests allowed between pauses.
CHUNK_MICROS = 365 * MICROS_PER_DAY
REQUESTS_PER_BATCH = 90


def chunk_count(start: Column, end: Column) -> Column:
    """Return the number of requests needed to cover a non-empty span."""
    return floor_div(micros_between(start, end) - 1, CHUNK_MICROS) + 1


def split_into_chunks(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per chunk of its span, adding ``chunk_no, chunk_from, chunk_to``.

    Rows whose span is empty, reversed or has a null bound are dropped.
    """
    chunk_numbers = when(start < end, sequence(lit(0), chunk_count(start, end) - 1))
    chunks_df = df.withColumn("chunk_no", explode(chunk_numbers))
    chunk_start = unix_micros(start) + col("chunk_no") * CHUNK_MICROS
    return chunks_df.withColumns(
        {
            "chunk_from": timestamp_micros(chunk_start),
            "chunk_to": least(timestamp_micros(chunk_start + CHUNK_MICROS), end),
        }
    )


def plan_requests(
    instruments: DataFrame, period: Period, batch_size: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Return one request per catalog entry with a figi and period chunk, numbered and batched per ``kind``.

    Entries can be numbered before the explode because they all have the same number of chunks.
    """
    start, end = map(lit, period.bounds())
    entries = instruments.where(col("figi").isNotNull()).select(
        "kind", "catalog_pos", "figi"
    )
    requests = split_into_chunks(
        number_rows(entries, ["kind"], ["catalog_pos"], "entry_no"), start, end
    )
    request_index = (col("entry_no") - 1) * chunk_count(start, end) + col("chunk_no")
    numbering_cols = {
        "request_no": request_index + 1,
        "batch_no": floor_div(request_index, batch_size) + 1,
    }
    return requests.withColumns(numbering_cols).drop("entry_no")


def merge_spans(chunks: DataFrame, cancels: Column | None = None) -> DataFrame:
    """Merge chunks into maximal ``figi, span_from, span_to`` intervals, subtracting chunks that match ``cancels``.

    A sweep line over the chunk bounds counts the open regular and cancelling chunks. It runs on range
    partitions, so it tolerates any skew in the number of chunks per instrument.
    """
    cancels = lit(False) if cancels is None else cancels
    bounds = chunks.where(col("chunk_from") < col("chunk_to")).select(
        "figi",
        cancels.alias("cancels"),
        posexplode(array("chunk_from", "chunk_to")).alias("closing", "at"),
    )
    delta = 1 - 2 * col("closing")
    deltas_df = bounds.groupBy("figi", "at").agg(
        F.sum(when(~col("cancels"), delta).otherwise(0)).alias("adding"),
        F.sum(when(col("cancels"), delta).otherwise(0)).alias("cancelling"),
    )
    count_cols = {"added": col("adding"), "cancelled": col("cancelling")}
    open_counts_df = accumulate_before(
        deltas_df, ["figi"], ["at"], F.sum, count_cols
    ).fillna(0, list(count_cols))
    covered_before = (col("added") > 0) & (col("cancelled") == 0)
    covered_after = (col("added") + col("adding") > 0) & (
        col("cancelled") + col("cancelling") == 0
    )
    edges = open_counts_df.where(covered_before != covered_after).select(
        "figi", "at", covered_before.alias("ends")
    )
    paired_edges = accumulate_before(
        edges, ["figi"], ["at"], F.max, {"span_from": col("at")}
    )
    return paired_edges.where("ends").select(
        "figi", "span_from", col("at").alias("span_to")
    )


def find_missing_spans(outcomes: DataFrame) -> DataFrame:
    """Return the spans covered only by failed responses, with the number of requests needed to backfill each."""
    gaps = merge_spans(outcomes, cancels=col("reason").isNull()).toDF(
        "figi", "gap_from", "gap_to"
    )
    return gaps.withColumn("n_requests", chunk_count(col("gap_from"), col("gap_to")))
