"""Data quality checks for the feed: records that would distort a screen, and mismatches between sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from pricesieve.functions.prices import finite_or_null
from pricesieve.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_div,
    micros_between,
    utc_date,
)
from pricesieve.operators.growth import with_ratio
from pricesieve.operators.history import date_ordered_window
from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint

REVIEW_VERDICTS = ("unknown_instrument", "missing_close", "not_positive")

# Closes and spans are bucketed by this width to turn the range join between them into an equi-join.
_SPAN_BUCKET_MICROS = 128 * MICROS_PER_DAY


def validate_candles(
    catalog: DataFrame, candles: DataFrame, late_hours: int
) -> DataFrame:
    """Add a row-level validation ``verdict`` to every candle, without checking for duplicates."""
    known_instruments = catalog.select("figi", lit(True).alias("listed"))
    verdict = (
        when(col("resolution") != "day", "other_resolution")
        .when(col("listed").isNull(), "unknown_instrument")
        .when(finite_or_null("c").isNull(), "missing_close")
        .when(col("c") <= 0, "not_positive")
        .when(
            micros_between("time", "loaded_at") > late_hours * MICROS_PER_HOUR, "late"
        )
        .otherwise("ok")
    )
    return (
        join_lookup(candles, known_instruments, ["figi"], "left")
        .withColumn("verdict", verdict)
        .drop("listed")
    )


def count_verdicts(validated_df: DataFrame) -> DataFrame:
    """Count rows and instruments per load date and verdict. Duplicates beyond the first count as ``repeat``."""
    distinct_df = validated_df.groupBy(*validated_df.columns).agg(
        count("*").alias("copies")
    )
    verdict_counts = array(
        struct(col("verdict"), lit(1).cast("bigint").alias("rows")),
        struct(lit("repeat").alias("verdict"), (col("copies") - 1).alias("rows")),
    )
    return (
        distinct_df.select(
            utc_date("loaded_at").alias("load_date"), "figi", inline(verdict_counts)
        )
        .where(col("rows") > 0)
        .groupBy("load_date", "verdict")
        .agg(F.sum("rows").alias("n_rows"), count_distinct("figi").alias("n_figis"))
    )


def find_corrections(deliveries: DataFrame) -> DataFrame:
    """Return candles delivered with multiple distinct closes (including null), with the first and final values."""
    close_versions = deliveries.groupBy("figi", "time", "closed").agg(
        F.min("loaded_at").alias("earliest"), F.max("loaded_at").alias("latest")
    )
    candles = close_versions.groupBy("time", "figi").agg(
        count("*").alias("n_values"),
        F.min(struct("earliest", "closed")).alias("first"),
        F.max(struct("latest", "closed")).alias("final"),
    )
    return candles.where(col("n_values") > 1).select(
        "figi",
        "time",
        "n_values",
        col("first.closed").alias("first_closed"),
        col("first.earliest").alias("first_loaded_at"),
        col("final.closed").alias("final_closed"),
        col("final.latest").alias("final_loaded_at"),
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find consecutive rows of an instrument that skip trading days of its currency's market.

    A single pass keeps the steps that skip a date and reduces the rest to distinct currency and date pairs.
    Both the trading calendar and the gap candidates are derived from that much smaller table.
    """
    steps = with_ratio(history).withColumn(
        "last_dt", lag("dt").over(date_ordered_window())
    )
    gap_candidate = when(
        datediff("dt", "last_dt") > 1, struct("figi", "last_dt", "incr_rate")
    )
    trading_days = checkpoint(
        steps.select("currency", "dt", gap_candidate.alias("skip")).distinct()
    )
    day_no = (
        row_number().over(Window.partitionBy("currency").orderBy("dt")).cast("bigint")
    )
    calendar = checkpoint(
        trading_days.select("currency", "dt").distinct().withColumn("day_no", day_no)
    )
    candidates = trading_days.where(col("skip").isNotNull()).select(
        "currency", col("dt").alias("next_dt"), "skip.*"
    )
    # All instruments of a currency skip the same weekends, so these join keys are skewed.
    for prefix in ("last", "next"):
        candidates = join_lookup(
            candidates,
            calendar.toDF("currency", f"{prefix}_dt", f"{prefix}_no"),
            ["currency", f"{prefix}_dt"],
        )
    n_missing = (col("next_no") - col("last_no") - 1).alias("n_missing")
    return candidates.select(
        "figi", "last_dt", "next_dt", n_missing, "incr_rate"
    ).where(col("n_missing") > 0)


def find_source_mismatches(
    feed_df: DataFrame, responses_df: DataFrame, requested_spans: DataFrame
) -> DataFrame:
    """Reconcile the latest daily closes of the feed and the responses, returning those that differ or are missing.

    A close is reported as missing from the responses only within ``requested_spans``, which must not overlap.
    """
    delivery = struct("time", "loaded_at", "closed")
    combined_df = feed_df.select("figi", "dt", delivery.alias("feed")).unionByName(
        responses_df.select("figi", "dt", delivery.alias("answer")),
        allowMissingColumns=True,
    )
    daily_closes = combined_df.groupBy("figi", "dt").agg(
        F.max("feed").alias("feed"), F.max("answer").alias("answer")
    )

    def time_bucket(col_name: str) -> Column:
        return floor_div(unix_micros(col_name), _SPAN_BUCKET_MICROS)

    spans = requested_spans.withColumnRenamed("figi", "asked_figi").withColumn(
        "bucket", explode(sequence(time_bucket("span_from"), time_bucket("span_to")))
    )
    join_condition = (
        (col("figi") == col("asked_figi"))
        & (time_bucket("feed.time") == col("bucket"))
        & (col("feed.time") >= col("span_from"))
        & (col("feed.time") < col("span_to"))
    )
    is_unmatched = col("feed").isNull() | col("answer").isNull()
    candidates = daily_closes.where(
        is_unmatched | ~col("feed.closed").eqNullSafe(col("answer.closed"))
    )
    issue = (
        when(col("feed").isNull(), "not_in_feed")
        .when(col("answer").isNotNull(), "differs")
        .when(col("span_from").isNotNull(), "not_in_responses")
    )
    return (
        candidates.join(spans, join_condition, "left")
        .select(
            "figi",
            "dt",
            issue.alias("issue"),
            col("feed.closed").alias("feed_closed"),
            col("answer.closed").alias("response_closed"),
        )
        .where(col("issue").isNotNull())
    )
