"""Data quality jobs for the catalog and the candle feed that the screens depend on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from pricesieve.functions.jumps import JUMP_DOWN, JUMP_UP
from pricesieve.operators.adjusting import (
    EXCLUDED_STATUSES,
    with_split_adjustment,
    detect_jumps,
    compute_adjusted_stats,
)
from pricesieve.operators.audit import compute_instrument_outcomes, compute_run_coverage
from pricesieve.operators.catalog import validate_entries
from pricesieve.operators.closes import prepare_deliveries
from pricesieve.operators.history import drop_short_series
from pricesieve.operators.loading import merge_spans
from pricesieve.operators.quality import (
    REVIEW_VERDICTS,
    find_corrections,
    find_source_mismatches,
    find_gaps,
    validate_candles,
    count_verdicts,
)
from pricesieve.operators.sketches import (
    estimate_active_instruments,
    find_heavy_hitters,
)
from pricesieve.periods import ALL_TIME, Period
from pricesieve.plans.defaults import FOUR_YEARS, SIXTY_DAYS
from pricesieve.plans.loaders import load_closes, load_history, load_market
from pricesieve.scratch import checkpoint, resolve_output_dir
from pricesieve.sinks.parquet import replace_table
from pricesieve.sinks.partitioning import partition_by_month
from pricesieve.sources.answers import (
    extract_response_candles,
    extract_catalog_entries,
    get_response_outcomes,
    parse_catalog_pages,
    parse_responses,
)
from pricesieve.sources.layout import LAYOUT_COLUMNS
from pricesieve.sources.tables import Inputs


def catalog_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate every catalog entry, marking the first complete entry per figi as ``ok``.

    Valid entries are written to ``<output>/clean_catalog`` and the rest to ``<output>/catalog_quarantine``.
    """
    output = resolve_output_dir(spark, output)
    validated = checkpoint(validate_entries(Inputs(spark, data_dir).instruments))
    replace_table(
        validated.where(col("verdict") == "ok").drop("verdict"),
        f"{output}/clean_catalog",
    )
    replace_table(
        validated.where(col("verdict") != "ok"), f"{output}/catalog_quarantine"
    )
    return validated


def candle_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    late_hours: int = 24,
    output: str | None = None,
) -> DataFrame:
    """Count valid, duplicate, unusable and late candles per load date.

    Candles with an unknown instrument or without a positive close are written to ``<output>/candles_for_review``.
    """
    validated = validate_candles(*load_market(spark, data_dir), late_hours).drop(
        *LAYOUT_COLUMNS
    )
    review_candles = validated.where(col("verdict").isin(*REVIEW_VERDICTS)).distinct()
    replace_table(
        review_candles, f"{resolve_output_dir(spark, output)}/candles_for_review"
    )
    return count_verdicts(validated)


def close_corrections(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """List the daily candles whose close changed between deliveries, with the first and final values."""
    return find_corrections(prepare_deliveries(Inputs(spark, data_dir).candles, period))


def history_gaps(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_TIME
) -> DataFrame:
    """Find gaps in each series, where a single close-to-close ratio spans several trading days."""
    return find_gaps(load_history(spark, data_dir, period))


def price_jumps(
    spark: SparkSession,
    data_dir: str,
    *,
    rise: float = JUMP_UP,
    fall: float = JUMP_DOWN,
    period: Period = ALL_TIME,
) -> DataFrame:
    """List the splits and bad prints that could cause false positives in a screen."""
    _, closes = load_closes(spark, data_dir, period)
    return detect_jumps(closes, rise, fall)


def adjusted_history(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    kind: str | None = None,
    rise: float = JUMP_UP,
    fall: float = JUMP_DOWN,
    output: str | None = None,
) -> DataFrame:
    """Back-adjust closes for suspected splits and write the result to ``<output>/adjusted_history``.

    Every price history row is kept and given a ``status``. Unusable closes and bad prints get a null adjusted close and
    are also written to ``<output>/closes_for_review``. For example, closes of 40, 4000, 42, 21 become 20, null, 21, 21.
    """
    output = resolve_output_dir(spark, output)
    closes = drop_short_series(load_closes(spark, data_dir, period, kind)[1])
    history = replace_table(
        with_split_adjustment(closes, rise, fall),
        f"{output}/adjusted_history",
        partition_by_month("dt"),
    )
    excluded = history.where(col("status").isin(*EXCLUDED_STATUSES)).select(
        "figi", "dt", "closed", "status"
    )
    replace_table(excluded, f"{output}/closes_for_review")
    return history


def jump_adjusted_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    rise: float = JUMP_UP,
    fall: float = JUMP_DOWN,
    period: Period = SIXTY_DAYS,
) -> DataFrame:
    """Compute volatility and growth excluding splits and bad prints, to identify picks caused by them.

    The statistics use the same rates as ``adjusted_history``, so the real price move across a bad print still counts.
    ``raw_incr`` is the unadjusted growth that the screens rank by, and ``n_jumps`` counts splits and bad prints.
    """
    catalog, closes = load_closes(spark, data_dir, period)
    stats = compute_adjusted_stats(closes, rise, fall)
    return stats.join(catalog.select("figi", "kind", "currency"), "figi")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the closes in the raw API responses against the feed, and list mismatches by figi and date."""
    inputs = Inputs(spark, data_dir)
    responses = checkpoint(parse_responses(inputs.read("responses")))
    successful_chunks = responses.where(
        col("reason").isNull() & (zeroifnull("pos") == 0)
    )
    return find_source_mismatches(
        prepare_deliveries(inputs.candles),
        extract_response_candles(responses),
        merge_spans(successful_chunks),
    )


def run_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each report run's response coverage of its listed instruments and write it to ``<output>/run_audit``.

    A listed instrument is answered if the run has a successful response for it, failed if all its responses failed, and
    absent if it has none. Failed and absent instruments are written to ``<output>/unanswered_instruments``.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    runs = inputs.read("job_runs")
    entries = extract_catalog_entries(parse_catalog_pages(inputs.read("catalog_pages")))
    outcomes = checkpoint(
        compute_instrument_outcomes(
            runs, entries, get_response_outcomes(inputs.read("responses"))
        )
    )
    replace_table(
        outcomes.where(col("outcome").isin("failed", "absent")),
        f"{output}/unanswered_instruments",
    )
    return replace_table(compute_run_coverage(runs, outcomes), f"{output}/run_audit")


def approx_active_instruments(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = (1, 5, 60)
) -> DataFrame:
    """Estimate distinct active instruments over trailing windows per trading day, to reveal drops in feed coverage."""
    return estimate_active_instruments(
        prepare_deliveries(Inputs(spark, data_dir).candles), spans
    )


def heavy_instruments(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: instruments that account for at least ``share`` of the feed's rows."""
    return find_heavy_hitters(Inputs(spark, data_dir).candles, share)
