"""Explain why each catalog entry is included in or excluded from a report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when, zeroifnull

from pricesieve.operators.catalog import clean_catalog, validate_entries
from pricesieve.operators.closes import build_daily_closes
from pricesieve.operators.growth import STAT_COLUMNS, compute_series_stats
from pricesieve.operators.history import MIN_CLOSES
from pricesieve.operators.reports import Report, is_report_candidate, places
from pricesieve.periods import Period
from pricesieve.scratch import checkpoint


def explain_exclusions(
    instruments: DataFrame,
    candles: DataFrame,
    reports: Sequence[Report],
    as_of: datetime,
) -> DataFrame:
    """Label each catalog entry with the reason it is excluded from its latest edition, or ``picked`` if included."""
    catalog = clean_catalog(instruments)
    closes_per_report = [
        build_daily_closes(
            catalog.where(report.covers()),
            candles,
            Period.before(report.last_due(as_of), report.days),
        )
        for report in reports
    ]
    stats = compute_series_stats(
        reduce(DataFrame.unionByName, closes_per_report), min_closes=1
    ).join(catalog, "figi")
    stats = checkpoint(
        stats.select(
            "catalog_pos",
            "figi",
            "currency",
            col("kind").alias("report"),
            *STAT_COLUMNS,
        )
    )
    picks = places(stats.where(col("count") >= MIN_CLOSES), reports, by=())
    outcome = (
        when(col("verdict") == "duplicate", "duplicate")
        .when(col("verdict") != "ok", "incomplete")
        .when(~is_report_candidate(reports), "out_of_scope")
        .when(col("count").isNull(), "no_closes")
        .when(col("count") < MIN_CLOSES, "one_close")
        .when(col("n_screens") > 0, "picked")
        .otherwise("not_picked")
    )
    return (
        validate_entries(instruments)
        .join(stats.select("catalog_pos", "count"), "catalog_pos", "left")
        .join(
            picks.groupBy("catalog_pos").agg(count("*").alias("n_screens")),
            "catalog_pos",
            "left",
        )
        .select(
            "catalog_pos",
            "figi",
            "kind",
            outcome.alias("outcome"),
            zeroifnull("n_screens").alias("n_screens"),
        )
    )
