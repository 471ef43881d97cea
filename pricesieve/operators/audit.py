"""Audit each report run's response coverage of its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, try_divide, when

from pricesieve.operators.joins import join_lookup

OUTCOMES = ("answered", "failed", "absent", "unlisted")


def compute_instrument_outcomes(
    runs: DataFrame, entries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return ``run_id, figi, outcome`` for each instrument that a known run listed or has a response for.

    Listings and responses are unioned and aggregated rather than joined, so partial aggregation reduces a figi with
    many responses early.
    """
    listings = entries.select("run_id", "figi", "kind")
    response_statuses = responses.select(
        "run_id", "figi", col("reason").isNull().alias("good")
    )
    records = join_lookup(
        listings.unionByName(response_statuses, True),
        runs.select("run_id", "report"),
        ["run_id"],
    )
    report_records = records.where(
        col("kind").isNull() | (col("kind") == col("report"))
    )
    outcome = (
        when(count("kind") == 0, "unlisted")
        .when(count("good") == 0, "absent")
        .when(bool_or("good"), "answered")
        .otherwise("failed")
    )
    return report_records.groupBy("run_id", "figi").agg(outcome.alias("outcome"))


def compute_run_coverage(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per run with instrument counts by outcome and the fraction of listed instruments answered."""
    count_columns = [f"n_{outcome}" for outcome in OUTCOMES]
    count_exprs = (
        count_if(col("outcome") == outcome).alias(name)
        for outcome, name in zip(OUTCOMES, count_columns)
    )
    run_counts = runs.join(
        outcomes.groupBy("run_id").agg(*count_exprs), "run_id", "left"
    ).fillna(0, count_columns)
    n_listed = col("n_answered") + col("n_failed") + col("n_absent")
    return run_counts.select(
        "run_id",
        "report",
        col("finished_at").isNotNull().alias("finished"),
        n_listed.alias("n_listed"),
        *count_columns,
        try_divide("n_answered", n_listed).alias("coverage"),
    )
