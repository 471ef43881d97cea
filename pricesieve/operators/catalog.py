"""Clean the instrument catalog and track its changes across snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    lower,
    struct,
    when,
)

from pricesieve.operators.ordering import top_rows

IDENTITY_COLUMNS = ("figi", "name", "currency")


def with_lower_currency(entries: DataFrame) -> DataFrame:
    """Lowercase ``currency``, which arrives in mixed case. All other text is preserved and compared exactly."""
    return entries.withColumn("currency", lower("currency"))


def filter_complete_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null figi, name and currency. Empty strings do not count as missing."""
    return with_lower_currency(entries.dropna(subset=list(IDENTITY_COLUMNS)))


def deduplicate_entries(
    entries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first entry per key by ``order_by``. Partial aggregation reduces the data before the shuffle."""
    other_columns = [name for name in entries.columns if name not in (*keys, *order_by)]
    return (
        entries.groupBy(*keys)
        .agg(F.min(struct(*order_by, *other_columns)).alias("first"))
        .select(*keys, "first.*")
    )


def clean_catalog(instruments: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the first complete entry for each instrument. That entry also determines the instrument's ``kind``."""
    catalog = deduplicate_entries(
        filter_complete_entries(instruments), ["figi"], ["catalog_pos"]
    )
    return catalog if kind is None else catalog.where(col("kind") == kind)


def get_first_raw_entries(instruments: DataFrame, kind: str, limit: int) -> DataFrame:
    """Return the first ``limit`` raw entries of the given ``kind``, before any cleaning."""
    kind_entries = instruments.where(col("kind") == kind)
    return top_rows(kind_entries, ["kind"], ["catalog_pos"], limit, "place").drop(
        "place"
    )


def validate_entries(instruments: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every entry: ``ok``, ``duplicate``, or ``missing_<field>`` for its first null field."""
    # Positions are unique, so this join has no hot key even if one figi dominates the catalog.
    accepted = clean_catalog(instruments).select(
        "catalog_pos", lit("ok").alias("verdict")
    )
    null_checks = [
        when(col(field).isNull(), f"missing_{field}") for field in IDENTITY_COLUMNS
    ]
    joined = with_lower_currency(instruments).join(accepted, "catalog_pos", "left")
    return joined.withColumn(
        "verdict", coalesce(*null_checks, "verdict", lit("duplicate"))
    )


def count_entries_by_kind(instruments: DataFrame, history: DataFrame) -> DataFrame:
    """Count raw entries, distinct figis, clean instruments, instruments with history and history rows per kind."""
    raw_counts = instruments.groupBy("kind").agg(
        count("*").alias("n_entries"), count_distinct("figi").alias("n_figis")
    )
    clean_counts = (
        clean_catalog(instruments)
        .groupBy("kind")
        .agg(count("*").alias("n_instruments"))
    )
    history_counts = (
        history.groupBy("figi", "kind")
        .count()
        .groupBy("kind")
        .agg(count("*").alias("n_with_history"), F.sum("count").alias("n_history_rows"))
    )
    return (
        raw_counts.join(clean_counts, "kind", "left")
        .join(history_counts, "kind", "left")
        .fillna(0)
    )


def catalog_versions(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each instrument's (name, currency, kind), with a validity interval per version.

    Entries are first deduplicated per instrument and snapshot, so each window partition holds one row per snapshot.
    """
    tracked_columns = ("name", "currency", "kind")
    snapshot_entries = deduplicate_entries(
        entries, ["figi", "fetched_at"], ["page_id", "pos"]
    )
    snapshot_window = Window.partitionBy("figi").orderBy("fetched_at")
    has_changed = ~struct(*tracked_columns).eqNullSafe(
        lag(struct(*tracked_columns)).over(snapshot_window)
    )
    versions = (
        snapshot_entries.withColumn("changed", has_changed)
        .withColumn("version", count_if("changed").over(snapshot_window))
        .groupBy("figi", "version", *tracked_columns)
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("n_sightings"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("figi").orderBy("version"))
    return versions.select(
        "figi",
        "version",
        *tracked_columns,
        "valid_from",
        valid_to.alias("valid_to"),
        "n_sightings",
    )
