"""The current instrument catalog, merged from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from pricesieve.operators.joins import join_lookup
from pricesieve.sinks.appending import AppendOnlyTable
from pricesieve.sinks.loads import LoadPartitionedTable
from pricesieve.sinks.partitioning import partition_by_hash
from pricesieve.sources.answers import extract_catalog_entries, parse_catalog_pages

_ATTRIBUTE_COLUMNS = ("name", "currency", "kind")
_SNAPSHOT_SCHEMA = "kind string, fetched_at timestamp"


class CatalogStore:
    """Stores every instrument ever seen in ``<output>/catalog``, with the attributes from its latest snapshot.

    ``<output>/catalog_snapshots`` records when each snapshot was fetched, even if it could not be parsed.
    Merging snapshots is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "figi string, name string, currency string, kind string, "
            "first_seen timestamp, last_seen timestamp, page_id bigint, pos bigint"
        )
        self.table = LoadPartitionedTable(
            spark, f"{output}/catalog", schema, partition_by_hash("figi"), _settle
        )
        self._snapshots = AppendOnlyTable(
            spark,
            f"{output}/catalog_snapshots",
            _SNAPSHOT_SCHEMA,
            ["kind", "fetched_at"],
            partition_by_hash("kind", buckets=1),
        )

    def absorb(self, pages: DataFrame) -> None:
        """Upsert the instruments from raw catalog pages and record their snapshots."""
        seen_columns = {"first_seen": col("fetched_at"), "last_seen": col("fetched_at")}
        self.table.add(
            _settle(
                extract_catalog_entries(parse_catalog_pages(pages)).withColumns(
                    seen_columns
                )
            )
        )
        self._snapshots.insert(pages.select("kind", "fetched_at").distinct())

    def read(self) -> DataFrame:
        """Return all instruments, with ``listed`` set for those in the latest snapshot of their kind."""
        latest_snapshots = (
            self._snapshots.read()
            .groupBy("kind")
            .agg(F.max("fetched_at").alias("latest"))
        )
        instruments = join_lookup(self.table.read(), latest_snapshots, ["kind"], "left")
        is_listed = col("last_seen").eqNullSafe(col("latest"))
        return instruments.select(
            "figi",
            *_ATTRIBUTE_COLUMNS,
            "first_seen",
            "last_seen",
            is_listed.alias("listed"),
        )


def _settle(sightings: DataFrame) -> DataFrame:
    """Deduplicate by ``figi``, keeping the first entry of its latest snapshot and the earliest ``first_seen``."""
    last_seen_desc = -unix_micros("last_seen")
    latest_entry = F.min(
        struct(
            last_seen_desc.alias("age"),
            "page_id",
            "pos",
            "last_seen",
            *_ATTRIBUTE_COLUMNS,
        )
    )
    deduplicated_df = sightings.groupBy("figi").agg(
        F.min("first_seen").alias("first_seen"), latest_entry.alias("newest")
    )
    return deduplicated_df.select("figi", "first_seen", "newest.*")
