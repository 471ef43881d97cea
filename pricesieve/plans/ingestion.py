"""Jobs that plan broker API requests, parse the responses and merge them into stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricesieve import files
from pricesieve.operators.catalog import catalog_versions
from pricesieve.operators.joins import ROWS_PER_TASK
from pricesieve.operators.loading import (
    REQUESTS_PER_BATCH,
    split_into_chunks,
    find_missing_spans,
    plan_requests,
)
from pricesieve.periods import Period, to_micros
from pricesieve.plans.defaults import FOUR_YEARS
from pricesieve.scratch import checkpoint, resolve_output_dir
from pricesieve.sinks.parquet import replace_table
from pricesieve.sources.answers import (
    answered_candles,
    failed_responses,
    extract_catalog_entries,
    extract_catalog_rejects,
    get_response_outcomes,
    extract_invalid_candles,
    parse_catalog_pages,
    parse_responses,
)
from pricesieve.sources.tables import Inputs
from pricesieve.stores.answers import (
    get_response_candle_table,
    get_failed_response_table,
    get_quarantine_table,
)
from pricesieve.stores.arrivals import pending_loads, unfinished_responses
from pricesieve.stores.catalog import CatalogStore
from pricesieve.stores.closes import CloseStore
from pricesieve.stores.feed import FeedStore
from pricesieve.streaming.batches import drain, build_foreach_batch_writer


def year_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each screen request's period into chunks of at most 365 days, the limit for one broker request."""
    chunks = split_into_chunks(
        Inputs(spark, data_dir).read("screen_requests"),
        col("date_from"),
        col("date_to"),
    )
    return chunks.select("request_id", "chunk_no", "chunk_from", "chunk_to")


def instrument_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FOUR_YEARS,
    batch_size: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Plan the requests that load a period for the whole catalog, batched to respect the broker's rate limit."""
    return plan_requests(Inputs(spark, data_dir).instruments, period, batch_size)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges to refetch because every request for them failed, across all runs."""
    return find_missing_spans(
        get_response_outcomes(Inputs(spark, data_dir).read("responses"))
    )


def ingest_catalog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the catalog pages into ``<output>/catalog_entries``, with one row per complete entry.

    Malformed pages and incomplete entries are written to ``<output>/catalog_entries_quarantine`` with a reason.
    """
    output = resolve_output_dir(spark, output)
    parsed_df = checkpoint(
        parse_catalog_pages(Inputs(spark, data_dir).read("catalog_pages"))
    )
    replace_table(
        extract_catalog_rejects(parsed_df), f"{output}/catalog_entries_quarantine"
    )
    return replace_table(
        extract_catalog_entries(parsed_df), f"{output}/catalog_entries"
    )


def ingest_responses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse successful responses into ``<output>/answered_candles``, inserting only new rows.

    A candle without a valid timestamp is quarantined without affecting the rest of its response. Responses fully
    processed by an earlier run are skipped.
    """
    output = resolve_output_dir(spark, output)
    table = get_response_candle_table(spark, output)
    with unfinished_responses(
        Inputs(spark, data_dir).read("responses"), table.path
    ) as responses:
        parsed_df = checkpoint(parse_responses(responses))
        get_quarantine_table(spark, output).insert(extract_invalid_candles(parsed_df))
        table.insert(answered_candles(parsed_df))
    return table.read()


def ingest_failures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Record each failed request once in ``<output>/failed_responses``, with its status or ``bad_body``."""
    table = get_failed_response_table(spark, resolve_output_dir(spark, output))
    with unfinished_responses(
        Inputs(spark, data_dir).read("responses"), table.path
    ) as responses:
        table.insert(failed_responses(get_response_outcomes(responses)))
    return table.read()


def store_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    flood_rows: int = ROWS_PER_TASK,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest new feed files into ``output``, a data directory partitioned by month, and return row counts per figi.

    Jobs that use ``output`` as their ``data_dir`` read only the partitions in their period. Skewed figis, those with
    more than ``flood_rows`` deliveries, are stored separately so that jobs need no extra scan to detect them.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    if files.qualify_path(spark, output) == files.qualify_path(spark, data_dir):
        raise ValueError("the feed cannot be stored in the folder that it is read from")
    store = FeedStore(spark, output, flood_rows)
    drain(
        build_foreach_batch_writer(
            inputs.stream("candles", files_per_batch), store.absorb, output, "feed"
        )
    )
    store.complete(inputs.instruments)
    return store.counts().withColumn("floods", col("n_deliveries") > flood_rows)


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: datetime = datetime(2021, 10, 25, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Upsert the snapshots fetched at or after ``new_since`` into ``<output>/catalog`` and return the table.

    Only unprocessed files (all files on the first run) are read, and any earlier snapshots in them are merged first.
    A delisted instrument keeps its row, with ``listed`` set to false.
    """
    inputs = Inputs(spark, data_dir)
    store = CatalogStore(spark, resolve_output_dir(spark, output))
    with pending_loads(
        inputs, "catalog_pages", "fetched_at", new_since, store.table.path
    ) as (backfill_df, new_df):
        store.absorb(backfill_df)
        store.absorb(new_df)
    return store.read()


def catalog_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write ``<output>/catalog_versions``, an SCD Type 2 history of each instrument's name, currency and kind."""
    entries = extract_catalog_entries(
        parse_catalog_pages(Inputs(spark, data_dir).read("catalog_pages"))
    )
    return replace_table(
        catalog_versions(entries),
        f"{resolve_output_dir(spark, output)}/catalog_versions",
    )


def close_store_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    new_since: datetime = datetime(2021, 10, 1, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Upsert the candles loaded at or after ``new_since`` into ``<output>/closes``, including late and corrected ones.

    Only unprocessed files (all files on the first run) are read, and any earlier candles in them are merged first.
    Returns the stored rows, with the ``action`` that the new load applied to each.
    """
    inputs = Inputs(spark, data_dir)
    store = CloseStore(spark, resolve_output_dir(spark, output))
    load_id = to_micros(new_since)
    with pending_loads(inputs, "candles", "loaded_at", new_since, store.table.path) as (
        backfill_df,
        new_df,
    ):
        store.absorb(backfill_df, load_id - 1)
        store.absorb(new_df, load_id)
    return store.effect_of(load_id)
