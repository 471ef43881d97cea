"""Parse raw broker responses into typed rows.

Each response type is parsed once into a DataFrame with one row per array element, or a single row with a
null ``pos`` for a response without elements. Valid rows, failures and rejects are filtered from that DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, posexplode_outer, to_json, when

from pricesieve.functions.bodies import (
    allow_duplicate_json_keys,
    parse_json_number,
    parse_payload_array,
    parse_zoned_timestamp,
)
from pricesieve.functions.prices import finite_or_null
from pricesieve.functions.times import utc_date

REQUEST_COLUMNS = (
    "response_id",
    "run_id",
    "figi",
    "chunk_from",
    "chunk_to",
    "requested_at",
)
CATALOG_ENTRY_FIELDS = ("figi", "name", "currency")


def _parse_candle_list() -> Column:
    return when(
        col("status") == "ok",
        parse_payload_array(col("body"), "candles", "time string, c variant"),
    )


def _get_failure_reason(candle_list: Column) -> Column:
    return when(col("status") != "ok", col("status")).when(
        candle_list.isNull(), "bad_body"
    )


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's request columns and failure ``reason``, which is null on success."""
    allow_duplicate_json_keys(responses.sparkSession)
    return responses.select(
        *REQUEST_COLUMNS, _get_failure_reason(_parse_candle_list()).alias("reason")
    )


def failed_responses(outcomes: DataFrame) -> DataFrame:
    """Return one row per failed response, given either response outcomes or parsed responses."""
    return (
        outcomes.where(col("reason").isNotNull())
        .select(*REQUEST_COLUMNS, "reason")
        .distinct()
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate and parse responses. ``reason`` is set for failures, and ``time`` for valid elements."""
    allow_duplicate_json_keys(responses.sparkSession)
    return (
        responses.dropDuplicates(["response_id"])
        .withColumn("candles", _parse_candle_list())
        .withColumn("reason", _get_failure_reason(col("candles")))
        .select(
            *REQUEST_COLUMNS,
            "reason",
            posexplode_outer("candles").alias("pos", "element"),
        )
        .withColumn("pos", col("pos").cast("bigint"))
        .withColumns(
            {
                "time": parse_zoned_timestamp(col("element.time")),
                "c": parse_json_number(col("element.c")),
            }
        )
        .withColumn("element", when(col("time").isNull(), to_json("element")))
    )


def answered_candles(parsed_df: DataFrame) -> DataFrame:
    """Return the elements with a valid timestamp. Non-numeric close prices are null."""
    return parsed_df.where(col("time").isNotNull()).select(
        "response_id",
        "pos",
        "run_id",
        "figi",
        "requested_at",
        "time",
        utc_date("time").alias("dt"),
        "c",
    )


def extract_response_candles(parsed_df: DataFrame) -> DataFrame:
    """Return valid candles in the same shape as feed candles, using ``requested_at`` as ``loaded_at``."""
    return answered_candles(parsed_df).select(
        "response_id",
        "run_id",
        "figi",
        "dt",
        "time",
        col("requested_at").alias("loaded_at"),
        finite_or_null("c").alias("closed"),
    )


def extract_invalid_candles(parsed_df: DataFrame) -> DataFrame:
    """Return the elements without a valid timestamp, with any fields that could be parsed as JSON."""
    invalid_df = parsed_df.where(col("pos").isNotNull() & col("time").isNull())
    return invalid_df.select("response_id", "pos", "figi", "requested_at", "element")


def parse_catalog_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate and parse catalog pages. ``reason`` is set for malformed pages and incomplete entries."""
    allow_duplicate_json_keys(pages.sparkSession)
    page_columns = ("page_id", "run_id", "kind", "fetched_at")
    entries = (
        pages.dropDuplicates(["page_id"])
        .withColumn(
            "entries",
            parse_payload_array(
                col("body"), "instruments", "figi string, name string, currency string"
            ),
        )
        .withColumn("readable", col("entries").isNotNull())
        .select(
            *page_columns, "readable", posexplode_outer("entries").alias("pos", "entry")
        )
    )
    reason = when(~col("readable"), "bad_body")
    for field in CATALOG_ENTRY_FIELDS:
        reason = reason.when(
            col("pos").isNotNull() & col("entry")[field].isNull(), f"missing_{field}"
        )
    return entries.select(
        "page_id",
        col("pos").cast("bigint"),
        "run_id",
        "kind",
        "fetched_at",
        "entry.figi",
        "entry.name",
        lower("entry.currency").alias("currency"),
        reason.alias("reason"),
    )


def extract_catalog_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the complete entries of successfully parsed pages."""
    return parsed_df.where(col("pos").isNotNull() & col("reason").isNull()).drop(
        "reason"
    )


def extract_catalog_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return malformed pages (with a null ``pos``) and incomplete entries."""
    return parsed_df.where(col("reason").isNotNull())
