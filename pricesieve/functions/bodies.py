"""Strict parsers for JSON response bodies and their values."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_JSON_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_COMMON_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
# ISO 8601 calendar date and time in basic or extended format, with at least hour precision and a time zone.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})(-?)(\d\d)\2(\d\d)T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"

# The sentinel is random, so a body cannot contain it and spoof the end of its envelope.
_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys for the whole session, keeping the last value. Spark has no per-call option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_payload_array(body: Column, array_key: str, fields_ddl: str) -> Column:
    """Parse ``body`` once as a variant and extract ``payload.<array_key>`` as an array of ``fields_ddl`` structs.

    Return null unless the body is exactly one well-formed JSON object with an array at that path. Non-object elements
    become null without affecting the others. Call ``allow_duplicate_json_keys`` on the session first.
    """
    # The parser ignores trailing content after a complete document, so wrap the body in an array with a sentinel.
    # The sentinel is the second element only if the body is exactly one document.
    envelope = try_parse_json(concat(lit("["), body, lit(f',"{_END_SENTINEL}"]')))

    def extract_array(parsed: Column) -> Column:
        is_single_document = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return when(
            is_single_document,
            try_variant_get(
                parsed, f"$[0].payload.{array_key}", f"array<struct<{fields_ddl}>>"
            ),
        )

    # Bind the envelope to a lambda variable so it is parsed only once, however often it is referenced.
    return transform(array(envelope), extract_array)[0]


def parse_json_number(value: Column) -> Column:
    """Cast a variant to double if it is a number or a string in JSON number syntax; otherwise return null."""
    text = value.try_cast("string")
    is_overflow = text.endswith("Infinity") & (schema_of_variant(value) == "DOUBLE")
    return when(text.rlike(_JSON_NUMBER) | is_overflow, text.try_cast("double"))


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Return null for any other input."""
    extended_format = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$3-$4T$5:$7:$8.$9$10"
    )
    return (
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            regexp_replace(extended_format, r"(?<=[:.])(?!\d)", "00"),
        )
        .try_cast("timestamp")
    )
