"""Build literal columns from configuration values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import explode, from_json, lit


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given DDL type."""
    return from_json(lit(json.dumps(value)), data_type)


def struct_array_literal(rows: Iterable[Mapping[str, object]], fields: str) -> Column:
    """Build a literal array of structs with the given DDL fields. Missing fields are null.

    Pass the result to ``F.inline`` to repeat each DataFrame row once per struct without a join or shuffle.
    """
    return typed_literal(list(rows), f"array<struct<{fields}>>")


def explode_distinct(numbers: Iterable[int]) -> Column:
    """Return a generator expression that repeats each DataFrame row once per distinct number."""
    return explode(typed_literal(sorted(set(numbers)), "array<bigint>"))


def sequence_up_to(last: int) -> Column:
    """Return a literal array from 1 to ``last`` inclusive, or an empty array if ``last`` is less than 1."""
    return typed_literal(list(range(1, last + 1)), "array<bigint>")
