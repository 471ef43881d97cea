"""A lookup join that handles key skew on the larger side by broadcasting or salting."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from pricesieve.scratch import checkpoint, computed_once

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 2_000_000


def measured_bytes(df: DataFrame) -> int:
    """Return a DataFrame's size in bytes as JSON, measured from its rows rather than estimated from plan statistics."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the Spark optimizer's estimate of a DataFrame's size in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_bytes: int | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to the smaller ``lookup``; ``how`` is inner, left or left_semi.

    The lookup is computed once, and broadcast if its measured size is at most ``broadcast_bytes``. Otherwise each key
    with more than ``rows_per_task`` fact rows is salted in proportion to its count, and only the lookup rows for
    those keys are replicated. Pass a known upper bound on the lookup's size as ``lookup_bytes`` to skip measuring it.
    """
    keys = list(keys)
    if lookup_bytes is None:
        lookup = computed_once(lookup)
        lookup_bytes = measured_bytes(lookup)
    if lookup_bytes <= broadcast_bytes:
        return facts.join(broadcast(lookup), keys, how)

    num_salts_column = temp_column_name()
    salt_column = temp_column_name()
    hot_keys = checkpoint(
        facts.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_task).alias(num_salts_column))
        .where(f"{num_salts_column} > 1")
    )
    if measured_bytes(hot_keys) <= BROADCAST_BYTES:
        hot_keys = broadcast(hot_keys)
    num_salts = coalesce(num_salts_column, lit(1))
    # Hashing the partition ID spreads exact duplicates across salts and, unlike a random number, is stable on retry.
    salt = pmod(xxhash64(*_hashable_columns(facts), spark_partition_id()), num_salts)
    salted_facts = facts.join(hot_keys, keys, "left").withColumn(salt_column, salt)
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop(num_salts_column)
        .join(replicated_lookup.drop(num_salts_column), [*keys, salt_column], how)
        .drop(salt_column)
    )


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the backtick-quoted names of the columns whose types contain neither a map nor a variant."""
    return [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if not re.search(r"\bmap<|\bvariant\b", dtype)
    ]
