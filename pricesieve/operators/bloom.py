"""Filter out rows with no matching join key before they are shuffled for the join.

Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame. Each key hashes to one block
of eight 64-bit words and to one bit in each word. The filter is built with an aggregation and probed with a broadcast
join, so both steps stay in generated code and no collect is needed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from pricesieve.operators.joins import temp_column_name, is_auto_broadcastable

# Caps the filter at this many 72-byte rows (38 MB), regardless of the number of keys. The false positive rate is 1%
# at 26 million keys. Additional keys only raise that rate.
MAX_BLOCKS = 1 << 19
_WORDS_PER_BLOCK = 8


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Keep the rows that match ``keys`` on all of its columns, plus a few false positives. ``df`` may be streaming."""
    key_hash = xxhash64(*keys.columns)
    block_index = pmod(xxhash64(key_hash), lit(blocks))
    block_column = temp_column_name()
    masks = {
        temp_column_name(): _bit_mask(key_hash, i) for i in range(_WORDS_PER_BLOCK)
    }
    bloom_filter = keys.groupBy(block_index.alias(block_column)).agg(
        *(bit_or(mask).alias(name) for name, mask in masks.items())
    )
    bit_checks = (col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    return df.join(
        broadcast(bloom_filter),
        reduce(and_, bit_checks, block_index == col(block_column)),
        "left_semi",
    )


def prefilter_for_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Bloom-filter ``df`` before a semi-join, unless Spark will broadcast ``keys``, which filters without a shuffle."""
    return df if is_auto_broadcastable(keys) else apply_bloom_filter(df, keys)


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_position = shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
