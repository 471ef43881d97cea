"""Partition vectors so that similar ones are co-located on a task, in groups of bounded size.

Vectors are bucketed into *cells*, and the number of cells per currency scales with its instrument count.
Large cells are split into *blocks*. A *tile* is the block, or pair of blocks, that a task compares at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pandas_udf,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint

CELL_ROWS = 768
BLOCK_ROWS = 2048

_CELL = ("currency", "cell")

# Maps each row of a matrix to its cell IDs, so that a cell holds about 1 / 2^halvings of all vectors.
CellAssigner = Callable[[np.ndarray, int], Sequence[np.ndarray]]


def in_cells(
    profiles: DataFrame, cells_of: CellAssigner, cell_rows: int, least_halvings: int = 0
) -> DataFrame:
    """Explode each ``profile`` into one row per ``cell`` in its ``cells``, with up to about ``cell_rows`` per cell."""

    @pandas_udf("array<bigint>")
    def assign_cells(profile: pd.Series, halvings: pd.Series) -> pd.Series:
        assignments = [
            pd.Series(list(cells_of(np.stack(group), n_halvings)), index=group.index)
            for n_halvings, group in profile.groupby(halvings)
        ]
        return pd.concat(assignments).sort_index()

    required_halvings = greatest(
        ceil(log2(count("*") / cell_rows)), lit(least_halvings)
    )
    with_halvings = join_lookup(
        profiles,
        profiles.groupBy("currency").agg(required_halvings.alias("halvings")),
        ["currency"],
    )
    bucketed = checkpoint(
        with_halvings.select(
            "currency",
            "figi",
            "profile",
            assign_cells("profile", "halvings").alias("cells"),
        )
    )
    return bucketed.withColumn("cell", explode("cells"))


def assign_blocks(
    bucketed: DataFrame, block_rows: int, clan: Column | None = None
) -> DataFrame:
    """Hash each row into a ``block``, one of its cell's ``cell_blocks``.

    ``clan`` is an optional grouping key. Rows with the same non-null value get dedicated blocks.
    """
    clan = lit(None).cast("string") if clan is None else clan
    keyed = bucketed.withColumns(
        {"in_clan": clan.isNotNull(), "clan": coalesce(clan, lit(""))}
    )
    group_keys = [*_CELL, "in_clan", "clan"]
    cell_window = Window.partitionBy(*_CELL)
    layout = (
        keyed.groupBy(*group_keys)
        .agg(ceil(count("*") / block_rows).alias("blocks"))
        .withColumn(
            "first_block",
            F.sum("blocks").over(cell_window.orderBy("in_clan", "clan"))
            - col("blocks"),
        )
        .withColumn("cell_blocks", F.sum("blocks").over(cell_window))
    )
    block_id = col("first_block") + pmod(xxhash64("figi"), "blocks")
    return join_lookup(keyed, checkpoint(layout), group_keys).withColumn(
        "block", block_id
    )


def all_blocks() -> Column:
    """Return all block IDs in a row's cell."""
    return sequence(lit(0), col("cell_blocks") - 1)


def adjacent_blocks() -> Column:
    """Return a row's block ID and the adjacent block IDs in its cell."""
    return sequence(
        greatest(col("block") - 1, lit(0)),
        least(col("block") + 1, col("cell_blocks") - 1),
    )


def other_group_blocks() -> Column:
    """Return all block IDs in a row's cell, excluding those of its own ``clan`` group if it has one."""
    own_blocks = sequence("first_block", col("first_block") + col("blocks") - 1)
    return when(col("in_clan"), array_except(all_blocks(), own_blocks)).otherwise(
        all_blocks()
    )


def group_block_pairs(
    blocks: DataFrame, paired_blocks: Column, *carry: str
) -> GroupedData:
    """Group rows into tiles by pairing each block with each of ``paired_blocks``, which may include itself."""
    return (
        blocks.withColumn("partner", explode(paired_blocks))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(*_CELL, "low_block", "high_block", "block", "figi", "profile", *carry)
        .groupBy(*_CELL, "low_block", "high_block")
    )


def compute_block_dot_products(
    tile: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which may be the same, and their pairwise dot products."""
    vectors = np.stack(tile["profile"])
    left_rows, right_rows = (
        np.flatnonzero(tile["block"] == tile[side])
        for side in ("low_block", "high_block")
    )
    return left_rows, right_rows, vectors[left_rows] @ vectors[right_rows].T


def find_similar_pairs(
    tile: pd.DataFrame, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices (``low < high``) and dot products of a tile's pairs at or above ``threshold``."""
    left_rows, right_rows, products = compute_block_dot_products(tile)
    is_similar = products >= threshold
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(left_rows, right_rows) else is_similar
    )
    pair_indices = left_rows[rows], right_rows[columns]
    return np.minimum(*pair_indices), np.maximum(*pair_indices), products[rows, columns]
