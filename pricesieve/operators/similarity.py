"""Find correlated instruments without an all-pairs comparison within each currency.

An instrument's *profile* is its vector of daily growth ratios, mean-centred and L2-normalized, so the dot
product of two profiles is their Pearson correlation. Only profiles in the same cell (bucket) are compared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    md5,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
)

from pricesieve.functions.prices import round_for_comparison, growth_aggregates
from pricesieve.functions.vectors import (
    covering_cells,
    hashed_cells,
    label_connected_components,
)
from pricesieve.operators import tiling
from pricesieve.operators.closes import build_daily_closes
from pricesieve.operators.components import connected_components
from pricesieve.operators.growth import with_ratio
from pricesieve.operators.joins import join_lookup
from pricesieve.periods import Period
from pricesieve.scratch import checkpoint

# Probability of missing a pair whose correlation is exactly at the threshold.
FALSE_NEGATIVE_RATE = 0.001

# A series with volatility at or below this is treated as constant, so its correlation is undefined.
_ZERO_NORM_TOLERANCE = 1e-9


def build_movement_profiles(
    catalog: DataFrame, candles: DataFrame, period: Period, min_closes: int
) -> DataFrame:
    """Return ``figi, currency, total_incr, profile``, with one element per date; missing ratios default to 1."""
    rates = map_from_entries(collect_list(struct("dt", "incr_rate"))).alias("rates")
    series = (
        with_ratio(build_daily_closes(catalog, candles, period))
        .groupBy("figi")
        .agg(*growth_aggregates(), rates)
    )
    dates = sequence(*(lit(bound.date()) for bound in period.bounds()))
    return (
        series.where(
            (col("count") >= min_closes) & (col("std_incr_rate") > _ZERO_NORM_TOLERANCE)
        )
        .join(catalog.select("figi", "currency"), "figi")
        .withColumn(
            "excess",
            transform(dates, lambda day: coalesce(col("rates")[day] - 1, lit(0.0))),
        )
        .select(
            "figi",
            "currency",
            "total_incr",
            _l2_normalize(_mean_centre(col("excess"))).alias("profile"),
        )
    )


def _mean_centre(values: Column) -> Column:
    def subtract_mean(total: Column) -> Column:
        return transform(values, lambda x: x - total / size(values))

    return aggregate(values, lit(0.0), lambda acc, x: acc + x, subtract_mean)


def _l2_normalize(values: Column) -> Column:
    def divide_by_norm(sum_of_squares: Column) -> Column:
        return transform(values, lambda x: x / sqrt(sum_of_squares))

    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def _deduplicate_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct profiles, keeping the lowest figi, and a mapping from each figi to that ``original``."""
    hashed = profiles.withColumn(
        "digest", unhex(md5(to_json(struct("currency", "profile"))))
    )
    first_values = (first(name).alias(name) for name in ("currency", "profile"))
    deduplicated = checkpoint(
        hashed.groupBy("digest").agg(F.min("figi").alias("figi"), *first_values)
    )
    digest_lookup = deduplicated.select("digest", col("figi").alias("original"))
    return deduplicated, join_lookup(
        hashed.select("figi", "digest"), digest_lookup, ["digest"]
    ).select("figi", "original")


def correlated_pairs(
    profiles: DataFrame,
    correlation: float,
    cell_rows: int = tiling.CELL_ROWS,
    block_rows: int = tiling.BLOCK_ROWS,
) -> DataFrame:
    """Return same-currency pairs with a correlation of at least ``correlation``.

    Every returned pair is verified, but about ``FALSE_NEGATIVE_RATE`` of pairs are missed. Currencies with few
    instruments are hashed too, so that rate holds at every size. Profiles are deduplicated before comparison.
    """

    def find_tile_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("figi")
        low, high, products = tiling.find_similar_pairs(tile, correlation)
        # A pair may collide in several hash tables. Emit it only from the first to avoid deduplicating later.
        cells = np.stack(tile["cells"])
        table_index = cells[0].tolist().index(tile["cell"].iloc[0])
        for earlier_cells in cells.T[:table_index]:
            is_new = earlier_cells[low] != earlier_cells[high]
            low = low[is_new]
            high = high[is_new]
            products = products[is_new]
        figis = tile["figi"].to_numpy()
        pairs = pd.DataFrame(
            {
                "figi_a": figis[low],
                "figi_b": figis[high],
                "correlation": products.clip(max=1),
            }
        )
        return pairs.assign(currency=tile["currency"].iloc[0])

    deduplicated, figi_mapping = _deduplicate_profiles(profiles)
    cell_assigner = partial(
        hashed_cells, correlation=correlation, miss_rate=FALSE_NEGATIVE_RATE
    )
    bucketed = tiling.in_cells(deduplicated, cell_assigner, cell_rows, least_halvings=1)
    tiles = tiling.group_block_pairs(
        tiling.assign_blocks(bucketed, block_rows), tiling.all_blocks(), "cells"
    )
    pairs = tiles.applyInPandas(
        find_tile_pairs,
        "currency string, figi_a string, figi_b string, correlation double",
    )
    return _expand_duplicate_pairs(
        pairs.union(deduplicated.select("currency", "figi", "figi", lit(1.0))),
        figi_mapping,
        block_rows,
    )


def _expand_duplicate_pairs(
    pairs: DataFrame, figi_mapping: DataFrame, block_rows: int
) -> DataFrame:
    """Expand pairs of deduplicated profiles, including self-pairs, into pairs of all the figis they represent."""
    left_expanded = join_lookup(
        figi_mapping.toDF("left", "figi_a"), pairs, ["figi_a"], rows_per_task=block_rows
    )
    expanded = join_lookup(
        left_expanded,
        figi_mapping.toDF("right", "figi_b"),
        ["figi_b"],
        rows_per_task=block_rows,
    )
    unique_pairs = expanded.where(
        (col("figi_a") != col("figi_b")) | (col("left") < col("right"))
    )
    ordered_figis = least("left", "right").alias("figi_a"), greatest(
        "left", "right"
    ).alias("figi_b")
    return unique_pairs.select("currency", *ordered_figis, "correlation")


def families(
    profiles: DataFrame,
    correlation: float,
    cell_rows: int = tiling.CELL_ROWS,
    block_rows: int = tiling.BLOCK_ROWS,
) -> DataFrame:
    """Group profiles into connected components, with an edge for each pair that reaches ``correlation``.

    No edge is missed. Profiles are deduplicated first, and each task emits one edge per instrument rather than
    one per pair. The first pass compares each block with itself and its neighbours, which is enough to merge a
    large group of near-duplicates into one component. The second pass compares the remaining blocks, skipping
    block pairs within one component because their edges cannot change the result.
    """

    def find_spanning_edges(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("figi")
        left_rows, right_rows, products = tiling.compute_block_dot_products(tile)
        roots = label_connected_components(
            len(tile), left_rows, right_rows, products >= correlation
        )
        figis = tile["figi"].to_numpy()
        edges = pd.DataFrame({"high": figis, "low": figis[roots]})
        return edges[edges["high"] != edges["low"]]

    def find_block_edges(blocks: DataFrame, paired_blocks: Column) -> DataFrame:
        return tiling.group_block_pairs(blocks, paired_blocks).applyInPandas(
            find_spanning_edges, "high string, low string"
        )

    deduplicated, figi_mapping = _deduplicate_profiles(profiles)
    duplicate_edges = figi_mapping.toDF("high", "low").where(col("high") != col("low"))
    bucketed = tiling.in_cells(
        deduplicated, partial(covering_cells, correlation=correlation), cell_rows
    )
    blocks = tiling.assign_blocks(bucketed, block_rows)
    components = connected_components(
        duplicate_edges.unionByName(find_block_edges(blocks, tiling.adjacent_blocks()))
    )

    large_cells = blocks.where(col("cell_blocks") > 2).select(*bucketed.columns)
    if not large_cells.isEmpty():
        large_families = (
            _with_family(profiles, components)
            .where(col("family_size") > block_rows)
            .select("figi", "family")
        )
        regrouped = tiling.assign_blocks(
            large_cells.join(large_families, "figi", "left"), block_rows, col("family")
        )
        components = connected_components(
            components.unionByName(
                find_block_edges(regrouped, tiling.other_group_blocks())
            )
        )

    is_best = (col("figi") == col("best")).alias("is_best")
    return _with_family(profiles, components).select(
        "figi", "currency", "family", "family_size", is_best
    )


def _with_family(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Add each instrument's ``family``, ``family_size`` and ``best``, the member with the highest growth."""
    members = profiles.drop("profile").join(
        components.toDF("figi", "family"), "figi", "left"
    )
    members = members.withColumn("family", coalesce("family", "figi"))
    sort_key = struct(
        col("total_incr").isNull(), -round_for_comparison("total_incr"), "figi"
    )
    summaries = members.groupBy("family").agg(
        count("*").alias("family_size"), F.min(sort_key)["figi"].alias("best")
    )
    return join_lookup(members, summaries, ["family"])
