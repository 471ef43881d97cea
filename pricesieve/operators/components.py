"""Connected components by alternating large and small stars.

After Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of links never
grows, and a chain of n links settles in about log n passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``high > low`` until each component is a star centred on its minimum node."""
    edges = checkpoint(edges.select("high", "low").distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("has_lower")
    )
    return nodes.where((col("has_lower") == 1) & (col("links") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
