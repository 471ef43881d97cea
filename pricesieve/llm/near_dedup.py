"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

Identical sets are deduplicated before any comparison. The rest are bucketed by MinHash LSH band, and each bucket
produces a star graph: an edge from its lowest document id (the hub) to every other document. Each document thus has
at most one candidate edge per band, regardless of bucket size. Candidate edges are verified on the full shingle sets.

Two leaves can be similar even if neither is similar to the hub. When a star's leaves end up in different groups,
exact overlap and length filters prune the leaves that cannot match any other. The remaining leaves form a second star
around the most central one. Only if they still span several groups is each leaf outside the largest group used as a
hub in turn, in tasks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricesieve.llm.minhash import band_buckets, bands_needed, hash_shingles
from pricesieve.llm.rows import (
    DOCUMENT_KEY,
    left_join_to_documents,
    text_to_bytes,
    flat_map_batches,
    select_keyed_texts,
    temp_column_name,
    variant,
)
from pricesieve.llm.workspace import Workspace
from pricesieve.operators.components import connected_components
from pricesieve.operators.joins import join_lookup
from pricesieve.scratch import checkpoint

# Fixed cost added to each set's shingle count, so that tiles of very small sets are also bounded in size.
_SET_OVERHEAD = 64
# Safety margin so that floating-point error never prunes a pair exactly at the similarity threshold.
_ROUNDED_UP = 1 + 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    ``similarity`` is the minimum Jaccard similarity between their sets of ``shingle_words``-word shingles.
    ``miss_rate`` is the approximate false negative rate at that threshold; it is far lower for more similar pairs.
    ``tile_shingles`` limits how much data one task compares and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-6
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, a similarity in (0, 1] and a miss rate in (0, 1)"
            )

    def reached(
        self, overlap: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether ``overlap / total`` meets the threshold, using integer arithmetic so that ties pass."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return overlap * threshold.denominator >= total * threshold.numerator


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (lowest id in the connected component) and ``kept`` (the row has that id).

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are stored as 64-bit hashes. Texts are never
    truncated, and a text shorter than one shingle counts as a single shingle. Null or blank texts have no shingles
    and match nothing. Rows with a null id match nothing, get a null component and are kept. Rows that share an id
    form one vertex with the edges of all their texts. Empty input produces empty output.
    """
    docs, match_col = left_join_to_documents(docs, _find_components(docs, likeness))
    component_id = col(match_col)["component_id"]
    output_columns = {
        "n_shingles": col(match_col)["n_shingles"],
        "component_id": component_id,
    }
    return docs.withColumns(
        {**output_columns, "kept": component_id.eqNullSafe(col("doc_id"))}
    ).drop(match_col)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    is_duplicate = col("component_id") != col("doc_id")
    duplicates = _find_components(docs, likeness).where(
        is_duplicate | (col("n_rows") > 1)
    )
    keep_flags = duplicates.select(
        *DOCUMENT_KEY, coalesce(~is_duplicate, lit(True)).alias("keep_one")
    )
    (docs, match_col), variant_col = (
        left_join_to_documents(docs, keep_flags, few=True),
        temp_column_name(),
    )
    repeated_rows = docs.where(col(match_col)["keep_one"]).withColumn(
        variant_col, variant()
    )
    deduplicated = repeated_rows.dropDuplicates(["doc_id", variant_col]).drop(
        variant_col
    )
    return docs.where(col(match_col).isNull()).union(deduplicated).drop(match_col)


def _find_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and count of identical rows, ``n_rows``."""
    texts = select_keyed_texts(docs, text_to_bytes())
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.keep("sketches", _compute_sketches(texts, likeness))
        eligible = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        representative_aggs = F.min("doc_id").alias("doc_id"), first("buckets").alias(
            "buckets"
        )
        bucketed = (
            eligible.groupBy("digest")
            .agg(*representative_aggs)
            .select("doc_id", explode("buckets").alias("bucket"))
        )
        stars = workspace.keep(
            "stars", _build_star_edges(bucketed, "bucket").distinct()
        )
        sets = workspace.keep(
            "sets", _compute_candidate_shingles(texts, stars, likeness)
        )

        edges = _build_star_edges(eligible, "digest").union(
            _confirmed(stars, sets, likeness)
        )
        groups = connected_components(edges.toDF("low", "high"))
        groups = _merge_groups_by_leaf_links(groups, stars, sets, likeness, workspace)

        members = sketches.groupBy(*DOCUMENT_KEY, "n_shingles").agg(
            count("*").alias("n_rows")
        )
        return checkpoint(
            _with_group(members, groups).withColumnRenamed("group", "component_id")
        )


def _merge_groups_by_leaf_links(
    groups: DataFrame,
    stars: DataFrame,
    sets: DataFrame,
    likeness: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    if (
        unresolved := workspace.keep("strays", _find_unresolved_stars(stars, groups))
    ).isEmpty():
        return groups
    if (
        leaves := workspace.keep(
            "leaves", _filter_by_overlap_bound(unresolved, sets, likeness)
        )
    ).isEmpty():
        return groups
    central_edges = _confirmed(_build_central_star_edges(leaves), sets, likeness)
    edges = central_edges.select(
        least("hub", "doc_id").alias("low"), greatest("hub", "doc_id").alias("high")
    )
    groups = connected_components(groups.unionByName(edges))
    if (
        leaves := workspace.keep(
            "still_apart", _find_unresolved_stars(leaves.drop("group"), groups)
        )
    ).isEmpty():
        return groups
    return connected_components(
        groups.unionByName(_links_in_tiles(leaves, sets, likeness))
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    shingle_words = likeness.shingle_words
    n_bands = bands_needed(likeness.similarity, likeness.miss_rate)

    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        sets = [
            hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            batch["doc_id"],
            batch["variant"],
            list(map(len, sets)),
            digests,
            band_buckets(sets, n_bands),
        )

    return flat_map_batches(
        texts,
        "doc_id long, variant long, n_shingles long, digest binary, buckets array<long>",
        sketch_batch,
    )


def _join_aggregate(rows: DataFrame, aggregate: DataFrame, key: str) -> DataFrame:
    """Join rows to an aggregate on ``key``. AQE only splits a skewed key if the aggregate is materialized."""
    return rows.join(checkpoint(aggregate), key)


def _build_star_edges(members: DataFrame, key: str) -> DataFrame:
    """For each value of ``key``, build an edge from the lowest id (the ``hub``) to every other ``doc_id``."""
    hubs = (
        members.groupBy(key)
        .agg(F.min("doc_id").alias("hub"), count("*").alias("size"))
        .where("size > 1")
    )
    return (
        _join_aggregate(members, hubs, key)
        .where("doc_id > hub")
        .select("hub", "doc_id")
    )


def _compute_candidate_shingles(
    texts: DataFrame, stars: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute shingle sets only for documents that appear in a candidate edge."""
    shingle_words = likeness.shingle_words

    def shingle_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], [
            hash_shingles(text, shingle_words).view(np.int64)
            for text in batch["text"].to_pylist()
        ]

    candidate_ids = checkpoint(
        stars.select(explode(array("hub", "doc_id")).alias("doc_id")).distinct()
    )
    candidate_texts = join_lookup(texts, candidate_ids, ["doc_id"]).dropDuplicates(
        list(DOCUMENT_KEY)
    )
    return flat_map_batches(
        candidate_texts, "doc_id long, shingles array<long>", shingle_batch
    ).where(F.size("shingles") > 0)


def _confirmed(
    stars: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pairs = stars.join(sets, "doc_id").join(sets.toDF("hub", "hub_shingles"), "hub")
    overlap = F.size(array_intersect("shingles", "hub_shingles")).cast("long")
    similar_pairs = pairs.where(
        likeness.reached(overlap, F.size("shingles") - overlap + F.size("hub_shingles"))
    )
    return similar_pairs.select("hub", "doc_id")


def _with_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    joined = members.join(
        groups.select("high", "low").toDF("doc_id", "group"), "doc_id", "left"
    )
    return joined.withColumn("group", coalesce("group", "doc_id"))


def _filter_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one group."""
    key_flags = rows.groupBy(key).agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    return _join_aggregate(rows, key_flags.where("divided").select(key), key)


def _find_unresolved_stars(stars: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the leaves, with their groups, of stars that may still be missing an edge."""
    return _filter_multi_group_keys(_with_group(stars, groups), "hub")


def _filter_by_overlap_bound(
    leaves: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the leaves that share enough shingles with other groups to match one, along with their ``weight``.

    The upper bound assumes that a leaf shares all of those shingles with the smallest leaf in its star. This exact,
    linear-time filter prunes documents that only share boilerplate, as well as heavily edited copies.
    """
    members = leaves.select("doc_id", "group").distinct().join(sets, "doc_id")
    size = F.size("shingles").cast("long").alias("size")
    postings = members.select("doc_id", "group", size, "shingles").withColumn(
        "shingles", explode("shingles")
    )
    shared_counts = (
        _filter_multi_group_keys(postings, "shingles").groupBy("doc_id", "size").count()
    )
    candidates = shared_counts.where(likeness.reached(col("count"), col("size")))
    threshold = likeness.similarity
    candidates = candidates.groupBy("doc_id").agg(
        F.sum(col("size") + _SET_OVERHEAD).alias("weight"),
        F.min("size").alias("least_size"),
        F.max(col("count") / col("size")).alias("centrality"),
        F.max(
            col("count") * (1 + threshold) / threshold * _ROUNDED_UP - col("size")
        ).alias("largest_partner"),
    )
    leaves = checkpoint(leaves.join(candidates, "doc_id"))
    leaves = _join_aggregate(
        leaves, leaves.groupBy("hub").agg(F.min("least_size").alias("smallest")), "hub"
    )
    return _filter_multi_group_keys(
        checkpoint(leaves.where("smallest <= largest_partner")), "hub"
    )


def _build_central_star_edges(leaves: DataFrame) -> DataFrame:
    """For each star, build edges from the leaf with the highest shared-shingle ratio to the leaves in other groups."""
    centres = leaves.groupBy("hub").agg(
        F.max(struct("centrality", "weight", "doc_id", "group")).alias("centre")
    )
    other_group_leaves = _join_aggregate(leaves, centres, "hub").where(
        "group != centre.group"
    )
    return other_group_leaves.select(
        col("centre.doc_id").alias("hub"), "doc_id"
    ).distinct()


def _links_in_tiles(
    leaves: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the leaves outside each star's largest group with its other leaves, one pair of blocks per tile."""
    group_weights = leaves.groupBy("hub", "group").agg(F.sum("weight").alias("weight"))
    layouts = group_weights.groupBy("hub").agg(
        F.max(struct("weight", "group"))["group"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / likeness.tile_shingles).alias(
            "rows"
        ),
        ceil(F.sum("weight") / likeness.tile_shingles).alias("columns"),
    )
    n_rows = col("rows")
    n_columns = col("columns")
    row = when(col("group") != col("largest"), pmod(xxhash64("doc_id"), n_rows))
    column = pmod(xxhash64("doc_id"), n_columns)
    leaf_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    tiles = coalesce(
        array_union(leaf_tiles, sequence(row * n_columns, (row + 1) * n_columns - 1)),
        leaf_tiles,
    )
    with_layout = _join_aggregate(leaves, layouts.where(n_rows > 0), "hub")
    tile_assignments = with_layout.join(sets, "doc_id").withColumn(
        "tile", explode(tiles)
    )
    is_hub = row.eqNullSafe(floor(col("tile") / n_columns)).alias("is_hub")
    by_tile = tile_assignments.select(
        "hub", "tile", "group", is_hub, "shingles"
    ).groupBy("hub", "tile")
    return by_tile.applyInArrow(
        lambda tile: _link_groups_in_tile(tile, likeness), "high long, low long"
    )


def _link_groups_in_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Compare each new hub with every set in the tile. Return at most one edge per group rather than one per pair."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    unique_shingles, shingle_ids = np.unique(
        sets.flatten().to_numpy(), return_inverse=True
    )
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    for hub in np.flatnonzero(tile["is_hub"].to_numpy()):
        hub_mask = np.zeros(len(unique_shingles), np.int32)
        hub_mask[shingle_ids[starts[hub] : starts[hub] + sizes[hub]]] = 1
        overlap = np.add.reduceat(
            hub_mask.take(shingle_ids), starts, dtype=np.int32
        ).astype(np.int64)
        matched_groups = groups[likeness.reached(overlap, sizes + sizes[hub] - overlap)]
        groups[np.isin(groups, matched_groups)] = matched_groups.min()
    high, low = np.unique(
        np.stack([initial_groups, groups])[:, initial_groups != groups], axis=1
    )
    return pa.table({"high": high, "low": low})
