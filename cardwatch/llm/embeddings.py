"""Detect near-duplicate embeddings using a forest of random projection trees.

Identical vectors are deduplicated into one point before the search. Points that share a leaf are
compared exactly, and a leaf that could not be split is compared in tiles across many tasks. A pair
may share several leaves but is counted only in the one with the lowest id, so links are counted and
merged locally and pairs are never materialised.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cardwatch.llm.bounded import lookup_join
from cardwatch.llm.groups import with_component_minimum
from cardwatch.llm.projection_trees import (
    NO_CLIQUE,
    ForestConfig,
    assign_leaves,
    normalise_vectors,
)
from cardwatch.operators.components import label_components
from cardwatch.operators.skew import salted_join
from cardwatch.sources.folders import checkpointed

_LINK_STATS_SCHEMA = "key BINARY, first_id BIGINT, n_links BIGINT, leader BIGINT"
# A leaf of up to this many times the target leaf size is still compared as a single block.
_LEAVES_PER_BLOCK = 3


def embedding_groups(
    embeddings_df: DataFrame,
    min_cosine: float = 0.93,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Link rows that have the same label and a cosine similarity of at least `min_cosine`.

    Each input row (`vec_id`, `embedding`, `label`) yields `vec_id`, `n_links` (the number of other
    rows directly linked to it), `component_id` (the smallest id in its connected component) and
    `kept` (whether `vec_id` equals `component_id`). Every link is verified in double precision, but
    the search is approximate and may miss links at the rate specified by `forest`.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or has
    a null or non-finite element. Vectors of different dimensions are never linked, and duplicate
    rows are linked to each other.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    keyed_df = embeddings_df.select(
        col("vec_id").cast("bigint"),
        when(_is_valid_embedding(), _point_key()).alias("key"),
        xxhash64("label", size("embedding")).alias("space"),
        col("embedding").alias("vector"),
    )
    by_vector = keyed_df.filter(col("key").isNotNull()).groupBy(
        "key", "space", "vector"
    )
    points_df = checkpointed(
        by_vector.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    assigned_df = checkpointed(
        points_df.join(assign_leaves(points_df, min_cosine, forest), "key")
    )

    by_tile = _tiles(assigned_df, _LEAVES_PER_BLOCK * forest.leaf_size).groupBy(
        "leaf", "low", "high"
    )
    tile_stats_df = by_tile.applyInArrow(
        lambda tile: _find_tile_links(tile, min_cosine), _LINK_STATS_SCHEMA
    )
    link_stats_df = checkpointed(tile_stats_df.unionByName(_clique_links(assigned_df)))
    links_df = link_stats_df.select(
        col("leader").alias("a"), col("first_id").alias("b")
    )
    links_df = checkpointed(links_df.filter(col("a") != col("b")).distinct())

    degrees_df = link_stats_df.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    nodes_df = points_df.select("key", "first_id", "copies")
    components_df = with_component_minimum(
        nodes_df, "first_id", "first_id", links_df
    ).join(degrees_df, "key", "left")
    n_links = col("copies") - 1 + coalesce("n_links", lit(0))
    component_id = coalesce("minimum", "vec_id")
    return salted_join(
        keyed_df.select("vec_id", "key"), components_df, "key", "left", "vec_id"
    ).select(
        "vec_id",
        coalesce(n_links, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("embedding", lambda x: x != 0)


def _point_key() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    hex_hashes = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in (1, 2))
    return unhex(concat(*(lpad(hex_hash, 16, "0") for hex_hash in hex_hashes)))


def _tiles(assigned_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate each point to every tile, or block pair (`low`, `high`), in which it is compared.

    A regular leaf is a single block. An oversized leaf is hash-partitioned into blocks per clique,
    and blocks from the same clique are never paired.
    """
    members_df = assigned_df.withColumn("leaf", explode("leaves"))
    clique_counts_df = members_df.groupBy("leaf", "clique").count()
    clique_blocks = struct("clique", ceil(col("count") / block_size).alias("n_blocks"))
    layouts_df = clique_counts_df.groupBy("leaf").agg(
        collect_list(clique_blocks).alias("layout"), F.sum("count").alias("size")
    )
    oversized_df = layouts_df.filter(col("size") > block_size).drop("size")

    def get_block_ids(group: Column) -> Column:
        block_indices = sequence(lit(0), group.n_blocks - 1)
        return transform(block_indices, lambda index: xxhash64(group.clique, index))

    clique = col("clique")
    is_oversized = col("layout").isNotNull()
    own_group = get(F.filter("layout", lambda group: group.clique == clique), 0)
    block_id = xxhash64(clique, pmod(xxhash64("key"), own_group.n_blocks))
    candidate_groups = F.filter(
        "layout", lambda group: (group.clique != clique) | (clique == NO_CLIQUE)
    )
    candidate_blocks = when(
        is_oversized, flatten(transform(candidate_groups, get_block_ids))
    ).otherwise(array(lit(0)))
    block_pairs_df = lookup_join(
        members_df, oversized_df, "leaf", "left", "key"
    ).select(
        *("leaf", "key", "first_id", "copies", "clique", "vector"),
        F.filter("leaves", lambda other_leaf: other_leaf < col("leaf")).alias(
            "lower_leaves"
        ),
        when(is_oversized, block_id).otherwise(0).alias("block"),
        explode(candidate_blocks).alias("other"),
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return block_pairs_df.withColumns(tile_keys).drop("other")


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked point's link count and component representative, for links this tile owns."""
    vectors = normalise_vectors(tile["vector"])
    block, clique, copies = (
        tile[name].to_numpy() for name in ("block", "clique", "copies")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    is_similar = vectors[left] @ vectors[right].T >= min_cosine
    a, b = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    a, b = left[a], right[b]
    is_owned = (clique[a] != clique[b]) | (clique[a] == NO_CLIQUE)
    is_owned[is_owned] = ~_lists_overlap(tile["lower_leaves"], a[is_owned], b[is_owned])
    a, b = a[is_owned], b[is_owned]

    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, a, copies[b])
    np.add.at(n_links, b, copies[a])
    leader_ids = tile["first_id"].take(label_components(a, b, len(tile)))
    link_stats = {
        "key": tile["key"],
        "first_id": tile["first_id"],
        "n_links": n_links,
        "leader": leader_ids,
    }
    return pa.table(link_stats).filter(n_links > 0)


def _lists_overlap(lists: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether the lists at each pair of row indices (`a`, `b`) share an element."""
    has_overlap = np.zeros(len(a), bool)
    if len(a):
        row_idx = pc.list_parent_indices(lists).to_numpy()
        unique_values, value_idx = np.unique(
            pc.list_flatten(lists).to_numpy(), return_inverse=True
        )
        bitsets = np.zeros((len(unique_values) // 63 + 1, len(lists)), np.int64)
        np.bitwise_or.at(bitsets, (value_idx // 63, row_idx), 1 << value_idx % 63)
        for bits in bitsets:
            has_overlap |= (bits[a] & bits[b]) != 0
    return has_overlap


def _clique_links(assigned_df: DataFrame) -> DataFrame:
    """Derive intra-clique link statistics from clique sizes, without comparing pairs."""
    members_df = assigned_df.filter(col("clique") != NO_CLIQUE)
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("first_id").alias("leader")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    joined_df = lookup_join(members_df, cliques_df, "clique", "inner", "key")
    return joined_df.select("key", "first_id", n_links, "leader")
