"""Link all fingerprints within a Hamming radius, using one BK-tree per shard.

A single tree over all fingerprints would prune poorly and be too large to broadcast. Instead, the
bits are split into radius + k blocks, so two fingerprints within the radius match on at least k
blocks. Fingerprints that match on a combination of blocks form a bucket, which is hash-partitioned
into shards of bounded size. Each shard searches its own tree locally. In multi-shard buckets, the
trees are also broadcast to the other shards, or shuffled if they exceed the broadcast limit.
Neither strategy misses any links.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from cardwatch.functions.planning import nested_literal
from cardwatch.llm.batches import (
    to_list_array,
    chunked_column,
    list_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from cardwatch.llm.bk_tree import BkForest
from cardwatch.llm.bounded import fits_broadcast, lookup_join
from cardwatch.llm.groups import spanning_forest_links
from cardwatch.sources.folders import checkpointed

_TREE_SCHEMA = "ARRAY<STRUCT<fingerprint: BIGINT, parent: INT, distance: INT>>"
_BYTES_PER_NODE = 40
# Blocks are chosen so that at most roughly this many unrelated fingerprints share a bucket.
_TARGET_BUCKET_SIZE = 256
_MAX_MATCHING_BLOCKS = 3
# Approximate limit on the number of (query, node) pairs held in memory per search.
_PAIRS_PER_SEARCH = 1 << 20


def hamming_links(
    fingerprints_df: DataFrame, radius: int, shard_size: int = 1_000
) -> DataFrame:
    """Return links (`a`, `b`) that connect fingerprints within `radius` of each other.

    The input should be checkpointed or persisted and have distinct `fingerprint` values. Each
    search result is reduced to a spanning forest, so a dense cluster never emits all its pairs.
    """
    masks = nested_literal(
        bucket_masks(fingerprints_df.count(), radius), "ARRAY<BIGINT>"
    )
    exploded_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bucketed_df = exploded_df.select("fingerprint", bucket.alias("bucket"))

    shard_counts_df = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / shard_size).alias("n_shards")
    )
    oversized_df = shard_counts_df.filter(col("n_shards") > 1)
    joined_df = lookup_join(
        bucketed_df, oversized_df, "bucket", "left", "fingerprint"
    ).fillna({"n_shards": 1})
    shard = pmod(xxhash64("fingerprint", "bucket"), "n_shards").alias("shard")
    members = sort_array(collect_list("fingerprint")).alias("members")
    shards_df = joined_df.groupBy("bucket", "n_shards", shard).agg(members)
    trees_df = shards_df.filter((size("members") > 1) | (col("n_shards") > 1)).select(
        "bucket",
        "n_shards",
        "shard",
        chunked_column(_build_trees, col("members"), _TREE_SCHEMA).alias("tree"),
    )
    trees_df = checkpointed(trees_df)

    searches_df = trees_df.select("tree", col("tree.fingerprint").alias("queries"))
    multi_shard_df = trees_df.filter(col("n_shards") > 1)
    if not multi_shard_df.isEmpty():
        searches_df = searches_df.unionByName(
            _build_cross_shard_searches(multi_shard_df)
        )
    return searches_df.mapInArrow(
        partial(_search_trees, radius=radius), "a BIGINT, b BIGINT"
    ).distinct()


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within `radius` match under at least one."""
    if not 0 <= radius <= 16:
        raise ValueError("the radius must be from 0 to 16 bits")
    target_bits = math.log2(max(n_fingerprints, 1) / _TARGET_BUCKET_SIZE)
    candidate_counts = (
        k
        for k in range(1, _MAX_MATCHING_BLOCKS)
        if 64 * k / (radius + k) >= target_bits
    )
    n_matching_blocks = next(candidate_counts, _MAX_MATCHING_BLOCKS)
    n_blocks = radius + n_matching_blocks
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, n_matching_blocks)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _build_cross_shard_searches(multi_shard_df: DataFrame) -> DataFrame:
    """Join each shard's fingerprints to the trees of lower-numbered shards in the same bucket."""
    target_shard = explode(sequence(lit(0), col("shard") - 1)).alias("searched")
    queries_df = multi_shard_df.filter(col("shard") > 0).select(
        "bucket", target_shard, col("tree.fingerprint").alias("queries")
    )
    trees_df = multi_shard_df.select("bucket", col("shard").alias("searched"), "tree")
    if fits_broadcast(trees_df, size("tree") * _BYTES_PER_NODE):
        trees_df = broadcast(trees_df)
    return queries_df.join(trees_df, ["bucket", "searched"]).select("tree", "queries")


def _build_trees(members: pa.Array) -> pa.Array:
    forest = BkForest.build(members.flatten().to_numpy(), list_offsets(members))
    nodes = pa.StructArray.from_arrays(
        [
            forest.fingerprints,
            forest.parents.astype(np.int32),
            forest.distances.astype(np.int32),
        ],
        ["fingerprint", "parent", "distance"],
    )
    return to_list_array(forest.offsets, nodes)


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_nodes, n_queries = (np.diff(list_offsets(lists)) for lists in batch.columns)
        chunk_ids = lengths_to_offsets(n_nodes * n_queries)[:-1] // _PAIRS_PER_SEARCH
        chunk_offsets = np.flatnonzero(
            np.diff(chunk_ids, prepend=-1, append=-1)
        ).tolist()
        for row_slice in map(slice, chunk_offsets, chunk_offsets[1:]):
            node_fields = (
                field.to_numpy()
                for field in batch["tree"][row_slice].flatten().flatten()
            )
            forest = BkForest(lengths_to_offsets(n_nodes[row_slice]), *node_fields)
            queries = batch["queries"][row_slice].flatten().to_numpy()
            query_idx, node_idx = forest.search(
                queries,
                offsets_to_parent_indices(lengths_to_offsets(n_queries[row_slice])),
                radius,
            )
            all_fingerprints = np.concatenate([queries, forest.fingerprints])
            unique_fingerprints, inverse = np.unique(
                all_fingerprints, return_inverse=True
            )
            a, b = spanning_forest_links(
                inverse[query_idx],
                inverse[len(queries) + node_idx],
                len(unique_fingerprints),
            )
            yield pa.record_batch(
                {"a": unique_fingerprints[a], "b": unique_fingerprints[b]}
            )
