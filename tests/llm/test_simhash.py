import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cardwatch.llm.bk_tree import BkForest, hamming_distance
from cardwatch.llm.hamming_links import bucket_masks, hamming_links
from cardwatch.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    get_executed_plan,
    generate_text,
    label_connected_components,
)
from tests.support.compare import assert_same_rows, rows_of


def brute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def brute_close_pairs(fingerprints: np.ndarray, radius: int = 4) -> list[list[int]]:
    return np.argwhere(
        hamming_distance(fingerprints[:, None], fingerprints) <= radius
    ).tolist()


def generate_fingerprint_walks(n_steps: int) -> np.ndarray:
    """Generate fingerprints by repeatedly flipping up to six bits of an earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    for _ in range(n_steps):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def make_near_duplicates() -> list[tuple]:
    words = generate_text(5, 300).split()
    rows = [
        (100 + i, " ".join([*words[:i], "edit", *words[i + 1 :]]))
        for i in range(0, 300, 2)
    ]
    return rows + [
        (1000 + i, generate_text(6 if i < 150 else i, 50)) for i in range(200)
    ]


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = generate_fingerprint_walks(300)
    forest = BkForest.build(fingerprints, np.array([0, 1, 100, len(fingerprints)]))
    query_indices, node_indices = forest.search(
        fingerprints, np.full(len(fingerprints), 1), radius
    )
    expected = [
        pair for pair in brute_close_pairs(fingerprints, radius) if 1 <= pair[1] < 100
    ]
    assert sorted(map(list, zip(query_indices, node_indices))) == expected


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10, 5), (10**8, 15), (10**11, 35)]
)
def test_fingerprints_within_radius_share_bucket_at_any_corpus_size(
    n_fingerprints, n_masks
):
    masks = bucket_masks(n_fingerprints, 4)
    assert len(masks) == n_masks
    for flipped_bits in combinations([*range(12), 62, 63], 4):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, request, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("nothing_fits_a_broadcast")
    fingerprints = generate_fingerprint_walks(800)
    df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint BIGINT"
    )
    links_df = hamming_links(df, radius=4, shard_size=5)
    edges = np.searchsorted(fingerprints, links_df.collect()).tolist()
    assert ("Broadcast" in get_executed_plan(links_df)) == is_broadcast
    expected = label_connected_components(
        len(fingerprints), brute_close_pairs(fingerprints)
    )
    assert label_connected_components(len(fingerprints), edges) == expected


def test_groups_match_brute_force(spark, nothing_fits_a_broadcast):
    rows = sorted(
        [*EDGE_CASE_ROWS, VERY_LONG_ROW, *make_near_duplicates()],
        key=lambda r: (not r[0], r[0]),
    )
    fingerprints = np.array([brute_simhash(text) for _, text in rows])
    groups = label_connected_components(len(rows), brute_close_pairs(fingerprints))
    expected = [
        {"doc_id": row[0], "fingerprint": fingerprint, "component_id": rows[group][0]}
        for row, fingerprint, group in zip(rows, fingerprints.tolist(), groups)
    ]
    assert len(set(groups)) < len(set(fingerprints)) - 50
    assert_same_rows(
        simhash_groups(create_documents_df(spark, rows), shard_size=10), expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "again and again"),
        (20, "again and again"),
        (20, "AGAIN and again"),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [1, 4, 5, 6, 7, 8, 9, 20, None, -(2**63), 2**63 - 1]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [{"doc_id": doc_id} for doc_id in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert rows_of(simhash_groups(create_documents_df(spark, []))) == []
