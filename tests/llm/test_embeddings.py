import math

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from cardwatch.llm import embeddings
from cardwatch.llm.embeddings import embedding_groups
from cardwatch.llm.projection_trees import ForestConfig
from cardwatch.llm.queries import EMBEDDING_DUPLICATES_SQL
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_table(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def compute_embedding_groups(spark, rows, **forest_options):
    df = with_conflicting_columns(spark.createDataFrame(make_embeddings_table(rows)))
    return embedding_groups(df, forest=ForestConfig(**forest_options))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Rotate each unit vector in a random direction to exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_and_chains_match_brute_force_with_enough_trees(
    spark, nothing_fits_a_broadcast
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((300, 24)))
    cluster_specs = [(0, 150, 1.0), (0, 250, 0.997), (0, 40, 0.94), (1, 100, 0.965)]
    vectors = [
        base_vectors,
        rotate_to_cosine(base_vectors[:60], 0.97, rng),
        rotate_to_cosine(base_vectors, 0.92, rng),
    ]
    vectors += [
        rotate_to_cosine(base_vectors[[centre] * n], cosine, rng)
        for centre, n, cosine in cluster_specs
    ]
    for _ in range(30):
        vectors.append(rotate_to_cosine(vectors[-1][-1:], 0.96, rng))
    vectors = rng.permutation(np.concatenate(vectors)).tolist()
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors)]
    with duckdb.connect() as connection:
        connection.register("embeddings", make_embeddings_table(rows))
        expected = connection.sql(EMBEDDING_DUPLICATES_SQL).to_arrow_table().to_pylist()
    actual = compute_embedding_groups(
        spark, rows, leaf_size=24, miss_rate=1e-12, chunk_size=400, sample_size=60
    )
    assert_same_rows(actual, expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((3000, 64)) + 0.7)
    vectors = [
        base_vectors,
        rotate_to_cosine(base_vectors[:2000], 0.9301, rng),
        rotate_to_cosine(base_vectors[2000:], 0.9299, rng),
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(np.concatenate(vectors).tolist())]
    linked = [
        row for row in rows_of(compute_embedding_groups(spark, rows)) if row["n_links"]
    ]
    assert len(linked) >= 0.995 * 4000
    assert all(row["n_links"] == 1 and row["vec_id"] % 3000 < 2000 for row in linked)
    assert all(row["component_id"] == row["vec_id"] % 3000 for row in linked)


def test_high_recall_in_cluster_with_similarities_near_threshold(spark):
    rng = np.random.default_rng(3)
    cluster = (
        rotate_to_cosine(normalize_vectors(np.ones((2000, 64))), 0.955, rng)
        .astype(np.float32)
        .astype(float)
    )
    expected = (normalize_vectors(cluster) @ normalize_vectors(cluster).T >= 0.93).sum(
        axis=1
    ) - 1
    groups = compute_embedding_groups(
        spark, [(i, vector, 0) for i, vector in enumerate(cluster.tolist())]
    )
    actual = groups.orderBy("vec_id").toArrow()["n_links"].to_numpy()
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_links_large_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((100, 32)))
    vectors = np.concatenate(
        [rotate_to_cosine(base_vectors[[0] * 3000], 0.999, rng), base_vectors[1:]]
    )
    original_tiles, captured = embeddings._tiles, []
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[0],
    )
    groups = compute_embedding_groups(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    assert groups.filter("n_links = 2999 AND component_id = 0").count() == 3000
    assert captured[0].filter(col("first_id") < 3000).isEmpty()


def test_unmatched_vectors_are_not_shuffled_to_leaves(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.concatenate(
        [base_vectors, rotate_to_cosine(base_vectors[:10], 0.99, rng)]
    )
    original_tiles, captured = embeddings._tiles, []
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[0],
    )
    groups = compute_embedding_groups(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    paired_ids = {*range(10), *range(2000, 2010)}
    assert {
        row["vec_id"] for row in rows_of(groups.filter("n_links = 1"))
    } == paired_ids
    assert {
        row["first_id"] for row in rows_of(captured[0].select("first_id"))
    } == paired_ids


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (i, vector, 1) for i, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [(22, [1.0, 0.0], 2), (23, [1.0, 0.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(31, [1.0, 0.0], 1), (31, [1.0, 0.0], 1), (30, [3e38, -0.0], 1)]
    expected += [(31, 2, 30, False), (31, 2, 30, False), (30, 2, 30, True)]
    actual = compute_embedding_groups(spark, rows)
    assert_same_rows(actual, [dict(zip(actual.columns, row)) for row in expected])


def test_handles_empty_input(spark):
    assert rows_of(compute_embedding_groups(spark, [])) == []
