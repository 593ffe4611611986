"""Tests for near-duplicate detection on embeddings."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.support import reference_connected_components, add_extra_columns
from tests.support import assert_rows
from wavebook.llm.embedding_dedup import find_embedding_duplicates, measure_recall
from wavebook.session import local_frame


def create_vectors_df(spark, rows):
    return local_frame(
        spark, list(rows), "vec_id long, embedding array<double>"
    ).repartition(3)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def reference_adjacency_matrix(matrix):
    return (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )


def generate_similar_vectors(base, noise, cosines):
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return cosines * base + np.sqrt(1 - cosines**2) * orthogonal


def test_counts_each_pair_once_across_levels_blocks_and_duplicates(
    spark, tiny_batches, either_join
):
    rng = np.random.default_rng(4)
    background = rng.normal(size=(1200, 4))
    cluster = background[0] + rng.normal(0, 0.2, (200, 4))
    matrix = rng.permutation(
        np.vstack([background, cluster, np.repeat(cluster[:2], 20, axis=0)])
    )
    adjacency = reference_adjacency_matrix(matrix)
    roots = reference_connected_components(range(len(matrix)), np.argwhere(adjacency))
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    assert_rows(
        find_embedding_duplicates(vectors, recall=1, block_rows=150, sample_rows=500),
        [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()],
    )


def test_recall_on_anisotropic_vectors_of_mixed_dimensions(spark, tmp_path):
    rng = np.random.default_rng(6)
    decays = {768: 1.0, 767: 1.5, 64: 1.5}
    transforms = [
        np.diag(np.arange(1, dim + 1) ** (-decay / 2)) for dim, decay in decays.items()
    ]
    transforms += [rng.normal(size=shape) for shape in [(32, 766), (16, 765)]]
    matrices = []
    for index, transform in enumerate(transforms):
        base, noise = (
            normalize_rows(rng.normal(size=(2500, len(transform))) @ transform)
            for _ in range(2)
        )
        near_duplicates = generate_similar_vectors(
            base, noise, rng.uniform(0.9, 0.95, (2500, 1))
        )
        matrices.append(np.vstack([base, near_duplicates]).astype(np.float32))
        columns = {
            "vec_id": np.arange(5000) + 5000 * index,
            "embedding": list(matrices[-1]),
        }
        pq.write_table(pa.table(columns), tmp_path / f"{index}.parquet")

    vectors = spark.read.parquet(str(tmp_path))
    result = find_embedding_duplicates(vectors)
    actual = (
        result.toPandas()
        .sort_values("vec_id")
        .n_links.to_numpy()
        .reshape(len(transforms), -1)
    )
    expected = np.array(
        [
            reference_adjacency_matrix(matrix.astype(float)).sum(axis=1)
            for matrix in matrices
        ]
    )
    assert (actual <= expected).all() and (
        actual.sum(axis=1) >= 0.95 * expected.sum(axis=1)
    ).all()
    vectors_64d = vectors.where("size(embedding) = 64")
    assert (
        measure_recall(vectors_64d, result, n_queries=5000)
        == actual[2].sum() / expected[2].sum()
    )


def test_recall_on_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    cosines = np.repeat([0.9001, 0.8999], [1500, 500])[:, None]
    matrix = np.vstack([base, generate_similar_vectors(base, noise, cosines)])
    result = find_embedding_duplicates(
        create_vectors_df(spark, enumerate(matrix.tolist()))
    )
    actual = result.toPandas().sort_values("vec_id").n_links
    expected = reference_adjacency_matrix(matrix).sum(axis=1)
    assert (actual <= expected).all() and expected.sum() == 3000
    assert actual.sum() / expected.sum() > 0.97


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [-1.0, -1.0]),
        (4, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = add_extra_columns(
        create_vectors_df(spark, rows), "key", "cell", "kept", "usable"
    )
    assert_rows(
        find_embedding_duplicates(vectors),
        [(n, 0, n, True) for n in [3, 4, None, *range(100, 112)]]
        + [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)],
    )
