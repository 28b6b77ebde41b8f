"""Test hyperplane LSH matching and clustering against all-pairs cosine similarity."""

from __future__ import annotations

from collections import Counter

import numpy as np

from retailflow.llm.embedding_dedup import HyperplaneLSH, cluster_embeddings
from tests.llm.corpora import components


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)
    return df.selectExpr("*", "'extra' AS id", "'extra' AS kept", "'extra' AS group_id")


def test_matches_brute_force_for_tight_loose_and_chained_clusters(spark):
    rng = np.random.default_rng(1)
    tight_center, loose_center, *chain_endpoints = rng.standard_normal((4, 24))
    vectors = np.concatenate(
        [
            np.tile(tight_center, (20, 1)),
            tight_center + 0.05 * rng.standard_normal((100, 24)),
            loose_center + 0.3 * rng.standard_normal((80, 24)),
            np.linspace(*chain_endpoints, 12),
            rng.standard_normal((90, 24)),
        ]
    )
    rng.shuffle(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    cluster_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in cluster_ids.items()
    ]

    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    clusters_df = cluster_embeddings(
        embeddings_df, planes=HyperplaneLSH(tables=24, bits=4), block_size=32
    )
    assert sorted(map(tuple, clusters_df.collect())) == expected


def test_lsh_parameters_meet_target_recall_at_threshold_for_any_dataset_size():
    rng = np.random.default_rng(2)
    for num_vectors in (500, 10**5, 10**8):
        lsh = HyperplaneLSH.for_recall(num_vectors, 0.9)
        collisions = 0
        for _ in range(300):
            vector, orthogonal = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
            collisions += (
                lsh.keys(vector) == lsh.keys(0.9 * vector + 0.19**0.5 * orthogonal)
            ).any()
        assert collisions >= 0.98 * 300


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0] * 3),
    ]
    clusters_df = cluster_embeddings(
        create_embeddings_df(
            spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
        )
    )
    assert Counter(map(tuple, clusters_df.collect())) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
        + [(20, 1, 20, True), (21, 1, 20, False), (21, 1, 20, False)]
    )


def test_empty_input_returns_empty_result(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).isEmpty()
