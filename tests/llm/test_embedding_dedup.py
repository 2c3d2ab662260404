"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from saldo.llm.embedding_dedup import find_near_duplicates
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import as_multiset, frame, rows


def table(spark, records, element_type="float"):
    columns = {"vec_id": "bigint", "embedding": f"array<{element_type}>"}
    return with_conflicting_columns(frame(spark, columns, records))


def build_adjacency_matrix(vectors, threshold=0.95):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (normalized @ normalized.T >= threshold) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(2000, 64))
    vectors = np.r_[originals, originals + 0.32 * rng.normal(size=(2000, 64))].astype(
        np.float32
    )
    expected = build_adjacency_matrix(vectors).sum(axis=1)

    actual = rows(find_near_duplicates(table(spark, list(enumerate(vectors.tolist())))))

    n_links = np.array([row[1] for row in actual])
    assert 1000 < expected.sum() < 3500
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.95 * expected.sum()


def test_probes_more_cells_to_reach_target_recall(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(2000, 64))
    vectors = np.r_[originals, originals + rng.normal(size=(2000, 64))].astype(
        np.float32
    )
    expected = build_adjacency_matrix(vectors, 0.7).sum(axis=1)

    result_df = find_near_duplicates(
        table(spark, list(enumerate(vectors.tolist()))), 0.7, probes=1
    )

    n_links = np.array([row[1] for row in rows(result_df)])
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.98 * expected.sum() > 1000


@pytest.mark.parametrize("spread", [0.1, 0.22])
def test_dense_cluster_spanning_many_centroids_keeps_all_links(spark, spread):
    rng = np.random.default_rng(3)
    cluster = (1 + spread * rng.normal(size=(4000, 64))).astype(np.float32)
    vectors = np.r_[cluster, rng.normal(size=(4000, 64))].astype(np.float32)
    expected = build_adjacency_matrix(cluster).sum(axis=1)

    actual = rows(find_near_duplicates(table(spark, list(enumerate(vectors.tolist())))))

    assert [row[1] for row in actual] == expected.tolist() + [0] * 4000


def test_reaches_target_recall_with_skewed_link_distribution(spark):
    rng = np.random.default_rng(4)
    cluster = np.c_[
        np.ones(3000), 0.13 * rng.normal(size=(3000, 12)), np.zeros((3000, 51))
    ]
    background = np.c_[np.zeros((20_000, 13)), rng.normal(size=(20_000, 51))]
    vectors = np.r_[cluster, background].astype(np.float32)
    expected = build_adjacency_matrix(vectors[:3000]).sum(axis=1)

    result_df = find_near_duplicates(
        table(spark, list(enumerate(vectors.tolist()))), probes=1, recall=0.8
    )

    n_links = np.array([row[1] for row in rows(result_df)[:3000]])
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.8 * expected.sum()


def test_hot_cell_split_into_blocks_counts_each_link_once(spark, no_broadcast):
    rng = np.random.default_rng(1)
    cluster = 1 + 0.12 * rng.normal(size=(150, 32))
    vectors = np.r_[
        cluster, cluster[:5], [cluster[0]] * 40, rng.normal(size=(100, 32))
    ].astype("f4")
    adjacency = build_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    result_df = find_near_duplicates(
        table(spark, list(enumerate(vectors.tolist()))), block=40
    )

    assert rows(result_df) == [
        (n, adjacency[n].sum(), min_id, n == min_id) for n, min_id in components.items()
    ]


def test_edge_case_vectors_link_only_when_valid_and_similar(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    invalid_records = [(n + 100, vector) for n, vector in enumerate(invalid_vectors)]
    valid_records = [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (None, [3.0, 3.0])]
    valid_records += [
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
        (5, [-1.0, -1.0]),
        (6, [1.0] * 5000),
    ]

    result_df = find_near_duplicates(
        table(spark, invalid_records + valid_records, "double")
    )

    assert as_multiset(result_df.collect()) == as_multiset(
        [(n, 0, n, True) for n, _ in invalid_records]
        + [(1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False)]
        + [(4, 0, 4, True), (5, 1, 5, True), (5, 1, 5, True), (6, 0, 6, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
