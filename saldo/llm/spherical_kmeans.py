"""Spherical k-means: cluster vectors into cells around unit-length centroids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.tasks import map_batches, map_groups
from saldo.scratch import materialize

_ITERATIONS = 5
_DOT_PRODUCTS_PER_BATCH = 1 << 22
_PAIR_SAMPLE_SIZE = 2000


def fit_centroids(
    vectors: DataFrame,
    n_vectors: int,
    n_cells: int,
    dimension: int,
    samples_per_cell: int,
) -> np.ndarray:
    """Fit centroids to ``n_vectors`` distinct, non-zero ``embedding`` rows with Lloyd's algorithm.

    The sample and initial centroids are selected by hash, so they don't depend on row order. Tasks
    sum their vectors per cell, and only the per-cell totals are collected to the driver.
    """
    embedding_hash = F.xxhash64("embedding")
    sample_modulus = max(n_vectors // (n_cells * samples_per_cell), 1)
    sample_df = materialize(
        vectors.select("embedding").filter(embedding_hash % sample_modulus == 0)
    )
    centroids = _collect_unit_vectors(
        sample_df.orderBy(embedding_hash), n_cells, dimension
    )
    for _ in range(_ITERATIONS if len(centroids) > 1 else 0):
        cell_sums = _sum_vectors_by_cell(sample_df, centroids).toArrow()
        updated_centroids = normalize_rows(
            to_matrix(cell_sums["total"].combine_chunks())
        )
        centroids[cell_sums["cell"].to_numpy()] = updated_centroids
    return centroids


def merge_similar_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier retained one is at least ``threshold``.

    A dense cluster gets centroids in proportion to its row count, however tight it is, and their
    cell boundaries would separate its near-duplicates. Merging is not transitive, so widely and
    evenly distributed data keeps many cells.
    """
    keep_mask = np.ones(len(centroids), bool)
    n_batches = len(centroids) ** 2 // _DOT_PRODUCTS_PER_BATCH + 1
    for cells in np.array_split(np.arange(len(centroids)), n_batches):
        for cell, is_dissimilar in zip(
            cells, centroids[cells] @ centroids.T < threshold, strict=True
        ):
            if keep_mask[cell]:
                keep_mask[cell + 1 :] &= is_dissimilar[cell + 1 :]
    return centroids[keep_mask]


def find_nearest_cells(
    vectors: pa.Array, centroids: np.ndarray, n_probes: int
) -> np.ndarray:
    """Return each vector's ``n_probes`` nearest cells, unordered.

    Vectors are truncated or zero-padded to the centroid dimension.
    """
    unit_vectors = normalize_rows(to_matrix(vectors, centroids.shape[1])).astype(
        np.float32
    )
    n_probes = min(n_probes, len(centroids))
    batches = np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _DOT_PRODUCTS_PER_BATCH + 1
    )
    nearest_cells = (
        np.argpartition(batch @ centroids.T, -n_probes)[:, -n_probes:]
        for batch in batches
    )
    return np.concatenate([cells.astype(np.int32) for cells in nearest_cells])


def estimate_probes_for_recall(
    vectors: DataFrame, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall`` for pairs at cosine similarity ``threshold``.

    A pair is found if both vectors probe a common cell. The probe count grows with the number of
    cells and depends on the data distribution, so it is measured on a sample of 2,000 vectors. Each
    is paired with a copy rotated towards another sampled vector, because near-duplicates differ
    along the directions in which the data varies.
    """
    if len(centroids) < 2:
        return 1
    hash_ordered_df = vectors.select("embedding").orderBy(
        F.xxhash64("embedding").desc()
    )
    unit_vectors = _collect_unit_vectors(
        hash_ordered_df, _PAIR_SAMPLE_SIZE, centroids.shape[1]
    )
    targets = np.roll(unit_vectors, 1, axis=0)
    orthogonal = normalize_rows(
        targets - unit_vectors * (targets * unit_vectors).sum(axis=1, keepdims=True)
    )
    pairs = np.stack(
        [
            unit_vectors,
            threshold * unit_vectors + max(1 - threshold**2, 0) ** 0.5 * orthogonal,
        ]
    )
    required_probes = []
    for batch in np.array_split(
        pairs, 2 * len(unit_vectors) * len(centroids) // _DOT_PRODUCTS_PER_BATCH + 1, 1
    ):
        ranks = (-batch @ centroids.T).argsort().argsort()
        required_probes.append(ranks.max(axis=0).min(axis=1) + 1)
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))


def to_matrix(list_array: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix.

    Rows are truncated or zero-padded to ``width``, which defaults to the longest list's length.
    """
    lengths = np.diff(list_array.offsets.to_numpy())
    values = list_array.flatten().to_numpy()
    width = lengths.max(initial=0) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(list_array), width).astype(float)
    matrix = np.zeros((len(list_array), width))
    for row, row_values in zip(
        matrix, np.split(values, np.cumsum(lengths)[:-1]), strict=True
    ):
        row[: len(row_values)] = row_values[:width]
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _collect_unit_vectors(vectors: DataFrame, limit: int, dimension: int) -> np.ndarray:
    embeddings = vectors.limit(limit).toArrow()["embedding"].combine_chunks()
    return normalize_rows(to_matrix(embeddings, dimension)).astype(np.float32)


def _sum_vectors_by_cell(sample: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = find_nearest_cells(
                batch["embedding"], centroids_bc.value, 1
            ).ravel()
            yield _build_cell_sums_batch(
                cells,
                normalize_rows(
                    to_matrix(batch["embedding"], centroids_bc.value.shape[1])
                ),
            )

    def merge_partial_sums(
        partial_sums: pa.Table, _: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield _build_cell_sums_batch(
            partial_sums["cell"].to_numpy(),
            to_matrix(partial_sums["total"].combine_chunks()),
        )

    schema = "cell int, total array<double>"
    return map_groups(
        map_batches(sample, compute_partial_sums, schema),
        ["cell"],
        merge_partial_sums,
        schema,
    )


def _build_cell_sums_batch(cells: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return pa.record_batch(
        {"cell": unique_cells, "total": list(np.add.reduceat(vectors[order], starts))}
    )
