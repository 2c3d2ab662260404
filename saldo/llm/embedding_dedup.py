"""Near-duplicate vector detection using spherical k-means and cosine similarity within cells.

As in SemDeDup (Abbas et al., 2023), only vectors that share a cell are compared. Here each vector
is assigned to several nearest cells, to catch near-duplicates across cell boundaries, and similar
centroids are merged, to avoid splitting dense clusters. Cells of any size are split into blocks,
and a task multiplies two blocks at a time. It emits each vector's link count and a spanning
forest, never the full edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.llm.groups import UnionFind, find_connected_components
from saldo.llm.spherical_kmeans import (
    fit_centroids,
    to_matrix,
    merge_similar_centroids,
    find_nearest_cells,
    estimate_probes_for_recall,
    normalize_rows,
)
from saldo.llm.tasks import map_batches, map_groups
from saldo.operators.joins import lookup_join
from saldo.scratch import materialize, materialize_with

# The centroids are broadcast, so cap their number to keep their components within 64 MB.
MAX_CELLS = 1 << 17
_MAX_CENTROID_COMPONENTS = 1 << 24
_MIN_CELL_SIZE = 64
_ROWS_PER_BATCH = 256
_RECALL_SAMPLE_SIZE = 2000


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    probes: int = 4,
    block: int = 2048,
    samples_per_cell: int = 40,
    recall: float = 0.99,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id`` and ``embedding`` row.

    Two vectors are linked if they share one of their nearest cells and their cosine similarity, in
    double precision, is at least ``threshold``. The smallest id in each connected component is
    kept. Centroids are fitted on ``samples_per_cell`` vectors per cell, but every vector is indexed
    and searched. Each is assigned to ``probes`` cells, or more if needed to reach ``recall`` both
    for pairs at the threshold and for the links found by brute force for 2,000 sampled queries.

    Null, empty and zero vectors, and those with a null or non-finite component, have no links.
    Any dimension is accepted, but only vectors of the same dimension can be linked. Identical
    vectors, including duplicate rows, are searched once and linked to each other. A row with a null
    id can be linked but never supplies the component id. Other columns are ignored, and empty input
    gives empty output.
    """
    vector = F.col("embedding")
    hashed = vectors.select("vec_id", vector, _hash_vector(vector).alias("identity"))
    nodes, metrics = materialize_with(
        hashed.filter("identity IS NOT NULL")
        .groupBy("identity", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        count=F.count("*"),
        dimension=F.percentile_approx(F.size(vector), 0.5),
    )

    dimension = metrics["dimension"] or 1
    # This cell count balances the cost of cell assignment against the cost of searching the cells.
    target_cells = min(
        probes * math.isqrt(metrics["count"]), metrics["count"] // _MIN_CELL_SIZE
    )
    num_cells = max(
        min(target_cells, MAX_CELLS, _MAX_CENTROID_COMPONENTS // dimension), 1
    )
    centroids = fit_centroids(
        nodes, metrics["count"], num_cells, dimension, samples_per_cell
    )
    centroids = merge_similar_centroids(centroids, threshold)
    probes = max(
        probes, estimate_probes_for_recall(nodes, centroids, threshold, recall)
    )
    assigned = _assign_cells(nodes, centroids, probes)
    while (
        probes < len(centroids) and _estimate_link_recall(assigned, threshold) < recall
    ):
        probes += math.ceil(probes / 2)
        assigned = _assign_cells(nodes, centroids, probes)

    def compare_block_pairs(
        table: pa.Table, starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise([*starts, len(table)]):
            yield _compare_blocks(table[start:end], threshold)

    block_pairs = _explode_block_pairs(assigned, block)
    group_key = ["cell", "dimension", "left", "right"]
    linked = materialize(
        map_groups(
            block_pairs,
            group_key,
            compare_block_pairs,
            "node long, root long, links long",
        )
    )
    components = find_connected_components(
        nodes, linked.selectExpr("node AS src", "root AS dst")
    )
    link_count = zero_if_null(F.col("links")) + F.col("copies") - 1
    min_id = F.coalesce("component_id", "first_id")
    duplicate_groups = (
        nodes.join(
            linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select("identity", link_count.alias("n_links"), min_id.alias("first"))
        .filter("n_links > 0")
    )
    component_id = F.coalesce("first", "vec_id").cast("long")
    return lookup_join(hashed.drop("embedding"), duplicate_groups, ["identity"]).select(
        "vec_id",
        zero_if_null(F.col("n_links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash, enough for billions of vectors, or null for a zero or invalid one."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    hashes = F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), F.struct(*hashes))


def _assign_cells(nodes: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = find_nearest_cells(
                batch["embedding"], broadcast_centroids.value, probes
            )
            offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    nodes = nodes.select("node", "copies", "embedding")
    schema_ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in nodes.dtypes)
    return materialize(map_batches(nodes, assign, f"{schema_ddl}, cells array<int>"))


def _estimate_link_recall(assigned: DataFrame, threshold: float) -> float:
    """Estimate the fraction of linked pairs that share a cell, using brute-force sample queries."""
    broadcast_queries = assigned.sparkSession.sparkContext.broadcast(
        _group_by_dimension(_sample_query_vectors(assigned))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_links = recalled_links = 0.0
        for batch in batches:
            by_dimension = _group_by_dimension(pa.Table.from_batches([batch]))
            for dimension in by_dimension.keys() & broadcast_queries.value.keys():
                node_ids, copies, unit_vectors, cells = by_dimension[dimension]
                query_ids, query_weights, query_vectors, query_cells = (
                    broadcast_queries.value[dimension]
                )
                for rows in np.array_split(
                    np.arange(len(node_ids)), len(node_ids) // _ROWS_PER_BATCH + 1
                ):
                    row_idx, b = np.nonzero(
                        unit_vectors[rows] @ query_vectors.T >= threshold
                    )
                    a = rows[row_idx]
                    weights = (
                        copies[a] * query_weights[b] * (node_ids[a] != query_ids[b])
                    )
                    total_links += weights.sum()
                    recalled_links += weights[
                        _rows_overlap(cells[a], query_cells[b])
                    ].sum()
        yield pa.record_batch({"links": [total_links], "met": [recalled_links]})

    counts = map_batches(assigned, count_links, "links double, met double")
    total_links, recalled_links = counts.agg(F.sum("links"), F.sum("met")).first()
    return recalled_links / total_links if total_links else 1.0


def _sample_query_vectors(assigned: DataFrame) -> pa.Table:
    """Draw a priority sample (Duffield et al., 2007), with the sample weights in ``copies``."""
    uniform = (F.pmod(F.xxhash64(F.lit("trial"), "embedding"), F.lit(1 << 52)) + 1) / (
        1 << 52
    )
    ranked = assigned.withColumn("priority", F.col("copies") / uniform).orderBy(
        F.desc("priority")
    )
    top_rows = ranked.limit(_RECALL_SAMPLE_SIZE + 1).toArrow()
    sample = top_rows[:_RECALL_SAMPLE_SIZE]
    cutoff = sum(top_rows["priority"].to_pylist()[_RECALL_SAMPLE_SIZE:])
    weights = np.maximum(sample["copies"].to_numpy(), float(cutoff))
    return sample.drop_columns("copies").append_column("copies", pa.array(weights))


def _group_by_dimension(assigned: pa.Table) -> dict[int, tuple[np.ndarray, ...]]:
    """Group node ids, copy counts, unit vectors and cells by vector dimension."""
    lengths = assigned["embedding"].combine_chunks().value_lengths().to_numpy()
    groups = {}
    for dimension in np.unique(lengths).tolist():
        group = assigned.filter(lengths == dimension)
        node_ids, copies = (group[name].to_numpy() for name in ("node", "copies"))
        vectors, cells = (
            to_matrix(group[name].combine_chunks()) for name in ("embedding", "cells")
        )
        groups[dimension] = node_ids, copies, normalize_rows(vectors), cells
    return groups


def _explode_block_pairs(assigned: DataFrame, block: int) -> DataFrame:
    """Split cells into blocks and emit each vector once per block pair that includes its block."""
    members = assigned.withColumns(
        {"cell": F.explode("cells"), "dimension": F.size("embedding")}
    )
    # Small enough to broadcast: one row per cell, so at most MAX_CELLS rows.
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / block).cast("int").alias("blocks")
    )
    return (
        members.join(F.broadcast(block_counts), "cell")
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _rows_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each row of ``left`` shares a value with the same row of ``right``."""
    return np.any([(column[:, None] == right).any(axis=1) for column in left.T], axis=0)


def _compare_blocks(pair: pa.Table, threshold: float) -> pa.RecordBatch:
    block, node_ids, copies = (
        pair[name].to_numpy() for name in ("block", "node", "copies")
    )
    left, right = (
        np.flatnonzero(block == pair[side][0].as_py()) for side in ("left", "right")
    )
    unit_vectors = normalize_rows(to_matrix(pair["embedding"].combine_chunks()))
    cells = to_matrix(pair["cells"].combine_chunks())
    # Count a pair of vectors that share several cells only in the lowest-numbered one.
    earlier_cells = np.where(cells < pair["cell"][0].as_py(), cells, np.nan)

    link_counts = np.zeros(len(pair), np.int64)
    union_find = UnionFind(len(pair))
    for rows in np.array_split(left, len(left) // _ROWS_PER_BATCH + 1):
        row_idx, col_idx = np.nonzero(
            unit_vectors[rows] @ unit_vectors[right].T >= threshold
        )
        a, b = rows[row_idx], right[col_idx]
        should_count = ~_rows_overlap(earlier_cells[a], earlier_cells[b]) & (
            (block[a] != block[b]) | (a < b)
        )
        a, b = a[should_count], b[should_count]
        np.add.at(link_counts, np.r_[a, b], copies[np.r_[b, a]])
        union_find.link(a, b)
    rows = np.flatnonzero(link_counts)
    roots = union_find.roots(rows)
    return pa.record_batch(
        {"node": node_ids[rows], "root": node_ids[roots], "links": link_counts[rows]}
    )
