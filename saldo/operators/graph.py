"""Iterative graph algorithms on edge lists with bigint ``src`` and ``dst`` columns.

Each iteration is a skew-aware join followed by an aggregation, so high-degree nodes don't become
bottlenecks. Each result is materialized to shared storage to truncate lineage, so losing an
executor costs at most one iteration. Only counts and sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.operators import union_all
from saldo.operators.joins import LookupTable, lookup_join
from saldo.operators.skew import SALT_COLUMN, HotKeys
from saldo.scratch import materialize, materialize_with
from saldo.session import get_shuffle_partitions

_MIN_EPOCH_DAY = -(2**31)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by one member's ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the lowest-hash
    node among itself and its neighbours. This removes a constant fraction of the nodes regardless
    of topology, so even a path graph takes O(log n) iterations, each smaller than the last.
    """
    contractions = []
    edges, metrics = materialize_with(_deduplicate_edges(edges), edges=F.count("*"))
    while metrics["edges"]:
        contractions.append(
            materialize(_find_min_neighbours(edges, seed=len(contractions)))
        )
        lookup = LookupTable(
            contractions[-1], ["node"], edges.select(F.explode(F.array("src", "dst")))
        )
        for endpoint in ("src", "dst"):
            edges = (
                lookup.join(edges, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges, metrics = materialize_with(_deduplicate_edges(edges), edges=F.count("*"))
    if not contractions:
        return edges.toDF("node", "component")

    components = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = components.toDF("component", "final")
        components = lookup_join(contraction, final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.filter("src < dst").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    src_hash, dst_hash, candidate_hash = (
        F.xxhash64(name, F.lit(seed)) for name in ("src", "dst", "candidate")
    )
    min_hash_endpoint = F.when(src_hash < dst_hash, F.col("src")).otherwise(
        F.col("dst")
    )
    return (
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            min_hash_endpoint.alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min_by("candidate", candidate_hash).alias("component"))
    )


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations, returning ``node`` and ``rank``.

    A node distributes its rank over its outgoing links in proportion to their ``weight``. Sink
    nodes, which have no outgoing links, distribute their rank evenly over all nodes.
    """
    links = materialize(links)
    is_sink = F.isnull("out_weight")
    nodes, graph_metrics = materialize_with(
        links.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), F.lit(0.0).alias("received")),
        nodes=F.count("*"),
        sinks=F.count_if(is_sink),
    )
    node_count = max(graph_metrics["nodes"], 1)
    inflow = F.col("received")
    aggregates = F.max("out_weight").alias("out_weight"), zero_if_null(
        F.sum(inflow)
    ).alias("received")
    sink_inflow_expr = zero_if_null(F.sum(F.when(is_sink, inflow)))

    # A node's rank is the uniform base rank plus the damped sum of its incoming contributions.
    base_rank, sink_inflow = 1 / node_count, 0.0
    with _prepartitioned_join(links) as join_links:
        for _ in range(iterations):
            rank_per_weight = (base_rank + damping * inflow) / F.col("out_weight")
            scaled_ranks = (
                nodes.filter(~is_sink)
                .select("node", rank_per_weight)
                .toDF("src", "offer")
            )
            contributions = join_links(scaled_ranks).selectExpr(
                "dst AS node", "weight * offer AS received"
            )
            sink_rank = graph_metrics["sinks"] * base_rank + damping * sink_inflow
            base_rank = (1 - damping + damping * sink_rank) / node_count
            updated_nodes = (
                union_all([contributions, nodes.drop("received")])
                .groupBy("node")
                .agg(*aggregates)
            )
            nodes, metrics = materialize_with(
                updated_nodes, sinks_received=sink_inflow_expr
            )
            sink_inflow = metrics["sinks_received"]
    return nodes.select("node", (base_rank + damping * inflow).alias("rank"))


@contextmanager
def _prepartitioned_join(
    links: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one value per ``src`` to cached links without reshuffling them.

    The values are shuffled regardless of their size, because a broadcast would route all of them
    through the driver on every join.
    """
    hot_keys = HotKeys(links.select("src"))
    num_partitions = get_shuffle_partitions(links.sparkSession)
    partitioned_links = (
        hot_keys.scatter(links, ["src"])
        .repartition(num_partitions, "src", SALT_COLUMN)
        .persist()
    )
    try:
        yield lambda values: partitioned_links.join(
            hot_keys.replicate(values, ["src"]).hint("shuffle_hash"),
            ["src", SALT_COLUMN],
        )
    finally:
        partitioned_links.unpersist()


def find_temporally_reachable(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nodes reachable from the sources along paths with strictly increasing ``day``.

    Returns each reachable non-source ``node`` with its earliest arrival (``first_date``) and minimum
    hop count (``min_moves``). Iteration n finds the earliest arrivals within n hops and expands
    only the nodes whose arrival improved, so the number of days bounds the number of iterations.
    """
    edges = materialize(
        edges.select("src", "dst", F.unix_date("day").alias("day")).distinct()
    )
    initial_state = {
        "arrival": F.lit(_MIN_EPOCH_DAY),
        "min_moves": F.lit(0),
        "improved": F.lit(True),
    }
    reached, metrics = materialize_with(
        sources.withColumns(initial_state), improved=F.count("*")
    )
    hop_count = 0
    while metrics["improved"]:
        hop_count += 1
        frontier = reached.filter("improved").select(
            F.col("node").alias("src"), "arrival"
        )
        arrivals = (
            lookup_join(edges, frontier, ["src"], "inner")
            .filter("day > arrival")
            .select(
                F.col("dst").alias("node"), "day", F.lit(hop_count).alias("min_moves")
            )
        )
        earliest_arrival = F.least(F.min("day"), F.min("arrival"))
        reached, metrics = materialize_with(
            union_all([arrivals, reached])
            .groupBy("node")
            .agg(
                earliest_arrival.alias("arrival"),
                F.min("min_moves").alias("min_moves"),
                (~earliest_arrival.eqNullSafe(F.min("arrival"))).alias("improved"),
            ),
            improved=F.count_if("improved"),
        )
    return reached.filter("min_moves > 0").select(
        "node", F.date_from_unix_date("arrival").alias("first_date"), "min_moves"
    )
