"""Graph analysis of borrowers and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import total_sum
from saldo.operators.graph import (
    connected_components,
    page_rank,
    find_temporally_reachable,
)
from saldo.operators.joins import lookup_join
from saldo.scratch import materialize


def find_borrower_groups(deals: DataFrame) -> DataFrame:
    """Group clients that are connected, directly or transitively, by shared agreements or accounts.

    Clients sharing a key are linked to the one with the lowest ``client_rk`` rather than pairwise,
    giving at most two edges per deal version. Totals use each deal's latest client and amount.
    """
    shared_keys = F.posexplode(F.array("agreement_rk", "account_rk")).alias(
        "kind", "shared_rk"
    )
    client_links = deals.select("client_rk", shared_keys).dropna()
    hubs = materialize(
        client_links.groupBy("kind", "shared_rk")
        .agg(F.min("client_rk").alias("dst"), F.max("client_rk").alias("other"))
        .filter("dst < other")
        .drop("other")
    )
    edges = lookup_join(client_links, hubs, ["kind", "shared_rk"], "inner")
    components = connected_components(edges.selectExpr("client_rk AS src", "dst"))

    # A deal has one version per start date, so the number of dates bounds each window partition.
    start = F.col("effective_from_date")
    is_latest = start == F.max(start).over(Window.partitionBy("deal_rk"))
    members = materialize(
        deals.select(
            "client_rk", F.when(is_latest, F.col("deal_sum")).alias("deal_sum")
        )
        .filter("client_rk IS NOT NULL")
        .groupBy("client_rk")
        .agg(F.sum("deal_sum").alias("deal_sum"))
        .join(components.toDF("client_rk", "component"), "client_rk", "left")
        .withColumn("component", F.coalesce("component", "client_rk"))
    )
    groups = members.groupBy("component").agg(
        F.min("client_rk").alias("group_rk"),
        F.count("*").alias("group_clients"),
        total_sum("deal_sum").alias("group_deal_total"),
    )
    return lookup_join(members.drop("deal_sum"), groups, ["component"]).drop(
        "component"
    )


def trace_unregistered_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find where funds from unregistered accounts could have arrived, when and in how many hops.

    Funds flow from the debit account to the credit account and can move on from the following day.
    """
    edges = postings.filter("debet_amount > 0").selectExpr(
        "debet_account_rk AS src", "credit_account_rk AS dst", "oper_date AS day"
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    registered = accounts.selectExpr("account_rk AS node").distinct()
    sources = nodes.join(registered, "node", "left_anti")
    return find_temporally_reachable(edges, sources).withColumnRenamed(
        "node", "account_rk"
    )


def compute_account_page_rank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank over debit-to-credit edges weighted by posting count."""
    edges = (
        postings.selectExpr("debet_account_rk AS src", "credit_account_rk AS dst")
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).toDF("account_rk", "flow_rank")
