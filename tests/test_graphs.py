"""Tests for graph algorithms and near-duplicate text matching against brute-force references."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from saldo.operators.graph import connected_components, page_rank
from saldo.operators.similarity import find_pairs_within_one_edit
from saldo.plans.networks import compute_account_page_rank, trace_unregistered_funds
from saldo.schemas import ACCOUNTS, POSTINGS
from saldo.scratch import materialize_with
from tests.support import account, executed_plans, frame, jan, posting, rows

EDGE_SCHEMA = {"src": "bigint", "dst": "bigint"}


def reference_pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    targets = {
        node: [dst for src, dst in edges if src == node] or nodes for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        previous_ranks = ranks
        ranks = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node in nodes:
            for target in targets[node]:
                ranks[target] += 0.85 * previous_ranks[node] / len(targets[node])
    return ranks


@pytest.fixture
def links():
    """Return an edge list with duplicate edges, a hub, source nodes and sink nodes."""
    rng = random.Random(0)
    pairs = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(5, 30)) for _ in range(300)
    ]
    return [(src, dst) for src, dst in pairs if src != dst]


def test_account_page_rank_matches_reference(spark, links):
    transfers = [*links, (7, 7), (99, 99)]
    postings = [
        posting(1, debit=src, credit=dst, amount=None) for src, dst in transfers
    ]

    ranks = dict(compute_account_page_rank(frame(spark, POSTINGS, postings)).collect())

    assert ranks == pytest.approx(reference_pagerank(links, 20), rel=1e-12)


@pytest.fixture(params=["steady", "losing executors"])
def cluster(request, spark, monkeypatch):
    """Optionally simulate executor loss: drop all shuffle output and cached RDDs before each step."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()

    def materialize_after_executor_loss(df, **metrics):
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            env.blockManager().removeRdd(rdd_id)
        return materialize_with(df, **metrics)

    if request.param != "steady":
        monkeypatch.setattr(
            "saldo.operators.graph.materialize_with", materialize_after_executor_loss
        )


def test_page_rank_matches_reference_without_broadcast(
    spark, links, no_broadcast, cluster
):
    edges_df = (
        frame(spark, EDGE_SCHEMA, links)
        .groupBy("src", "dst")
        .count()
        .toDF(*EDGE_SCHEMA, "weight")
    )
    assert dict(page_rank(edges_df, 3).collect()) == pytest.approx(
        reference_pagerank(links, 3)
    )


def test_ranks_are_never_broadcast(spark, links):
    edges_df = (
        frame(spark, EDGE_SCHEMA, links)
        .groupBy("src", "dst")
        .count()
        .toDF(*EDGE_SCHEMA, "weight")
    )

    with executed_plans(spark) as plans:
        ranks = dict(page_rank(edges_df, 2).collect())

    assert ranks == pytest.approx(reference_pagerank(links, 2))
    assert sum("offer#" in plan for plan in plans) == 2
    assert not re.search(r"BroadcastExchange\nInput.*offer#", "\n".join(plans))


def test_long_chain_and_star_each_form_one_component(spark):
    chain, star = range(600), range(1000, 1300)
    edges = [*pairwise(chain), *[(n, star[0]) for n in star], (-1, -2), (-2, -1)]

    nodes_by_component = defaultdict(list)
    for node, component in rows(connected_components(frame(spark, EDGE_SCHEMA, edges))):
        nodes_by_component[component].append(node)

    assert list(nodes_by_component.values()) == [[-2, -1], list(chain), list(star)]


def test_fund_tracing_requires_strictly_increasing_dates(spark):
    transfers = [
        (1, 90, 1, 5),
        (2, 1, 2, 5),
        (2, 2, 3, 5),
        (3, 2, 4, 5),
        (9, 90, 4, 5),
        (4, 4, 5, 5),
        (5, 5, 91, 5),
        (1, 90, 6, 0),
    ]
    postings = [
        posting(day, debit=src, credit=dst, amount=amount)
        for day, src, dst, amount in transfers
    ]
    accounts_df = frame(spark, ACCOUNTS, map(account, range(1, 7)))

    assert rows(
        trace_unregistered_funds(frame(spark, POSTINGS, postings), accounts_df)
    ) == [
        (1, jan(1), 1),
        (2, jan(2), 2),
        (4, jan(3), 1),
        (5, jan(4), 4),
    ]


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_pairs_within_one_edit_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aб😀", k=rng.randint(1, 4))) for _ in range(100)] + [
        "aa"
    ] * 50
    records = [(rng.randrange(90), rng.randrange(3), text) for text in texts]
    expected = {}
    for (a, group_a, text_a), (b, group_b, text_b) in combinations(sorted(records), 2):
        if (
            a != b
            and group_a == group_b
            and (distance := edit_distance(text_a, text_b)) <= 1
        ):
            expected[a, b] = min(distance, expected.get((a, b), 1))

    df = frame(spark, {"id": "int", "born": "int", "name": "string"}, records)
    result_df = find_pairs_within_one_edit(df, "id", "born", "name")

    assert rows(result_df) == [(*pair, expected[pair]) for pair in sorted(expected)]
