"""Tests that each query with a reference SQL definition matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from saldo.queries import catalogue, sql
from tests.support import NO_BROADCAST, as_multiset, executed_plans, run_sql

QUERIES = catalogue()
SQL_QUERY_NAMES = sorted(path.stem for path in Path(sql.__file__).parent.glob("*.sql"))

# Results must not depend on session config, so the edge-case tables also use non-default settings.
NON_DEFAULT_SPARK_CONF = {
    **NO_BROADCAST,
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Europe/Berlin",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def outcomes(request, spark, sample_tables, awkward_tables):
    """Yield a future per selected query. Queries run concurrently because each is mostly waiting."""
    session, tables = spark.newSession(), sample_tables()
    if request.param == "awkward":
        tables = awkward_tables
        for name, value in NON_DEFAULT_SPARK_CONF.items():
            session.conf.set(name, value)

    def run_query(name):
        with executed_plans(session) as plans:
            result = QUERIES[name](session, tables)
            actual = result.collect()
        return (result.dtypes, actual, "".join(plans)), run_sql(
            tables, sql.get_query_sql(name)
        )

    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_queries = [
        params["name"]
        for params in test_params
        if params.get("outcomes") == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(outcomes, name):
    (columns, actual, plan), (expected_columns, expected) = outcomes[name].result()

    assert expected, "the tables don't exercise this query"
    assert columns == expected_columns
    assert (
        list(as_multiset(actual) - as_multiset(expected))[:3]
        == list(as_multiset(expected) - as_multiset(actual))[:3]
        == []
    )
    assert "Scan parquet" in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL_QUERY_NAMES == {
        "account_activity_segments",
        "account_flow_rank",
        "approx_active_accounts",
        "approx_amount_quantiles",
        "approx_hot_accounts",
        "loan_holiday_propensity",
        "posting_anomaly_scores",
        "posting_volume_forecast",
    }
