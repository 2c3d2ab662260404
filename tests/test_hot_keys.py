"""Tests for operator correctness and skew mitigation when one key holds a third of all rows."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from saldo.operators.joins import fits_broadcast, join_children, lookup_join
from saldo.operators.running import with_running_total
from saldo.operators.skew import SALT_COLUMN, HotKeys
from saldo.scratch import materialize
from tests.support import (
    as_multiset,
    frame,
    max_partition_fraction,
    get_executed_plan,
    rows,
    settings,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 500 END AS key"
    return spark.range(30_000).selectExpr(key_expr, "id AS fact")


@pytest.fixture
def table(spark):
    return spark.range(5, 600, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS name"
    )


def test_salting_distributes_hot_and_null_keys(facts):
    salted_df = HotKeys(facts.select("key")).scatter(facts, ["key"])

    assert max_partition_fraction(facts, "key") > 1 / 3
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 30_000 / 12
    )


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 6400, numPartitions=64).selectExpr("7 AS key")
    assert (
        max_partition_fraction(
            HotKeys(duplicates_df).scatter(duplicates_df, ["key"]), "key", SALT_COLUMN
        )
        < 1 / 3
    )


def test_uniform_and_empty_tables_have_no_hot_keys(spark):
    assert not HotKeys(spark.range(10_000))
    assert not HotKeys(spark.range(0))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(facts, table, no_broadcast, how):
    joined_df = lookup_join(facts, table, ["key"], how)

    assert SALT_COLUMN in get_executed_plan(joined_df)
    assert as_multiset(joined_df.collect()) == as_multiset(
        facts.join(table, "key", how).collect()
    )


def test_broadcast_decision_uses_actual_table_size(spark, facts):
    large_df = spark.range(200_000).selectExpr("id AS key", "uuid() AS name")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(facts, large_df, ["key"])
        )
        assert "SortMergeJoin" not in get_executed_plan(
            lookup_join(facts, large_df.filter("key < 9"), ["key"])
        )


def test_large_compressible_table_is_not_broadcast(spark, facts):
    compressible_df = (
        spark.range(10**6).filter("id < 2000").selectExpr("id AS key", "space(5000)")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        for lookup_df in (compressible_df, materialize(compressible_df)):
            assert not fits_broadcast(lookup_df)
            assert "SortMergeJoin" in get_executed_plan(
                lookup_join(facts, lookup_df, ["key"])
            )


@pytest.mark.parametrize("join", [lookup_join, join_children])
def test_rejects_mismatched_join_key_types_regardless_of_table_size(facts, table, join):
    with pytest.raises(TypeError, match="key is bigint and int"):
        join(facts, table.withColumn("key", table.key.cast("int")), ["key"])


def test_large_materialized_table_is_not_copied(facts, table, no_broadcast):
    materialized_df = materialize(table)
    assert set(lookup_join(facts, materialized_df, ["key"]).inputFiles()) == set(
        materialized_df.inputFiles()
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_children_with_hot_keys_matches_unsalted_join(facts, table, how):
    joined_df = join_children(table, facts, ["key"], how)

    assert SALT_COLUMN in get_executed_plan(joined_df)
    assert as_multiset(joined_df.collect()) == as_multiset(
        table.join(facts, "key", how).collect()
    )


@pytest.mark.parametrize("hot_rows", [0, 1500])
def test_running_totals_match_reference(spark, hot_rows):
    rng = random.Random(0)
    keys = [*rng.choices(range(100), k=1500), *[3, 3, 4] * (hot_rows // 3)]
    values = [rng.choice([None, 5, 5, rng.randrange(1000)]) for _ in keys]
    df = frame(
        spark, {"key": "bigint", "place": "int"}, list(zip(keys, values, strict=True))
    )

    result_df = with_running_total(df.repartition(5), "key", ["place"], F.col("place"))

    expected = []
    for key in set(keys):
        group_values = [
            value for k, value in zip(keys, values, strict=True) if k == key
        ]
        group_values.sort(key=lambda value: (value is None, value))
        totals = accumulate(value or 0 for value in group_values)
        expected += [
            (key, group_values[n], n + 1, total) for n, total in enumerate(totals)
        ]
    assert as_multiset(rows(result_df)) == as_multiset(expected)
    assert ("_range" in get_executed_plan(result_df)) == bool(hot_rows)
