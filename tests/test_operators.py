"""Tests for the key, upsert, diff, adjustment and date coverage operators."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.operators.adjust import update_first_rows
from saldo.operators.coverage import summarize_date_coverage
from saldo.operators.diff import diff_cells, diff_rows, compare_counts, join_old_and_new
from saldo.operators.keys import (
    DuplicateKeyError,
    assert_unique,
    find_duplicate_rows,
    keep_last,
)
from saldo.operators.merge import upsert
from tests.support import JANUARY, frame, jan, get_executed_plan, rows, settings

KEYED_SCHEMA = {"key": "bigint", "a": "int", "b": "int"}


def test_keep_last_returns_whole_row_regardless_of_input_order(spark):
    records = [
        (1, 5, 1),
        (1, 5, 2),
        (1, 4, 9),
        (1, None, 9),
        (None, 1, 1),
        (None, 2, None),
    ]
    for input_rows in (records, records[::-1]):
        deduplicated = keep_last(
            frame(spark, KEYED_SCHEMA, input_rows), ["key"], ["a"], seen=F.count("*")
        )
        assert rows(deduplicated) == [(None, 2, None, 2), (1, 5, 2, 4)]


def test_duplicate_null_keys_fail_uniqueness_but_are_excluded_from_duplicate_rows(
    spark,
):
    df = frame(spark, KEYED_SCHEMA, [(1, 1), (1, 1), (2, 1), (None, 1), (None, 2)])

    assert rows(find_duplicate_rows(df, ["key"]), "key", "a") == [(1, 1), (1, 1)]
    assert_unique(df.filter("key = 2"), ["key"])
    with pytest.raises(DuplicateKeyError, match="'key': None, 'row_count': 2"):
        assert_unique(df, ["key"])


def test_upsert_matches_applying_changes_sequentially(spark):
    rng = random.Random(0)
    values = [None, 1, 2, 3]
    existing_rows = [(key, *rng.choices(values, k=3)) for key in range(40)]
    changes = [
        (rng.randrange(20, 60), *rng.choices(values, k=2), line, rng.random() < 0.4)
        for line in range(100)
    ]
    expected = {key: [a, b, c, 0, True] for key, a, b, c in existing_rows}
    for key, a, b, _, has_b in changes:
        _, old_b, c, lines_applied, was_stored = expected.get(
            key, [None, None, None, 0, False]
        )
        expected[key] = [a, b if has_b else old_b, c, lines_applied + 1, was_stored]

    result = upsert(
        frame(spark, {**KEYED_SCHEMA, "c": "int"}, existing_rows),
        frame(
            spark,
            {**KEYED_SCHEMA, "line": "int", "has_b": "boolean"},
            rng.sample(changes, 100),
        ),
        ["key"],
        ["line"],
        {"b": F.col("has_b")},
    )
    assert rows(result) == [(key, *expected[key]) for key in sorted(expected)]


def test_small_upsert_into_large_table_avoids_full_outer_join(spark):
    target = spark.range(200_000).selectExpr("id AS key", "1 AS a", "1 AS b")
    changes = frame(
        spark, {"key": "bigint", "a": "int", "line": "int"}, [(5, None, 1), (-1, 2, 2)]
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        result = upsert(target, changes, ["key"], ["line"])
        assert "FullOuter" not in get_executed_plan(result)

    assert result.filter("was_stored AND a = 1").count() == 199_999
    assert rows(result.filter("lines_applied > 0")) == [
        (-1, 2, None, 1, False),
        (5, None, 1, 1, True),
    ]


def test_diff_uses_null_safe_comparison(spark):
    old = frame(spark, KEYED_SCHEMA, [(None, 1, None), (1, 1, 1), (2, 1, 1)])
    new = frame(
        spark,
        KEYED_SCHEMA,
        [(None, 1, None), (1, 1, None), (3, 2, None), (4, None, None)],
    )
    joined = join_old_and_new(old, new, ["key"])

    assert rows(diff_rows(joined, "ab"), "key", "change_type", "changed_columns") == [
        (1, "changed", ["b"]),
        (2, "removed", []),
        (3, "added", []),
        (4, "added", []),
    ]
    assert rows(diff_cells(joined, "ab")) == [
        (1, "b", 1, None),
        (2, "a", 1, None),
        (2, "b", 1, None),
        (3, "a", None, 2),
    ]
    assert rows(compare_counts(joined)) == [(3, 4, 1, 1, 2)]


def test_only_first_n_rows_are_updated(spark):
    records = [(1, None, "0.5"), (1, 1, "-0.5"), (2, 1, "0.5"), (None, 1, "0.5")]
    df = frame(spark, {"key": "int", "part": "int", "amount": "decimal(5,1)"}, records)

    updated = update_first_rows(
        df, ["key", "part"], 2, {"amount": F.expr("amount * 1.1")}
    )

    assert [row[2] for row in rows(updated)] == list(
        map(Decimal, ["0.5", "0.6", "-0.6", "0.5"])
    )


def test_null_dates_do_not_reduce_missing_date_count(spark):
    df = frame(spark, {"day": "date"}, [(jan(3),), (jan(3),), (jan(40),), (None,)])

    assert rows(summarize_date_coverage(df, "day", JANUARY)) == [
        (4, jan(3), jan(40), 2, 30)
    ]
    assert rows(summarize_date_coverage(df.limit(0), "day", JANUARY)) == [
        (0, None, None, 0, 31)
    ]
