"""Tests for as-of version lookups, checked against a brute-force search for each day."""

import random
from datetime import date, timedelta

import pytest

from saldo.operators.validity import (
    BLOCK_DAYS,
    DayBlocks,
    ValidityColumns,
    VersionLookup,
    join_as_of,
)
from tests.support import as_multiset, frame, jan, rows

VALIDITY = ValidityColumns("key", "first", "last")
VERSION_SCHEMA = {"key": "bigint", "first": "date", "last": "date", "label": "int"}
DAYS = [jan(n) for n in range(3 * BLOCK_DAYS + 5)]


@pytest.fixture(scope="module")
def versions():
    rng = random.Random(0)
    starts = {
        (rng.choice([0, 0, rng.randrange(20)]), rng.randrange(-20, 200))
        for _ in range(200)
    }
    lengths = [None, -3, 0, 1, 7, BLOCK_DAYS - 1, BLOCK_DAYS, 150]
    intervals = [(key, start, rng.choice(lengths)) for key, start in sorted(starts)]
    return [
        *[
            (k, jan(s), None if n is None else jan(s + n), i)
            for i, (k, s, n) in enumerate(intervals)
        ],
        (None, jan(1), None, -1),
        (21, None, None, -2),
        (22, date.min, date.max, -3),
    ]


def get_label_as_of(versions, key, day):
    candidates = [
        (valid_from, label)
        for version_key, valid_from, valid_to, label in versions
        if key is not None
        and version_key == key
        and valid_from
        and valid_from <= day <= (valid_to or date.max)
    ]
    return max(candidates)[1] if candidates else None


def test_join_as_of_matches_each_fact_to_effective_version(
    spark, versions, either_join
):
    days = [*DAYS, date.min, date.max]
    facts = [(key, day) for key in (None, *range(24), *[0] * 12) for day in days]
    facts_df = frame(spark, {"key": "bigint", "day": "date"}, [*facts, (0, None)])

    actual_df = join_as_of(
        facts_df, frame(spark, VERSION_SCHEMA, versions), VALIDITY, "day", ["label"]
    )

    expected = [(*fact, get_label_as_of(versions, *fact)) for fact in facts]
    assert as_multiset(actual_df.collect()) == as_multiset([*expected, (0, None, None)])


def test_bitmasks_expand_to_effective_days_and_ranges(spark, versions):
    blocks = DayBlocks(DAYS)
    masks_df = blocks.in_force(
        frame(spark, VERSION_SCHEMA, versions), VALIDITY, "label"
    )

    daily_labels = [
        (key, get_label_as_of(versions, key, day), day)
        for key in range(24)
        for day in DAYS
    ]
    expected = as_multiset(row for row in daily_labels if row[1] is not None)
    assert as_multiset(rows(blocks.each_day(masks_df, "day"))) == expected
    assert expected == as_multiset(
        (key, label, valid_from + timedelta(n))
        for key, label, valid_from, valid_to in rows(
            blocks.each_range(masks_df, "first", "last")
        )
        for n in range((valid_to - valid_from).days + 1)
    )


def test_long_history_is_pruned_to_one_candidate_version_per_day(spark):
    history = [(1, jan(40 - n), None, n) for n in range(5000)]
    blocks = DayBlocks([jan(1), jan(31), date.max])

    assert (
        blocks.in_force(frame(spark, VERSION_SCHEMA, history), VALIDITY).count()
        == 40 + 1
    )


def test_lookup_size_scales_with_fact_count_not_date_range(spark):
    versions_df = frame(
        spark, VERSION_SCHEMA, [(key, jan(0), None, key) for key in range(1000)]
    )
    facts_df = frame(
        spark, {"key": "bigint", "day": "date"}, [(n, jan(12 * n)) for n in range(300)]
    )

    assert (
        VersionLookup(
            facts_df, versions_df, VALIDITY, "day", ["label"]
        ).timeline.count()
        == 300
    )
