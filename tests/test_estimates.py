"""Tests that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from saldo.plans import estimates as plans
from saldo.queries import insights
from saldo.queries.sql import get_query_sql
from saldo.schemas import ACCOUNTS, POSTINGS
from tests.support import frame, posting, rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def tables(request, sample_tables, awkward_tables):
    return sample_tables("sf0.1") if request.param == "sample" else awkward_tables


def test_active_accounts_are_within_five_percent(spark, tables):
    accounts_by_day = defaultdict(set)
    side_counts = Counter()
    for day, _, _, account, *_ in run_sql(tables, get_query_sql("posting_sides"))[1]:
        accounts_by_day[day].add(account)
        side_counts[day] += 1

    estimates = insights.approx_active_accounts(spark, tables).collect()

    assert {row.oper_date: 2 * row.posting_count for row in estimates} == side_counts
    for day, _, daily_count, weekly_count in estimates:
        weekly_accounts = set().union(
            *[accounts_by_day[d] for d in accounts_by_day if 0 <= (day - d).days < 7]
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(accounts_by_day[day]), len(weekly_accounts)), rel=0.05
        )


def test_quantiles_are_input_values_within_rank_error(spark, tables):
    statement = f"""SELECT debet_currency_rk, list(debet_amount ORDER BY debet_amount)
        FROM ({get_query_sql("priced_postings")}) WHERE debet_amount IS NOT NULL GROUP BY ALL"""
    amounts = dict(run_sql(tables, statement)[1])

    estimates = insights.approx_amount_quantiles(spark, tables).collect()

    assert {row[0]: row[1] for row in estimates} == {
        key: len(amounts[key]) for key in amounts
    }
    for currency, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            sorted_amounts = amounts[currency]
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_hot_accounts_include_all_above_one_percent_and_none_below_half_percent(
    spark, tables
):
    counts = Counter(
        row[2:4] for row in run_sql(tables, get_query_sql("posting_sides"))[1]
    )
    total = counts.total() // 2

    hot_accounts = {
        row[:2]: row[2:]
        for row in insights.approx_hot_accounts(spark, tables).collect()
    }

    assert {key for key in counts if counts[key] >= 0.01 * total} <= hot_accounts.keys()
    for key, (estimate, posting_count) in hot_accounts.items():
        assert counts[key] >= 0.005 * total
        assert (estimate, posting_count) == (
            pytest.approx(counts[key], abs=0.005 * total),
            total,
        )


@pytest.mark.parametrize("start", [10**14, -(10**14), 0, Decimal("9999999.9995")])
def test_quantiles_distinguish_amounts_beyond_double_precision(
    spark, monkeypatch, start
):
    monkeypatch.setattr(plans, "_TASKS_PER_MERGE", 3)
    amounts = [start + Decimal(n).scaleb(-6) for n in range(1, 1001)]
    postings_df = frame(
        spark, POSTINGS, [posting(1, debit=1, credit=2, amount=a) for a in amounts]
    )

    ((_, count, *quantiles),) = rows(
        plans.estimate_amount_quantiles(postings_df, frame(spark, ACCOUNTS, []))
    )

    ranks = [amounts.index(value) + 1 for value in quantiles]
    assert (count, ranks) == (1000, pytest.approx([500, 900, 990], abs=2))


def test_merges_sketches_from_many_partitions_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(plans, "_TASKS_PER_MERGE", 2)
    records = [posting(1, debit=n % 500, credit=0, amount=1) for n in range(1000)]
    postings_df = frame(spark, POSTINGS, records).repartition(7)

    assert rows(plans.find_hot_accounts(postings_df)) == [("C", 0, 1000, 1000)]
    assert rows(plans.active_accounts(postings_df))[0][1:] == pytest.approx(
        (1000, 500, 500), rel=0.02
    )
