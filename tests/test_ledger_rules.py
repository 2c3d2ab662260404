"""Tests for turnover, balances and the trial balance, using small hand-checkable cases."""

import random
from decimal import Decimal

import pytest

from saldo.periods import Period
from saldo.plans.balances import (
    compute_closing_balances,
    daily_balances,
    summarize_period,
)
from saldo.plans.trial_balance import find_misstated_accounts, build_trial_balance
from saldo.plans.turnover import account_turnover
from saldo.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    CHART_OF_ACCOUNTS,
    POSTINGS,
    RATES,
    TURNOVER_MART,
)
from tests.support import JANUARY, account, frame, jan, posting, rows

DOLLAR, EURO = (2, "840"), (3, "978")
FIVE_DAYS = Period(jan(1), jan(5))


def marts(spark, versions, debits, opening_balances):
    """Build accounts, turnover and opening balance DataFrames at a fixed ruble rate of 2."""
    turnover_rows = [
        (day, key, 1, 2, net + 1, 2 * net + 2) for (key, day), net in debits.items()
    ]
    opening_rows = [
        (jan(0), key, amount, amount and 2 * amount)
        for key, amount in opening_balances.items()
    ]
    return (
        frame(spark, ACCOUNTS, versions),
        frame(spark, TURNOVER_MART, turnover_rows),
        frame(spark, BALANCE_MART, opening_rows),
    )


@pytest.mark.parametrize(("rate_in_force", "weekend_rate"), [(False, 1), (True, 60)])
def test_turnover_uses_currency_and_rate_as_of_posting_date(
    spark, rate_in_force, weekend_rate
):
    accounts = [account(1, currency=DOLLAR), account(1, jan(8), jan(8), currency=EURO)]
    rates = [(jan(5), jan(7), 2, 60), (jan(8), jan(8), 3, 70), (jan(9), jan(9), 2, 61)]
    postings = [
        posting(day, debit=1, credit=9, amount=10) for day in (0, 5, 5, 6, 8, 9)
    ]
    tables = map(
        frame, [spark] * 3, (POSTINGS, ACCOUNTS, RATES), (postings, accounts, rates)
    )

    turnover = account_turnover(*tables, JANUARY.days, rate_in_force=rate_in_force)

    assert rows(turnover.drop("rate_date")) == [
        (jan(5), 1, 0, 0, 20, 1200),
        (jan(5), 9, 20, 20, 0, 0),
        (jan(6), 1, 0, 0, 10, 10 * weekend_rate),
        (jan(6), 9, 10, 10, 0, 0),
        (jan(8), 1, 0, 0, 10, 700),
        (jan(8), 9, 10, 10, 0, 0),
        (jan(9), 1, 0, 0, 10, 610),
        (jan(9), 9, 10, 10, 0, 0),
    ]


def test_daily_turnover_is_rounded_once(spark):
    postings = frame(
        spark, POSTINGS, [posting(1, debit=1, credit=1, amount="1e-8")] * 3
    )
    accounts = frame(spark, ACCOUNTS, [account(1, currency=DOLLAR)])
    rates = frame(spark, RATES, [(jan(1), None, 2, "0.5")])

    turnover = account_turnover(postings, accounts, rates)

    assert rows(turnover, "debet_amount_rub") == [(Decimal("2e-8"),)]


@pytest.mark.parametrize(
    ("versions", "expected"),
    [
        ([(1, 9, "А")], [101, 101, 104, 104, 109]),
        ([(-9, 9, "П")], [99, 99, 96, 96, 91]),
        ([(1, 1, "А"), (3, 9, "А")], [101, None, 3, 3, 8]),
        ([(2, 4, "А")], [None, 0, 3, 3, None]),
        ([(1, 9, "А"), (3, 3, "П")], [101, 101, 98, 98, 103]),
        ([(1, 9, "А"), (3, 3, "A")], [101, 101, 0, 0, 5]),
        ([(0, 9, "А"), (1, 1, "п")], [0, 0, 3, 3, 8]),
        ([(4, 2, "А")], [None] * 5),
    ],
    ids="active passive gap late-start nested latin-letter unknown-at-first inverted".split(),
)
def test_balance_rules(spark, versions, expected):
    versions = [account(1, jan(start), jan(end), kind) for start, end, kind in versions]
    debits = {(1, jan(day)): day for day in (1, 3, 5)}

    balances = daily_balances(*marts(spark, versions, debits, {1: 100}), FIVE_DAYS)

    balance_by_day = dict(rows(balances, "on_date", "balance_out"))
    assert [balance_by_day.get(day) for day in FIVE_DAYS.days] == expected


@pytest.mark.parametrize("unknown_is_passive", [False, True])
def test_balances_match_iterative_reference_over_six_months(
    spark, either_join, unknown_is_passive
):
    rng = random.Random(0)
    period, keys = Period(jan(1), jan(180)), range(40)
    versions = [
        account(
            key,
            jan(start),
            jan(start + rng.choice([-1, 0, 20, 90, 400])),
            rng.choice("ААППX"),
        )
        for key in keys
        for start in rng.sample(
            [-30, 1, 2, 62, 63, 64, 180, *range(70, 150, 20)], rng.randrange(6)
        )
    ]
    debits = {
        (rng.choice(keys), rng.choice(period.days)): rng.randint(-9, 9)
        for _ in range(2000)
    }
    opening_balances = {key: rng.choice([None, 1000]) for key in rng.sample(keys, 30)}
    expected = []
    for key in keys:
        balance = opening_balances.get(key) or 0
        for day in period.days:
            effective_versions = [
                v for v in versions if v[2] == key and v[0] <= day <= v[1]
            ]
            sign = effective_versions and {"А": 1, "П": -1}.get(
                max(effective_versions)[4], -unknown_is_passive
            )
            balance = balance + sign * debits.get((key, day), 0) if sign else 0
            expected += [(key, day, balance, 2 * balance)] if effective_versions else []

    inputs = marts(spark, versions, debits, opening_balances)
    balances = daily_balances(*inputs, period, unknown_is_passive=unknown_is_passive)

    assert (
        rows(balances, "account_rk", "on_date", "balance_out", "balance_out_rub")
        == expected
    )
    if not unknown_is_passive:
        closing_balances = compute_closing_balances(*inputs, period).drop(
            "currency_rk", "is_rub"
        )
        assert rows(closing_balances) == [
            (key, *amounts) for key, day, *amounts in expected if day == period.last
        ]


def test_trial_balance_splits_ruble_and_foreign_currency_accounts(spark):
    versions = [
        account(1),
        account(1, jan(9), currency=(1, "643")),
        account(2, currency=DOLLAR),
        account(3, ledger="TMP00", kind="П"),
        account(4, jan(-9), jan(0)),
    ]
    debits = {(1, jan(2)): 5, (2, jan(3)): 7, (4, jan(3)): 50}
    inputs = marts(spark, versions, debits, {1: 100, 2: 10, 4: 999})
    entry = {"chapter": "А", "ledger_account": 10000}
    chart = frame(
        spark, CHART_OF_ACCOUNTS, [entry | {"start_date": jan(n)} for n in (-400, 400)]
    )

    report = build_trial_balance(
        inputs[0], chart, summarize_period(*inputs, JANUARY), JANUARY
    )

    base_columns = [name for name in report.columns[2:] if not name.startswith("r_")]
    assert rows(report, *base_columns) == [
        (None, "TMP00", "П", *[0] * 12),
        ("А", "10000", "А", 200, 20, 220, 12, 16, 28, 2, 2, 4, 210, 34, 244),
    ]
    assert all(row[5::2] == row[6::2] for row in rows(report))


def test_misstated_accounts_reconcile_report_with_marts(spark):
    versions = [account(1), account(2), account(2, jan(9), ledger="20000")]
    inputs = marts(spark, versions, {}, {1: 1, 2: 10, 3: 100})
    period_summary = summarize_period(*inputs, JANUARY)
    report_args = (
        inputs[0],
        frame(spark, CHART_OF_ACCOUNTS, []),
        period_summary,
        JANUARY,
    )

    misstated = find_misstated_accounts(*report_args).select(
        "times_counted", "balance_in_excess"
    )

    assert rows(misstated) == [(0, -200), (2, 20)]
    assert rows(
        build_trial_balance(*report_args).groupBy().sum("balance_in_total")
    ) == [(222 - 200 + 20,)]
