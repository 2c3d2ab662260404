"""Tests for each query's business logic on a small synthetic dataset with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from saldo import schemas
from saldo.periods import Period
from saldo.queries import catalogue
from saldo.sources.warehouse import Warehouse
from tests.support import (
    FAR_FUTURE_DATE,
    account,
    as_multiset,
    delivered,
    populate_warehouse,
    jan,
)

D1, D2, D3, D4 = map(jan, range(1, 5))
FOUR_DAYS = {"period": Period(D1, D4)}
DOLLAR = (2, "840")

# Account 1 is an asset account with no effective version on Jan 3; 2 is a USD liability account;
# 3 has an unknown type until it becomes an asset account on Jan 2; 9 is not in the accounts table.
# Opening balance (Dec 31) | closing balances (Jan 1-4):
#   1: 100 | 100, -20, none, -6     2: 10 | 10, 8, 8, 8 (rubles 500 | 500, 380, ...)
#   3:   7 | 0, 0, 0, 6
TABLES = {
    schemas.ACCOUNTS: [
        account(1, last=D2),
        account(1, first=D4),
        account(2, kind="П", ledger="20000", currency=DOLLAR),
        account(3, kind="?", last=D3),
        account(3, first=D2),
        account(4, first=jan(40), last=jan(39)),
    ],
    schemas.SOURCE_BALANCES: [
        (jan(0), 1, 1, 100),
        (jan(0), 2, 2, 10),
        (jan(0), 3, 1, 7),
    ],
    schemas.BALANCE_EXTRACT: [
        (D4, 1, None, -6),
        (D4, 2, 1, 8),
        (D3, 3, 1, 6),
        (D4, 9, 1, 1),
    ],
    schemas.RATES: [
        (jan(0), D1, 2, 50),
        (D2, D3, 2, 60),
        (D4, FAR_FUTURE_DATE, 2, None),
    ],
    schemas.POSTINGS: [
        (D2, 1, 2, 120, 2),
        (D4, 1, 3, 3, 3, datetime(2018, 1, 4, 9)),
        (D4, 1, 3, 3, 3, datetime(2018, 1, 4, 9, 1, 30, 900_000)),
        (D4, 9, 2, 5, None),
    ],
    schemas.CHART_OF_ACCOUNTS: [
        dict(
            chapter="А",
            section_number=n,
            ledger1_account=100,
            ledger_account=10000,
            start_date=d,
        )
        for n, d in ((5, jan(-9)), (1, jan(-1)))
    ],
    schemas.CLIENTS: [
        (1, D1, D1, "x", None, "old"),
        (1, D1, None, "x", None, "open"),
        (1, D3, D3, "x", None, "brief"),
        (2, None, None),
    ],
    schemas.DEALS: [
        (1, None, None, 10, 1, 1, 70, None, None, 5, None, D1, None),
        (1, None, None, 15, 1, 1, 70, None, None, 5, None, D3, D3),
        (2, None, None, 20, 2, None, 70, None, None, 6, None, D1, None),
        (3, None, None, None, 3, None, None, None, None, None, None, D4, None),
    ],
    schemas.PRODUCTS: [(5, "Car", D1, None)],
    schemas.HOLIDAYS: [(1, "FULL", D2, FAR_FUTURE_DATE, D3, None, None, D1, D2)] * 2,
    schemas.CLIENT_ACCOUNTS: [(1, 7, "011"), (1, 7, "011")],
    schemas.DAILY_SUMS: [(1, D1, 0, 10), (1, D3, 12, 20), (8, D1, 1, None)],
    schemas.DELIVERY_LINES: [
        *delivered(
            1,
            schemas.DEAL_FEED,
            "deal_rk;effective_from_date;deal_sum",
            "1;2018-01-01;1 000,5",
            "1;01.01.2018;2",
            "2;02.01.2018;",
        ),
        *delivered(
            2,
            schemas.SOURCE_BALANCE_FEED,
            '\N{BYTE ORDER MARK}ON_DATE," balance_out ",Extra',
            '31.02.2018,"1.204,50",x',
            "  ",
            ",3,x",
        ),
    ],
}
_MISSING_DEAL_COLUMNS = sorted(
    schemas.DEALS.columns.keys() - {*schemas.DEALS.key, "deal_sum"}
)
_NULL_HOLIDAY_FIELDS = (None,) * 6

EXAMPLES = {
    "delivery_header_drift": [
        (1, "deal_info.csv", ";", False, 3, 3, _MISSING_DEAL_COLUMNS, []),
        (
            2,
            "ft_balance_f.csv",
            ",",
            True,
            3,
            2,
            ["account_rk", "currency_rk"],
            ["extra"],
        ),
    ],
    "delivery_date_profile": [
        (1, "deal_info.csv", "effective_from_date", 1, 2, 0, 0, D1, D2),
        (2, "ft_balance_f.csv", "on_date", 0, 0, 1, 1, None, None),
    ],
    "delivery_control_totals": [
        (1, "deal_info.csv", "deal_sum", 2, 1, 0, 1002.5, 2, 1000.5),
        (2, "ft_balance_f.csv", "balance_out", 1, 0, 1, 3, 3, 3),
    ],
    "delivery_conflicts": [("rd_deal_info", "1 2018-01-01", 2, ["deal_sum"], 1, 3)],
    "key_violations": [
        ("dm_client", 1, D1, 2, False),
        ("dm_client", 2, None, 1, True),
        ("rd_loan_holiday", 1, D1, 2, False),
        ("rd_account", 1, None, 2, False),
    ],
    "orphan_references": [
        ("ft_posting_f", "credit_account_rk", 9, 1),
        ("rd_account_balance", "account_rk", 8, 1),
        ("rd_deal_info", "client_rk", 3, 1),
        ("rd_deal_info", "product_rk", 6, 1),
    ],
    "posting_rub_amounts": [
        (D2, 1, 2, 120, 2, 1, 2, 1, 60, 120, 120),
        *[(D4, 1, 3, 3, 3, 1, 1, 1, 1, 3, 3)] * 2,
        (D4, 9, 2, 5, None, None, 2, 1, 1, 5, None),
    ],
    "ledger_correspondence": [
        ("20000", "10000", 1, 120, 120),
        ("10000", "10000", 2, 6, 6),
        ("20000", None, 1, 0, 5),
    ],
    "top_accounts_by_turnover": [
        ("10000", 1, 1, 126, 132),
        ("10000", 2, 3, 6, 132),
        ("20000", 1, 2, 120, 120),
    ],
    "daily_trial_balance": [
        (D1, "10000", "А", 1, 0, 0, 100),
        (D1, "10000", "?", 1, 0, 0, 0),
        (D2, "10000", "А", 2, 0, 120, -20),
        (D3, "10000", "А", 1, 0, 0, 0),
        (D4, "10000", "А", 2, 6, 6, 0),
        (D1, "20000", "П", 1, 0, 0, 500),
        (D2, "20000", "П", 1, 120, 0, 380),
        *[(day, "20000", "П", 1, 0, 0, 380) for day in (D3, D4)],
    ],
    "average_daily_balance": [
        (1, 3, 74 / 3, -20, 100, D1),
        (2, 4, 410, 380, 500, D1),
        (3, 4, 1.5, 0, 6, D4),
    ],
    "negative_balance_spells": [(1, D2, D2, 1, -20), (1, D4, D4, 1, -6)],
    "currency_revaluation": [(2, 2, 8, 380, 60, 480, 100)],
    "balance_unknown_type_impact": [
        (D1, 3, "?", 0, 0, 7, 7),
        *[(day, 3, "А", 0, 0, 7, 7) for day in (D2, D3)],
        (D4, 3, "А", 6, 6, 13, 13),
    ],
    "balance_source_reconciliation": [
        (1, 1, None, -6, -6, 0, "matched"),
        (2, 2, 1, 8, 8, None, "currency_differs"),
        (3, 1, None, 6, None, None, "mart_only"),
        (9, None, 1, None, 1, None, "source_only"),
    ],
    "daily_currency_position": [
        *[
            (jan(n), 1, None, b, 0, b, 1, None, b)
            for n, b in enumerate((100, -20, 0, 0), 1)
        ],
        (D1, 2, None, 0, 10, -10, 50, jan(0), -500),
        *[(day, 2, None, 0, 8, -8, 60, D2, -480) for day in (D2, D3)],
        (D4, 2, None, 0, 8, -8, 1, None, -8),
    ],
    "f101_equation_check": [
        ("А", "10000", "А", 107, -120, 0, 13, "unbalanced"),
        ("А", "10000", "?", 7, None, 6, None, "unknown_type"),
        (None, "20000", "П", 500, -120, 380, 0, "balanced"),
    ],
    "f101_hierarchy_totals": [
        (level, *hierarchy_path[:depth], *[None] * (3 - depth), *totals)
        for depth, level in enumerate(("bank", "chapter", "section", "group"))
        for hierarchy_path, totals in [
            (("А", 1, 100), ("А", 107, 6, 126, 0)),
            (("А", 1, 100), ("?", 7, 6, 0, 6)),
            ((None, None, None), ("П", 500, 120, 0, 380)),
        ]
    ],
    "double_entry_check": [(D4, 9, 2, 5, None, "null_amount")],
    "repeated_postings": [(D4, 1, 3, 3, 3, 2, 2, 90)],
    "missing_rate_exposure": [
        (D4, None, "no_account", 1, 1, 5, 0),
        (D4, 2, "null_rate", 1, 1, 0, 0),
    ],
    "account_version_conflicts": [
        (1, D4, "gap", D3, D3),
        (3, D2, "overlap", D2, D3),
        (4, jan(40), "inverted", None, None),
    ],
    "client_history_repair": [(1, D1, None, D2, "overlap"), (1, D3, D3, D3, "last")],
    "balance_calendar_fill": [
        (1, D1, 0, 10, D1, False),
        (1, D2, 10, 10, D1, True),
        (1, D3, 12, 20, D3, False),
        (8, D1, 1, None, D1, False),
    ],
    "balance_correct_out_sum": [(1, D1, 0, 10, 12, D3)],
    "department_daily_position": [
        (D1, 7, "011", 1, 0, 0, 10, 0),
        (D3, 7, "011", 1, 1, 10, 20, -2),
    ],
    "loan_match_coverage": [
        (D1, 2, 1, 1, 0, 1, 0, 3),
        (D3, 1, 0, 0, 1, 0, 1, 1),
        (D4, 1, 0, 0, 0, 0, 0, 1),
    ],
    "loan_mart_missing_dates": [
        (D2, 0, 1, "restored"),
        (D3, 1, 0, "lost"),
        (D4, 1, 0, "lost"),
    ],
    "loan_holiday_mart_asof": [
        *[(1, D1, None, 1, 10, 5, "Car", D1, D1, "FULL", D2, FAR_FUTURE_DATE, D3, None)]
        * 2,
        (1, D3, D3, 1, 15, 5, "Car", D1, *_NULL_HOLIDAY_FIELDS),
        (2, D1, None, 2, 20, 6, None, None, *_NULL_HOLIDAY_FIELDS),
        (3, D4, None, 3, None, None, None, None, *_NULL_HOLIDAY_FIELDS),
    ],
    "deal_client_asof": [
        (1, D1, 1, 10, D1, None, "open"),
        (1, D3, 1, 15, D3, D3, "brief"),
        (2, D1, 2, 20, None, None, None),
        (3, D4, 3, None, None, None, None),
    ],
    "daily_holiday_exposure": [(D2, 5, 1, 1, 10), (D3, 5, 1, 1, 15)],
    "related_borrower_groups": [(1, 1, 2, 35), (2, 1, 2, 35), (3, 3, 1, 0)],
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("examples"))
    populate_warehouse(warehouse, TABLES)

    def run_query(name):
        query = catalogue()[name]
        options = FOUR_DAYS if "period" in query.__annotations__ else {}
        return query(spark, warehouse.root, **options).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(answers, name):
    assert as_multiset(answers[name].result()) == as_multiset(EXAMPLES[name])
