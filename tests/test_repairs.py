"""Tests for client deduplication, balance continuity repair and the loan holiday mart restore."""

import json

import pytest

from saldo.jobs import continuity_repair, loan_mart
from saldo.jobs.client_cleanup import CleanupResult, deduplicate_clients
from saldo.periods import Period
from saldo.schemas import (
    CLIENT_ACCOUNTS,
    CLIENT_BALANCE_MART,
    CLIENTS,
    CURRENCY_DICTIONARY_FEED,
    DAILY_SUMS,
    DEAL_FEED,
    DEALS,
    DELIVERY_LINES,
    HOLIDAYS,
    LOAN_HOLIDAY_MART,
    OPEN_END_DATE,
    PRODUCTS,
)
from saldo.sources.warehouse import Warehouse
from tests.support import (
    FAR_FUTURE_DATE,
    JANUARY,
    delivered,
    populate_warehouse,
    jan,
    rows,
)

SUMS = [
    (1, jan(1), 5, 10),
    (1, jan(4), 11, None),
    (1, jan(4), 11, None),
    (1, jan(5), 20, 30),
    (1, jan(6), None, 40),
    (2, jan(1), 1, 2),
    (3, jan(1), 1, 2),
]
DAILY_SUM_ACCOUNTS = [(1, 7, "011"), (2, 7, "11"), (4, 7, "011")]


def test_client_deduplication_keeps_latest_end_date_treating_null_as_latest(warehouse):
    clients = [
        (1, jan(1), FAR_FUTURE_DATE, "dated"),
        (1, jan(1), None, "open"),
        (1, None, jan(1), "earlier"),
        (1, None, jan(2), "later"),
        (1, None, jan(2), "later"),
        (2, jan(1), jan(1), " alone "),
    ]
    populate_warehouse(warehouse, {CLIENTS: clients})

    assert deduplicate_clients(warehouse) == CleanupResult(2, 3, 3, null_keys=1)
    assert deduplicate_clients(warehouse) == CleanupResult(0, 3, 0, null_keys=1)
    assert rows(warehouse.read(CLIENTS), "client_name") == [
        (" alone ",),
        ("later",),
        ("open",),
    ]


def test_continuity_repair_uses_previous_closing_balance_and_is_idempotent(warehouse):
    header = "currency_cd,currency_name,effective_from_date"
    currency_lines = delivered(
        1, CURRENCY_DICTIONARY_FEED, header, "011,XYZ,2000-01-01"
    )
    populate_warehouse(
        warehouse,
        {
            DAILY_SUMS: SUMS,
            CLIENT_ACCOUNTS: DAILY_SUM_ACCOUNTS,
            DELIVERY_LINES: currency_lines,
        },
    )

    continuity_repair.repair_continuity(warehouse)
    assert rows(warehouse.read(continuity_repair.CANDIDATE_CORRECTIONS)) == [
        (1, jan(1), "account_out_sum", 10, 11),
        (1, jan(4), "account_in_sum", 11, 10),
    ]
    continuity_repair.repair_continuity(warehouse)

    assert rows(warehouse.read(CLIENT_BALANCE_MART)) == [
        (1, "XYZ", 7, jan(1), 5, 10),
        (1, "XYZ", 7, jan(4), 10, None),
        (1, "XYZ", 7, jan(5), 20, 30),
        (1, "XYZ", 7, jan(6), None, 40),
        (2, "-1", 7, jan(1), 1, 2),
    ]
    assert rows(continuity_repair.read_repair_history(warehouse).drop("end_time")) == [
        (0, 0, 0, 0, 5, 2, jan(1), jan(6)),
        (1, 1, 1, 0, 5, 2, jan(1), jan(6)),
    ]


def test_mart_is_not_published_when_continuity_check_fails(warehouse):
    populate_warehouse(
        warehouse, {DAILY_SUMS: SUMS, CLIENT_ACCOUNTS: DAILY_SUM_ACCOUNTS}
    )

    with pytest.raises(continuity_repair.ContinuityCheckError):
        continuity_repair.rebuild_mart(warehouse)

    assert rows(warehouse.read(CLIENT_BALANCE_MART)) == []


def test_restore_fully_reloads_deals_and_reports_missing_dates(warehouse):
    header = "deal_rk;product_rk;effective_from_date"
    deal_lines = delivered(
        1, DEAL_FEED, header, "2;0;02.01.2018", "2;7;2018-01-02", "3;7;03.01.2018"
    )
    holiday = {
        "deal_rk": 2,
        "effective_from_date": jan(2),
        "loan_holiday_type_cd": "FULL",
    }
    populate_warehouse(
        warehouse,
        {
            DEALS: [{"deal_rk": 1, "effective_from_date": jan(1)}],
            HOLIDAYS: [holiday, holiday, holiday | {"deal_rk": 3}],
            PRODUCTS: [(7, "Mortgage", jan(2), FAR_FUTURE_DATE)],
            DELIVERY_LINES: deal_lines,
        },
    )
    assert loan_mart.preview_reload(warehouse) == {
        "old_rows": 1,
        "new_rows": 2,
        "difference": 1,
    }

    result = loan_mart.restore_mart(warehouse, JANUARY)

    profiles = (
        result.before[LOAN_HOLIDAY_MART.name],
        result.after[LOAN_HOLIDAY_MART.name],
    )
    assert [(p.row_count, p.missing_dates) for p in profiles] == [(1, 30), (3, 29)]
    columns = "deal_rk", "effective_to_date", "product_name", "loan_holiday_type_cd"
    assert rows(warehouse.read(LOAN_HOLIDAY_MART), *columns) == [
        (2, OPEN_END_DATE, "Mortgage", "FULL"),
        (2, OPEN_END_DATE, "Mortgage", "FULL"),
        (3, OPEN_END_DATE, None, None),
    ]


def test_restore_logs_before_and_after_profiles_of_sample_mart(spark, sample_tables):
    warehouse = Warehouse.scratch(spark, sample_tables())
    loan_mart.restore_mart(warehouse, Period.year(2023))

    details = (
        warehouse.audit.read()
        .filter("table_name = 'loan_holiday_restore'")
        .first()
        .details
    )

    profiles = [
        json.loads(details[f"{phase} {LOAN_HOLIDAY_MART.name}"])
        for phase in ("before", "after")
    ]
    assert [(p["row_count"], p["missing_dates"]) for p in profiles] == [
        (1794, 200),
        (1852, 195),
    ]


def test_reload_preview_shows_no_change_without_accepted_files(warehouse):
    populate_warehouse(
        warehouse, {DEALS: [{"deal_rk": 1, "effective_from_date": jan(1)}]}
    )
    assert loan_mart.preview_reload(warehouse) == {
        "old_rows": 1,
        "new_rows": 1,
        "difference": 0,
    }
