"""Reconcile carried-forward balances against the source system's balances for the same day."""

from __future__ import annotations

from datetime import date

from saldo.functions.money import MONEY_TYPE, TOTAL_TYPE
from saldo.jobs.daily_marts import read_days
from saldo.plans.ledger_checks import reconciled_balances
from saldo.schemas import ACCOUNTS, BALANCE_EXTRACT, BALANCE_MART, Table
from saldo.sources.warehouse import Warehouse

RECONCILIATION = Table(
    "dq_balance_reconciliation",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "currency_rk": "bigint",
        "source_currency_rk": "bigint",
        "carried_balance": MONEY_TYPE,
        "source_balance": MONEY_TYPE,
        "difference": TOTAL_TYPE,
        "status": "string",
    },
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
    starts_empty=True,
)


def reconcile_balances(warehouse: Warehouse, day: date) -> dict[str, int]:
    """Write the balance reconciliation for one day and return the account count per status."""
    with warehouse.step(RECONCILIATION.name, day) as run:
        mart_balances = read_days(warehouse, BALANCE_MART, [day])
        extract = warehouse.read(BALANCE_EXTRACT)
        accounts = warehouse.read(ACCOUNTS)
        reconciled = reconciled_balances(mart_balances, extract, accounts, day)
        run.rows_processed = warehouse.replace_partitions(
            RECONCILIATION, reconciled, [day]
        )
        written = warehouse.read_partitions(RECONCILIATION, [day])
        run.details = dict(written.groupBy("status").count().collect())
    return run.details
