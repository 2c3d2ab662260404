"""Tables updated from a stream of postings. Accounts, rates and balances are static inputs."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import TOTAL_TYPE, total_sum
from saldo.operators.validity import collect_distinct_days
from saldo.periods import Period
from saldo.plans.balances import (
    BALANCE_COLUMNS,
    compute_closing_balances,
    compute_opening_balances,
)
from saldo.plans.turnover import convert_turnover, aggregate_daily_amounts
from saldo.schemas import ACCOUNTS, POSTINGS, RATES, SOURCE_BALANCES, TURNOVER_MART
from saldo.sources.audit import AuditRecord
from saldo.sources.warehouse import Warehouse
from saldo.streaming.live_table import LiveTable

_AMOUNTS = ("credit_amount", "debet_amount")
_COUNTS = ("posting_count", "late_count", "prior_month_count")


class LiveTurnover(LiveTable):
    """Daily turnover per account.

    Each batch appends its sums in the account's currency. Currency conversion runs after the sums
    are merged, so each daily total is rounded once, however its postings were split across batches.
    """

    name = "live_account_turnover"
    source = POSTINGS
    change_columns = {
        "on_date": "date",
        "account_rk": "bigint",
        **dict.fromkeys(_AMOUNTS, TOTAL_TYPE),
    }

    def read(self) -> DataFrame:
        """Return the turnover as of the last committed batch."""
        changes, accounts, rates = map(
            self.warehouse.read, (self.changes, ACCOUNTS, RATES)
        )
        days = collect_distinct_days(changes, "on_date")
        return convert_turnover(self._fold(changes), accounts, rates, days)

    def _changes_in(
        self, batch: DataFrame, batch_id: int, audit_record: AuditRecord
    ) -> DataFrame:
        return aggregate_daily_amounts(batch)

    def _fold(self, changes: DataFrame) -> DataFrame:
        sums = [total_sum(name).alias(name) for name in _AMOUNTS]
        return changes.groupBy(*TURNOVER_MART.key).agg(*sums)


class LiveClosingBalances(LiveTurnover):
    """Each account's balance on a period's last day: its opening balance plus the live turnover."""

    def __init__(self, warehouse: Warehouse, period: Period) -> None:
        super().__init__(warehouse)
        self.name = f"live_closing_balance_{period.first:%Y%m%d}_{period.last:%Y%m%d}"
        self._period = period

    @classmethod
    def started_in(cls, warehouse: Warehouse) -> list[LiveClosingBalances]:
        """Return an instance for each period that a stream has written to the warehouse."""
        matches = re.findall(
            r"live_closing_balance_(\d+)_(\d+)", " ".join(warehouse.table_names())
        )
        return [
            cls(warehouse, Period(*map(date.fromisoformat, bounds)))
            for bounds in matches
        ]

    def read(self) -> DataFrame:
        """Return the closing balances as of the last committed batch.

        Before the first batch, the balances are computed without any postings.
        """
        period, read = self._period, self.warehouse.read
        opening = compute_opening_balances(
            read(SOURCE_BALANCES), read(RATES), period.eve
        )
        closing = compute_closing_balances(
            read(ACCOUNTS), super().read(), opening, period
        )
        return closing.select("account_rk", *BALANCE_COLUMNS)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(self._period.covers("oper_date"))


class HourlyLoads(LiveTable):
    """Posting counts per load hour, including how many were booked for an earlier day or month."""

    name = "live_hourly_loads"
    source = POSTINGS
    change_columns = {
        "load_date": "date",
        "load_hour": "int",
        **dict.fromkeys(_COUNTS, "bigint"),
        "oldest_oper_date": "date",
    }

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("loaded_at IS NOT NULL").selectExpr(
            "date(loaded_at) AS load_date",
            "hour(loaded_at) AS load_hour",
            "1 AS posting_count",
            "int(oper_date < load_date) AS late_count",
            "int(oper_date < trunc(load_date, 'month')) AS prior_month_count",
            "oper_date AS oldest_oper_date",
        )

    def _changes_in(
        self, batch: DataFrame, batch_id: int, audit_record: AuditRecord
    ) -> DataFrame:
        return self._fold(batch)

    def _fold(self, changes: DataFrame) -> DataFrame:
        counts = [F.sum(name).alias(name) for name in _COUNTS]
        min_oper_date = F.min("oldest_oper_date").alias("oldest_oper_date")
        return changes.groupBy("load_date", "load_hour").agg(*counts, min_oper_date)
