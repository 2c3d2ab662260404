"""Restate existing marts after their inputs change, and report the differences.

A change is propagated to all later balances, and every affected report is rebuilt.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import all_of
from saldo.functions.money import TOTAL_TYPE
from saldo.jobs.daily_marts import DailyMartsRun, read_days
from saldo.jobs.loads import load_feed, read_merge_actions
from saldo.jobs.reporting import read_report, refresh_reports
from saldo.operators.diff import diff_cells, join_old_and_new
from saldo.operators.validity import collect_distinct_days
from saldo.periods import Period
from saldo.plans.balances import BALANCE_COLUMNS
from saldo.plans.turnover import posting_sides
from saldo.schemas import (
    BALANCE_MART,
    POSTINGS,
    RATE_FEED,
    RATES,
    REPORT_ROW_KEY,
    REPORT_TOTALS,
)
from saldo.scratch import materialize
from saldo.sources.warehouse import Warehouse


def loaded_before(cutoff: datetime) -> Column:
    """Return a time-zone-naive ``loaded_at < cutoff`` predicate, null if ``loaded_at`` is null."""
    return F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def known_at(cutoff: datetime) -> Column:
    """Return a predicate for postings loaded before the cutoff or with a null ``loaded_at``."""
    return loaded_before(cutoff) | F.isnull("loaded_at")


def apply_late_postings(
    warehouse: Warehouse, period: Period, closed_at: datetime
) -> DataFrame:
    """Restate a period for postings loaded since it closed, and return the changed balances.

    Only accounts with late-arriving postings are recomputed and compared.
    """
    late_postings = warehouse.read(POSTINGS).filter(
        ~known_at(closed_at) & period.covers("oper_date")
    )
    account_days = materialize(
        posting_sides(late_postings).select("oper_date", "account_rk").distinct()
    )
    days = collect_distinct_days(account_days, "oper_date")
    accounts = materialize(account_days.select("account_rk").distinct())
    affected_days = Period(days[0], period.last).days if days else []

    def read_balances(prefix: str) -> DataFrame:
        prefixed_columns = [
            F.col(name).alias(f"{prefix}_{name}") for name in BALANCE_COLUMNS
        ]
        balances = read_days(warehouse, BALANCE_MART, affected_days).join(
            accounts, "account_rk", "left_semi"
        )
        return balances.select(*BALANCE_MART.key, *prefixed_columns)

    old_balances = read_balances("old")
    DailyMartsRun(warehouse, accounts=accounts).restate(days)
    if days:
        refresh_reports(warehouse, since=days[0])
    return (
        old_balances.join(read_balances("new"), list(BALANCE_MART.key), "full")
        .filter(
            ~all_of(
                F.equal_null(f"old_{name}", f"new_{name}") for name in BALANCE_COLUMNS
            )
        )
        .select(
            *BALANCE_MART.key,
            *[f"{v}_{name}" for name in BALANCE_COLUMNS for v in ("old", "new")],
        )
    )


def apply_rate_corrections(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Load the rate feed, restate the marts and return the report totals that changed.

    Every existing mart day covered by a delivered rate is restated, in any month, even if the rate
    is unchanged. This lets the next run recover from a failure after the load.
    """
    period = Period.reported_on(report_date)
    old_report = read_report(warehouse, period)

    load_feed(warehouse, RATE_FEED)
    delivered_rates = read_merge_actions(warehouse, RATES).filter("lines_applied > 0")
    start_dates = collect_distinct_days(delivered_rates, "data_actual_date")
    if first_restated := DailyMartsRun(warehouse).restate_rates(start_dates):
        refresh_reports(warehouse, since=first_restated)

    reports = join_old_and_new(
        old_report, read_report(warehouse, period), REPORT_ROW_KEY
    )
    difference = F.col("new_value") - F.col("old_value")
    return diff_cells(reports, REPORT_TOTALS).withColumn(
        "difference", difference.cast(TOTAL_TYPE)
    )
