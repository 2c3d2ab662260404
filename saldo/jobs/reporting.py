"""Build the trial balance from the stored daily marts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from saldo.jobs.daily_marts import read_days
from saldo.operators import union_all
from saldo.operators.adjust import get_first_rows
from saldo.operators.keys import find_duplicate_keys
from saldo.operators.validity import collect_distinct_days
from saldo.periods import ONE_DAY, Period
from saldo.plans.trial_balance import compute_account_figures, build_trial_balance
from saldo.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    CHART_OF_ACCOUNTS,
    FILING_KEY,
    FILING_ORDER,
    REPORT_TOTALS,
    TRIAL_BALANCE,
    TURNOVER_MART,
)
from saldo.session import run_concurrently
from saldo.sources.warehouse import Warehouse

PREVIEW_ROWS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSummary:
    """Summary of the built reports, for review before filing.

    ``repeated_keys`` holds filing keys duplicated within a period because the chart of accounts
    lists their ledger account under two chapters. Their number is bounded by the chart's size.
    """

    periods: list[Period]
    row_count: int
    preview: list[Row]
    repeated_keys: list[Row]


def read_report(warehouse: Warehouse, *periods: Period) -> DataFrame:
    """Read the trial balance for ``periods``, raising ``LookupError`` if any were never built."""
    partitions = [(period.first, period.last) for period in periods]
    if missing := warehouse.missing_partitions(TRIAL_BALANCE, partitions):
        raise LookupError(
            f"the trial balance of {Period(*missing[0])} has not been built"
        )
    return warehouse.read_partitions(TRIAL_BALANCE, partitions)


def build_reports(warehouse: Warehouse, report_dates: Sequence[date]) -> ReportSummary:
    """Write the trial balance for each report date, overwriting only those periods' partitions."""
    periods = [Period.reported_on(day) for day in sorted(set(report_dates))]
    with warehouse.step(TRIAL_BALANCE.name, " ".join(map(str, periods))) as run:
        reports = union_all(
            _build_report_from_marts(warehouse, period) for period in periods
        )
        partitions = [(period.first, period.last) for period in periods]
        run.rows_processed = warehouse.replace_partitions(
            TRIAL_BALANCE, reports, partitions
        )

        written = read_report(warehouse, *periods)
        preview_rows, duplicates = run_concurrently(
            warehouse.spark,
            preview(written).collect,
            find_duplicate_keys(written, FILING_KEY).collect,
        )
        if duplicates:
            keys = sorted(
                {f"{row.ledger_account} {row.characteristic}" for row in duplicates}
            )
            run.warn(f"under several chapters: {', '.join(keys)}")
    for row in preview_rows:
        log.info("  %s", " ".join(map(str, row)))
    return ReportSummary(periods, run.rows_processed, preview_rows, duplicates)


def refresh_reports(warehouse: Warehouse, since: date) -> None:
    """Rebuild every existing report period affected by mart changes on or after ``since``."""
    end_dates = collect_distinct_days(warehouse.read(TRIAL_BALANCE), "to_date")
    if report_dates := [end + ONE_DAY for end in end_dates if end >= since]:
        build_reports(warehouse, report_dates)


def preview(report: DataFrame) -> DataFrame:
    """Return the keys and totals of the report's first rows in filing order."""
    return get_first_rows(
        report.select(*TRIAL_BALANCE.key, *REPORT_TOTALS), FILING_ORDER, PREVIEW_ROWS
    )


def _build_report_from_marts(warehouse: Warehouse, period: Period) -> DataFrame:
    turnover = read_days(warehouse, TURNOVER_MART, period.days)
    balances = read_days(warehouse, BALANCE_MART, [period.eve, period.last])
    accounts = warehouse.read(ACCOUNTS)
    chart = warehouse.read(CHART_OF_ACCOUNTS)
    return build_trial_balance(
        accounts, chart, compute_account_figures(turnover, balances, period), period
    )
