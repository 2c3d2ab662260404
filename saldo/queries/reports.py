"""Queries that build, validate, restate, export and import the trial balance (form 101)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.jobs import report_exchange
from saldo.jobs.daily_marts import DailyMartsRun
from saldo.jobs.month_end import close_month
from saldo.jobs.reporting import build_reports, preview
from saldo.jobs.restatements import apply_rate_corrections
from saldo.periods import Period
from saldo.plans.balances import summarize_period
from saldo.plans.trial_balance import (
    map_accounts_to_report_rows,
    check_balance_equation,
    compute_hierarchy_totals,
    find_misstated_accounts,
    build_trial_balance,
)
from saldo.queries.defaults import REPORT_DATE
from saldo.queries.inputs import load_balance_inputs
from saldo.schemas import ACCOUNTS, CHART_OF_ACCOUNTS, TRIAL_BALANCE, TRIAL_BALANCE_FEED
from saldo.sources.report_files import Dialect
from saldo.sources.text_files import read_small_file
from saldo.sources.warehouse import Warehouse, read_table, read_tables

_BACKFILL_DATES = (REPORT_DATE, date(2018, 2, 4), date(2018, 3, 1))
_EDITED_ROW_COUNT = 3


def f101_report(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Write the daily marts and build the monthly trial balance from them."""
    return _build_reports_from_marts(spark, tables, [report_date]).read(TRIAL_BALANCE)


def f101_backfill(
    spark: SparkSession, tables: str, report_dates: Sequence[date] = _BACKFILL_DATES
) -> DataFrame:
    """Backfill the trial balance table, writing one partition per report date."""
    return _build_reports_from_marts(spark, tables, report_dates).read(TRIAL_BALANCE)


def month_end_close(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Run the month-end close, from file ingestion to trial balance export."""
    warehouse = Warehouse.scratch(spark, tables)
    close_month(
        warehouse, report_date, f"{warehouse.root}/{TRIAL_BALANCE_FEED.file_name}"
    )
    return warehouse.read(TRIAL_BALANCE)


def next_month_close(
    spark: SparkSession, tables: str, report_date: date = date(2018, 3, 1)
) -> DataFrame:
    """Close a month, carrying forward the previous month's balances, and return both reports."""
    warehouse = _build_reports_from_marts(
        spark, tables, [Period.reported_on(report_date).first]
    )
    path = f"{warehouse.root}/{TRIAL_BALANCE_FEED.file_name}"
    close_month(warehouse, report_date, path, carry_forward=True)
    return warehouse.read(TRIAL_BALANCE)


def rate_correction_restatement(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Load corrected exchange rates, restate the month and return the changed report totals."""
    return apply_rate_corrections(
        _build_reports_from_marts(spark, tables, [report_date]), report_date
    )


def report_account_scope(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Map accounts to report rows, exposing unmatched ledger accounts and double counting."""
    accounts, chart = read_tables(spark, tables, ACCOUNTS, CHART_OF_ACCOUNTS)
    return map_accounts_to_report_rows(accounts, chart, Period.reported_on(report_date))


def f101_preview(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the keys and totals of the report's first ten rows for review before filing."""
    return preview(_compute_report(spark, tables, report_date))


def f101_misstated_accounts(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find omitted or double-counted accounts that make report totals differ from mart totals."""
    period = Period.reported_on(report_date)
    summary = summarize_period(*load_balance_inputs(spark, tables, period), period)
    accounts, chart = read_tables(spark, tables, ACCOUNTS, CHART_OF_ACCOUNTS)
    return find_misstated_accounts(accounts, chart, summary, period)


def f101_equation_check(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Check that each report row's opening balance and turnover reconcile to its closing balance."""
    return check_balance_equation(_compute_report(spark, tables, report_date))


def f101_hierarchy_totals(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Roll up the report by chart-of-accounts group, section and chapter, with a grand total."""
    chart = read_table(spark, tables, CHART_OF_ACCOUNTS)
    return compute_hierarchy_totals(_compute_report(spark, tables, report_date), chart)


def f101_export(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the report as a single sorted, semicolon-delimited file and read its records back."""
    warehouse = _build_report_from_details(spark, tables, report_date)
    path = f"{warehouse.root}/{TRIAL_BALANCE_FEED.file_name}"
    report_exchange.export_report(warehouse, path)
    return read_small_file(spark, path).drop("file_path")


def f101_import(spark: SparkSession, tables: str) -> DataFrame:
    """Import the delivered, manually edited report files as typed copies of the report."""
    warehouse = Warehouse.scratch(spark, tables)
    report_exchange.import_delivered_reports(warehouse)
    return warehouse.read(report_exchange.IMPORTED_REPORTS)


def f101_edit_reimport_diff(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the report, scale two measures in its first rows, reimport it and return the diff."""
    warehouse = _build_report_from_details(spark, tables, report_date)
    edits = {
        "balance_out_rub": F.col("balance_out_rub") * Decimal("1.1"),
        "turn_deb_total": F.col("turn_deb_total") * Decimal("0.9"),
    }
    report_exchange.adjust_report_via_file(
        warehouse, warehouse.root, edits, _EDITED_ROW_COUNT
    )
    return report_exchange.compare_with_copy(warehouse)


def f101_adjusted_copy(
    spark: SparkSession, tables: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Copy the report via a spreadsheet CSV, adding 1000 to its first rows' ``balance_out_rub``."""
    warehouse = _build_report_from_details(spark, tables, report_date)
    edits = {"balance_out_rub": F.col("balance_out_rub") + 1000}
    csv_dialect = Dialect(separator=",", byte_order_mark=True)
    report_exchange.adjust_report_via_file(
        warehouse, warehouse.root, edits, _EDITED_ROW_COUNT, csv_dialect
    )
    return warehouse.read(report_exchange.REPORT_COPY)


def _build_reports_from_marts(
    spark: SparkSession, tables: str, report_dates: Sequence[date]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, tables)
    days = [
        day
        for report_date in report_dates
        for day in Period.reported_on(report_date).days
    ]
    DailyMartsRun(warehouse).build(Period.spanning(days))
    build_reports(warehouse, report_dates)
    return warehouse


def _build_report_from_details(
    spark: SparkSession, tables: str, report_date: date
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, tables)
    with warehouse.step(TRIAL_BALANCE.name, Period.reported_on(report_date)) as run:
        run.rows_processed = warehouse.replace(
            TRIAL_BALANCE, _compute_report(spark, tables, report_date)
        )
    return warehouse


def _compute_report(spark: SparkSession, tables: str, report_date: date) -> DataFrame:
    """Compute the report from the detail tables in one plan, without writing the daily marts."""
    period = Period.reported_on(report_date)
    accounts, turnover, opening_balances = load_balance_inputs(spark, tables, period)
    summary = summarize_period(accounts, turnover, opening_balances, period)
    return build_trial_balance(
        accounts, read_table(spark, tables, CHART_OF_ACCOUNTS), summary, period
    )
