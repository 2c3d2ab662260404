"""Queries that build and reprocess the daily turnover and balance marts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs.daily_marts import DailyMartsRun
from saldo.jobs.reconciliation import RECONCILIATION, reconcile_balances
from saldo.jobs.reporting import build_reports
from saldo.jobs.restatements import known_at, loaded_before, apply_late_postings
from saldo.operators import union_all
from saldo.periods import Period
from saldo.queries.defaults import CLOSED_AT, LEDGER_MONTH, REPORT_DATE
from saldo.schemas import BALANCE_MART, POSTINGS, TURNOVER_MART
from saldo.scratch import materialize
from saldo.sources.warehouse import Warehouse

_LAST_WEEK = Period.spanning(LEDGER_MONTH.days[-7:])

_MART_PROFILE_SQL = """
SELECT :run_no AS run_no, table_name, on_date, count(*) AS row_count,
    CAST(coalesce(sum(amount), 0) AS decimal(38, 8)) AS amount_rub
FROM (
    SELECT 'dm_account_turnover_f', on_date, debet_amount_rub FROM dm_account_turnover_f
    UNION ALL
    SELECT 'dm_account_balance_f', on_date, balance_out_rub FROM dm_account_balance_f
    UNION ALL
    SELECT 'dm_f101_round_f', to_date, balance_out_total FROM dm_f101_round_f
) AS marts (table_name, on_date, amount)
GROUP BY table_name, on_date
"""


def account_turnover_mart(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Build the daily debit and credit turnover mart, in account currency and in rubles."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(warehouse).fill_turnover(period.days)
    return warehouse.read(TURNOVER_MART).drop("run_no")


def opening_balance_seed(
    spark: SparkSession, tables: str, seed_date: date = LEDGER_MONTH.eve
) -> DataFrame:
    """Seed the balance mart with the source system's balances for a date, converted to rubles."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(warehouse).seed_balances(seed_date)
    return warehouse.read(BALANCE_MART).drop("run_no")


def account_balance_mart(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Build the mart of daily closing balances, carried forward from the day before the period."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(warehouse).build(period)
    return warehouse.read(BALANCE_MART).drop("run_no")


def account_balance_mart_passive(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Build the balance mart, treating every account type other than active as passive."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(warehouse, unknown_is_passive=True).build(period)
    return warehouse.read(BALANCE_MART).drop("run_no")


def daily_marts_resume(
    spark: SparkSession,
    tables: str,
    period: Period = LEDGER_MONTH,
    stop_date: date = date(2018, 1, 16),
) -> DataFrame:
    """Build the balance mart in two runs: stop partway through ``stop_date``, then resume."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(warehouse).resume(period, stop_before_balances_of=stop_date)
    reopened_warehouse = Warehouse(spark, warehouse.root, tables)
    DailyMartsRun(reopened_warehouse).resume(period)
    return reopened_warehouse.read(BALANCE_MART)


def turnover_day_replace(
    spark: SparkSession,
    tables: str,
    period: Period = LEDGER_MONTH,
    rerun_period: Period = _LAST_WEEK,
    load_cutoff: datetime = datetime(2018, 1, 30),
) -> DataFrame:
    """Build the turnover mart, then overwrite some days using postings loaded before the cutoff."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(warehouse, run_no=1).fill_turnover(period.days)
    filtered_postings = warehouse.read(POSTINGS).filter(loaded_before(load_cutoff))
    DailyMartsRun(warehouse, filtered_postings, run_no=2).fill_turnover(
        rerun_period.days
    )
    return warehouse.read(TURNOVER_MART)


def late_posting_restatement(
    spark: SparkSession,
    tables: str,
    period: Period = LEDGER_MONTH,
    closed_at: datetime = CLOSED_AT,
) -> DataFrame:
    """Build the marts as of period close, apply late postings and return the changed balances."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(
        warehouse, warehouse.read(POSTINGS).filter(known_at(closed_at))
    ).build(period)
    return apply_late_postings(warehouse, period, closed_at)


def balance_source_reconciliation(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Reconcile computed period-end balances with the source system's balances for that date."""
    warehouse = Warehouse.scratch(spark, tables)
    DailyMartsRun(warehouse).build(period)
    reconcile_balances(warehouse, period.last)
    return warehouse.read(RECONCILIATION).drop("on_date")


def marts_sql_access(
    spark: SparkSession,
    tables: str,
    report_date: date = REPORT_DATE,
    closed_at: datetime = CLOSED_AT,
) -> DataFrame:
    """Register the marts as SQL views and profile them as of period close and after a rerun."""
    warehouse = Warehouse.scratch(spark, tables)
    warehouse.register_views()
    postings, profiles = warehouse.read(POSTINGS), []
    for run_no, run_postings in enumerate(
        [postings.filter(known_at(closed_at)), postings], 1
    ):
        DailyMartsRun(warehouse, run_postings).build(Period.reported_on(report_date))
        build_reports(warehouse, [report_date])
        profiles.append(materialize(spark.sql(_MART_PROFILE_SQL, {"run_no": run_no})))
    return union_all(profiles)
