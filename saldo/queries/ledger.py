"""Reports on postings, accounts and balances, computed directly from the detail tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs.loads import load_feed
from saldo.operators.validity import get_versions_as_of
from saldo.periods import Period
from saldo.plans import ledger_analysis, ledger_checks
from saldo.plans.balances import (
    compute_closing_balances,
    daily_balances,
    summarize_period,
    compute_unknown_type_impact,
)
from saldo.plans.turnover import (
    ACCOUNT_VALIDITY,
    account_turnover,
    convert_postings_to_rubles,
)
from saldo.queries.defaults import LEDGER_MONTH
from saldo.queries.inputs import load_balance_inputs
from saldo.schemas import (
    ACCOUNTS,
    CURRENCIES,
    CURRENCY_FEED,
    POSTINGS,
    RATES,
    REPORT_FIGURES,
)
from saldo.sources.warehouse import Warehouse, read_table, read_tables


def accounts_valid_on_date(
    spark: SparkSession, tables: str, as_of_date: date = date(2018, 1, 15)
) -> DataFrame:
    """Return accounts as of a date, each with the number of versions valid on that date."""
    return get_versions_as_of(
        read_table(spark, tables, ACCOUNTS), ACCOUNT_VALIDITY, as_of_date
    )


def account_version_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find overlaps, gaps and inverted validity ranges, which distort daily balances."""
    return ledger_checks.find_version_conflicts(read_table(spark, tables, ACCOUNTS))


def posting_rub_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich both sides of each posting with the currency, exchange rate and ruble amount."""
    return convert_postings_to_rubles(
        *read_tables(spark, tables, POSTINGS, ACCOUNTS, RATES)
    )


def turnover_rate_in_force(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily turnover at as-of exchange rates so weekend postings are also converted."""
    inputs = read_tables(spark, tables, POSTINGS, ACCOUNTS, RATES)
    return account_turnover(*inputs, rate_in_force=True)


def missing_rate_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Report non-ruble turnover that the marts convert at the fallback rate of 1, with reasons."""
    inputs = read_tables(spark, tables, POSTINGS, ACCOUNTS, RATES)
    return ledger_checks.missing_rate_exposure(*inputs)


def double_entry_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find postings that violate double entry or reference an account not open on that date."""
    return ledger_checks.find_double_entry_violations(
        *read_tables(spark, tables, POSTINGS, ACCOUNTS)
    )


def repeated_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate postings, which may have been loaded twice."""
    return ledger_checks.repeated_postings(read_table(spark, tables, POSTINGS))


def account_statement(spark: SparkSession, tables: str) -> DataFrame:
    """Return each account's numbered entries with a running total of net movement."""
    return ledger_analysis.build_account_statement(read_table(spark, tables, POSTINGS))


def ledger_correspondence(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Aggregate turnover for each pair of debit and credit ledger accounts."""
    inputs = read_tables(spark, tables, POSTINGS, ACCOUNTS, RATES)
    return ledger_analysis.summarize_ledger_account_pairs(*inputs, period)


def top_accounts_by_turnover(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH, top_n: int = 10
) -> DataFrame:
    """Return the top accounts by ruble turnover within each ledger account."""
    postings, accounts, rates = read_tables(spark, tables, POSTINGS, ACCOUNTS, RATES)
    turnover = account_turnover(postings, accounts, rates, period.days)
    return ledger_analysis.rank_top_accounts(turnover, accounts, period, top_n)


def account_period_sheet(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Return the account-level trial balance: opening balance, turnover and closing balance."""
    summary = summarize_period(*load_balance_inputs(spark, tables, period), period)
    measure_cols = [f"{figure}_rub" for figure in REPORT_FIGURES]
    return summary.select("account_rk", *measure_cols, "turnover_days", "valid_days")


def daily_trial_balance(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Compute daily ruble turnover and closing balance per ledger account."""
    balances = daily_balances(*load_balance_inputs(spark, tables, period), period)
    return ledger_analysis.daily_trial_balance(balances)


def average_daily_balance(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Compute the average, minimum and maximum daily ruble balance per account."""
    balances = daily_balances(*load_balance_inputs(spark, tables, period), period)
    return ledger_analysis.compute_average_balances(balances)


def negative_balance_spells(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Find periods of consecutive days on which an account's balance was negative."""
    balances = daily_balances(*load_balance_inputs(spark, tables, period), period)
    return ledger_analysis.find_negative_balance_periods(balances)


def currency_revaluation(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Compare foreign-currency closing balances at the closing rate with ruble book values."""
    balances = compute_closing_balances(
        *load_balance_inputs(spark, tables, period), period
    )
    return ledger_analysis.revalue_balances(
        balances, read_table(spark, tables, RATES), period.last
    )


def balance_unknown_type_impact(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Find balances that depend on whether unknown account types reset to 0 or count as passive."""
    return compute_unknown_type_impact(
        *load_balance_inputs(spark, tables, period), period
    )


def daily_currency_position(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Compute the bank's daily net position per currency, labeled and valued at the as-of rate."""
    warehouse = Warehouse.scratch(spark, tables)
    load_feed(warehouse, CURRENCY_FEED)
    balances = daily_balances(*load_balance_inputs(spark, tables, period), period)
    currencies = warehouse.read(CURRENCIES)
    rates = warehouse.read(RATES)
    return ledger_analysis.compute_currency_positions(
        balances, currencies, rates, period
    )
