"""Data quality checks for ledger errors that the marts silently ignore."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import is_ruble
from saldo.functions.money import total_sum
from saldo.operators.validity import collect_distinct_days, get_versions_as_of
from saldo.plans.turnover import (
    ACCOUNT_VALIDITY,
    aggregate_daily_amounts,
    build_side_version_lookup,
    with_account_version,
    with_day_rate,
)
from saldo.schemas import ACCOUNTS, POSTING_FEED

_POSTING_COLUMNS = tuple(POSTING_FEED.columns)


def find_double_entry_violations(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return postings that violate double entry or use an account that isn't open, with a reason."""
    reason_sql = """CASE
        WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'null_amount'
        WHEN credit_account_rk = debet_account_rk THEN 'same_account'
        WHEN credit_currency_rk IS NULL OR debet_currency_rk IS NULL THEN 'account_not_open'
        WHEN credit_currency_rk = debet_currency_rk AND credit_amount != debet_amount THEN 'unequal'
    END"""
    return (
        build_side_version_lookup(postings, accounts, "currency_rk")
        .join(postings.select(*_POSTING_COLUMNS))
        .select(*_POSTING_COLUMNS, F.expr(reason_sql).alias("reason"))
        .filter("reason IS NOT NULL")
    )


def repeated_postings(postings: DataFrame) -> DataFrame:
    """Return groups of duplicate postings with the number of loads and the time they span."""
    return (
        postings.groupBy(*_POSTING_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loaded_at").alias("load_count"),
            (F.max("loaded_at") - F.min("loaded_at"))
            .cast("bigint")
            .alias("spread_seconds"),
        )
        .filter("row_count > 1")
    )


def missing_rate_exposure(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum the non-ruble turnover that falls back to a rate of 1, by day, currency and reason."""
    days = collect_distinct_days(postings, "oper_date")
    amounts = with_account_version(
        aggregate_daily_amounts(postings),
        accounts,
        days,
        "currency_rk",
        is_ruble().alias("is_rub"),
    )
    reason = (
        F.when(F.isnull("is_rub"), "no_account")
        .when(F.isnull("rate_date"), "no_rate")
        .otherwise("null_rate")
    )
    return (
        with_day_rate(amounts.filter("is_rub IS NOT TRUE"), rates, "on_date")
        .filter("rate IS NULL")
        .groupBy(
            F.col("on_date").alias("oper_date"), "currency_rk", reason.alias("reason")
        )
        .agg(
            F.sum("side_count").alias("side_count"),
            F.count("*").alias("account_count"),
            *[
                total_sum(name).alias(name)
                for name in ("credit_amount", "debet_amount")
            ],
        )
    )


def reconciled_balances(
    mart_balances: DataFrame, source_balances: DataFrame, accounts: DataFrame, day: date
) -> DataFrame:
    """Reconcile each account's balance on ``day`` between the mart and the source system."""
    date_filter = F.col("on_date") == day
    versions = accounts.select(*ACCOUNTS.key, ACCOUNT_VALIDITY.end, "currency_rk")
    currencies = get_versions_as_of(versions, ACCOUNT_VALIDITY, day)
    mart = mart_balances.filter(date_filter).selectExpr(
        "account_rk", "balance_out AS carried_balance", "true AS in_mart"
    )
    source = source_balances.filter(date_filter).selectExpr(
        "account_rk",
        "currency_rk AS source_currency_rk",
        "balance_out AS source_balance",
        "true AS in_source",
    )
    status_sql = """CASE
        WHEN in_mart IS NULL THEN 'source_only'
        WHEN in_source IS NULL THEN 'mart_only'
        WHEN source_balance IS NULL THEN 'source_null'
        WHEN currency_rk != source_currency_rk THEN 'currency_differs'
        WHEN carried_balance = source_balance THEN 'matched'
        ELSE 'balance_differs'
    END"""
    is_comparable = F.col("status").isin("matched", "balance_differs")
    difference = F.col("carried_balance") - F.col("source_balance")
    return (
        mart.join(currencies.select("account_rk", "currency_rk"), "account_rk", "left")
        .join(source, "account_rk", "full")
        .withColumns({"on_date": F.lit(day), "status": F.expr(status_sql)})
        .withColumn("difference", F.when(is_comparable, difference))
        .drop("in_mart", "in_source")
    )


def find_version_conflicts(accounts: DataFrame) -> DataFrame:
    """Find account versions that end before they start, overlap earlier ones or leave a gap.

    An account has one version per start date, so the number of dates bounds each window partition.
    """
    start, end, covered_until = map(
        F.col, ("data_actual_date", "data_actual_end_date", "until")
    )
    preceding_window = (
        Window.partitionBy("account_rk")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    null_date = F.lit(None).cast("date")
    conflict = (
        F.when(end < start, _conflict_struct("inverted", null_date, null_date))
        .when(
            start <= covered_until,
            _conflict_struct("overlap", start, F.least(end, covered_until)),
        )
        .when(
            start > covered_until + 1,
            _conflict_struct("gap", covered_until + 1, start - 1),
        )
    )
    return (
        accounts.withColumn(
            "until", F.max(F.when(end >= start, end)).over(preceding_window)
        )
        .withColumn("conflict", conflict)
        .filter("conflict IS NOT NULL")
        .select("account_rk", start, "conflict.*")
    )


def _conflict_struct(conflict_type: str, from_date: Column, to_date: Column) -> Column:
    date_columns = from_date.alias("from_date"), to_date.alias("to_date")
    return F.struct(F.lit(conflict_type).alias("finding"), *date_columns)
