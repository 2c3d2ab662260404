"""Accounting views of the ledger, derived from the postings and the daily marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import is_active, ledger_account, signed_movement
from saldo.functions.money import (
    TOTAL_TYPE,
    rate_or_par,
    convert_total_to_rubles,
    total_sum,
)
from saldo.operators.joins import lookup_join
from saldo.operators.running import with_running_total
from saldo.operators.validity import ValidityColumns, join_as_of
from saldo.periods import Period
from saldo.plans.turnover import (
    posting_sides,
    convert_postings_to_rubles,
    with_account_version,
    with_rate_as_of,
)

CURRENCY_VALIDITY = ValidityColumns(
    "currency_rk", "data_actual_date", "data_actual_end_date"
)


def build_account_statement(postings: DataFrame) -> DataFrame:
    """Return each account's numbered entries with a running total of debits minus credits."""
    order_by = ["oper_date", "loaded_at", "side", "counterparty_rk", "amount"]
    entries = posting_sides(postings).select("account_rk", *order_by)
    signed_amount = signed_movement(F.col("side") == "D", F.col("amount"))
    return with_running_total(entries, "account_rk", order_by, signed_amount).select(
        "account_rk",
        F.col("row_no").alias("entry_no"),
        "oper_date",
        "side",
        "counterparty_rk",
        "amount",
        F.col("running_total").cast(TOTAL_TYPE).alias("running_net"),
    )


def summarize_ledger_account_pairs(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Count the period's postings and sum their ruble amounts by debit and credit ledger account."""
    postings = postings.filter(period.covers("oper_date"))
    return (
        convert_postings_to_rubles(postings, accounts, rates, ledger_account())
        .groupBy("debet_ledger_account", "credit_ledger_account")
        .agg(
            F.count("*").alias("posting_count"),
            *[
                total_sum(name).alias(name)
                for name in ("debet_amount_rub", "credit_amount_rub")
            ],
        )
    )


def rank_top_accounts(
    turnover: DataFrame, accounts: DataFrame, period: Period, top_n: int
) -> DataFrame:
    """Return each ledger account's ``top_n`` accounts by ruble turnover, and its total turnover.

    The rank filter is kept separate so that Spark also applies it before the shuffle, and totals
    use an aggregation. Neither step sends all accounts of a large ledger account to a single task.
    """
    turnover = turnover.filter(period.covers("on_date")).selectExpr(
        "on_date", "account_rk", "debet_amount_rub + credit_amount_rub AS amount"
    )
    account_totals = (
        with_account_version(turnover, accounts, period.days, ledger_account())
        .filter("ledger_account IS NOT NULL")
        .groupBy("ledger_account", "account_rk")
        .agg(total_sum("amount").alias("turnover_rub"))
    )
    rank_window = Window.partitionBy("ledger_account").orderBy(
        F.desc("turnover_rub"), "account_rk"
    )
    top_accounts = (
        account_totals.withColumn("place_no", F.row_number().over(rank_window))
        .filter(F.col("place_no") <= top_n)
        .select("ledger_account", "place_no", "account_rk", "turnover_rub")
    )
    ledger_totals = account_totals.groupBy("ledger_account").agg(
        total_sum("turnover_rub").alias("ledger_turnover_rub")
    )
    return top_accounts.join(ledger_totals, "ledger_account")


def daily_trial_balance(balances: DataFrame) -> DataFrame:
    """Return account counts, ruble turnover and closing balances.

    Rows are grouped by day, ledger account and characteristic.
    """
    amounts = ("debet_amount_rub", "credit_amount_rub", "balance_out_rub")
    characteristic = F.col("char_type").alias("characteristic")
    return balances.groupBy("on_date", "ledger_account", characteristic).agg(
        F.count("*").alias("account_count"),
        *[total_sum(name).alias(name) for name in amounts],
    )


def compute_average_balances(balances: DataFrame) -> DataFrame:
    """Compute each account's average, minimum and maximum ruble balance over days with a row."""
    balance = F.col("balance_out_rub")
    return balances.groupBy("account_rk").agg(
        F.count("*").alias("valid_days"),
        (F.sum(balance).cast("double") / F.count("*")).alias("avg_balance_rub"),
        F.min(balance).alias("min_balance_rub"),
        F.max(balance).alias("max_balance_rub"),
        F.min_by("on_date", F.struct(-balance, "on_date")).alias("peak_date"),
    )


def find_negative_balance_periods(balances: DataFrame) -> DataFrame:
    """Find each account's runs of consecutive days with a negative balance (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("account_rk").orderBy("on_date")
    )
    return (
        balances.filter("balance_out < 0")
        .withColumn("spell", F.unix_date("on_date") - row_number)
        .groupBy("account_rk", "spell")
        .agg(
            F.min("on_date").alias("from_date"),
            F.max("on_date").alias("to_date"),
            F.count("*").alias("day_count"),
            F.min("balance_out").alias("lowest_balance"),
        )
        .drop("spell")
    )


def revalue_balances(balances: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Revalue a day's foreign currency balances at the latest known rate.

    Takes the output of ``compute_closing_balances`` and adds the difference from ruble book value.
    """
    closing_rates = (
        rates.filter((F.col("data_actual_date") <= day) & F.isnotnull("reduced_cource"))
        .groupBy("currency_rk")
        .agg(F.max_by("reduced_cource", "data_actual_date").alias("closing_rate"))
    )
    foreign_balances = balances.filter("NOT is_rub").drop("is_rub")
    revalued = F.round(F.col("balance_out") * F.col("closing_rate"), 8)
    return lookup_join(foreign_balances, closing_rates, ["currency_rk"]).select(
        "*",
        revalued.cast(TOTAL_TYPE).alias("revalued_rub"),
        (revalued - F.col("balance_out_rub")).cast(TOTAL_TYPE).alias("difference"),
    )


def compute_currency_positions(
    balances: DataFrame, currencies: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute the net position per day and currency from the output of ``daily_balances``.

    The position is active minus passive balances, converted to rubles at the rate as of that day.
    """
    balance = F.col("balance_out")
    options = {"days": period.days, "once_a_day": True}
    totals = balances.groupBy("on_date", "currency_rk").agg(
        total_sum(F.when(is_active(), balance)).alias("active_balance"),
        total_sum(F.when(~is_active(), balance)).alias("passive_balance"),
        total_sum(signed_movement(is_active(), balance)).alias("net_position"),
    )
    code_columns = ["code_iso_char"]
    enriched = join_as_of(
        totals, currencies, CURRENCY_VALIDITY, "on_date", code_columns, **options
    )
    return with_rate_as_of(enriched, rates, **options).select(
        *totals.columns[:2],
        *code_columns,
        *totals.columns[2:],
        rate_or_par("rate").alias("rate"),
        "rate_date",
        convert_total_to_rubles("net_position", rate_or_par("rate")).alias(
            "net_position_rub"
        ),
    )
