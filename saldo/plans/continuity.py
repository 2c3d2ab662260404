"""Continuity checks and corrections for the daily balances of client accounts.

A break is a row whose opening balance differs from the closing balance of the account's previous
row, where both are non-null. The repair treats closing balances as the source of truth and never
changes them, so a single pass is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.functions.money import TOTAL_TYPE, total_sum
from saldo.operators.joins import join_children, lookup_join
from saldo.periods import Period
from saldo.schemas import CLIENT_BALANCE_MART, DAILY_SUMS

# Placeholder name used in the mart when the currency reference table provides none.
UNKNOWN_CURRENCY = "-1"


def with_adjacent_rows(daily_sums: DataFrame) -> DataFrame:
    """Deduplicate rows and add values from each account's previous and next row.

    ``account_rows`` is the account's row count before deduplication, and ``difference`` is the
    opening balance minus the previous closing balance. Duplicates are combined before the only
    shuffle, so the calendar bounds the number of rows per account.
    """
    account_window = Window.partitionBy("account_rk").orderBy("effective_date")
    adjacent_columns = {
        "prev_date": F.lag("effective_date").over(account_window),
        "prev_account_out_sum": F.lag("account_out_sum").over(account_window),
        "next_date": F.lead("effective_date").over(account_window),
        "next_account_in_sum": F.lead("account_in_sum").over(account_window),
    }
    daily_record = F.struct("effective_date", *DAILY_SUMS.attributes)
    difference = F.col("account_in_sum") - F.col("prev_account_out_sum")
    return (
        daily_sums.groupBy("account_rk")
        .agg(
            F.collect_set(daily_record).alias("days"),
            F.count("*").alias("account_rows"),
        )
        .select("account_rk", F.inline("days"), "account_rows")
        .withColumns(adjacent_columns)
        .withColumns(
            {
                "difference": difference.cast(TOTAL_TYPE),
                "is_break": zero_if_null(difference) != 0,
            }
        )
    )


def breaks(daily_sums: DataFrame) -> DataFrame:
    """Return each break with the previous row's date and closing balance, and the difference."""
    break_rows = with_adjacent_rows(daily_sums).filter("is_break")
    return break_rows.select(
        *DAILY_SUMS.columns, "prev_date", "prev_account_out_sum", "difference"
    )


def compute_opening_corrections(daily_sums: DataFrame) -> DataFrame:
    """Compute a correction for each break, assuming the opening balance is wrong."""
    return breaks(daily_sums).selectExpr(
        *DAILY_SUMS.key,
        "account_in_sum AS original_account_in_sum",
        "prev_account_out_sum AS corrected_account_in_sum",
        "account_out_sum",
        "difference",
    )


def compute_closing_corrections(daily_sums: DataFrame) -> DataFrame:
    """Compute a correction for each break, assuming the closing balance is wrong.

    Applying both opening and closing corrections would only swap the two values.
    """
    return (
        with_adjacent_rows(daily_sums)
        .filter("account_out_sum != next_account_in_sum")
        .selectExpr(
            *DAILY_SUMS.key,
            "account_in_sum",
            "account_out_sum AS original_account_out_sum",
            "next_account_in_sum AS corrected_account_out_sum",
            "next_date",
        )
    )


def list_candidate_corrections(corrected: DataFrame) -> DataFrame:
    """Return two alternative corrections per break in ``corrected_sums``: opening and closing."""
    return corrected.filter("was_corrected").selectExpr(
        "account_rk",
        """stack(2,
            effective_date, 'account_in_sum', original_in_sum, account_in_sum,
            prev_date, 'account_out_sum', account_in_sum, original_in_sum
        ) AS (effective_date, column_name, original_value, corrected_value)""",
    )


def corrected_sums(daily_sums: DataFrame) -> DataFrame:
    """Deduplicate rows and correct opening balances, adding ``was_corrected`` and ``correction``.

    Corrected rows also have ``original_in_sum`` and ``prev_date``, the new value's source date.
    """
    return with_adjacent_rows(daily_sums).selectExpr(
        *DAILY_SUMS.key,
        "if(is_break, prev_account_out_sum, account_in_sum) AS account_in_sum",
        "account_out_sum",
        "is_break AS was_corrected",
        "-difference AS correction",
        "if(is_break, account_in_sum, NULL) AS original_in_sum",
        "if(is_break, prev_date, NULL) AS prev_date",
    )


def summarize_breaks(daily_sums: DataFrame) -> DataFrame:
    """Return a one-row summary of breaks, affected accounts, table size and date range."""
    account_stats = (
        with_adjacent_rows(daily_sums)
        .groupBy("account_rk")
        .agg(
            F.count_if("is_break").alias("breaks"),
            F.max("account_rows").alias("records"),
            F.min("effective_date").alias("min_date"),
            F.max("effective_date").alias("max_date"),
        )
    )
    return account_stats.agg(
        zero_if_null(F.sum("breaks")).alias("total_inconsistencies"),
        F.count_if(F.col("breaks") > 0).alias("affected_accounts"),
        zero_if_null(F.sum("records")).alias("total_records"),
        F.count("*").alias("unique_accounts"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


def build_client_balance_mart(
    daily_sums: DataFrame, accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Join distinct daily balances to every matching account row and currency name.

    Currency versions are not filtered by date, so they fan out the join like duplicate accounts.
    """
    currency_names = currencies.select("currency_cd", "currency_name")
    enriched_accounts = lookup_join(accounts, currency_names, ["currency_cd"]).drop(
        "currency_cd"
    )
    return (
        join_children(daily_sums, enriched_accounts, ["account_rk"], "inner")
        .fillna({"currency_name": UNKNOWN_CURRENCY})
        .select(*CLIENT_BALANCE_MART.columns)
    )


def forward_fill_days(daily_sums: DataFrame, period: Period) -> DataFrame:
    """Forward-fill missing dates in the period with the previous closing balance.

    Only dates between each account's first and last row are returned.
    """
    first_day = F.greatest("effective_date", F.lit(period.first))
    last_day = F.least(
        F.coalesce(F.col("next_date") - 1, "effective_date"), F.lit(period.last)
    )
    return (
        with_adjacent_rows(daily_sums)
        .filter(first_day <= last_day)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .selectExpr(
            "account_rk",
            "day AS effective_date",
            "if(day = effective_date, account_in_sum, account_out_sum) AS account_in_sum",
            "account_out_sum",
            "effective_date AS source_date",
            "day != effective_date AS is_filled",
        )
    )


def compute_department_positions(
    daily_sums: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate corrected balances and corrections by date, department and currency."""
    return (
        join_children(
            corrected_sums(daily_sums), accounts.distinct(), ["account_rk"], "inner"
        )
        .groupBy("effective_date", "department_rk", "currency_cd")
        .agg(
            F.count("*").alias("account_count"),
            F.count_if("was_corrected").alias("corrected_count"),
            total_sum("account_in_sum").alias("opening_total"),
            total_sum("account_out_sum").alias("closing_total"),
            total_sum("correction").alias("correction_total"),
        )
    )
