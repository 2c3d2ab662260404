"""The trial balance (form 101): opening balance, turnover and closing balance by ledger account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import any_of
from saldo.functions.accounts import (
    chart_code,
    is_active,
    is_ruble,
    ledger_account,
    signed_movement,
)
from saldo.functions.money import MONEY_TYPE, TOTAL_TYPE, money_sum, total_sum
from saldo.operators import union_all
from saldo.operators.joins import lookup_join
from saldo.operators.keys import keep_last
from saldo.periods import Period
from saldo.plans.turnover import ACCOUNT_VALIDITY
from saldo.schemas import REPORT_FIGURES, REPORT_MEASURES, REPORT_ROW_KEY, REPORT_TOTALS


def compute_account_figures(
    turnover: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Compute the four report figures, such as ``balance_in_rub``, per account in the daily marts.

    The marts are unioned and aggregated once to avoid a separate join for each figure.
    """
    day = F.col("on_date")
    balance = F.col("balance_out_rub")
    period_balances = balances.filter(day.isin(period.eve, period.last)).select(
        "account_rk",
        F.when(day == period.eve, balance).alias("balance_in"),
        F.when(day == period.last, balance).alias("balance_out"),
    )
    period_turnover = turnover.filter(period.covers("on_date")).selectExpr(
        "account_rk", "debet_amount_rub AS turn_deb", "credit_amount_rub AS turn_cre"
    )
    # Each mart file holds one day, with one row per account. Repartition first, because map-side
    # aggregation would add overhead without reducing the shuffle.
    return (
        union_all([period_balances, period_turnover])
        .repartition("account_rk")
        .groupBy("account_rk")
        .agg(*[total_sum(figure).alias(f"{figure}_rub") for figure in REPORT_FIGURES])
    )


def build_trial_balance(
    accounts: DataFrame, chart: DataFrame, figures: DataFrame, period: Period
) -> DataFrame:
    """Aggregate ``compute_account_figures`` output by chapter, ledger account and characteristic.

    All figures are in rubles; ``_rub`` columns sum the ruble accounts and ``_val`` the others. The
    chapter depends only on the ledger account, so the chart is joined after the aggregation.
    """
    figures = figures.select(
        "account_rk", *[f"{figure}_rub" for figure in REPORT_FIGURES]
    )
    currency_filters = {
        "rub": F.col("is_rub"),
        "val": ~F.col("is_rub"),
        "total": F.lit(True),
    }
    aggregations = [
        money_sum(F.when(condition, F.col(f"{figure}_rub"))).alias(f"{figure}_{suffix}")
        for figure in REPORT_FIGURES
        for suffix, condition in currency_filters.items()
    ]
    return (
        _classify_accounts(accounts, period)
        .join(figures.hint("merge"), "account_rk", "left")
        .groupBy("ledger_account", "characteristic")
        .agg(*aggregations)
        .join(_get_chapters(chart), chart_code() == F.col("code"), "left")
        .select(
            F.lit(period.first).alias("from_date"),
            F.lit(period.last).alias("to_date"),
            *REPORT_ROW_KEY,
            *[
                F.col(c).alias(prefix + c)
                for c in REPORT_MEASURES
                for prefix in ("", "r_")
            ],
        )
    )


def map_accounts_to_report_rows(
    accounts: DataFrame, chart: DataFrame, period: Period
) -> DataFrame:
    """Map accounts to report rows. An account in several rows is counted in full in each."""
    classified = _classify_accounts(accounts, period).withColumn("code", chart_code())
    chapters = _get_chapters(chart).withColumn("is_listed", F.lit(True))
    return (
        lookup_join(classified, chapters, ["code"])
        .drop("code")
        .fillna({"is_listed": False})
        .withColumn(
            "times_counted", F.count("*").over(Window.partitionBy("account_rk"))
        )
    )


def find_misstated_accounts(
    accounts: DataFrame, chart: DataFrame, figures: DataFrame, period: Period
) -> DataFrame:
    """Find accounts that the report doesn't count exactly once, with their impact on each total.

    An account with no version in the period is omitted, and one reclassified during the period is
    counted multiple times. The excess amounts sum to the report totals minus the mart totals.
    """
    counts = map_accounts_to_report_rows(accounts, chart, period).select(
        "account_rk", "times_counted"
    )
    extra_count = (F.col("times_counted") - 1).cast("int")
    excess_columns = {
        f"{figure}_excess": (
            F.col(f"{figure}_rub").cast(MONEY_TYPE) * extra_count
        ).cast(TOTAL_TYPE)
        for figure in REPORT_FIGURES
    }
    return (
        figures.join(counts.distinct(), "account_rk", "left")
        .fillna({"times_counted": 0})
        .withColumns(excess_columns)
        .filter(any_of(F.col(name) != 0 for name in excess_columns))
        .select("account_rk", "times_counted", *excess_columns)
    )


def check_balance_equation(report: DataFrame) -> DataFrame:
    """Check that opening balance plus signed turnover equals closing balance in each report row."""
    debit_minus_credit = F.col("turn_deb_total") - F.col("turn_cre_total")
    net_turnover = signed_movement(is_active("characteristic"), debit_minus_credit)
    diff = F.col("balance_out_total") - F.col("balance_in_total") - net_turnover
    status = (
        F.when(diff.isNull(), "unknown_type")
        .when(diff == 0, "balanced")
        .otherwise("unbalanced")
    )
    return report.select(
        *REPORT_ROW_KEY,
        "balance_in_total",
        net_turnover.cast(TOTAL_TYPE).alias("net_turnover"),
        "balance_out_total",
        diff.cast(TOTAL_TYPE).alias("difference"),
        status.alias("status"),
    )


def compute_hierarchy_totals(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Roll up one period's totals per characteristic to group, section, chapter and bank level."""
    levels = ["chapter", "section_number", "ledger1_account"]
    entries = chart.selectExpr("ledger_account AS code", "start_date", *levels[1:])
    latest_entries = keep_last(entries, ["code"], ["start_date"])
    grouping_sets = [
        [*levels[:depth], "characteristic"] for depth in range(len(levels) + 1)
    ]
    level = (
        F.when(F.grouping("chapter") == 1, "bank")
        .when(F.grouping("section_number") == 1, "chapter")
        .when(F.grouping("ledger1_account") == 1, "section")
        .otherwise("group")
    )
    return (
        report.join(latest_entries, chart_code() == F.col("code"), "left")
        .groupingSets(grouping_sets, *levels, "characteristic")
        .agg(
            level.alias("total_level"),
            *[total_sum(name).alias(name) for name in REPORT_TOTALS],
        )
        .select("total_level", *levels, "characteristic", *REPORT_TOTALS)
    )


def _classify_accounts(accounts: DataFrame, period: Period) -> DataFrame:
    """Return each account's distinct classifications across its versions in the period.

    The result is partitioned by account, so downstream steps can avoid another shuffle.
    An account has one version per start date, so there are no hot keys.
    """
    characteristic = F.col("char_type").alias("characteristic")
    return (
        accounts.filter(ACCOUNT_VALIDITY.overlaps(period))
        .select(
            "account_rk", ledger_account(), characteristic, is_ruble().alias("is_rub")
        )
        .repartition("account_rk")
        .distinct()
    )


def _get_chapters(chart: DataFrame) -> DataFrame:
    """Return the distinct chapters of each ledger account ``code``, ignoring validity dates."""
    return chart.selectExpr("ledger_account AS code", "chapter").distinct()
