"""Forecast daily posting volumes per ledger account to detect incomplete loads."""

from __future__ import annotations

from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.functions.accounts import ledger_account
from saldo.operators.keys import count_rows_per_key
from saldo.periods import Period
from saldo.plans.turnover import with_account_version
from saldo.scratch import materialize

# Daily posting count at which ledger account and bank-wide weekly seasonality have equal weight.
_SEASONALITY_PRIOR = 300
# Daily posting count at which the forecast reflects half of a recent change in volume.
_LEVEL_PRIOR = 50


def forecast_volumes(
    postings: DataFrame, accounts: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return actual and forecast debit posting counts per ledger account and day of the horizon.

    Only ledger accounts debited in the history are included. Each weekday's baseline blends the
    ledger account's median with its share of the bank-wide median, and is then scaled to the level
    of the history's last week. Medians make the forecast robust to a missing or duplicated load.
    """
    counts = materialize(
        _count_daily_postings(postings, accounts, Period(history.first, horizon.last))
    )
    weekday = F.weekday("on_date")
    actual = F.col("actual_count")
    history_count = F.when(history.covers("on_date"), actual)
    account_window = Window.partitionBy("ledger_account")
    history_stats = {
        "past_total": F.sum(history_count).over(account_window),
        "own": zero_if_null(
            F.median(history_count).over(Window.partitionBy("ledger_account", weekday))
        ),
    }
    account_median = F.col("own")
    bank_estimate = F.col("past_total") * F.get(
        F.lit(_compute_weekday_shares(counts, history)), weekday
    )
    baseline = (
        account_median * account_median + _SEASONALITY_PRIOR * bank_estimate
    ) / (account_median + _SEASONALITY_PRIOR)
    last_week = Period.spanning(history.days[-7:])
    level = F.when(
        last_week.covers("on_date"), (actual + _LEVEL_PRIOR) / (baseline + _LEVEL_PRIOR)
    )
    forecast = baseline * F.median(level).over(account_window)
    return (
        counts.withColumns(history_stats)
        .filter("past_total > 0")
        .select("ledger_account", "on_date", actual, forecast.alias("forecast_count"))
        .filter(horizon.covers("on_date"))
    )


def _compute_weekday_shares(counts: DataFrame, history: Period) -> list[float]:
    """Return each weekday's bank-wide median as a share of the history's total, Monday first."""
    daily_counts = (
        counts.filter(history.covers("on_date")).groupBy("on_date").sum("actual_count")
    )
    totals = dict.fromkeys(history.days, 0) | dict(daily_counts.collect())
    return [
        median(
            [n for day, n in totals.items() if day.weekday() == weekday]
            or totals.values()
        )
        / max(sum(totals.values()), 1)
        for weekday in range(7)
    ]


def _count_daily_postings(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return a zero-filled daily ``actual_count`` for each ledger account debited in the period."""
    key = F.col("oper_date").alias("on_date"), F.col("debet_account_rk").alias(
        "account_rk"
    )
    debits = count_rows_per_key(postings.filter(period.covers("oper_date")), key)
    return (
        with_account_version(debits, accounts, period.days, ledger_account())
        .filter("ledger_account IS NOT NULL")
        .groupBy("ledger_account", "on_date")
        .agg(F.sum("row_count").alias("postings"))
        .groupBy("ledger_account")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("on_date", "postings"))).alias(
                "by_day"
            )
        )
        .withColumn(
            "on_date", F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))
        )
        .withColumn("actual_count", zero_if_null(F.try_element_at("by_day", "on_date")))
        .drop("by_day")
    )
