"""Closing balance calculations.

Balances are defined by a recurrence. On each day an account has an effective version, its balance
is the previous calendar day's balance (0 if missing) plus the day's signed turnover. An account
type that is neither active nor passive resets the balance to 0.

The implementation does not loop over days. Using only an account's versions, it splits the period
into *intervals* with a single effective version and groups them into *runs*, between which the
balance resets to 0. Within a run, the balance is a running sum over *events*: the opening balance,
each day's turnover and the start of each interval. An account has at most a few events per day,
regardless of its posting volume. The days between events are forward-filled last.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import any_of, zero_if_null
from saldo.functions.accounts import (
    is_active,
    is_ruble,
    ledger_account,
    signed_movement,
)
from saldo.functions.money import MONEY_TYPE, convert_to_rubles, money_sum, total_sum
from saldo.operators import union_all
from saldo.operators.validity import DayBlocks
from saldo.periods import Period
from saldo.plans.turnover import ACCOUNT_VALIDITY, with_day_rate
from saldo.scratch import materialize

BALANCE_COLUMNS = ("balance_out", "balance_out_rub")

_VERSION_COLUMNS = ("char_type", "ledger_account", "currency_rk", "is_rub")
_NET_COLUMN_BY_BALANCE = dict(zip(BALANCE_COLUMNS, ("net", "net_rub"), strict=True))
_RUBLE_TURNOVER_COLUMNS = ("debet_amount_rub", "credit_amount_rub")


def compute_opening_balances(
    source_balances: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Convert a day's source balances to mart rows at that day's exchange rate (1 if missing)."""
    balances = source_balances.filter(F.col("on_date") == day)
    balance_rub = convert_to_rubles("balance_out", "rate").alias("balance_out_rub")
    return with_day_rate(balances, rates, "on_date").select(
        "on_date", "account_rk", "balance_out", balance_rub
    )


def daily_balances(
    accounts: DataFrame,
    turnover: DataFrame,
    opening_balances: DataFrame,
    period: Period,
    *,
    unknown_is_passive: bool = False,
) -> DataFrame:
    """Compute balances for each account and day of the period with an effective version.

    Each row has the day's ``balance_out``, ``balance_out_rub`` and ruble turnover, plus the
    version's ``char_type``, ``ledger_account``, ``currency_rk`` and ``is_rub``; unused columns add
    no cost. ``opening_balances`` holds the balances for the day before the period. With
    ``unknown_is_passive``, an unknown type is treated as passive instead of resetting the balance.
    """
    intervals = _build_version_intervals(accounts, period, unknown_is_passive)
    day = F.col("day")
    run_window = Window.partitionBy("account_rk", "run").orderBy(day, "is_turnover")
    cumulative_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balances = {
        c: zero_if_null(F.sum(_balance_delta(c)).over(cumulative_window)).cast(
            MONEY_TYPE
        )
        for c in BALANCE_COLUMNS
    }
    # When several events share a day, all but the last get an empty date range.
    valid_until = F.coalesce(F.lead(day).over(run_window) - 1, "last_day")
    turnover_columns = [
        zero_if_null(F.when(day == F.col("on_date"), F.col(c))).alias(c)
        for c in _RUBLE_TURNOVER_COLUMNS
    ]
    return (
        _build_balance_events(intervals, turnover, opening_balances, period)
        .filter("run IS NOT NULL")
        .withColumns({**balances, "until": valid_until})
        .filter("day <= until")
        .withColumn("on_date", F.explode(F.sequence(day, "until")))
        .select(
            "on_date",
            "account_rk",
            *BALANCE_COLUMNS,
            *turnover_columns,
            *_VERSION_COLUMNS,
        )
    )


def summarize_period(
    accounts: DataFrame,
    turnover: DataFrame,
    opening_balances: DataFrame,
    period: Period,
) -> DataFrame:
    """Aggregate the period into one row per account, without computing daily balances.

    Each row has the four ruble amounts of the trial balance, ``turnover_days``, ``valid_days``, and
    the last day's ``balance_out``, ``currency_rk`` and ``is_rub``. ``is_open`` indicates whether
    the account has an effective version on that day.
    """
    intervals = _build_version_intervals(accounts, period, unknown_is_passive=False)
    reaches_period_end = F.col("last_day") == period.last
    closing_deltas = {
        name: F.when(F.col("closes"), _balance_delta(name)) for name in BALANCE_COLUMNS
    }
    interval_days = F.when(F.col("is_start"), F.datediff("last_day", "first_day") + 1)
    return (
        _build_balance_events(intervals, turnover, opening_balances, period)
        .groupBy("account_rk")
        .agg(
            total_sum(F.when(F.col("is_opening"), F.col("net_rub"))).alias(
                "balance_in_rub"
            ),
            total_sum("debet_amount_rub").alias("turn_deb_rub"),
            total_sum("credit_amount_rub").alias("turn_cre_rub"),
            total_sum(closing_deltas["balance_out_rub"]).alias("balance_out_rub"),
            F.count("is_turnover").alias("turnover_days"),
            zero_if_null(F.sum(interval_days)).alias("valid_days"),
            money_sum(closing_deltas["balance_out"]).alias("balance_out"),
            *[
                F.max(F.when(reaches_period_end, F.col(c))).alias(c)
                for c in ("currency_rk", "is_rub")
            ],
            (F.count_if(reaches_period_end) > 0).alias("is_open"),
        )
    )


def compute_closing_balances(
    accounts: DataFrame,
    turnover: DataFrame,
    opening_balances: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute balances for the period's last day only, with ``currency_rk`` and ``is_rub``."""
    balances = [F.col(name).cast(MONEY_TYPE) for name in BALANCE_COLUMNS]
    summary = summarize_period(accounts, turnover, opening_balances, period)
    return summary.filter("is_open").select(
        "account_rk", "currency_rk", *balances, "is_rub"
    )


def compute_unknown_type_impact(
    accounts: DataFrame,
    turnover: DataFrame,
    opening_balances: DataFrame,
    period: Period,
) -> DataFrame:
    """Return the daily balances that change if unknown account types are treated as passive."""
    unknown_type_versions = accounts.filter(
        ACCOUNT_VALIDITY.overlaps(period) & is_active().isNull()
    )
    affected_accounts = materialize(
        unknown_type_versions.select("account_rk").distinct()
    )
    accounts, turnover, opening_balances = (
        df.join(affected_accounts, "account_rk", "left_semi")
        for df in (accounts, turnover, opening_balances)
    )
    inputs = accounts, materialize(turnover), opening_balances
    join_keys = ["on_date", "account_rk"]
    passive_balances = daily_balances(*inputs, period, unknown_is_passive=True).select(
        *join_keys, *[F.col(name).alias(f"passive_{name}") for name in BALANCE_COLUMNS]
    )
    return (
        daily_balances(*inputs, period)
        .select(*join_keys, "char_type", *BALANCE_COLUMNS)
        .join(passive_balances.hint("merge"), join_keys)
        .filter(
            any_of(F.col(name) != F.col(f"passive_{name}") for name in BALANCE_COLUMNS)
        )
    )


def _build_version_intervals(
    accounts: DataFrame, period: Period, unknown_is_passive: bool
) -> DataFrame:
    """Build contiguous date intervals with one effective version, each with its ``run`` number.

    ``closes`` indicates whether that run extends to the end of the period.
    """
    blocks = DayBlocks(period.days)
    active = (
        F.coalesce(is_active(), F.lit(False)) if unknown_is_passive else is_active()
    )
    columns = "char_type", ledger_account(), "currency_rk", is_ruble().alias("is_rub")
    # Repartition by account up front so the windows below need no further shuffle.
    versions = accounts.filter(ACCOUNT_VALIDITY.overlaps(period)).repartition(
        "account_rk"
    )
    effective_versions = blocks.in_force(
        versions, ACCOUNT_VALIDITY, active.alias("is_active"), *columns
    )
    account_window = Window.partitionBy("account_rk").orderBy("first_day")
    follows_gap = F.datediff("first_day", F.lag("last_day").over(account_window)) > 1
    run_end = F.max("last_day").over(Window.partitionBy("account_rk", "run"))
    return materialize(
        blocks.each_range(effective_versions, "first_day", "last_day")
        .withColumn("restarts", follows_gap | F.isnull("is_active"))
        .withColumn("run", F.count_if("restarts").over(account_window))
        .withColumn("closes", run_end == period.last)
    )


def _build_balance_events(
    intervals: DataFrame,
    turnover: DataFrame,
    opening_balances: DataFrame,
    period: Period,
) -> DataFrame:
    """Union turnover, opening balance and interval start events, and join each to its interval.

    ``net`` is debit minus credit. Opening balances are dated on the first day of the period.
    """
    turnover_events = turnover.filter(period.covers("on_date")).selectExpr(
        "account_rk",
        "on_date AS day",
        "debet_amount - credit_amount AS net",
        "debet_amount_rub - credit_amount_rub AS net_rub",
        *_RUBLE_TURNOVER_COLUMNS,
        "true AS is_turnover",
    )
    opening_events = opening_balances.filter(F.col("on_date") == period.eve).selectExpr(
        "account_rk",
        "on_date + 1 AS day",
        "balance_out AS net",
        "balance_out_rub AS net_rub",
        "true AS is_opening",
    )
    start_events = intervals.selectExpr(
        "account_rk", "first_day AS day", "true AS is_start"
    )
    join_condition = F.expr("account_rk = owner AND day BETWEEN first_day AND last_day")
    return (
        union_all([turnover_events, opening_events, start_events])
        .repartition("account_rk")
        .join(
            intervals.withColumnRenamed("account_rk", "owner"), join_condition, "left"
        )
    )


def _balance_delta(balance_column: str) -> Column:
    """Return an event's signed change to a balance, or null if the account type is unknown."""
    active = F.col("is_active")
    adds_net = F.when(F.col("is_opening") & active.isNotNull(), True).otherwise(active)
    return signed_movement(adds_net, F.col(_NET_COLUMN_BY_BALANCE[balance_column]))
