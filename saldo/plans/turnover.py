"""Aggregate postings into daily turnover per account, in the account's currency and in rubles."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import ColumnOrName
from saldo.functions.money import MONEY_TYPE, convert_to_rubles, rate_or_par, total_sum
from saldo.operators.joins import LookupTable
from saldo.operators.skew import KEY_COUNT_COLUMN
from saldo.operators.validity import (
    ValidityColumns,
    VersionLookup,
    collect_distinct_days,
    join_as_of,
)
from saldo.periods import is_in_days

ACCOUNT_VALIDITY = ValidityColumns(
    "account_rk", "data_actual_date", "data_actual_end_date"
)
RATE_VALIDITY = ValidityColumns(
    "currency_rk", "data_actual_date", "data_actual_end_date"
)
SIDE_PREFIXES = ("credit_", "debet_")


def posting_sides(postings: DataFrame) -> DataFrame:
    """Explode postings into a row per ``side`` ('C' or 'D') with account, amount and counterparty."""
    is_credit = F.col("is_credit")

    def select_by_side(credit_column: str, debit_column: str) -> Column:
        return F.when(is_credit, F.col(credit_column)).otherwise(F.col(debit_column))

    return postings.withColumn(
        "is_credit", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "side": F.when(is_credit, "C").otherwise("D"),
            "account_rk": select_by_side("credit_account_rk", "debet_account_rk"),
            "counterparty_rk": select_by_side("debet_account_rk", "credit_account_rk"),
            "amount": select_by_side("credit_amount", "debet_amount"),
        }
    )


def aggregate_daily_amounts(postings: DataFrame) -> DataFrame:
    """Sum unconverted credit and debit amounts and count posting sides per ``on_date`` and account.

    Both sides come from a single scan and are aggregated map-side, so each task shuffles only one
    row per day for a hot account.
    """
    is_credit = F.col("is_credit")
    return (
        posting_sides(postings)
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .agg(
            total_sum(F.when(is_credit, F.col("credit_amount"))).alias("credit_amount"),
            total_sum(F.when(~is_credit, F.col("debet_amount"))).alias("debet_amount"),
            F.count("*").alias("side_count"),
        )
    )


def with_account_version(
    daily_df: DataFrame,
    accounts: DataFrame,
    days: Collection[date],
    *columns: ColumnOrName,
) -> DataFrame:
    """Add account version columns as of ``on_date``. Expects one row per date and account."""
    return join_as_of(
        daily_df,
        accounts,
        ACCOUNT_VALIDITY,
        "on_date",
        columns,
        days=days,
        once_a_day=True,
    )


def build_side_version_lookup(
    postings: DataFrame, accounts: DataFrame, *columns: ColumnOrName
) -> VersionLookup:
    """Build an as-of lookup of both accounts' columns, prefixed with ``credit_`` and ``debet_``."""
    return VersionLookup(
        postings, accounts, ACCOUNT_VALIDITY, "oper_date", columns, SIDE_PREFIXES
    )


def with_day_rate(
    rows: DataFrame,
    rates: DataFrame,
    date_column: str,
    prefixes: Sequence[str] = ("",),
    probe_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``rate`` and ``rate_date`` from the ``currency_rk`` rate starting on ``date_column``.

    End dates are ignored, so a weekend has no rate unless a row starts on it. Both columns are null
    if no row matches. See ``join_as_of`` for ``prefixes`` and ``LookupTable`` for ``probe_keys``.
    """
    join_key = ["currency_rk", "data_actual_date"]
    currency_columns = [f"{prefix}currency_rk" for prefix in prefixes]
    if probe_keys is None:
        probe_keys = rows.select(F.explode(F.array(*currency_columns)), date_column)
    lookup = LookupTable(
        rates.select(*join_key, *_rate_columns()), join_key, probe_keys
    )
    for prefix, currency_column in zip(prefixes, currency_columns, strict=True):
        renames = {name: prefix + name for name in ("rate", "rate_date")}
        rows = lookup.join(rows, [currency_column, date_column]).withColumnsRenamed(
            renames
        )
    return rows


def with_rate_as_of(
    rows: DataFrame, rates: DataFrame, days: Collection[date], once_a_day: bool = False
) -> DataFrame:
    """Add ``rate`` and ``rate_date`` from the latest non-null rate valid as of ``on_date``."""
    non_null_rates = rates.filter("reduced_cource IS NOT NULL")
    options = {"days": days, "once_a_day": once_a_day}
    return join_as_of(
        rows, non_null_rates, RATE_VALIDITY, "on_date", _rate_columns(), **options
    )


def _rate_columns() -> list[Column]:
    return [
        F.col("reduced_cource").alias("rate"),
        F.col("data_actual_date").alias("rate_date"),
    ]


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: Collection[date] | None = None,
    *,
    rate_in_force: bool = False,
) -> DataFrame:
    """Build one turnover mart row per day and account with postings, for ``days`` or all days.

    Duplicate postings and accounts missing from ``accounts`` are included. An account has one
    currency, and so one rate, per day. Converting the daily total therefore equals summing converted
    postings, and the lookups run on far fewer rows. A missing rate defaults to 1.

    By default, only a rate that starts on the day is used. With ``rate_in_force``, the latest
    non-null rate valid on that day is used, and ``rate_date`` holds its start date.
    """
    if days is None:
        days = collect_distinct_days(postings, "oper_date")
    else:
        postings = postings.filter(is_in_days("oper_date", days))
    return convert_turnover(
        aggregate_daily_amounts(postings), accounts, rates, days, rate_in_force
    )


def convert_turnover(
    daily_totals: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: Collection[date],
    rate_in_force: bool = False,
) -> DataFrame:
    """Convert the ``aggregate_daily_amounts`` output for ``days`` into turnover mart rows."""
    amounts = {
        f"{side}amount": F.col(f"{side}amount").cast(MONEY_TYPE)
        for side in SIDE_PREFIXES
    }
    enriched = with_account_version(daily_totals, accounts, days, "currency_rk")
    if rate_in_force:
        enriched = with_rate_as_of(enriched, rates, days)
    else:
        enriched = with_day_rate(enriched, rates, "on_date")
    return enriched.withColumns(amounts).select(
        "on_date",
        "account_rk",
        "credit_amount",
        convert_to_rubles("credit_amount", "rate").alias("credit_amount_rub"),
        "debet_amount",
        convert_to_rubles("debet_amount", "rate").alias("debet_amount_rub"),
        *(["rate_date"] if rate_in_force else []),
    )


def convert_postings_to_rubles(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    *version_columns: ColumnOrName,
) -> DataFrame:
    """Add the currency, rate and ruble amount for both sides of each posting.

    ``version_columns`` are also added for both accounts; see ``build_side_version_lookup``.
    """
    postings = postings.drop("loaded_at")
    version_lookup = build_side_version_lookup(
        postings, accounts, "currency_rk", *version_columns
    )
    enriched = version_lookup.join(postings)
    probe_keys = version_lookup.daily_uses().select(
        "currency_rk", "oper_date", KEY_COUNT_COLUMN
    )
    return with_day_rate(
        enriched, rates, "oper_date", SIDE_PREFIXES, probe_keys
    ).select(
        *enriched.columns,
        *[rate_or_par(f"{side}rate").alias(f"{side}rate") for side in SIDE_PREFIXES],
        *[
            convert_to_rubles(f"{side}amount", f"{side}rate").alias(f"{side}amount_rub")
            for side in SIDE_PREFIXES
        ],
    )
