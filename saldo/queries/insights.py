"""Graph analytics, approximate aggregations and ML models for postings and loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldo.models.anomalies import score_postings
from saldo.models.forecast import forecast_volumes
from saldo.models.propensity import score_holiday_propensity
from saldo.models.segments import segment_accounts
from saldo.periods import Period
from saldo.plans import estimates, networks
from saldo.schemas import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS
from saldo.sources.warehouse import read_table, read_tables

_FORECAST_HISTORY = Period(date(2018, 1, 1), date(2018, 1, 28))
_FORECAST_HORIZON = Period(date(2018, 1, 29), date(2018, 2, 4))


def related_borrower_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize loans per connected component of clients sharing agreements or accounts."""
    return networks.find_borrower_groups(read_table(spark, tables, DEALS))


def unregistered_funds_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Find accounts reachable by funds from unregistered accounts, with the earliest arrival."""
    return networks.trace_unregistered_funds(
        *read_tables(spark, tables, POSTINGS, ACCOUNTS)
    )


def account_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank accounts by their PageRank in the posting graph."""
    return networks.compute_account_page_rank(read_table(spark, tables, POSTINGS))


def approx_active_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct count of active accounts per day and per trailing week."""
    return estimates.active_accounts(read_table(spark, tables, POSTINGS))


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate debit amount quantiles per currency for use in setting thresholds."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, tables, POSTINGS, ACCOUNTS)
    )


def approx_hot_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter accounts on the debit or credit side of the ledger."""
    return estimates.find_hot_accounts(read_table(spark, tables, POSTINGS))


def loan_holiday_propensity(
    spark: SparkSession, tables: str, cutoff_date: date = date(2023, 9, 1)
) -> DataFrame:
    """Train a payment holiday propensity model on deals before the cutoff and score the rest."""
    return score_holiday_propensity(
        *read_tables(spark, tables, DEALS, HOLIDAYS), cutoff_date
    )


def posting_volume_forecast(
    spark: SparkSession,
    tables: str,
    history: Period = _FORECAST_HISTORY,
    horizon: Period = _FORECAST_HORIZON,
) -> DataFrame:
    """Forecast daily posting counts per ledger account to detect incomplete or missing loads."""
    return forecast_volumes(
        *read_tables(spark, tables, POSTINGS, ACCOUNTS), history, horizon
    )


def account_activity_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster accounts by posting frequency and amount."""
    return segment_accounts(read_table(spark, tables, POSTINGS))


def posting_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each posting for anomalies in amount, day and counterparty relative to its payer."""
    return score_postings(*read_tables(spark, tables, POSTINGS, ACCOUNTS))
