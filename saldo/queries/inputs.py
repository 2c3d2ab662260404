"""Shared inputs for queries that compute daily mart figures without writing the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.periods import Period
from saldo.plans.balances import compute_opening_balances
from saldo.plans.turnover import account_turnover
from saldo.schemas import ACCOUNTS, POSTINGS, RATES, SOURCE_BALANCES
from saldo.sources.warehouse import read_tables


def load_balance_inputs(
    spark: SparkSession, tables: str, period: Period
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the accounts, the period's turnover and its opening balances."""
    postings, accounts, rates, balances = read_tables(
        spark, tables, POSTINGS, ACCOUNTS, RATES, SOURCE_BALANCES
    )
    turnover = account_turnover(postings, accounts, rates, period.days)
    return accounts, turnover, compute_opening_balances(balances, rates, period.eve)
