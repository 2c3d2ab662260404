"""Streaming queries that update each live table from all currently available source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.periods import Period
from saldo.queries.defaults import LEDGER_MONTH
from saldo.sources.warehouse import Warehouse
from saldo.streaming.alerts import BreakAlerts
from saldo.streaming.live_table import LiveTable
from saldo.streaming.postings import HourlyLoads, LiveClosingBalances, LiveTurnover
from saldo.streaming.versions import LiveAccounts, LiveClients


def stream_account_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Update daily turnover from the posting stream, including late-arriving postings."""
    return _catch_up_and_read(LiveTurnover(Warehouse.scratch(spark, tables)), tables)


def stream_closing_balance(
    spark: SparkSession, tables: str, period: Period = LEDGER_MONTH
) -> DataFrame:
    """Update each account's period-end balance from the posting stream."""
    return _catch_up_and_read(
        LiveClosingBalances(Warehouse.scratch(spark, tables), period), tables
    )


def stream_load_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Count the postings that arrive each hour and those backdated to earlier days or months."""
    return _catch_up_and_read(HourlyLoads(Warehouse.scratch(spark, tables)), tables)


def stream_account_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert account versions from a stream of files that may arrive out of order."""
    return _catch_up_and_read(
        LiveAccounts(Warehouse.scratch(spark, tables)), tables
    ).drop("source_line_no")


def stream_client_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate a stream of client versions, including corrections, to one row per key."""
    return _catch_up_and_read(LiveClients(Warehouse.scratch(spark, tables)), tables)


def stream_balance_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Raise and retract continuity alerts as daily balances arrive out of order."""
    return _catch_up_and_read(BreakAlerts(Warehouse.scratch(spark, tables)), tables)


def _catch_up_and_read(live_table: LiveTable, tables: str) -> DataFrame:
    live_table.follow(tables).awaitTermination()
    return live_table.read()
