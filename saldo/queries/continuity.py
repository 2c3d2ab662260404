"""Queries that detect and correct continuity breaks in daily client balances and verify the fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs import continuity_repair
from saldo.periods import Period
from saldo.plans import continuity
from saldo.queries.defaults import LOAN_YEAR
from saldo.schemas import CLIENT_ACCOUNTS, CLIENT_BALANCE_MART, DAILY_SUMS
from saldo.sources.warehouse import Warehouse, read_table, read_tables


def balance_correct_in_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Return continuity breaks with the opening balance implied by the previous closing balance."""
    return continuity.compute_opening_corrections(read_table(spark, tables, DAILY_SUMS))


def balance_correct_out_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Return continuity breaks with the closing balance implied by the next opening balance."""
    return continuity.compute_closing_corrections(read_table(spark, tables, DAILY_SUMS))


def balance_update_in_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the opening balance corrections to the daily balances."""
    warehouse = Warehouse.scratch(spark, tables)
    continuity_repair.correct_opening_sums(warehouse)
    return warehouse.read(continuity_repair.CORRECTED_SUMS)


def balance_continuity_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Correct the breaks, then rebuild and verify the client balance mart with currency names."""
    warehouse = Warehouse.scratch(spark, tables)
    continuity_repair.repair_continuity(warehouse)
    return warehouse.read(CLIENT_BALANCE_MART)


def balance_fix_verification(spark: SparkSession, tables: str) -> DataFrame:
    """Run the repair and report the initial breaks, remaining breaks and the mart's profile."""
    warehouse = Warehouse.scratch(spark, tables)
    continuity_repair.repair_continuity(warehouse)
    return continuity_repair.read_repair_history(warehouse).drop(
        "rows_changed", "end_time"
    )


def balance_calendar_fill(
    spark: SparkSession, tables: str, period: Period = LOAN_YEAR
) -> DataFrame:
    """Return daily balances with missing days forward-filled from the last closing balance."""
    return continuity.forward_fill_days(read_table(spark, tables, DAILY_SUMS), period)


def department_daily_position(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate corrected daily balances and correction amounts by department and currency."""
    return continuity.compute_department_positions(
        *read_tables(spark, tables, DAILY_SUMS, CLIENT_ACCOUNTS)
    )
