"""Queries that build, validate and restore the loan holiday mart and report on loan deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs import loan_mart
from saldo.periods import Period
from saldo.plans import loan_checks, loans
from saldo.queries.defaults import LOAN_YEAR
from saldo.schemas import (
    CLIENTS,
    DEAL_FEED,
    DEALS,
    DELIVERY_LINES,
    HOLIDAYS,
    LOAN_HOLIDAY_MART,
    PRODUCTS,
)
from saldo.sources.deliveries import Delivery
from saldo.sources.warehouse import Warehouse, read_tables


def loan_holiday_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the mart, joining deal versions to holidays and products with the same start date."""
    warehouse = Warehouse.scratch(spark, tables)
    loan_mart.refresh_mart(warehouse)
    return warehouse.read(LOAN_HOLIDAY_MART)


def loan_holiday_restore(
    spark: SparkSession, tables: str, period: Period = LOAN_YEAR
) -> DataFrame:
    """Backfill the mart's missing dates by fully reloading deals and products from their files."""
    warehouse = Warehouse.scratch(spark, tables)
    loan_mart.restore_mart(warehouse, period)
    return warehouse.read(LOAN_HOLIDAY_MART)


def deal_reload_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Preview the rows that a full reload of the deals would insert, delete or update."""
    warehouse = Warehouse.scratch(spark, tables)
    loan_mart.preview_reload(warehouse)
    return warehouse.read(loan_mart.RELOAD_CHANGES)


def loan_mart_missing_dates(
    spark: SparkSession, tables: str, period: Period = LOAN_YEAR
) -> DataFrame:
    """Find calendar dates missing from the mart before or after it is restored."""
    existing_deals, lines = read_tables(spark, tables, DEALS, DELIVERY_LINES)
    delivery = Delivery.check(lines, DEAL_FEED)
    reloaded_deals = (
        delivery.rows().select(*DEALS.key).distinct()
        if delivery.files_accepted
        else existing_deals
    )
    return loan_checks.find_missing_days(existing_deals, reloaded_deals, period)


def source_profiles(
    spark: SparkSession, tables: str, period: Period = LOAN_YEAR
) -> DataFrame:
    """Profile row counts and date coverage for the mart and its three source tables."""
    sources = read_tables(spark, tables, DEALS, HOLIDAYS, PRODUCTS)
    names = ("deal_info", "loan_holiday", "product", "loan_holiday_info")
    dfs_by_name = dict(
        zip(names, [*sources, loans.build_holiday_mart(*sources)], strict=True)
    )
    return loan_checks.compute_start_date_coverage(dfs_by_name, period)


def loan_match_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count deals per date that are unmatched or fan out in the mart's start-date join."""
    return loan_checks.compute_match_coverage(
        *read_tables(spark, tables, DEALS, HOLIDAYS, PRODUCTS)
    )


def loan_holiday_mart_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Build the mart with as-of joins so versions with different start dates still match."""
    return loans.build_holiday_mart_as_of(
        *read_tables(spark, tables, DEALS, HOLIDAYS, PRODUCTS)
    )


def daily_holiday_exposure(
    spark: SparkSession, tables: str, period: Period = LOAN_YEAR
) -> DataFrame:
    """Compute loan count, client count and total amount on payment holiday per day and product."""
    return loans.compute_holiday_exposure(
        *read_tables(spark, tables, DEALS, HOLIDAYS), period
    )


def deal_client_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Join each deal version to the deduplicated client version valid on its start date."""
    return loans.join_deals_with_clients(*read_tables(spark, tables, DEALS, CLIENTS))


def loan_portfolio_rollforward(
    spark: SparkSession, tables: str, period: Period = LOAN_YEAR
) -> DataFrame:
    """Build a monthly portfolio roll-forward per product from added, removed and changed deals."""
    return loans.build_portfolio_rollforward(*read_tables(spark, tables, DEALS), period)
