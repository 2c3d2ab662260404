"""Queries that profile, validate and load delivered text files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saldo import schemas
from saldo.jobs import intake, loads
from saldo.jobs.file_log import read_file_log
from saldo.operators import union_all
from saldo.plans import delivery_profiles
from saldo.schemas import DELIVERY_LINES, LOAD_FEEDS
from saldo.session import run_concurrently
from saldo.sources.deliveries import Deliveries
from saldo.sources.lines import parse_named_fields
from saldo.sources.warehouse import Warehouse, read_table


def delivery_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse delivered files into named fields using each file's delimiter and header."""
    return parse_named_fields(read_table(spark, tables, DELIVERY_LINES))


def delivery_header_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report each file's CSV dialect and any header drift from its feed's schema."""
    return delivery_profiles.detect_header_drift(
        read_table(spark, tables, DELIVERY_LINES), LOAD_FEEDS
    )


def delivery_date_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each file's date formats and count the dates that would load as null."""
    return delivery_profiles.profile_dates(read_table(spark, tables, DELIVERY_LINES))


def delivery_control_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact control totals per file for reconciliation with the sender's totals."""
    return delivery_profiles.compute_control_totals(
        read_table(spark, tables, DELIVERY_LINES), LOAD_FEEDS
    )


def delivery_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find keys delivered with conflicting values and the line that deduplication keeps."""
    feeds = [feed for feed in LOAD_FEEDS if feed.table.key]
    deliveries = Deliveries(read_table(spark, tables, DELIVERY_LINES), feeds)
    validation_tasks = [partial(deliveries.of, feed) for feed in feeds]
    return union_all(
        map(delivery_profiles.conflicts, run_concurrently(spark, *validation_tasks))
    )


def delivery_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine invalid lines and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark, tables)
    intake.quarantine_bad_lines(warehouse, LOAD_FEEDS)
    return warehouse.read(intake.QUARANTINE)


def load_audit_log(spark: SparkSession, tables: str) -> DataFrame:
    """Stage accepted files and return the audit log for both accepted and rejected files."""
    warehouse = Warehouse.scratch(spark, tables)
    intake.stage_deliveries(warehouse, LOAD_FEEDS)
    return read_file_log(warehouse).drop("run_id", "start_time", "end_time")


def detail_layer_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the six ledger feeds into the detail layer and return row counts per table."""
    warehouse = Warehouse.scratch(spark, tables)
    loads.load_feeds(warehouse, schemas.DETAIL_FEEDS)
    return loads.read_load_history(warehouse).drop("dates_lost", "end_time")


def raw_layer_load(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert deals, products and currency names; return the deals with their merge actions."""
    warehouse = Warehouse.scratch(spark, tables)
    loads.load_feeds(warehouse, schemas.RAW_FEEDS)
    return loads.read_merge_actions(warehouse, schemas.DEALS).drop(
        "lines_applied", "was_stored"
    )


def deal_full_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Fully reload the deals, keeping the last line per key and filling null end dates."""
    warehouse = Warehouse.scratch(spark, tables)
    loads.load_feed(warehouse, schemas.DEAL_FEED, loads.reload)
    return warehouse.read(schemas.DEALS)


def opening_balance_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the delivered source balances, keeping the last line per key."""
    warehouse = Warehouse.scratch(spark, tables)
    loads.load_feed(
        warehouse, schemas.SOURCE_BALANCE_FEED, partial(loads.merge, verify_key=True)
    )
    return loads.read_merge_actions(warehouse, schemas.SOURCE_BALANCES).drop(
        "load_action"
    )


def ledger_partial_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert chart-of-accounts files, preserving existing values for columns a file omits."""
    warehouse = Warehouse.scratch(spark, tables)
    loads.load_feed(warehouse, schemas.CHART_FEED)
    return warehouse.read(schemas.CHART_OF_ACCOUNTS)


def currency_dictionary_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the currency name lookup table for client accounts."""
    warehouse = Warehouse.scratch(spark, tables)
    loads.load_feed(warehouse, schemas.CURRENCY_DICTIONARY_FEED)
    return warehouse.read(schemas.CURRENCY_DICTIONARY)


def posting_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append delivered postings without deduplication and reconcile daily counts and totals."""
    warehouse = Warehouse.scratch(spark, tables)
    loads.load_feed(warehouse, schemas.POSTING_FEED, loads.append)
    return loads.reconcile_postings(warehouse)


def load_date_warnings(spark: SparkSession, tables: str) -> DataFrame:
    """Load feeds with nullable dates; list dates coerced to null and the values overwritten."""
    warehouse = Warehouse.scratch(spark, tables)
    feeds = [
        feed
        for feed in LOAD_FEEDS
        if any(
            dtype == "date" and name not in feed.table.required
            for name, dtype in feed.columns.items()
        )
    ]
    loads.load_feeds(warehouse, feeds)
    return union_all(
        warehouse.read(loads.get_invalid_dates_table(feed)) for feed in feeds
    )
