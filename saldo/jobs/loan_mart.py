"""Refresh the loan holiday mart and restore it from delivered extracts."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from saldo.functions.money import TOTAL_TYPE
from saldo.jobs.loads import load_feeds, reload
from saldo.periods import Period
from saldo.plans.loan_checks import diff_reload, compute_start_date_coverage
from saldo.plans.loans import build_holiday_mart
from saldo.schemas import (
    DEAL_FEED,
    DEALS,
    DELIVERY_LINES,
    HOLIDAYS,
    LOAN_HOLIDAY_MART,
    PRODUCT_FEED,
    PRODUCTS,
    Table,
)
from saldo.session import observe_metrics, run_concurrently
from saldo.sources.deliveries import Delivery
from saldo.sources.warehouse import Warehouse

RELOAD_CHANGES = Table(
    "dq_deal_reload_changes",
    {
        "deal_rk": "bigint",
        "effective_from_date": "date",
        "change_type": "string",
        "changed_columns": "array<string>",
        "old_deal_sum": TOTAL_TYPE,
        "new_deal_sum": TOTAL_TYPE,
    },
    key=DEALS.key,
)

_SOURCES = (DEALS, HOLIDAYS, PRODUCTS)


@dataclass(frozen=True)
class RestoreResult:
    """Pre- and post-restore row counts and date coverage of the mart and its sources, by table."""

    before: dict[str, Row]
    after: dict[str, Row]


def refresh_mart(warehouse: Warehouse) -> int:
    """Fully rebuild the mart from the stored deals, holidays and products; return the row count."""
    with warehouse.step(LOAN_HOLIDAY_MART.name) as run:
        mart = build_holiday_mart(*map(warehouse.read, _SOURCES))
        run.rows_processed = warehouse.replace(LOAN_HOLIDAY_MART, mart)
    return run.rows_processed


def preview_reload(warehouse: Warehouse) -> dict[str, int]:
    """Write a dry-run diff of a full deals reload; return old and new row counts and the delta."""
    with warehouse.step(RELOAD_CHANGES.name) as run:
        existing = warehouse.read(DEALS)
        delivery = Delivery.check(warehouse.read(DELIVERY_LINES), DEAL_FEED)
        incoming = (
            delivery.latest() if delivery.files_accepted else warehouse.read(DEALS)
        )
        change_type = F.col("change_type")
        changes, metrics = observe_metrics(
            diff_reload(existing, incoming),
            difference=F.count_if(change_type == "added")
            - F.count_if(change_type == "removed"),
        )
        run.rows_processed = warehouse.replace(RELOAD_CHANGES, changes)
        old_count = existing.count()
        delta = metrics.get["difference"]
        run.details = {
            "old_rows": old_count,
            "new_rows": old_count + delta,
            "difference": delta,
        }
    return run.details


def restore_mart(warehouse: Warehouse, period: Period) -> RestoreResult:
    """Fully reload deals and products and rebuild the mart.

    Each table's date coverage for ``period`` is profiled before and after the restore, and saved in
    the audit record as JSON under ``before <table>`` and ``after <table>``. If the mart was never
    written, its initial profile is based on a mart computed from the stored source tables.
    """
    with warehouse.step("loan_holiday_restore", period) as run:
        # A DataFrame is pinned to the table versions it read, so the reload can run concurrently.
        before, _ = run_concurrently(
            warehouse.spark,
            _compute_date_coverage(warehouse, period).collect,
            lambda: load_feeds(warehouse, [DEAL_FEED, PRODUCT_FEED], reload),
        )
        run.rows_processed = refresh_mart(warehouse)
        after = _compute_date_coverage(warehouse, period).collect()
        run.details = {
            f"{phase} {profile.table_name}": json.dumps(profile.asDict(), default=str)
            for phase, profiles in (("before", before), ("after", after))
            for profile in profiles
        }
    return RestoreResult(
        *({row.table_name: row for row in rows} for rows in (before, after))
    )


def _compute_date_coverage(warehouse: Warehouse, period: Period) -> DataFrame:
    tables = {table.name: warehouse.read(table) for table in _SOURCES}
    is_written = warehouse.is_filled(LOAN_HOLIDAY_MART)
    mart = (
        warehouse.read(LOAN_HOLIDAY_MART)
        if is_written
        else build_holiday_mart(*tables.values())
    )
    return compute_start_date_coverage(tables | {LOAN_HOLIDAY_MART.name: mart}, period)
