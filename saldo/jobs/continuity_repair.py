"""Repair continuity breaks in daily balances and rebuild the client balance mart."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import MONEY_TYPE
from saldo.jobs.loads import load_feed
from saldo.plans import continuity
from saldo.schemas import (
    CLIENT_ACCOUNTS,
    CLIENT_BALANCE_MART,
    CURRENCY_DICTIONARY,
    CURRENCY_DICTIONARY_FEED,
    DAILY_SUMS,
    Table,
)
from saldo.session import observe_metrics, run_concurrently
from saldo.sources.warehouse import Check, Warehouse

REPAIR_JOB_NAME = "continuity_repair"

CORRECTED_SUMS = DAILY_SUMS.with_columns(was_corrected="boolean")
CANDIDATE_CORRECTIONS = Table(
    "dq_balance_corrections",
    {
        "account_rk": "bigint",
        "effective_date": "date",
        "column_name": "string",
        "original_value": MONEY_TYPE,
        "corrected_value": MONEY_TYPE,
    },
    key=("account_rk", "effective_date", "column_name"),
)

# Metrics reported by a repair: the breaks it found and the profile of the rebuilt mart.
_REPAIR_METRIC_COLUMNS = {
    "total_inconsistencies": "bigint",
    "affected_accounts": "bigint",
    "rows_changed": "bigint",
    "remaining_inconsistencies": "bigint",
    "total_records": "bigint",
    "unique_accounts": "bigint",
    "min_date": "date",
    "max_date": "date",
}


class ContinuityCheckError(ValueError):
    """Raised when the rebuilt mart still has continuity breaks."""


def write_candidate_corrections(
    warehouse: Warehouse, corrected_df: DataFrame
) -> dict[str, int]:
    """Write both candidate corrections for each break; return the break and account counts."""
    with warehouse.step(CANDIDATE_CORRECTIONS.name) as run:
        candidates = continuity.list_candidate_corrections(corrected_df)
        run.rows_processed = warehouse.replace(CANDIDATE_CORRECTIONS, candidates)
        accounts = warehouse.read(CANDIDATE_CORRECTIONS).select("account_rk").distinct()
        run.details = {
            "total_inconsistencies": run.rows_processed // 2,
            "affected_accounts": accounts.count(),
        }
    return run.details


def correct_opening_sums(
    warehouse: Warehouse, before_publish: Check | None = None
) -> int:
    """Overwrite the daily balances with deduplicated, corrected rows; return the number corrected.

    ``before_publish`` receives the rows, including their original values, before they are published.
    """
    with warehouse.step(DAILY_SUMS.name) as run:
        corrected_df = continuity.corrected_sums(warehouse.read(DAILY_SUMS))
        corrected_df, observation = observe_metrics(
            corrected_df, changed=F.count_if("was_corrected")
        )
        table = CORRECTED_SUMS.with_columns(
            original_in_sum=MONEY_TYPE, prev_date="date"
        )
        warehouse.replace(table, corrected_df, before_publish)
        run.rows_processed = observation.get["changed"]
    return run.rows_processed


def rebuild_mart(warehouse: Warehouse) -> dict[str, Any]:
    """Overwrite the client balance mart if it passes the continuity check; return its profile."""
    with warehouse.step(CLIENT_BALANCE_MART.name) as run:

        def check_continuity(written_df: DataFrame) -> None:
            profile = (
                continuity.summarize_breaks(written_df)
                .drop("affected_accounts")
                .first()
                .asDict()
            )
            remaining_breaks = profile.pop("total_inconsistencies")
            run.details = {"remaining_inconsistencies": remaining_breaks, **profile}
            if remaining_breaks:
                raise ContinuityCheckError(f"{remaining_breaks} breaks remain")

        sources = map(
            warehouse.read, (DAILY_SUMS, CLIENT_ACCOUNTS, CURRENCY_DICTIONARY)
        )
        mart = continuity.build_client_balance_mart(*sources)
        run.rows_processed = warehouse.replace(
            CLIENT_BALANCE_MART, mart, check_continuity
        )
    return run.details


def repair_continuity(warehouse: Warehouse) -> dict[str, Any]:
    """Find and correct continuity breaks, load the currency names, then rebuild and validate the mart.

    The repair metrics are returned and recorded in the audit log for ``read_repair_history``.
    """
    with warehouse.step(REPAIR_JOB_NAME) as run:

        def record_candidates(corrected_df: DataFrame) -> None:
            run.details |= write_candidate_corrections(warehouse, corrected_df)

        run.rows_processed, _ = run_concurrently(
            warehouse.spark,
            lambda: correct_opening_sums(warehouse, record_candidates),
            lambda: load_feed(warehouse, CURRENCY_DICTIONARY_FEED),
        )
        run.details |= {"rows_changed": run.rows_processed} | rebuild_mart(warehouse)
    return run.details


def read_repair_history(warehouse: Warehouse) -> DataFrame:
    """Return the metrics and ``end_time`` of every completed repair."""
    return warehouse.audit.read_details(_REPAIR_METRIC_COLUMNS).drop("table_name")
