"""Orchestrate the month-end close, from loading delivered files to exporting the trial balance."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from saldo.jobs import loads
from saldo.jobs.daily_marts import DailyMartsRun, MissingDaysError
from saldo.jobs.report_exchange import export_report
from saldo.jobs.reporting import build_reports
from saldo.periods import Period
from saldo.schemas import BALANCE_MART, DETAIL_FEEDS
from saldo.sources.audit import COMPLETED
from saldo.sources.warehouse import Warehouse

CLOSE_JOB_NAME = "month_end_close"

log = logging.getLogger(__name__)


def close_month(
    warehouse: Warehouse,
    report_date: date,
    export_path: str,
    *,
    append_postings: bool = False,
    carry_forward: bool = False,
    from_start: bool = False,
) -> list[str]:
    """Run the month-end close stages in order and return the names of those that ran.

    A failed stage aborts the run, and the next call resumes from that stage. Once a close has
    completed, the next call reruns every stage to pick up new deliveries.

    Args:
        append_postings: Append the delivered postings instead of overwriting the existing ones.
        carry_forward: Require opening balances in the mart; never seed them from the source system.
        from_start: Also rerun completed stages, for example after files were corrected.
    """
    period = Period.reported_on(report_date)
    marts = DailyMartsRun(warehouse)

    def build_balances() -> int:
        return (
            0 if carry_forward else marts.open_period(period)
        ) + marts.fill_balances(period)

    stages = {
        "load": lambda: _load_details(warehouse, append_postings),
        "turnover": lambda: marts.fill_turnover(period.days),
        "balances": build_balances,
        "report": lambda: build_reports(warehouse, [report_date]).row_count,
        "export": lambda: export_report(warehouse, export_path, period=period),
    }
    pending = (
        list(stages)
        if from_start
        else _get_pending_stages(warehouse, report_date, list(stages))
    )
    log.info("closing %s: %s", period, ", ".join(pending))
    with warehouse.step(CLOSE_JOB_NAME, report_date):
        if carry_forward and warehouse.missing_partitions(BALANCE_MART, [period.eve]):
            raise MissingDaysError(f"the balances of {period.eve} aren't finished")
        for stage in pending:
            with warehouse.step(f"{CLOSE_JOB_NAME} {stage}", report_date) as run:
                run.rows_processed = stages[stage]()
    return pending


def _load_details(warehouse: Warehouse, append_postings: bool) -> int:
    strategy = partial(
        loads.merge, without_key=loads.append if append_postings else loads.reload
    )
    results = loads.load_feeds(warehouse, DETAIL_FEEDS, strategy)
    return sum(result.rows_processed for result in results.values())


def _get_pending_stages(
    warehouse: Warehouse, report_date: date, stages: list[str]
) -> list[str]:
    """Return the stages to run, based on the most recently started stage in the audit log."""
    step_names = [f"{CLOSE_JOB_NAME} {stage}" for stage in stages]
    last_step = (
        warehouse.audit.read()
        .filter(
            F.col("table_name").isin(step_names) & (F.col("scope") == str(report_date))
        )
        .orderBy(F.desc("start_time"))
        .first()
    )
    if last_step is None:
        return stages
    resume_index = step_names.index(last_step.table_name) + (
        last_step.status == COMPLETED
    )
    return stages[resume_index:] or stages
