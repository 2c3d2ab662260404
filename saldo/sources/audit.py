"""Audit log of ETL runs, recording the target table, timing and status of each.

Each run writes one small JSON file when it starts and another when it ends. These are stored
separately from the tables, so they survive job failures. A killed run stays 'IN PROGRESS'.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions import all_of
from saldo.schemas import Table
from saldo.sources.storage import Storage
from saldo.sources.tables import empty_table

IN_PROGRESS = "IN PROGRESS"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
STOPPED = "STOPPED"

AUDIT_LOG = Table(
    "etl_log",
    {
        "run_id": "string",
        "table_name": "string",
        "scope": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "status": "string",
        "rows_processed": "bigint",
        "error_message": "string",
        "details": "map<string,string>",
    },
    key=("run_id",),
)

log = logging.getLogger(__name__)


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()


@dataclass
class AuditRecord:
    """Audit record for a single run.

    The job sets ``rows_processed`` and adds any other metrics to ``details``. It also sets
    ``status`` if it stops intentionally.
    """

    table_name: str
    scope: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: str = field(default_factory=_utc_now_iso)
    end_time: str | None = None
    status: str = IN_PROGRESS
    rows_processed: int = 0
    error_message: str | None = None
    details: dict[str, Any] = field(default_factory=dict)

    def warn(self, message: str) -> None:
        """Record and log a warning without failing the run."""
        self.error_message = (
            f"{self.error_message}. {message}" if self.error_message else message
        )
        log.warning("%s: %s", self.table_name, message)


class AuditLog:
    """Reads and writes the audit records stored in a directory."""

    def __init__(self, spark: SparkSession, storage: Storage, folder: str) -> None:
        self._spark = spark
        self._storage = storage
        self._folder = folder

    @contextmanager
    def run(self, table_name: str, scope: object = None) -> Iterator[AuditRecord]:
        """Audit the enclosed block. ``scope`` identifies the part of the table being processed."""
        record = AuditRecord(table_name, None if scope is None else str(scope))
        self._save(record, "start")
        try:
            yield record
        except BaseException as error:
            record.status, record.error_message = (
                FAILED,
                f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            if record.status == IN_PROGRESS:
                record.status = COMPLETED
            record.end_time = _utc_now_iso()
            self._save(record, "end")
            label = f"{table_name} {record.scope}" if record.scope else table_name
            details = "".join(
                f", {name} {value}" for name, value in record.details.items()
            )
            log.info(
                "%s %s: %d rows%s", label, record.status, record.rows_processed, details
            )

    def read(self) -> DataFrame:
        """Return the latest record for each run."""
        if not self._storage.exists(self._folder):
            return empty_table(self._spark, AUDIT_LOG)
        events = self._spark.read.schema(AUDIT_LOG.ddl).json(self._folder)
        latest_record = F.max_by(F.struct("*"), F.isnotnull("end_time")).alias("run")
        return events.groupBy("run_id").agg(latest_record).select("run.*")

    def read_details(self, columns: Mapping[str, str]) -> DataFrame:
        """Return the requested details as typed columns for completed runs that have them all."""
        detail_cols = [
            F.col("details")[name].cast(columns[name]).alias(name) for name in columns
        ]
        return (
            self.read()
            .filter(F.col("status") == COMPLETED)
            .filter(all_of(F.map_contains_key("details", name) for name in columns))
            .select("table_name", *detail_cols, "end_time")
        )

    def _save(self, record: AuditRecord, event: str) -> None:
        path = f"{self._folder}/{record.run_id}-{event}.json"
        self._storage.create(path, json.dumps(asdict(record), default=str))
