"""Per-file audit log, written with Spark because there can be millions of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.operators.keys import keep_last
from saldo.schemas import Table
from saldo.sources.audit import COMPLETED, FAILED, IN_PROGRESS, AuditRecord
from saldo.sources.warehouse import Warehouse

FILE_LOG = Table(
    "etl_file_log",
    {
        "run_id": "string",
        "file_id": "bigint",
        "table_name": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "status": "string",
        "rows_processed": "bigint",
        "first_bad_line": "bigint",
        "error_message": "string",
    },
    key=("run_id", "file_id", "table_name"),
)


def read_file_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest log record for each run, file and table."""
    return keep_last(warehouse.read_log(FILE_LOG), FILE_LOG.key, ["end_time"])


class FileLog:
    """Logs file statuses for a run. Input DataFrames need ``file_id`` and ``table_name``."""

    def __init__(self, warehouse: Warehouse, run: AuditRecord) -> None:
        self._warehouse = warehouse
        self._run = run

    def started(self, files: DataFrame) -> None:
        """Mark the files as in progress."""
        self._record(files, status=F.lit(IN_PROGRESS), end_time=F.lit(None))

    def aborted(self, files: DataFrame, error: Exception) -> None:
        """Mark the files as failed with the error that aborted the run."""
        self._record(files, status=F.lit(FAILED), error_message=F.lit(repr(error)))

    def finished(
        self, file_results: DataFrame, rejected_count: int, rows: str = "data_lines"
    ) -> None:
        """Log the validation result for each file.

        ``rows`` names the column holding each accepted file's row count. If any files were
        rejected, a warning with their count is added to the run's audit record.
        """
        if rejected_count:
            self._run.warn(f"refused files: {rejected_count}; see {FILE_LOG.name}")
        is_accepted = F.col("accepted")
        self._record(
            file_results,
            status=F.when(is_accepted, COMPLETED).otherwise(FAILED),
            rows_processed=zero_if_null(F.when(is_accepted, F.col(rows))),
            first_bad_line=F.col("first_bad_line"),
            error_message=F.col("error_message"),
        )

    def _record(self, files: DataFrame, **overrides: Column) -> None:
        defaults = {
            "run_id": F.lit(self._run.run_id),
            "start_time": F.lit(self._run.start_time),
            "end_time": F.current_timestamp(),
            "rows_processed": F.lit(0),
            "first_bad_line": F.lit(None),
            "error_message": F.lit(None),
        }
        self._warehouse.add_to_log(FILE_LOG, files.withColumns(defaults | overrides))
