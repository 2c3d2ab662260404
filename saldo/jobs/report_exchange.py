"""Export the trial balance to a file, apply manual edits and import it into a copy of the table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from saldo.functions.money import MONEY_TYPE
from saldo.jobs.file_log import FileLog
from saldo.operators.adjust import update_first_rows, get_first_rows
from saldo.operators.diff import diff_cells, compare_counts, join_old_and_new
from saldo.operators.keys import assert_unique
from saldo.periods import Period
from saldo.schemas import DELIVERY_LINES, FILING_KEY, FILING_ORDER, TRIAL_BALANCE, Table
from saldo.scratch import materialize, scratch_scope
from saldo.session import run_concurrently
from saldo.sources.lines import is_data_line
from saldo.sources.report_files import (
    FILING_DIALECT,
    Dialect,
    validate_delivered_reports,
    parse_report_rows,
    write_report_file,
)
from saldo.sources.text_files import read_small_file
from saldo.sources.warehouse import Warehouse

REPORT_COPY = replace(TRIAL_BALANCE, name=f"{TRIAL_BALANCE.name}_v2", partition_by=())
IMPORTED_REPORTS = Table(
    f"{TRIAL_BALANCE.name}_imported",
    {"file_id": "bigint", **TRIAL_BALANCE.columns},
    key=("file_id", *FILING_KEY),
)

log = logging.getLogger(__name__)


class RowCountError(ValueError):
    """Raised when the written row count does not match the number of input data lines."""


def export_report(
    warehouse: Warehouse,
    path: str,
    table: Table = TRIAL_BALANCE,
    period: Period | None = None,
    dialect: Dialect = FILING_DIALECT,
) -> int:
    """Write a report table, optionally filtered to one period, to a file; return the row count."""
    with warehouse.step(f"{table.name} export", path) as run:
        df = warehouse.read(table)
        if period:
            df = df.filter((df.from_date == period.first) & (df.to_date == period.last))
        run.rows_processed = write_report_file(df, path, dialect)
    return run.rows_processed


def edit_report_file(
    spark: SparkSession,
    path: str,
    edited_path: str,
    new_values: Mapping[str, Column],
    num_rows: int,
    dialect: Dialect = FILING_DIALECT,
) -> list[Row]:
    """Copy a report file, updating its first ``num_rows`` rows; return the old and new amounts."""
    with scratch_scope():
        report = materialize(parse_report_rows(read_small_file(spark, path)))
        edits = get_first_rows(report, FILING_ORDER, num_rows).select(
            *TRIAL_BALANCE.key,
            *[F.col(name).alias(f"old_{name}") for name in new_values],
            *[
                value.cast(MONEY_TYPE).alias(f"new_{name}")
                for name, value in new_values.items()
            ],
        )
        edited_report = update_first_rows(report, FILING_ORDER, num_rows, new_values)
        write = partial(write_report_file, edited_report, edited_path, dialect)
        applied_edits, _ = run_concurrently(spark, edits.collect, write)
    for edit in applied_edits:
        log.info(
            "edited %s",
            " ".join(f"{name}={value}" for name, value in edit.asDict().items()),
        )
    return applied_edits


def import_report_file(
    warehouse: Warehouse, path: str, copy_table: Table = REPORT_COPY
) -> int:
    """Overwrite a copy of the report table from a report file and return the row count.

    The write is committed only if there is one row per data line and the keys are unique.
    """
    with warehouse.step(copy_table.name, path) as run:
        warehouse.create(copy_table)
        records = read_small_file(warehouse.spark, path)

        def validate(written: DataFrame) -> None:
            run_concurrently(
                warehouse.spark,
                lambda: _validate_row_count(
                    written, records.filter(is_data_line()).count()
                ),
                lambda: assert_unique(written, copy_table.key),
            )

        run.rows_processed = warehouse.replace(
            copy_table, parse_report_rows(records), validate
        )
    return run.rows_processed


def adjust_report_via_file(
    warehouse: Warehouse,
    output_dir: str,
    new_values: Mapping[str, Column],
    num_rows: int,
    dialect: Dialect = FILING_DIALECT,
) -> list[Row]:
    """Export the report, edit the file's first ``num_rows`` rows and import it into the copy table.

    The original report is unchanged, and both files remain in ``output_dir``. Return the edits.
    """
    export_path, edited_path = (
        f"{output_dir}/{TRIAL_BALANCE.name}{suffix}.csv" for suffix in ("", "_edited")
    )
    lossless_dialect = replace(dialect, quote_empty=True)
    export_report(warehouse, export_path, dialect=lossless_dialect)
    edits = edit_report_file(
        warehouse.spark,
        export_path,
        edited_path,
        new_values,
        num_rows,
        lossless_dialect,
    )
    import_report_file(warehouse, edited_path)
    return edits


def compare_with_copy(
    warehouse: Warehouse, copy_table: Table = REPORT_COPY
) -> DataFrame:
    """Return the amounts that differ between the report and its copy; audit-log the row counts."""
    joined = join_old_and_new(
        warehouse.read(TRIAL_BALANCE), warehouse.read(copy_table), TRIAL_BALANCE.key
    )
    with warehouse.step(f"{copy_table.name} comparison") as run:
        counts = compare_counts(joined).first()
        run.rows_processed, run.details = counts.new_rows, counts.asDict()
        if counts.only_old or counts.only_new:
            run.warn(
                f"rows only in the report: {counts.only_old}, in the copy: {counts.only_new}"
            )
    return diff_cells(joined, TRIAL_BALANCE.attributes).withColumnsRenamed(
        {"old_value": "original_value", "new_value": "modified_value"}
    )


def import_delivered_reports(warehouse: Warehouse) -> int:
    """Overwrite the imported reports from the delivered files, keeping one report per ``file_id``.

    Rejected files are skipped, and the reasons are recorded in the file log.
    """
    with warehouse.step(IMPORTED_REPORTS.name) as run:
        warehouse.create(IMPORTED_REPORTS)
        delivery = validate_delivered_reports(warehouse.read(DELIVERY_LINES))
        if delivery.files_accepted:
            validate = partial(_validate_row_count, expected=delivery.rows_read)
            run.rows_processed = warehouse.replace(
                IMPORTED_REPORTS, delivery.rows(), validate
            )
        FileLog(warehouse, run).finished(delivery.files, delivery.files_failed)
    return run.rows_processed


def _validate_row_count(written: DataFrame, expected: int) -> None:
    if (count := written.count()) != expected:
        raise RowCountError(f"{count} rows were written from {expected} data lines")
