"""Load delivered files into warehouse tables.

A file with any invalid line is rejected entirely, and a table with no accepted files is left
unchanged. All loads are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import total_sum
from saldo.jobs.file_log import FileLog, read_file_log
from saldo.operators.joins import lookup_join
from saldo.operators.keys import assert_unique
from saldo.plans.loans import END, fill_null_end_dates
from saldo.schemas import DELIVERY_LINES, POSTINGS, Feed, Table
from saldo.scratch import scratch_scope
from saldo.session import run_concurrently
from saldo.sources.audit import FAILED, AuditRecord
from saldo.sources.deliveries import Deliveries, Delivery
from saldo.sources.warehouse import Warehouse

_INVALID_DATE_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "column_name": "string",
    "field_value": "string",
    "is_final": "boolean",
    "stored_date": "date",
}


class LoadResult(NamedTuple):
    """Metrics from loading one feed.

    ``rows_read`` counts the data lines in accepted files. ``dates_lost`` counts the dates in those
    files that could not be parsed and were loaded as null.
    """

    files_accepted: int
    files_failed: int
    rows_read: int
    rows_processed: int
    rows_before: int
    rows_after: int
    dates_lost: int = 0


LoadStrategy = Callable[[Warehouse, Delivery], int]
"""Loads a feed's accepted files into its table and returns the number of rows loaded."""

ApprovalCallback = Callable[[Delivery], object]
"""Inspects a feed's validated files before its table is modified; raises to abort the load."""


def reload(warehouse: Warehouse, delivery: Delivery) -> int:
    """Overwrite the table, keeping the entire latest row per key and filling null end dates."""
    table = delivery.feed.table
    df = delivery.latest() if table.key else delivery.rows()
    if END in table.columns:
        df = fill_null_end_dates(df)
    return warehouse.replace(
        with_source_file(table), _add_missing_columns(df, delivery.feed)
    )


def append(warehouse: Warehouse, delivery: Delivery) -> int:
    """Append rows without deduplicating, skipping files whose ``file_id`` is already loaded."""
    table = with_source_file(delivery.feed.table)
    if table.key:
        raise ValueError(f"appending could repeat the key of {table.name}")
    loaded_file_ids = warehouse.read(table).select("file_id").dropna().distinct()
    new_rows = lookup_join(delivery.rows(), loaded_file_ids, ["file_id"], "left_anti")
    return warehouse.append(table, _add_missing_columns(new_rows, delivery.feed))


def merge(
    warehouse: Warehouse,
    delivery: Delivery,
    *,
    verify_key: bool = False,
    without_key: LoadStrategy = reload,
) -> int:
    """Upsert by the table's key, falling back to the ``without_key`` strategy if it has none.

    For a partitioned table, only the partitions in the delivery are read and rewritten. An upsert
    cannot introduce duplicate keys; ``verify_key`` catches duplicates already in the table.
    """
    table = with_merge_outcome(delivery.feed.table)
    if not table.key:
        return without_key(warehouse, delivery)
    read = partial(warehouse.read, table)
    write = partial(warehouse.replace, table)
    if warehouse.has_partitions(table):
        # Partitions are daily, so this list is small enough to collect to the driver.
        affected_partitions = (
            delivery.rows().select(*table.partition_by).distinct().collect()
        )
        read = partial(warehouse.read_partitions, table, affected_partitions)
        write = partial(
            warehouse.replace_partitions, table, partitions=affected_partitions
        )

    merged = delivery.merged_into(read().select(*delivery.feed.table.columns))
    write(merged, check=partial(assert_unique, key=table.key) if verify_key else None)
    return read().filter("lines_applied > 0").count()


def with_merge_outcome(table: Table) -> Table:
    """Extend the schema with the columns in which ``merge`` records each row's outcome."""
    return table.with_columns(lines_applied="bigint", was_stored="boolean")


def with_source_file(table: Table) -> Table:
    """Extend the schema with the ``file_id`` lineage column set by ``reload`` and ``append``."""
    return table.with_columns(file_id="bigint")


def get_invalid_dates_table(feed: Feed) -> Table:
    """Return the table listing the invalid dates that the feed's last load set to null."""
    key = ("file_id", "line_no", "column_name")
    return Table(
        f"dq_lost_dates_{feed.table.name}",
        _INVALID_DATE_COLUMNS,
        key,
        starts_empty=True,
    )


def load_feeds(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    strategy: LoadStrategy = merge,
    max_retries: int = 0,
    approve: ApprovalCallback | None = None,
) -> dict[str, LoadResult]:
    """Validate the feeds' files in one pass and load the accepted ones using ``strategy``.

    Tables are loaded concurrently, and the results are keyed by table name. A failed load is
    retried up to ``max_retries`` times without blocking the others; its error is raised once they
    finish. Each attempt is recorded in the audit log and, per file, in the file log.
    """

    def load_with_retry(feed: Feed, attempt_no: int = 1) -> LoadResult:
        try:
            with warehouse.step(feed.table.name, feed.file_name) as run:
                run.details = {"attempt_no": attempt_no}
                return _attempt_load(
                    warehouse, run, deliveries, feed, strategy, approve
                )
        except Exception:
            if attempt_no > max_retries:
                raise
        return load_with_retry(feed, attempt_no + 1)

    with scratch_scope():
        deliveries = Deliveries(warehouse.read(DELIVERY_LINES), feeds)
        results = run_concurrently(
            warehouse.spark, *[partial(load_with_retry, feed) for feed in feeds]
        )
    return {
        feed.table.name: result for feed, result in zip(feeds, results, strict=True)
    }


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    strategy: LoadStrategy = merge,
    max_retries: int = 0,
    approve: ApprovalCallback | None = None,
) -> LoadResult:
    """Load one feed with ``load_feeds``. Processes may load different feeds concurrently."""
    return load_feeds(warehouse, [feed], strategy, max_retries, approve)[
        feed.table.name
    ]


def read_load_history(warehouse: Warehouse) -> DataFrame:
    """Return each completed load's ``LoadResult`` fields, ``table_name`` and ``end_time``."""
    return warehouse.audit.read_details(dict.fromkeys(LoadResult._fields, "bigint"))


def read_load_attempts(warehouse: Warehouse) -> DataFrame:
    """Return every load attempt that logged files, including failures, with its file count."""
    details = F.col("details")
    file_counts = (
        read_file_log(warehouse)
        .groupBy("run_id")
        .agg(F.count("*").alias("files_recorded"))
    )
    return (
        warehouse.audit.read()
        .filter(F.map_contains_key(details, "attempt_no"))
        .join(file_counts, "run_id")
        .select(
            "table_name",
            details["attempt_no"].cast("int").alias("attempt_no"),
            "status",
            "files_recorded",
            "rows_processed",
            details["rows_after"].cast("bigint").alias("rows_after"),
            F.when(F.col("status") == FAILED, F.col("error_message")).alias(
                "error_message"
            ),
        )
    )


def read_merge_actions(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each row with the ``load_action`` taken by the last ``merge`` that wrote it."""
    action = F.when(~F.col("was_stored"), "inserted").when(
        F.col("lines_applied") > 0, "updated"
    )
    return (
        warehouse.read(with_merge_outcome(table))
        .fillna({"lines_applied": 0, "was_stored": True})
        .withColumn("load_action", action.otherwise("kept"))
    )


def reconcile_postings(warehouse: Warehouse) -> DataFrame:
    """Return daily counts of initial and file-loaded postings, with credit and debit totals."""
    return (
        warehouse.read(with_source_file(POSTINGS))
        .groupBy("oper_date")
        .agg(
            F.count_if(F.isnull("file_id")).alias("rows_before"),
            F.count("file_id").alias("rows_appended"),
            F.count("*").alias("rows_after"),
            total_sum("credit_amount").alias("credit_total"),
            total_sum("debet_amount").alias("debet_total"),
        )
    )


def _attempt_load(
    warehouse: Warehouse,
    run: AuditRecord,
    deliveries: Deliveries,
    feed: Feed,
    strategy: LoadStrategy,
    approve: ApprovalCallback | None,
) -> LoadResult:
    spark = warehouse.spark
    file_log = FileLog(warehouse, run)

    def record_row_count() -> int:
        run.details["rows_after"] = warehouse.read(feed.table).count()
        return run.details["rows_after"]

    def load_delivery() -> int:
        _write_invalid_dates(warehouse, delivery, run)
        if approve:
            approve(delivery)
        return strategy(warehouse, delivery) if delivery.files_accepted else 0

    try:
        rows_before, delivery = run_concurrently(
            spark, record_row_count, lambda: deliveries.of(feed)
        )
        run.details |= delivery.null_dates
        run.rows_processed, _ = run_concurrently(
            spark, load_delivery, lambda: file_log.started(delivery.files)
        )
    except Exception as error:
        file_log.aborted(deliveries.files(feed), error)
        raise
    accepted = delivery.files_accepted
    rejected = delivery.files_failed
    rows_after, _ = run_concurrently(
        spark, record_row_count, lambda: file_log.finished(delivery.files, rejected)
    )
    row_counts = delivery.rows_read, run.rows_processed, rows_before, rows_after
    result = LoadResult(accepted, rejected, *row_counts, delivery.dates_lost)
    run.details |= result._asdict()
    return result


def _write_invalid_dates(
    warehouse: Warehouse, delivery: Delivery, run: AuditRecord
) -> None:
    table = get_invalid_dates_table(delivery.feed)
    if delivery.dates_lost:
        warehouse.replace(
            table, delivery.lost_dates(warehouse.read(delivery.feed.table))
        )
        run.warn(f"dates turned into nulls: {delivery.dates_lost}; see {table.name}")
    elif warehouse.is_filled(table):
        warehouse.replace(table, warehouse.read(table).limit(0))


def _add_missing_columns(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select("*", *[F.lit(None).alias(name) for name in feed.not_delivered])
