"""Ingest, quarantine and stage delivered files before loading."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.jobs.file_log import FileLog
from saldo.operators import union_all
from saldo.operators.joins import lookup_join
from saldo.operators.keys import count_rows_per_key
from saldo.operators.running import with_running_total
from saldo.schemas import DELIVERY_LINES, Feed, Table
from saldo.scratch import materialize
from saldo.session import run_concurrently
from saldo.sources.deliveries import Deliveries, Delivery, find_bad_lines
from saldo.sources.text_files import LEGACY_ENCODING, read_lines, read_records
from saldo.sources.warehouse import Warehouse

RECEIVED_LINES = DELIVERY_LINES.with_columns(file_path="string", encoding="string")
RECEIVED_FILES = Table(
    "delivery_files",
    {"file_id": "bigint", "file_path": "string", "content_hash": "bigint"},
    key=("file_id",),
    starts_empty=True,
)
QUARANTINE = Table(
    "delivery_quarantine",
    {
        "file_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
    key=DELIVERY_LINES.key,
)


def receive_files(
    warehouse: Warehouse,
    input_path: str,
    fallback_encoding: str = LEGACY_ENCODING,
    *,
    quoted_line_breaks: bool = False,
    utf16: bool = False,
) -> int:
    """Overwrite the delivery lines from files at or under ``input_path``; return the line count.

    A file with the same path and content always keeps its ``file_id``, even if it is fetched again.
    New and changed files get IDs above all existing ones, in order of modification time, so their
    lines take precedence in a load.

    Args:
        quoted_line_breaks: Allow quoted fields to span multiple lines.
        utf16: Allow UTF-16 files with a byte order mark (BOM).
    """
    join_keys = RECEIVED_FILES.attributes
    with warehouse.step(DELIVERY_LINES.name, input_path) as run:
        read = read_records if quoted_line_breaks else read_lines
        lines = read(warehouse.spark, input_path, fallback_encoding, utf16=utf16)
        content_hash = F.bit_xor(F.xxhash64("line_no", "line_text")).alias(
            "content_hash"
        )
        files = materialize(lines.groupBy("file_path", "modified_at").agg(content_hash))

        known_files = warehouse.read(RECEIVED_FILES)
        max_id = (
            union_all([known_files, warehouse.read(DELIVERY_LINES)])
            .agg(F.max("file_id"))
            .first()[0]
        )
        new_files = files.join(known_files, join_keys, "left_anti").withColumn(
            "last_id", F.lit(max_id or 0)
        )
        numbered = with_running_total(
            new_files, "last_id", ["modified_at", "file_path"], F.lit(1)
        )
        warehouse.append(
            RECEIVED_FILES, numbered.withColumn("file_id", F.expr("last_id + row_no"))
        )

        file_ids = files.join(warehouse.read(RECEIVED_FILES), join_keys).select(
            "file_path", "file_id"
        )
        lines_with_ids = lookup_join(lines, file_ids, ["file_path"])
        run.rows_processed = warehouse.replace(RECEIVED_LINES, lines_with_ids)
    return run.rows_processed


def quarantine_bad_lines(warehouse: Warehouse, feeds: Sequence[Feed]) -> int:
    """Quarantine the feeds' invalid lines with their rejection reasons and return the count."""
    with warehouse.step(QUARANTINE.name) as run:
        bad_lines = find_bad_lines(warehouse.read(DELIVERY_LINES), feeds)
        run.rows_processed = warehouse.replace(QUARANTINE, bad_lines)
    return run.rows_processed


def get_staging_table(feed: Feed) -> Table:
    """Return the table to which ``stage_deliveries`` writes a feed's parsed rows."""
    columns = {**feed.columns, "file_id": "bigint", "line_no": "bigint"}
    return Table(f"stg_{feed.table.name}", columns, key=DELIVERY_LINES.key)


def stage_deliveries(warehouse: Warehouse, feeds: Sequence[Feed]) -> int:
    """Stage the parsed rows from accepted files and return the number of rejected files.

    Every file is logged before staging and again with its outcome, even if the job fails.
    """
    with warehouse.step("staging") as run:
        spark = warehouse.spark
        file_log = FileLog(warehouse, run)
        validated = Deliveries(warehouse.read(DELIVERY_LINES), feeds)
        try:
            deliveries = run_concurrently(
                spark, *[partial(validated.of, feed) for feed in feeds]
            )
            file_results = union_all(delivery.files for delivery in deliveries)
            file_log.started(file_results)
            run_concurrently(
                spark,
                *[
                    partial(_stage_delivery, warehouse, delivery)
                    for delivery in deliveries
                ],
            )
            staged_keys = union_all(
                _read_staged_keys(warehouse, feed) for feed in feeds
            ).distinct()
            join_keys = ["file_id", "table_name"]
            file_results = file_results.join(
                count_rows_per_key(staged_keys, join_keys), join_keys, "left"
            )
            rejected_count = sum(delivery.files_failed for delivery in deliveries)
            file_log.finished(file_results, rejected_count, rows="row_count")
        except Exception as error:
            file_log.aborted(validated.files(*feeds), error)
            raise
        run.rows_processed = sum(delivery.rows_read for delivery in deliveries)
    return rejected_count


def _stage_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    warehouse.replace(get_staging_table(delivery.feed), delivery.rows())


def _read_staged_keys(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return each staged row's file ID, table name and key (``line_no`` for keyless tables)."""
    row_key = F.to_json(F.struct(*(feed.table.key or ["line_no"]))).alias("row")
    table_name = F.lit(feed.table.name).alias("table_name")
    return warehouse.read(get_staging_table(feed)).select(
        "file_id", table_name, row_key
    )
