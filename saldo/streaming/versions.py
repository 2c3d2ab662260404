"""Account and client versions updated from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.jobs.file_log import FileLog
from saldo.operators import union_all
from saldo.operators.keys import keep_last
from saldo.plans.clients import deduplicate
from saldo.schemas import ACCOUNT_FEED, ACCOUNTS, CLIENTS, DELIVERY_LINES
from saldo.sources.audit import AuditRecord
from saldo.sources.deliveries import Delivery, filter_feed_lines
from saldo.streaming.live_table import LiveTable

_LINEAGE_COLUMNS = {"file_id": "source_file_id", "line_no": "source_line_no"}


class LiveAccounts(LiveTable):
    """The stored account versions, upserted from delivered files that each arrive in one batch.

    Each row records its source file and line, so a late-arriving file can't overwrite newer data.
    """

    name = "live_account"
    source = DELIVERY_LINES
    change_columns = {
        **ACCOUNTS.columns,
        **dict.fromkeys(_LINEAGE_COLUMNS.values(), "bigint"),
    }
    # No limit: a delivered file may span many Parquet files and must be validated as a whole.
    files_per_batch = None

    def read(self) -> DataFrame:
        """Return the stored account versions merged with the changes from any committed batches."""
        return self._fold(union_all(map(self.warehouse.read, (self.changes, ACCOUNTS))))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_feed_lines(stream, ACCOUNT_FEED)

    def _changes_in(
        self, batch: DataFrame, batch_id: int, audit_record: AuditRecord
    ) -> DataFrame:
        delivery = Delivery.check(batch, ACCOUNT_FEED)
        # A committed batch is never reprocessed, so log its validation results before the commit.
        FileLog(self.warehouse, audit_record).finished(
            delivery.files, delivery.files_failed
        )
        return delivery.latest().withColumnsRenamed(_LINEAGE_COLUMNS)

    def _fold(self, changes: DataFrame) -> DataFrame:
        return keep_last(changes, ACCOUNTS.key, list(_LINEAGE_COLUMNS.values()))


class LiveClients(LiveTable):
    """Clients deduplicated by key, with the number of input rows for each key."""

    name = "live_client"
    source = CLIENTS
    change_columns = {**CLIENTS.columns, "rows_seen": "bigint"}

    def _changes_in(
        self, batch: DataFrame, batch_id: int, audit_record: AuditRecord
    ) -> DataFrame:
        return deduplicate(batch, rows_seen=F.count("*"))

    def _fold(self, changes: DataFrame) -> DataFrame:
        renamed_changes = changes.withColumnRenamed("rows_seen", "seen")
        return deduplicate(renamed_changes, rows_seen=F.sum("seen")).drop("seen")
