"""Warehouse tables with exactly-once streaming updates, at a cost proportional to the batch size.

Late rows must never be dropped, so a batch can affect any part of a table. Instead of rewriting
those parts, each batch appends its changes, which are merged on read into one row per key. Once the
table has doubled since its last compaction, it is compacted again, which keeps the amortized cost
per row constant.

The batch ID is published atomically with the batch's rows. If Spark replays a batch after a
restart, a table that has already committed it skips it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.schemas import Table
from saldo.scratch import materialize_with
from saldo.sources.audit import AuditRecord
from saldo.sources.tables import stream_table
from saldo.sources.warehouse import Warehouse


class LiveTable(ABC):
    """Base class for a table ``name`` that is updated from a stream of ``source`` rows.

    ``change_columns`` is the schema of the appended rows. ``files_per_batch`` splits a backlog of
    files into batches. Every ``fold_every`` batches, the changes are counted and compacted if needed.
    """

    name: str
    source: Table
    change_columns: Mapping[str, str]
    files_per_batch: int | None = 1000
    fold_every = 32

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @property
    def changes(self) -> Table:
        """The changelog table that batches append to."""
        return Table(f"{self.name}_changes", self.change_columns, starts_empty=True)

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self.warehouse.marks(self.changes).get("batch_id", -1)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch, with one row per key."""
        return self._fold(self.warehouse.read(self.changes))

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in the warehouse.

        ``every`` is the trigger interval, such as ``'1 minute'``. If omitted, the query processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._prepare(stream)
            .writeStream.foreachBatch(self.apply)
            .outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/_streams/{self.changes.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def follow(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Call ``start`` on a stream of the source table's Parquet files under ``folder``."""
        stream = stream_table(
            self.warehouse.spark, folder, self.source, self.files_per_batch
        )
        return self.start(stream, every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, skipping it if it is already committed."""
        last_batch_id = self.last_batch
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.name} has batch {last_batch_id}; its checkpoint was lost"
            )
        if batch_id == last_batch_id:
            # Spark only commits streaming state when the batch is consumed, so run a no-op write.
            batch.write.format("noop").mode("append").save()
            return
        with self.warehouse.step(self.name, f"batch {batch_id}") as audit_record:
            changes = self._changes_in(batch, batch_id, audit_record)
            audit_record.rows_processed = self.warehouse.append(
                self.changes, changes, {"batch_id": batch_id}
            )
        if (batch_id + 1) % self.fold_every == 0:
            self._fold_if_doubled()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Select the required rows and columns of the stream, so Spark can prune the rest."""
        return stream

    @abstractmethod
    def _changes_in(
        self, batch: DataFrame, batch_id: int, audit_record: AuditRecord
    ) -> DataFrame:
        """Compute the changes to append for a batch, without reading the table."""

    @abstractmethod
    def _fold(self, changes: DataFrame) -> DataFrame:
        """Merge the changes into one equivalent change per key, regardless of arrival order."""

    def _fold_if_doubled(self) -> None:
        warehouse = self.warehouse
        changes = self.warehouse.read(self.changes)
        if changes.count() >= 2 * warehouse.marks(self.changes).get("folded_rows", 0):
            with warehouse.step(self.name, "folding") as audit_record:
                compacted, metrics = materialize_with(
                    self._fold(changes), folded_rows=F.count("*")
                )
                audit_record.rows_processed = warehouse.replace(
                    self.changes, compacted, marks=metrics
                )
