"""Versioned Parquet tables that jobs can overwrite safely: write, validate, then publish.

Spark's overwrite mode deletes a table before writing the new one, and dynamic partition overwrite
leaves stale data in a partition whose new result is empty. Here every write goes to a new folder,
and a small manifest that lists the table's current folders is published afterwards::

    <root>/<table>/write_id=<id>/[on_date=2018-01-01/]part-*.parquet
    <root>/<table>/_manifests/0000000007.json

As a result, a failed write leaves the table unchanged, a table can be rebuilt from itself, and a
DataFrame stays pinned to the snapshot it was read from. Nothing is ever deleted;
``superseded_folders`` lists cleanup candidates for a retention policy. A table supports one writer
at a time; a log supports concurrent writers.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators import union_all
from saldo.schemas import BOOKKEEPING_COLUMNS, Table
from saldo.scratch import create_scratch_folder, scratch_scope
from saldo.session import observe_metrics
from saldo.sources.audit import AUDIT_LOG, AuditLog, AuditRecord
from saldo.sources.storage import Storage
from saldo.sources.tables import empty_table, table_path

Partition = Any
"""A partition value (date or number), or a tuple of values for multiple partition columns."""

Check = Callable[[DataFrame], object]
"""A callback that validates newly written rows and raises to prevent publishing them."""

Checkpoints = Mapping[str, Any]
"""Small metadata values, such as a streaming batch ID, published atomically with the rows."""

# Spark treats this as a partition column, so one scan can cover the folders of many writes.
_WRITE_PREFIX = "write_id=w"
# Session config key identifying the warehouse whose tables are registered as temp views.
_VIEWS_WAREHOUSE_CONF_KEY = "saldo.views.warehouse"


@dataclass
class _Manifest:
    """Metadata for one version of a table.

    ``writes`` maps each partition to the write folders that hold its rows; an unpartitioned table
    has one partition with an empty name. ``source`` is the folder with the table's initial rows,
    if they are still part of the table.
    """

    version: int = 0
    table: dict[str, Any] | None = None
    source: str | None = None
    writes: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """Manages the tables and audit log under ``root``. Table writes return their row count.

    A table that hasn't been written starts with its rows from ``source``, if any. The source is a
    read-only folder of tables in a layout supported by ``read_table``.
    """

    def __init__(
        self, spark: SparkSession, root: str, source: str | None = None
    ) -> None:
        self.spark = spark
        self._storage = Storage(spark, str(root))
        self.root = self._storage.qualified(str(root))
        self.audit = AuditLog(spark, self._storage, f"{self.root}/{AUDIT_LOG.name}")
        self._versions_seen: dict[str, int] = {}
        self._appending = threading.Lock()
        self._source = None
        if source is not None:
            self._source_storage = Storage(spark, str(source))
            self._source = self._source_storage.qualified(str(source))
            if not self._source_storage.exists(self._source):
                raise FileNotFoundError(self._source)

    @classmethod
    def scratch(cls, spark: SparkSession, source: str) -> Warehouse:
        """Create a temporary, application-scoped warehouse for jobs whose output isn't retained."""
        return cls(spark, create_scratch_folder(spark), source)

    @contextmanager
    def step(self, table_name: str, scope: object = None) -> Iterator[AuditRecord]:
        """Run a job step with its own audit record, and clean up its scratch tables on exit."""
        with self.audit.run(table_name, scope) as audit_record, scratch_scope():
            yield audit_record

    def table(self, name: str) -> Table:
        """Return the table definition from the latest manifest."""
        definition = self._manifest(Table(name, {})).table
        if definition is None:
            raise LookupError(f"no table {name} has been written under {self.root}")
        return Table(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in definition.items()}
        )

    def marks(self, table: Table) -> dict[str, Any]:
        """Return the latest value of each checkpoint published with the table's writes."""
        return self._manifest(table).marks

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of the table."""
        manifest = self._manifest(table)
        return self._read(table, manifest.writes, manifest.source)

    def is_filled(self, table: Table) -> bool:
        """Return whether the table has published writes or initial data in the source."""
        manifest = self._manifest(table)
        return bool(manifest.writes or manifest.source)

    def table_names(self) -> list[str]:
        """List the names of the tables that have been created or written."""
        candidates = [Table(name, {}) for name in self._storage.names(self.root)]
        return [
            t.name
            for t in candidates
            if self._storage.exists(_manifest_folder(self.root, t))
        ]

    def register_views(self) -> None:
        """Register each written table as a temp view of the same name.

        Views refresh after each write in this session. Call again to see other sessions' writes.
        """
        self.spark.conf.set(_VIEWS_WAREHOUSE_CONF_KEY, self.root)
        for name in self.table_names():
            self._register_view(self.table(name))

    def add_to_log(self, log_table: Table, df: DataFrame) -> None:
        """Append rows to a log in a new folder. Safe to call from concurrent processes."""
        self._write(log_table, df)

    def read_log(self, log_table: Table) -> DataFrame:
        """Read all rows appended to a log."""
        table_root = f"{self.root}/{log_table.name}"
        return self._read(log_table, {"": self._storage.names(table_root)})

    def has_partitions(self, table: Table) -> bool:
        """Return whether individual partitions can be read and replaced.

        This is false while the table still includes rows from the source.
        """
        return bool(table.partition_by) and not self._manifest(table).source

    def read_partitions(
        self, table: Table, partitions: Iterable[Partition]
    ) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        writes = self._partitioned_manifest(table).writes
        names = (_partition_name(table, partition) for partition in partitions)
        return self._read(table, {name: writes.get(name, []) for name in names})

    def missing_partitions(
        self, table: Table, partitions: Iterable[Partition]
    ) -> list[Partition]:
        """Return the given partitions that were never written. Empty ones count as written."""
        writes = self._partitioned_manifest(table).writes
        return [
            value for value in partitions if _partition_name(table, value) not in writes
        ]

    def written_days(self, table: Table) -> list[date]:
        """Return the sorted dates of a date-partitioned table, including empty partitions."""
        names = self._partitioned_manifest(table).writes
        return sorted(date.fromisoformat(name.partition("=")[2]) for name in names)

    def create(self, table: Table) -> None:
        """Create the table with its schema and key if it doesn't exist. Existing rows are kept."""
        manifest = self._manifest(table)
        if not manifest.version:
            self._publish(table, manifest)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        check: Check | None = None,
        marks: Checkpoints | None = None,
    ) -> int:
        """Overwrite the entire table, provided that the new rows pass ``check``."""
        manifest = self._manifest(table)
        row_count, writes = self._write(table, df)
        if check:
            check(self._read(table, writes))
        manifest.source, manifest.writes = None, writes
        self._publish(table, manifest, marks)
        return row_count

    def append(
        self, table: Table, df: DataFrame, marks: Checkpoints | None = None
    ) -> int:
        """Append rows without rewriting existing files. Safe to call from concurrent threads."""
        row_count, writes = self._write(table, df)
        with self._appending:
            manifest = self._manifest(table)
            for partition, write_ids in writes.items():
                manifest.writes.setdefault(partition, []).extend(write_ids)
            self._publish(table, manifest, marks)
        return row_count

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Partition],
        check: Check | None = None,
        marks: Checkpoints | None = None,
    ) -> int:
        """Atomically overwrite exactly the given partitions. Those with no new rows become empty."""
        manifest = self._partitioned_manifest(table)
        cleared_partitions = {
            _partition_name(table, partition): [] for partition in partitions
        }
        row_count, writes = self._write(table, df)
        if unexpected := writes.keys() - cleared_partitions.keys():
            raise ValueError(
                f"rows for {table.name} lie outside the partitions: {sorted(unexpected)}"
            )
        if check:
            check(self._read(table, writes))
        manifest.writes |= cleared_partitions | writes
        self._publish(table, manifest, marks)
        return row_count

    def compact(self, table: Table) -> int:
        """Rewrite the table into evenly sized files, for example after many small appends."""
        manifest = self._manifest(table)
        df = self._read(table, manifest.writes, manifest.source)
        row_count, writes = self._write(
            table, df if table.partition_by else df.hint("rebalance")
        )
        manifest.source, manifest.writes = (
            None,
            {name: [] for name in manifest.writes} | writes,
        )
        self._publish(table, manifest)
        return row_count

    def superseded_folders(self, table: Table) -> list[str]:
        """List folders not in the current manifest: superseded, failed and in-progress writes."""
        table_root = f"{self.root}/{table.name}"
        active_ids = {
            write_id
            for write_ids in self._manifest(table).writes.values()
            for write_id in write_ids
        }
        write_folders = [
            name
            for name in self._storage.names(table_root)
            if name.startswith(_WRITE_PREFIX)
        ]
        return [
            f"{table_root}/{name}" for name in write_folders if name not in active_ids
        ]

    def _manifest(self, table: Table) -> _Manifest:
        version = self._versions_seen.get(table.name)
        if version is None:
            names = self._storage.names(_manifest_folder(self.root, table))
            version = int(names[-1].removesuffix(".json")) if names else 0
        while self._storage.exists(self._manifest_path(table, version + 1)):
            version += 1
        self._versions_seen[table.name] = version
        if version:
            text = self._storage.read_text(self._manifest_path(table, version))
            return _Manifest(**json.loads(text))
        return _Manifest(source=self._source if self._is_in_source(table) else None)

    def _is_in_source(self, table: Table) -> bool:
        if self._source is None or table.starts_empty:
            return False
        candidate_paths = table_path(self._source, table), _manifest_folder(
            self._source, table
        )
        return any(map(self._source_storage.exists, candidate_paths))

    def _partitioned_manifest(self, table: Table) -> _Manifest:
        manifest = self._manifest(table)
        if manifest.source:
            raise ValueError(
                f"{table.name} has no partitions until its source rows are replaced"
            )
        return manifest

    def _manifest_path(self, table: Table, version: int) -> str:
        return f"{_manifest_folder(self.root, table)}/{version:010d}.json"

    def _publish(
        self, table: Table, manifest: _Manifest, marks: Checkpoints | None = None
    ) -> None:
        manifest.version += 1
        manifest.table = asdict(table)
        manifest.marks.update(marks or {})
        path = self._manifest_path(table, manifest.version)
        self._storage.create(path, json.dumps(asdict(manifest), indent=1))
        if self.spark.conf.get(_VIEWS_WAREHOUSE_CONF_KEY, None) == self.root:
            self._register_view(table)

    def _register_view(self, table: Table) -> None:
        self.read(table).drop(*BOOKKEEPING_COLUMNS).createOrReplaceTempView(table.name)

    def _read(
        self, table: Table, writes: Mapping[str, list[str]], source: str | None = None
    ) -> DataFrame:
        table_root = f"{self.root}/{table.name}"
        dfs = [read_table(self.spark, source, table)] if source else []
        if paths := [
            f"{table_root}/{write_id}/{name}"
            for name in writes
            for write_id in writes[name]
        ]:
            options = {"basePath": table_root} if table.partition_by else {}
            dfs.append(
                self.spark.read.schema(table.ddl).options(**options).parquet(*paths)
            )
        if not dfs:
            return empty_table(self.spark, table)
        return union_all(df.selectExpr(*table.columns) for df in dfs)

    def _write(self, table: Table, df: DataFrame) -> tuple[int, dict[str, list[str]]]:
        """Write rows to a new folder and return the row count and manifest entries."""
        write_id = _WRITE_PREFIX + uuid.uuid4().hex
        folder = f"{self.root}/{table.name}/{write_id}"
        df = df.selectExpr(
            *[f"CAST({c} AS {t}) AS {c}" for c, t in table.columns.items()]
        )
        if table.partition_by:
            # Rebalance to split large partitions across tasks and produce evenly sized files.
            df = df.hint("rebalance", *table.partition_by)
        df, observation = observe_metrics(df, count=F.count("*"))
        df.write.partitionBy(*table.partition_by).parquet(folder)
        partitions = [""]
        for _ in table.partition_by:
            partitions = [
                f"{p}/{n}" for p in partitions for n in self._storage.names(folder + p)
            ]
        return observation.get["count"], {
            name.lstrip("/"): [write_id] for name in partitions
        }


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a warehouse root or from a folder containing ``<name>.parquet``."""
    if Storage(spark, str(folder)).exists(_manifest_folder(folder, table)):
        return Warehouse(spark, folder).read(table)
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from one folder, in the given order."""
    return [read_table(spark, folder, table) for table in tables]


def _manifest_folder(root: str, table: Table) -> str:
    return f"{root}/{table.name}/_manifests"


def _partition_name(table: Table, partition: Partition) -> str:
    values = partition if isinstance(partition, tuple) else (partition,)
    return "/".join(
        f"{c}={value}" for c, value in zip(table.partition_by, values, strict=True)
    )
