"""Tests for atomic writes, the audit log and scratch folders."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saldo.schemas import Table
from saldo.scratch import materialize, scratch_scope, get_shared_folder
from saldo.session import run_concurrently
from saldo.sources.warehouse import Warehouse, read_table
from tests.support import fail, populate_warehouse, frame, jan, rows, get_audit_statuses

UNPARTITIONED_TABLE = Table("plain", {"day": "date", "n": "int"}, key=("n",))
PARTITIONED_TABLE = Table("daily", UNPARTITIONED_TABLE.columns, partition_by=("day",))


def test_replacing_table_from_itself_preserves_reader_snapshot(warehouse):
    populate_warehouse(warehouse, {UNPARTITIONED_TABLE: [(jan(1), 1)]})
    snapshot_df = warehouse.read(UNPARTITIONED_TABLE)

    assert (
        warehouse.replace(
            UNPARTITIONED_TABLE, snapshot_df.withColumn("n", F.col("n") + 1)
        )
        == 1
    )

    assert rows(warehouse.read(UNPARTITIONED_TABLE)) == [(jan(1), 2)]
    assert rows(snapshot_df) == [(jan(1), 1)]
    assert len(warehouse.superseded_folders(UNPARTITIONED_TABLE)) == 1


def test_failed_write_or_check_leaves_table_unchanged(spark, warehouse):
    populate_warehouse(warehouse, {UNPARTITIONED_TABLE: [(jan(1), 1)]})
    failing_df = spark.range(8).selectExpr(
        "NULL AS day", "if(id = 7, raise_error('no'), id) AS n"
    )

    with pytest.raises(PySparkException):
        warehouse.replace(UNPARTITIONED_TABLE, failing_df)
    with pytest.raises(RuntimeError):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            frame(spark, UNPARTITIONED_TABLE, [(jan(2), 2)]),
            check=fail,
        )

    assert rows(warehouse.read(UNPARTITIONED_TABLE)) == [(jan(1), 1)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    populate_warehouse(
        warehouse, {PARTITIONED_TABLE: [(jan(1), 1), (jan(2), 1), (jan(3), 1)]}
    )
    original_files = warehouse.read_partitions(PARTITIONED_TABLE, [jan(1)]).inputFiles()

    warehouse.replace_partitions(
        PARTITIONED_TABLE,
        frame(spark, PARTITIONED_TABLE, [(jan(2), 2)]),
        [jan(2), jan(3)],
    )

    assert rows(warehouse.read(PARTITIONED_TABLE)) == [(jan(1), 1), (jan(2), 2)]
    assert (
        warehouse.read_partitions(PARTITIONED_TABLE, [jan(1)]).inputFiles()
        == original_files
    )
    assert warehouse.missing_partitions(PARTITIONED_TABLE, [jan(3), jan(4)]) == [jan(4)]
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.replace_partitions(
            PARTITIONED_TABLE, frame(spark, PARTITIONED_TABLE, [(jan(1), 9)]), [jan(2)]
        )


def test_compaction_preserves_rows_commit_metadata_and_empty_partitions(
    spark, warehouse
):
    df = frame(spark, PARTITIONED_TABLE, [(jan(1), 1)])
    warehouse.replace_partitions(
        PARTITIONED_TABLE, df, [jan(1), jan(2)], marks={"run_no": 7}
    )
    warehouse.append(PARTITIONED_TABLE, df)

    assert warehouse.compact(PARTITIONED_TABLE) == 2

    assert len(warehouse.read(PARTITIONED_TABLE).inputFiles()) == 1
    assert warehouse.marks(PARTITIONED_TABLE) == {"run_no": 7}
    assert warehouse.missing_partitions(PARTITIONED_TABLE, [jan(1), jan(2)]) == []


def test_source_rows_are_read_in_place_and_never_modified(spark, tmp_path):
    source = tmp_path / "source"
    frame(spark, PARTITIONED_TABLE, [(jan(1), 1)]).write.parquet(
        str(source / "daily.parquet")
    )
    upstream = Warehouse(spark, tmp_path / "first", source)
    upstream.append(PARTITIONED_TABLE, frame(spark, PARTITIONED_TABLE, [(jan(1), 2)]))
    downstream = Warehouse(spark, tmp_path / "second", upstream.root)
    downstream.append(PARTITIONED_TABLE, frame(spark, PARTITIONED_TABLE, [(jan(1), 3)]))

    dfs = [
        read_table(spark, folder, PARTITIONED_TABLE)
        for folder in (source, upstream.root, downstream.root)
    ]
    assert [rows(df, "n") for df in dfs] == [[(1,)], [(1,), (2,)], [(1,), (2,), (3,)]]


def test_created_table_is_empty_and_persists_schema_and_key(spark, warehouse):
    warehouse.create(UNPARTITIONED_TABLE.named("copy"))

    table = Warehouse(spark, warehouse.root).table("copy")
    assert (table.columns, table.key) == (
        UNPARTITIONED_TABLE.columns,
        UNPARTITIONED_TABLE.key,
    )
    assert rows(warehouse.read(table)) == []


def test_write_conflict_fails_second_commit(spark, warehouse):
    def commit_conflicting_write(_):
        populate_warehouse(
            Warehouse(spark, warehouse.root), {UNPARTITIONED_TABLE: [(jan(1), 2)]}
        )

    with pytest.raises(FileExistsError):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            frame(spark, UNPARTITIONED_TABLE, [(jan(1), 1)]),
            check=commit_conflicting_write,
        )

    assert rows(warehouse.read(UNPARTITIONED_TABLE)) == [(jan(1), 2)]


def test_concurrent_appends_are_all_committed(spark, warehouse):
    appends = [
        partial(
            warehouse.append,
            UNPARTITIONED_TABLE,
            frame(spark, UNPARTITIONED_TABLE, [(None, n)]),
        )
        for n in range(6)
    ]
    run_concurrently(spark, *appends)
    assert rows(warehouse.read(UNPARTITIONED_TABLE), "n") == [(n,) for n in range(6)]


def test_independent_writers_append_to_shared_log(spark, warehouse):
    def write_log_entries(writer_id):
        writer = Warehouse(spark, warehouse.root)
        for day in (1, 2, 3):
            writer.add_to_log(
                UNPARTITIONED_TABLE,
                frame(spark, UNPARTITIONED_TABLE, [(jan(day), writer_id)]),
            )

    assert rows(warehouse.read_log(UNPARTITIONED_TABLE)) == []
    run_concurrently(spark, *[partial(write_log_entries, n) for n in range(6)])
    assert rows(warehouse.read_log(UNPARTITIONED_TABLE)) == [
        (jan(day), n) for day in (1, 2, 3) for n in range(6)
    ]


def test_views_reflect_latest_commit_in_new_session(spark, warehouse):
    populate_warehouse(warehouse, {UNPARTITIONED_TABLE: [(jan(1), 1)]})
    reopened = Warehouse(spark.newSession(), warehouse.root)
    reopened.register_views()
    assert rows(reopened.spark.sql("SELECT n FROM plain")) == [(1,)]

    populate_warehouse(
        Warehouse(reopened.spark, warehouse.root),
        {UNPARTITIONED_TABLE: [(jan(1), 2)], PARTITIONED_TABLE: [(jan(1), 3)]},
    )
    with pytest.raises(RuntimeError):
        reopened.replace(
            UNPARTITIONED_TABLE,
            frame(reopened.spark, UNPARTITIONED_TABLE, []),
            check=fail,
        )

    union_df = reopened.spark.sql("SELECT n FROM plain UNION ALL SELECT n FROM daily")
    assert rows(union_df) == [(2,), (3,)]


def test_audit_log_records_step_in_progress_then_failed(warehouse):
    with pytest.raises(RuntimeError), warehouse.step("plain", jan(1)):
        assert get_audit_statuses(warehouse, "plain") == ["IN PROGRESS"]
        fail()

    (record,) = warehouse.audit.read().collect()
    assert (record.status, record.scope) == ("FAILED", "2018-01-01")
    assert record.error_message == "RuntimeError: made-up failure"
    assert record.start_time < record.end_time


def test_scratch_scope_cleans_up_tables_created_in_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(urlparse(get_shared_folder(spark)).path)

    assert not file.exists()
    assert unscoped_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=cluster_context
    )
    assert get_shared_folder(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
