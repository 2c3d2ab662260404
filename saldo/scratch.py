"""Materialize intermediate results in a scratch directory shared by all executors.

Writing a result to storage truncates its lineage and lets it survive executor loss. Unlike a
checkpoint, Parquet also gives the optimizer accurate size statistics and allows column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from saldo.session import observe_metrics

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Only a session on one machine may leave that unset and get a temporary folder; on a cluster
    such a folder would be lost with its machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    is_local = sc.master.startswith("local")
    if folder:
        if folder.startswith("file:") and not is_local:
            warnings.warn(
                f"{folder} must be mounted on every executor's machine", stacklevel=1
            )
        return folder.rstrip("/")
    if not is_local:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_temp_folder()


@cache
def _get_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="saldo-")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory.

    It is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is
    no active scope.
    """
    return _create_folder(spark, _current_scope.get())


def create_application_folder(spark: SparkSession) -> str:
    """Create a shared subdirectory kept until application exit, ignoring any ``scratch_scope``."""
    return _create_folder(spark, None)


def _create_folder(spark: SparkSession, scope: ExitStack | None) -> str:
    folder = f"{get_shared_folder(spark)}/saldo-{uuid.uuid4().hex}"
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    if scope:
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this scope on exit, invalidating DataFrames that read it."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a scratch directory as Parquet and read it back."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute named aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get
