"""Helpers for tables stored as ``<name>.parquet`` files or directories under a base directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.schemas import Table
from saldo.sources.storage import Storage


def table_path(base_path: str, table: Table) -> str:
    """Return the table's Parquet path under ``base_path``."""
    return f"{str(base_path).rstrip('/')}/{table.name}.parquet"


def stream_table(
    spark: SparkSession,
    base_path: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the table's existing and newly arriving files."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_path, table)
    storage = Storage(spark, path)
    if storage.exists(path) and not storage.is_folder(path):
        # The file source requires a directory or glob, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")
