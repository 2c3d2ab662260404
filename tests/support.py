"""Test helpers for building and comparing small DataFrames."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from saldo import schemas
from saldo.periods import Period
from saldo.session import create_small_dataframe

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
FAR_FUTURE_DATE = date(2050, 12, 31)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def jan(day):
    """Return the date for a day of January 2018, where 0 is 2017-12-31 and 32 is 2018-02-01."""
    return JANUARY.eve + timedelta(day)


def frame(spark, table, records):
    """Create a DataFrame from tuples or dicts. Missing values are null; decimals may be strings."""
    schema = getattr(table, "columns", table)

    def build_row(record):
        values = (
            record
            if isinstance(record, dict)
            else dict(zip(schema, record, strict=False))
        )
        return [
            _coerce_value(values.get(name), sql_type)
            for name, sql_type in schema.items()
        ]

    return create_small_dataframe(
        spark, [build_row(record) for record in records], schema
    )


def _coerce_value(value, sql_type):
    return (
        Decimal(value)
        if value is not None and sql_type.startswith("decimal")
        else value
    )


def populate_warehouse(warehouse, records_by_table):
    for table, records in records_by_table.items():
        warehouse.replace(table, frame(warehouse.spark, table, records).coalesce(1))


def account(
    key,
    first=JANUARY.first,
    last=FAR_FUTURE_DATE,
    kind="А",
    ledger="10000",
    currency=(1, "810"),
):
    return first, last, key, f"{ledger}{key:015d}", kind, *currency


def posting(day, *, debit, credit, amount, loaded_at=None):
    return jan(day), credit, debit, amount, amount, loaded_at


def delivered(file_id, feed, *lines):
    return [
        (file_id, feed.file_name, line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def rows(table, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    selected_df = table.select(*columns) if columns else table
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def as_multiset(records):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in records
    )


def get_audit_statuses(warehouse, table_name):
    """Return the statuses of a table's audit records, oldest first."""
    audit_df = warehouse.audit.read().filter(F.col("table_name") == table_name)
    return [status for _, status in rows(audit_df, "start_time", "status")]


def max_partition_fraction(table, *key):
    """Return the fraction of rows in the largest partition after repartitioning by key."""
    sizes = table.repartition(8, *key).groupBy(F.spark_partition_id()).count().collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def get_executed_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Capture the physical plan of every query run inside the context, including writes."""
    plans, job_description = [], uuid.uuid4().hex
    status_store = spark._jsparkSession.sharedState().statusStore()
    initial_count = status_store.executionsCount()
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = status_store.executionsList(initial_count, 2**30).iterator()
    while executions.hasNext():
        if (execution := executions.next()).description() == job_description:
            plans.append(execution.physicalPlanDescription())


def count_table_scans(table, plans):
    """Count the plans that scan the table's files."""
    return sum(bool(re.search(rf"Location: .*/{table.name}\b", plan)) for plan in plans)


def fail(*args, **kwargs):
    raise RuntimeError("made-up failure")


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(data_dir, statement):
    """Run SQL in DuckDB and return the (column name, Spark type) pairs and the result rows."""
    duckdb_to_spark = {
        "varchar": "string",
        "integer": "int",
        "varchar[]": "array<string>",
    }
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        result = connection.sql(statement)
        types = [
            duckdb_to_spark.get(str(t).lower(), str(t).lower()) for t in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()
