"""Queries for client version cleanup and key integrity checks on related tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saldo.jobs.client_cleanup import deduplicate_clients
from saldo.operators.keys import find_duplicate_rows
from saldo.plans import clients, integrity
from saldo.schemas import CLIENTS
from saldo.sources.warehouse import Warehouse, read_table


def client_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate client versions, keeping the latest end date, and verify key uniqueness."""
    warehouse = Warehouse.scratch(spark, tables)
    deduplicate_clients(warehouse)
    return warehouse.read(CLIENTS)


def client_duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the client version keys that occur more than once."""
    return clients.repeated_keys(read_table(spark, tables, CLIENTS))


def client_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full client rows that have a duplicate key, for review before deduplication."""
    return find_duplicate_rows(read_table(spark, tables, CLIENTS), CLIENTS.key)


def client_history_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Return the client version history with gaps and overlaps repaired."""
    return clients.repair_history(read_table(spark, tables, CLIENTS))


def client_lookalike_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find fuzzy duplicates with different client keys, which key-based deduplication misses."""
    return clients.find_fuzzy_duplicates(read_table(spark, tables, CLIENTS))


def key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate or null keys in tables whose keys are not enforced."""
    return integrity.key_violations(partial(read_table, spark, tables))


def orphan_references(spark: SparkSession, tables: str) -> DataFrame:
    """Find orphan account, client, product and deal foreign keys, with their referencing rows."""
    return integrity.find_orphan_keys(partial(read_table, spark, tables))
