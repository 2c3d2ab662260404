"""Integrity checks for primary and foreign keys that no database enforces."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import any_of
from saldo.operators import union_all
from saldo.operators.keys import count_rows_per_key
from saldo.schemas import (
    ACCOUNTS,
    CLIENT_ACCOUNTS,
    CLIENTS,
    DAILY_SUMS,
    DEALS,
    HOLIDAYS,
    POSTINGS,
    PRODUCTS,
    SOURCE_BALANCES,
    Table,
)

TableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must exist in another table's column, regardless of validity dates."""

    table: Table
    column: str
    target: Table
    target_column: str


UNENFORCED_TABLES = (CLIENTS, HOLIDAYS, CLIENT_ACCOUNTS, DAILY_SUMS)
FOREIGN_KEYS = (
    ForeignKey(POSTINGS, "credit_account_rk", ACCOUNTS, "account_rk"),
    ForeignKey(POSTINGS, "debet_account_rk", ACCOUNTS, "account_rk"),
    ForeignKey(SOURCE_BALANCES, "account_rk", ACCOUNTS, "account_rk"),
    ForeignKey(DEALS, "account_rk", CLIENT_ACCOUNTS, "account_rk"),
    ForeignKey(DAILY_SUMS, "account_rk", CLIENT_ACCOUNTS, "account_rk"),
    ForeignKey(DEALS, "client_rk", CLIENTS, "client_rk"),
    ForeignKey(DEALS, "product_rk", PRODUCTS, "product_rk"),
    ForeignKey(HOLIDAYS, "deal_rk", DEALS, "deal_rk"),
)


def key_violations(
    read_table: TableReader, tables: Sequence[Table] = UNENFORCED_TABLES
) -> DataFrame:
    """Find duplicate or null keys in tables keyed by an ID and an optional date."""

    def find_violations(table: Table) -> DataFrame:
        key_rk, key_date, *_ = (*map(F.col, table.key), F.lit(None).cast("date"))
        return count_rows_per_key(read_table(table), table.key).select(
            F.lit(table.name).alias("table_name"),
            key_rk.alias("key_rk"),
            key_date.alias("key_date"),
            "row_count",
            any_of(map(F.isnull, table.key)).alias("has_null"),
        )

    return union_all(map(find_violations, tables)).filter("row_count > 1 OR has_null")


def find_orphan_keys(
    read_table: TableReader, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Find non-null foreign key values missing from the target table, with referencing row counts.

    Both sides are reduced to one row per value before the anti join to avoid skew.
    """

    def find_orphans(fk: ForeignKey) -> DataFrame:
        source_keys = (
            read_table(fk.table).select(F.col(fk.column).alias("missing_rk")).dropna()
        )
        target_keys = (
            read_table(fk.target)
            .select(F.col(fk.target_column).alias("missing_rk"))
            .distinct()
        )
        source_labels = F.lit(fk.table.name).alias("table_name"), F.lit(
            fk.column
        ).alias("column_name")
        counts = count_rows_per_key(source_keys, ["missing_rk"])
        return counts.join(target_keys, "missing_rk", "left_anti").select(
            *source_labels, "*"
        )

    return union_all(map(find_orphans, foreign_keys))
