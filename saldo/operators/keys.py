"""Duplicate detection, deduplication and uniqueness checks for keys that Spark doesn't enforce.

All of these use aggregations, so the rows of a hot key are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import ColumnOrName
from saldo.operators.joins import lookup_join

_MAX_ERROR_EXAMPLES = 5


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def keep_last(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ascending ``order`` (nulls first).

    Null keys are grouped together. The remaining columns break ties, so the result is deterministic.
    ``aggregates`` are computed over all rows of each key and appended as columns.
    """
    value_columns = [name for name in rows.columns if name not in key]
    last_row = F.max(F.struct(F.struct(*order).alias("_order"), *value_columns)).alias(
        "_kept"
    )
    deduplicated_df = rows.groupBy(*key).agg(
        last_row, *[value.alias(name) for name, value in aggregates.items()]
    )
    return deduplicated_df.select(
        *[name if name in key else f"_kept.{name}" for name in rows.columns],
        *aggregates,
    )


def count_rows_per_key(rows: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
    """Return the ``row_count`` for each key. Null keys are grouped together."""
    return rows.groupBy(*key).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return count_rows_per_key(rows, key).filter("row_count > 1")


def find_duplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Keys containing a null never match."""
    return lookup_join(
        rows, find_duplicate_keys(rows, key).select(*key), key, "left_semi"
    )


def assert_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError``, with examples, if a key occurs more than once."""
    top_duplicates = (
        find_duplicate_keys(rows, key)
        .orderBy(F.desc("row_count"))
        .take(_MAX_ERROR_EXAMPLES)
    )
    if top_duplicates:
        examples = "; ".join(str(row.asDict()) for row in top_duplicates)
        raise DuplicateKeyError(f"the key ({', '.join(key)}) is not unique: {examples}")
