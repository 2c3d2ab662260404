"""Compare two versions of a table by key, using null-safe equality for keys and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import all_of, any_of


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two versions on the key, returning their rows as ``old`` and ``new`` structs.

    The struct is null on a side that lacks the key.
    """
    key_columns = [F.coalesce(f"old.{name}", f"new.{name}").alias(name) for name in key]
    return (
        old_df.select(F.struct("*").alias("old"))
        .join(
            new_df.select(F.struct("*").alias("new")),
            all_of(map(_is_unchanged, key)),
            "full",
        )
        .select(*key_columns, "old", "new")
    )


def diff_rows(joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the joined rows that differ, with ``change_type`` and sorted ``changed_columns``.

    The change type is 'added', 'removed' or 'changed'; only changed rows list columns.
    """
    is_added = F.isnull("old")
    is_removed = F.isnull("new")
    change_flags = {name: ~_is_unchanged(name) for name in sorted(columns)}
    changed_columns = F.array_compact(
        F.array(*[F.when(change_flags[name], name) for name in change_flags])
    )
    return joined_df.filter(
        is_added | is_removed | any_of(change_flags.values())
    ).withColumns(
        {
            "change_type": F.when(is_added, "added")
            .when(is_removed, "removed")
            .otherwise("changed"),
            "changed_columns": F.when(is_added | is_removed, F.array()).otherwise(
                changed_columns
            ),
        }
    )


def diff_cells(joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per changed cell, with the key, ``measure``, ``old_value`` and ``new_value``.

    The columns must share a type. A missing row is treated as all nulls.
    """
    stack_args = [
        arg for name in columns for arg in (F.lit(name), f"old.{name}", f"new.{name}")
    ]
    unpivot_expr = F.stack(F.lit(len(columns)), *stack_args).alias(
        "measure", "old_value", "new_value"
    )
    return (
        joined_df.select("*", unpivot_expr)
        .drop("old", "new")
        .filter("NOT old_value <=> new_value")
    )


def compare_counts(joined_df: DataFrame) -> DataFrame:
    """Return one row with both row counts, their difference and each side's unmatched count."""
    return joined_df.agg(
        F.count("old").alias("old_rows"),
        F.count("new").alias("new_rows"),
        (F.count("new") - F.count("old")).alias("difference"),
        F.count_if(F.isnull("new")).alias("only_old"),
        F.count_if(F.isnull("old")).alias("only_new"),
    )


def _is_unchanged(name: str) -> Column:
    return F.equal_null(f"old.{name}", f"new.{name}")
