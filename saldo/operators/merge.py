"""Upsert by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.operators import union_all
from saldo.operators.joins import fits_broadcast
from saldo.scratch import materialize


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    update_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``target`` as if applied one by one in ascending ``order``.

    A change overwrites every column it provides, even with nulls, and new keys are inserted.
    Columns missing from ``changes`` keep their target values. ``update_conditions`` maps columns
    that only some changes set to the condition identifying those changes. Keys must not be null.

    Returns the target columns plus ``lines_applied`` and ``was_stored``. Changes are aggregated to
    one row per key before the join, so frequently updated keys don't cause skew.
    """
    update_conditions = update_conditions or {}
    update_columns = [
        name for name in target.columns if name in changes.columns and name not in key
    ]
    # Unconditionally updated columns all come from the latest change, so they share one aggregate.
    source_structs = {
        name: f"_last_{name}" if name in update_conditions else "_last"
        for name in update_columns
    }
    sort_key = F.struct(*order).alias("_order")
    latest_changes = changes.groupBy(*key).agg(
        F.count("*").alias("lines_applied"),
        F.max(
            F.struct(
                sort_key, *[c for c in update_columns if c not in update_conditions]
            )
        ).alias("_last"),
        *[
            F.max(F.when(update_conditions[name], F.struct(sort_key, name))).alias(
                source_structs[name]
            )
            for name in update_columns
            if name in update_conditions
        ],
    )

    def merge_column(name: str) -> Column:
        change = F.col(source_structs[name])
        return F.when(change.isNull(), F.col(name)).otherwise(change[name]).alias(name)

    return _full_join(
        target.withColumn("was_stored", F.lit(True)), latest_changes, list(key)
    ).select(
        *[
            merge_column(name) if name in source_structs else name
            for name in target.columns
        ],
        zero_if_null("lines_applied").alias("lines_applied"),
        F.isnotnull("was_stored").alias("was_stored"),
    )


def _full_join(target: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Full outer join, broadcasting a small set of changes to avoid shuffling a large target.

    Spark's built-in full outer join shuffles both sides.
    """
    if fits_broadcast(target) or not fits_broadcast(changes):
        return target.join(changes, key, "full")
    changes = materialize(changes)
    matched_keys = target.select(*key).join(F.broadcast(changes), key, "left_semi")
    joined_df = target.join(F.broadcast(changes), key, "left")
    return union_all([joined_df, changes.join(matched_keys, key, "left_anti")])
