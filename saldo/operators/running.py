"""Skew-aware row numbers and running totals per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.operators.skew import SHARD_COUNT_COLUMN, HotKeys
from saldo.scratch import materialize


def with_running_total(
    df: DataFrame, key: str, order: Sequence[str], value: Column
) -> DataFrame:
    """Add a 1-based ``row_no`` and the ``running_total`` of ``value`` per key, sorted by ``order``.

    A plain window would process all of a key's rows in one task. Hot keys are therefore
    range-partitioned by ``order``; each range is summed independently and then offset by the
    preceding ranges. Nulls sort last. Keys must not be null.
    """
    hot_keys = HotKeys(df.select(key))
    if not hot_keys:
        return _with_window_running_total(df, [key], order, value)
    marked_df = hot_keys.marked(df, [key])
    cold_key_totals = _with_window_running_total(
        marked_df.filter(F.col(SHARD_COUNT_COLUMN) == 1).drop(SHARD_COUNT_COLUMN),
        [key],
        order,
        value,
    )

    # The input partition ID splits exact duplicates, which no data column can. Spark resamples
    # range bounds for each job, so materialize to give both reads below the same partitioning.
    partitioned_df = materialize(
        marked_df.filter(F.col(SHARD_COUNT_COLUMN) > 1)
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            hot_keys.shard_count, *map(F.asc_nulls_last, (key, *order, "_origin"))
        )
        .select(*df.columns, F.spark_partition_id().alias("_range"))
    )
    total_type = cold_key_totals.schema["running_total"].dataType
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(key, "_range")
        .agg(F.count("*").alias("_rows"), F.sum(value).alias("_total"))
        .select(
            key,
            "_range",
            zero_if_null(F.sum("_rows").over(preceding_window)).alias("_rows"),
            zero_if_null(F.sum("_total").over(preceding_window))
            .cast(total_type)
            .alias("_total"),
        )
    )
    # Safe to broadcast: at most one offset per range plus one per hot key, regardless of row count.
    hot_key_totals = (
        _with_window_running_total(partitioned_df, [key, "_range"], order, value)
        .join(F.broadcast(offsets), [key, "_range"])
        .select(
            *df.columns,
            (F.col("row_no") + F.col("_rows")).alias("row_no"),
            (F.col("running_total") + F.col("_total"))
            .cast(total_type)
            .alias("running_total"),
        )
    )
    return cold_key_totals.unionByName(hot_key_totals)


def _with_window_running_total(
    df: DataFrame, partition_columns: list[str], order: Sequence[str], value: Column
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_columns)
        .orderBy(*map(F.asc_nulls_last, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            "row_no": F.count("*").over(window),
            "running_total": zero_if_null(F.sum(value).over(window)),
        }
    )
