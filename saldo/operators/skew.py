"""Detect hot keys and salt them to distribute their rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import ColumnOrName
from saldo.session import get_shuffle_partitions, create_small_dataframe

SALT_COLUMN = "_salt"
SHARD_COUNT_COLUMN = "_shards"
KEY_COUNT_COLUMN = "_uses"

# The target shard size is half of an average shuffle partition.
_SHARDS_PER_PARTITION = 2
_SAMPLED_ROWS_PER_SHARD = 500


class HotKeys:
    """Detect and salt the hot keys in ``keys_df``, which holds only the key columns of each row.

    Key frequencies are estimated from a sample unless ``KEY_COUNT_COLUMN`` provides counts. They
    affect only how rows are distributed across tasks, never the results. The number of hot keys is
    at most about twice the number of shuffle partitions, regardless of row count, so they are safe
    to collect and broadcast.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        total_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(
            keys_df.sparkSession
        )
        if KEY_COUNT_COLUMN in keys_df.columns:
            sample_size = max(
                keys_df.agg(F.sum(KEY_COUNT_COLUMN)).first()[0] or 0, total_shards
            )
        else:
            total_rows = max(keys_df.count(), total_shards)
            sample_size = min(total_rows, total_shards * _SAMPLED_ROWS_PER_SHARD)
            keys_df = keys_df.sample(sample_size / total_rows, seed=1).withColumn(
                KEY_COUNT_COLUMN, F.lit(1)
            )
        shard_size = sample_size / total_shards
        hot_key_counts = (
            keys_df.groupBy(F.xxhash64(*keys_df.drop(KEY_COUNT_COLUMN).columns))
            .agg(F.sum(KEY_COUNT_COLUMN).alias(KEY_COUNT_COLUMN))
            .filter(F.col(KEY_COUNT_COLUMN) > shard_size)
        )
        self._shards = [
            (key, math.ceil(count / shard_size))
            for key, count in hot_key_counts.collect()
        ]

    def __bool__(self) -> bool:
        return bool(self._shards)

    @property
    def shard_count(self) -> int:
        """The total number of shards across all hot keys."""
        return sum(num_shards for _, num_shards in self._shards)

    def marked(self, df: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Add ``SHARD_COUNT_COLUMN`` with each key's shard count, which is 1 unless the key is hot."""
        shard_counts = create_small_dataframe(
            df.sparkSession,
            self._shards,
            {"_hash": "bigint", SHARD_COUNT_COLUMN: "int"},
        )
        return (
            df.join(
                F.broadcast(shard_counts), F.xxhash64(*key) == F.col("_hash"), "left"
            )
            .drop("_hash")
            .fillna({SHARD_COUNT_COLUMN: 1})
        )

    def scatter(self, df: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Add ``SALT_COLUMN`` to assign each row to one of its key's shards.

        The salt depends on the row's values and input partition, not on row order or randomness, so
        it is deterministic across task retries. The partition ID spreads out exact duplicates.
        """
        salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), SHARD_COUNT_COLUMN)
        return (
            self.marked(df, key).withColumn(SALT_COLUMN, salt).drop(SHARD_COUNT_COLUMN)
        )

    def replicate(self, df: DataFrame, key: Sequence[ColumnOrName]) -> DataFrame:
        """Replicate each row once per shard of its key, with the shard's salt in ``SALT_COLUMN``."""
        salts = F.sequence(F.lit(0), F.col(SHARD_COUNT_COLUMN) - 1)
        return (
            self.marked(df, key)
            .withColumn(SALT_COLUMN, F.explode(salts))
            .drop(SHARD_COUNT_COLUMN)
        )
