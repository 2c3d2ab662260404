"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

A table is broadcast only after its size is checked against the session's
``spark.sql.autoBroadcastJoinThreshold``. Larger tables use a shuffle join with hot keys detected
and salted. AQE skew join handling alone isn't enough: it skips a join if one side comes directly
from an aggregation or window on the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import all_of, zero_if_null
from saldo.operators.skew import SALT_COLUMN, HotKeys
from saldo.scratch import materialize_with

_VALUE_BYTES = 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
# The broadcast threshold applies to compressed size. Cap uncompressed size at this multiple of it.
_MAX_COMPRESSION_RATIO = 10


def fits_broadcast(df: DataFrame, growth: int = 1) -> bool:
    """Return whether both the on-disk and uncompressed sizes are small enough to broadcast.

    As with Spark's automatic broadcasts, the on-disk size is the optimizer's estimate, which assumes
    that filters keep every row. It also ignores ``explode``, so pass the row expansion factor as
    ``growth``. The data is scanned for its uncompressed size only if the estimate fits.
    """
    if not _estimate_fits_broadcast(df, growth):
        return False
    return _uncompressed_fits_broadcast(
        df, df.agg(_uncompressed_size(df)).collect()[0][0]
    )


class LookupTable:
    """A lookup table with few rows per key, prepared for joins to potentially skewed fact tables.

    ``probes`` holds the key values to look up, matching the key's column order and types. It is
    read only if the table is too large to broadcast, and may be None if no key can be hot.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        probes: DataFrame | None,
        growth: int = 1,
    ) -> None:
        table, can_broadcast = _prepare_for_broadcast(table, growth)
        self._hot = None if can_broadcast or probes is None else HotKeys(probes)
        if self._hot:
            table = self._hot.replicate(table, key)
            key = [*key, SALT_COLUMN]
        table = F.broadcast(table) if can_broadcast else table.hint("merge")
        self._table, self._key = _alias_join_key(table, key)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "left",
        where: Column | None = None,
    ) -> DataFrame:
        """Join facts whose ``on`` columns equal the key; ``where`` may use both sides' columns."""
        _check_key_types(facts, on, self._table, self._key)
        if self._hot:
            facts = self._hot.scatter(facts, on)
            on = [*on, SALT_COLUMN]
        return facts.join(self._table, _join_condition(on, self._key, where), how).drop(
            *self._key, SALT_COLUMN
        )


def lookup_join(
    facts: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key."""
    return LookupTable(table, key, facts.select(*key)).join(facts, key, how)


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Left or inner join parents (few rows per key) to potentially skewed children.

    Hot keys are always salted, because even a child table small enough to broadcast can fan out a
    parent into too many rows for one task. A replicated parent may match in only some shards, so
    unmatched parents come from a separate anti join on the key. ``where`` may therefore filter a
    parent's children, but must retain at least one.
    """
    _check_key_types(parents, key, children, key)
    children = children.dropna(subset=list(key))
    hot_keys = HotKeys(children.select(*key))
    if not hot_keys:
        children, child_key = _alias_join_key(children, key)
        return parents.join(children, _join_condition(key, child_key, where), how).drop(
            *child_key
        )

    salted_key = [*key, SALT_COLUMN]
    salted_children, salted_child_key = _alias_join_key(
        hot_keys.scatter(children, key), salted_key
    )
    matched_df = (
        hot_keys.replicate(parents, key)
        .join(
            salted_children.hint("merge"),
            _join_condition(salted_key, salted_child_key, where),
        )
        .drop(*salted_child_key, SALT_COLUMN)
    )
    if how == "inner":
        return matched_df
    unmatched_df = parents.join(
        children.select(*key).distinct(), list(key), "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _prepare_for_broadcast(table: DataFrame, growth: int) -> tuple[DataFrame, bool]:
    """Return the table and whether it can be broadcast.

    A table estimated to be too large is materialized, unless it is a plain scan. This gives its
    actual on-disk and uncompressed sizes and avoids recomputing it for each join.
    """
    if (
        _estimate_fits_broadcast(table, growth)
        or _get_optimized_plan(table).children().isEmpty()
    ):
        return table, fits_broadcast(table, growth)
    table, metrics = materialize_with(table, size=_uncompressed_size(table))
    return table, _estimate_fits_broadcast(table) and _uncompressed_fits_broadcast(
        table, metrics["size"]
    )


def _estimate_fits_broadcast(df: DataFrame, growth: int = 1) -> bool:
    return _get_optimized_plan(
        df
    ).stats().sizeInBytes() * growth <= _get_broadcast_threshold(df)


def _uncompressed_size(df: DataFrame) -> Column:
    variable_width_columns = [
        F.col(c).cast("string")
        for c, t in df.dtypes
        if t.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *variable_width_columns)
    ) + _VALUE_BYTES * len(df.columns)
    return zero_if_null(F.sum(row_bytes))


def _uncompressed_fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= _MAX_COMPRESSION_RATIO * _get_broadcast_threshold(df)


def _get_optimized_plan(df: DataFrame) -> Any:
    return df._jdf.queryExecution().optimizedPlan()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _check_key_types(
    left: DataFrame, left_key: Sequence[str], right: DataFrame, right_key: Sequence[str]
) -> None:
    """Reject mismatched join key types: equal values would hash differently and break salting."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for a, b in zip(left_key, right_key, strict=False):
        if left_types[a] != right_types[b]:
            raise TypeError(
                f"the join key {a} is {left_types[a]} and {right_types[b]}; cast one"
            )


def _alias_join_key(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Alias the join key columns to avoid ambiguity, returning the DataFrame and the aliases."""
    aliases = {name: f"_other_{name}" for name in key}
    return df.withColumnsRenamed(aliases), list(aliases.values())


def _join_condition(
    left_key: Sequence[str], right_key: Sequence[str], where: Column | None
) -> Column:
    keys_match = all_of(
        F.col(a) == F.col(b) for a, b in zip(left_key, right_key, strict=True)
    )
    return keys_match if where is None else keys_match & where
