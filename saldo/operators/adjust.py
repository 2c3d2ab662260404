"""Apply manual adjustments to the first N rows of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_first_rows(df: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending order, nulls last, without a full sort."""
    return df.orderBy(*map(F.asc_nulls_last, order)).limit(count)


def update_first_rows(
    df: DataFrame, order: Sequence[str], count: int, new_values: Mapping[str, Column]
) -> DataFrame:
    """Set columns to new values in the first ``count`` rows by ``order``, which must be unique.

    Column types are preserved, so new decimal values are rounded half away from zero.
    """
    sort_key = F.struct(*order)
    target_keys = get_first_rows(df, order, count).select(sort_key.alias("_first"))
    types = dict(df.dtypes)
    updated_columns = {
        name: F.when(F.isnull("_first"), F.col(name)).otherwise(value.cast(types[name]))
        for name, value in new_values.items()
    }
    return (
        df.join(target_keys, sort_key == F.col("_first"), "left")
        .withColumns(updated_columns)
        .drop("_first")
    )
