"""Check a table's date coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.operators.keys import count_rows_per_key
from saldo.periods import Period


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``calendar_date`` row per day of the period."""
    days = F.sequence(F.lit(period.first), F.lit(period.last))
    return spark.range(1, numPartitions=1).select(
        F.explode(days).alias("calendar_date")
    )


def count_rows_per_day(df: DataFrame, date_column: str, period: Period) -> DataFrame:
    """Return the ``row_count`` for each ``calendar_date`` in the period, with 0 for missing dates."""
    counts = count_rows_per_key(
        df.filter(period.covers(date_column)),
        [F.col(date_column).alias("calendar_date")],
    )
    return (
        build_calendar(df.sparkSession, period)
        .join(counts, "calendar_date", "left")
        .fillna(0)
    )


def summarize_date_coverage(
    df: DataFrame, date_column: str, period: Period
) -> DataFrame:
    """Return one row with the row count, date range, and counts of distinct and missing dates.

    Only ``missing_dates`` is restricted to the period. Null dates affect only ``row_count``.
    """
    return count_rows_per_key(df, [date_column]).agg(
        zero_if_null(F.sum("row_count")).alias("row_count"),
        F.min(date_column).alias("min_date"),
        F.max(date_column).alias("max_date"),
        F.count(date_column).alias("unique_dates"),
        (len(period.days) - F.count_if(period.covers(date_column))).alias(
            "missing_dates"
        ),
    )
