"""Client version deduplication, history repair and fuzzy duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.operators.keys import keep_last, count_rows_per_key
from saldo.operators.similarity import find_pairs_within_one_edit
from saldo.operators.validity import ValidityColumns
from saldo.schemas import CLIENTS, OPEN_END_DATE

CLIENT_VALIDITY = ValidityColumns(
    "client_rk", "effective_from_date", "effective_to_date"
)


def deduplicate(clients: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the row with the latest end date for each key, treating a null end date as latest.

    ``aggregates`` are computed over all rows of the key, as in ``keep_last``.
    """
    end = CLIENT_VALIDITY.end
    return keep_last(clients, CLIENTS.key, [F.isnull(end), end], **aggregates)


def repeated_keys(clients: DataFrame) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts."""
    return (
        count_rows_per_key(clients, clients.columns)
        .groupBy(*CLIENTS.key)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def repair_history(clients: DataFrame) -> DataFrame:
    """Compute end dates that make each client's versions contiguous, flagging gaps and overlaps.

    Versions without a start date are dropped. The rest are deduplicated first, which limits a
    client's window partition to one row per date.
    """
    start = F.col(CLIENT_VALIDITY.start)
    end = F.col(CLIENT_VALIDITY.end)
    expected_end = F.col("due")
    next_start = F.lead(start).over(Window.partitionBy("client_rk").orderBy(start))
    finding = (
        F.when(expected_end.isNull(), "last")
        .when(end == expected_end, "ok")
        .when(end < expected_end, "gap")
        .otherwise("overlap")
    )
    return (
        deduplicate(clients.filter(start.isNotNull()).select("client_rk", start, end))
        .withColumn("due", next_start - 1)
        .withColumn(
            "repaired_to_date", F.coalesce(expected_end, end, F.lit(OPEN_END_DATE))
        )
        .withColumn("finding", finding)
        .drop("due")
    )


def find_fuzzy_duplicates(clients: DataFrame) -> DataFrame:
    """Find client pairs with the same birth date and names within an edit distance of 1.

    Names are compared ignoring case and spaces.
    """
    normalized_name = F.replace(F.lower("client_name"), F.lit(" "))
    candidates = clients.withColumn("name", normalized_name).filter("name != ''")
    pairs = find_pairs_within_one_edit(candidates, "client_rk", "birth_date", "name")
    return pairs.toDF("client_rk_a", "client_rk_b", "name_distance")
