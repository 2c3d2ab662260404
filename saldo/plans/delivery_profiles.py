"""Data profiling of delivered files before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import any_of
from saldo.functions.money import TOTAL_TYPE, total_sum
from saldo.functions.parsing import (
    parse_dotted_date,
    is_date_column_name,
    is_decimal_type,
    parse_iso_date,
    parse_number,
)
from saldo.schemas import Feed
from saldo.sources.deliveries import (
    ARRIVAL_ORDER,
    Delivery,
    lookup_by_feed,
    filter_feed_lines,
)
from saldo.sources.lines import (
    DELIVERED_FILE,
    is_data_line,
    parse_named_fields,
    read_headers,
)


def detect_header_drift(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report the CSV dialect and missing or unknown columns of each file with a usable header."""
    lines = filter_feed_lines(lines, *feeds)
    expected = lookup_by_feed({feed: list(feed.columns) for feed in feeds})
    actual = F.array_compact("names")
    line_counts = lines.groupBy(*DELIVERED_FILE).agg(
        F.count_if(is_data_line()).alias("data_lines")
    )
    return (
        read_headers(lines)
        .filter("names IS NOT NULL")
        .join(line_counts, list(DELIVERED_FILE))
        .select(
            *DELIVERED_FILE,
            "separator",
            "has_bom",
            F.array_size("names").alias("column_count"),
            "data_lines",
            F.sort_array(F.array_except(expected, actual)).alias("missing_columns"),
            F.sort_array(F.array_except(actual, expected)).alias("unknown_columns"),
        )
    )


def profile_dates(lines: DataFrame) -> DataFrame:
    """Count values by date format and report the range of valid dates, per file and date column."""
    raw_value = F.col("field_value")
    parsed_date = F.coalesce("iso", "dotted")
    return (
        parse_named_fields(lines)
        .filter(is_date_column_name(F.col("column_name")))
        .withColumns(
            {"iso": parse_iso_date(raw_value), "dotted": parse_dotted_date(raw_value)}
        )
        .groupBy(*DELIVERED_FILE, "column_name")
        .agg(
            F.count("iso").alias("iso_count"),
            F.count("dotted").alias("dotted_count"),
            F.count_if(raw_value.isNull()).alias("empty_count"),
            (F.count(raw_value) - F.count(parsed_date)).alias("invalid_count"),
            F.min(parsed_date).alias("min_date"),
            F.max(parsed_date).alias("max_date"),
        )
    )


def compute_control_totals(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Compute exact control totals per file and amount column, parsing values as a load would."""
    raw_value = F.col("field_value")
    amount_columns = [
        (
            (F.col("column_name") == name) & (F.col("file_name") == feed.file_name),
            sql_type,
        )
        for feed in feeds
        for name, sql_type in feed.columns.items()
        if is_decimal_type(sql_type)
    ]
    parsed_amounts = [
        F.when(condition, parse_number(raw_value, sql_type))
        for condition, sql_type in amount_columns
    ]
    return (
        parse_named_fields(filter_feed_lines(lines, *feeds))
        .filter(any_of(condition for condition, _ in amount_columns))
        .withColumn("amount", F.coalesce(*parsed_amounts).cast(TOTAL_TYPE))
        .groupBy(*DELIVERED_FILE, "column_name")
        .agg(
            F.count("amount").alias("valid_count"),
            F.count_if(raw_value.isNull()).alias("empty_count"),
            (F.count(raw_value) - F.count("amount")).alias("invalid_count"),
            total_sum("amount").alias("total"),
            F.min("amount").alias("min_value"),
            F.max("amount").alias("max_value"),
        )
    )


def conflicts(delivery: Delivery) -> DataFrame:
    """Find keys whose accepted lines have conflicting values; a load silently keeps the last.

    Nulls and columns missing from a file do not count as conflicts.
    """
    table = delivery.feed.table
    conflicting_columns = [
        F.when(F.min(name) != F.max(name), name) for name in sorted(table.attributes)
    ]
    key_text = F.concat_ws(
        " ", *[F.col(name).cast("string") for name in sorted(table.key)]
    )
    return (
        delivery.rows()
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("line_count"),
            F.array_compact(F.array(*conflicting_columns)).alias("conflicting_columns"),
            F.max(F.struct(*ARRIVAL_ORDER)).alias("winner"),
        )
        .filter(F.array_size("conflicting_columns") > 0)
        .select(
            F.lit(table.name).alias("table_name"),
            key_text.alias("row_key"),
            "line_count",
            "conflicting_columns",
            "winner.*",
        )
    )
