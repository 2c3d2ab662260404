"""Parse delimited files, loaded as one row per line, into named string fields.

Input rows have ``line_no``, ``line_text`` and columns identifying the file. Line 1 is the header.
Header metadata is computed once per file and joined to the lines, so lines are parsed in their
existing partitions and one large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.delimited import (
    BYTE_ORDER_MARK,
    is_non_blank,
    header_name,
    detect_separator,
    split_fields,
    trimmed_text,
)
from saldo.operators.joins import LookupTable
from saldo.operators.skew import KEY_COUNT_COLUMN
from saldo.scratch import materialize

DELIVERED_FILE = ("file_id", "file_name")

_LINES_PER_PROBE = 256


def is_data_line() -> Column:
    """Return a predicate matching non-blank lines after the header."""
    return (F.col("line_no") > 1) & is_non_blank(F.col("line_text"))


def read_headers(
    lines: DataFrame, file_keys: Sequence[str] = DELIVERED_FILE
) -> DataFrame:
    """Return each file's ``has_bom`` flag, ``separator`` and lowercase column ``names``.

    ``names`` is null if the header is blank or has invalid quoting. ``KEY_COUNT_COLUMN`` holds the
    file's estimated line count, which lets the join to the lines handle skew without another scan.
    """
    line, header = F.col("line_text"), F.col("header")
    header_names = F.transform(split_fields(header, F.col("separator")), header_name)
    is_header = F.col("line_no") == 1
    return (
        lines.filter(F.col("line_no") % _LINES_PER_PROBE == 1)
        .groupBy(*file_keys)
        .agg(
            F.max(F.when(is_header, line)).alias("line_text"),
            F.sum(F.when(is_header, 1).otherwise(_LINES_PER_PROBE)).alias(
                KEY_COUNT_COLUMN
            ),
        )
        .select(
            *file_keys,
            KEY_COUNT_COLUMN,
            line.startswith(BYTE_ORDER_MARK).alias("has_bom"),
            detect_separator(line).alias("separator"),
            F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "").alias("header"),
        )
        .withColumn("names", F.when(is_non_blank(header), header_names))
        .drop("header")
    )


def parse_named_fields(lines: DataFrame) -> DataFrame:
    """Explode the well-formed data lines of delivered '.csv' files into one row per field."""
    lines = lines.filter(F.col("file_name").endswith(".csv"))
    return (
        _split_lines(lines.filter(is_data_line()), read_headers(lines), DELIVERED_FILE)
        .select("*", F.posexplode(_fields()).alias("index", "field"))
        .select(
            *DELIVERED_FILE,
            "line_no",
            (F.col("index") + 1).alias("field_no"),
            F.get("names", "index").alias("column_name"),
            trimmed_text(F.col("field")).alias("field_value"),
        )
    )


def with_ordered_fields(
    lines: DataFrame,
    file_keys: Sequence[str],
    columns: Sequence[str] | Column,
    parse_field: Callable[[Column], Column] = trimmed_text,
) -> DataFrame:
    """Add ``texts``, an array of each line's fields reordered to match ``columns``.

    ``columns`` may be an array expression that varies by file, with nulls in unused positions.
    ``absent`` is a comma-separated list of columns missing from the header; their values are null.
    ``fault`` is 'malformed' if the line can't be split to match its header, 'header' if a header
    name is empty, duplicated or not in ``columns``, and null otherwise.
    """
    header_names = F.col("names")
    expected_names = columns if isinstance(columns, Column) else F.lit(list(columns))
    is_valid_header = F.array_size(
        F.array_intersect(header_names, F.array_compact(expected_names))
    ) == F.array_size(header_names)
    indexes = F.transform(
        expected_names,
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    missing_names = F.array_join(F.array_except(expected_names, header_names), ",")
    layout_cols = {"fits": is_valid_header, "indexes": indexes, "absent": missing_names}
    headers = read_headers(lines, file_keys).withColumns(layout_cols)
    ordered_fields = F.transform("indexes", lambda i: F.get("parts", i))
    return _split_lines(lines, headers, file_keys).select(
        *lines.columns,
        F.transform(ordered_fields, parse_field).alias("texts"),
        F.when(_fields().isNull(), "malformed")
        .when(~F.col("fits"), "header")
        .alias("fault"),
        "absent",
    )


def _split_lines(
    lines: DataFrame, headers: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Join header metadata to the lines and split each into ``parts`` on its file's separator."""
    parts = split_fields(F.col("line_text"), F.col("separator"))
    headers_with_width = materialize(headers.withColumn("width", F.array_size("names")))
    header_lookup = LookupTable(
        headers_with_width.drop(KEY_COUNT_COLUMN),
        file_keys,
        headers_with_width.select(*file_keys, KEY_COUNT_COLUMN),
    )
    return header_lookup.join(lines, file_keys).withColumn("parts", parts)


def _fields() -> Column:
    """Return the line's fields, or null if it is malformed.

    A malformed line has invalid quoting, a different field count from its header, or no usable
    header.
    """
    return F.when(F.array_size("parts") == F.col("width"), F.col("parts"))
