"""Read text files of unknown encoding as numbered lines.

Spark's CSV reader needs the encoding up front, can't number lines, and reads each file in a single
task in multiline mode. This module reads files as splittable bytes instead, and looks up each
split's encoding and starting line number in a small table with one row per split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.functions.delimited import (
    BYTE_ORDER_MARK,
    closes_quoted_field,
    exact_text,
    opens_quoted_field,
    detect_separator,
    split_records,
)
from saldo.functions.parsing import parse_as
from saldo.operators import union_all
from saldo.operators.joins import LookupTable, lookup_join
from saldo.scratch import materialize, materialize_with
from saldo.sources.lines import is_data_line, with_ordered_fields

LEGACY_ENCODING = "cp1251"

# If a quoted field would span more lines than this, its opening quote is treated as unmatched.
MOST_LINES_PER_RECORD = 10_000

_NON_ASCII_BYTES = bytes(range(128, 256))
# Regex matching one valid hex-encoded UTF-16 character, for each byte order.
_UTF16_CHAR_PATTERNS = {
    "utf-16le": "..(?!D[89A-F])..|..D[89AB]..D[C-F]",
    "utf-16be": "(?!D[89A-F])....|D[89AB]..D[C-F]..",
}
_LINE_COLUMNS = (
    "file_path",
    "file_name",
    "modified_at",
    "encoding",
    "line_no",
    "line_text",
)
# The block size equals the maximum lines per record, so a record spans at most two blocks.
_BLOCK_KEY = ("block", "file_path")


def read_lines(
    spark: SparkSession,
    path: str,
    fallback: str = LEGACY_ENCODING,
    *,
    utf16: bool = False,
) -> DataFrame:
    """Read the files at or under ``path`` as one row per line, without line endings.

    Rows have ``line_no``, ``line_text``, ``file_path``, ``file_name``, ``modified_at`` and
    ``encoding``. A file is decoded as UTF-8 if it is entirely valid UTF-8, and otherwise with the
    single-byte ``fallback`` encoding. If ``utf16`` is set, files that start with a UTF-16
    byte-order mark (BOM) are decoded as UTF-16.
    """
    lines = _read_decoded_lines(spark, path, fallback, utf16)
    return _strip_carriage_return(lines).select(*_LINE_COLUMNS)


def read_records(
    spark: SparkSession,
    path: str,
    fallback: str = LEGACY_ENCODING,
    *,
    utf16: bool = False,
) -> DataFrame:
    """Read files like ``read_lines``, but keep multiline quoted fields in a single record.

    A record takes the ``line_no`` of its first line. Only the first and last lines of a multiline
    record have an odd number of quotes. A quote that doesn't open a field merges no lines and
    leaves its own line malformed.
    """
    text = F.col("line_text")
    separator = F.col("separator")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    records = _merge_multiline_records(
        _read_decoded_lines(spark, path, fallback, utf16),
        is_odd=quote_count % 2 == 1,
        line_feed="\n",
        may_open=opens_quoted_field(text, separator),
        may_close=closes_quoted_field(F.regexp_replace(text, r"\r\z", ""), separator),
    )
    return _strip_carriage_return(records).select(*_LINE_COLUMNS)


def read_small_file(
    spark: SparkSession, path: str, fallback: str = LEGACY_ENCODING
) -> DataFrame:
    """Read a small file like ``read_records``, but in one pass. Records are numbered from 1."""
    utf8_text = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(utf8_text), utf8_text).otherwise(
        _decode("content", fallback)
    )
    return _strip_carriage_return(
        spark.read.load(str(path), format="binaryFile")
        .select("path", F.posexplode(split_records(text)))
        .selectExpr("path AS file_path", "pos + 1L AS line_no", "col AS line_text")
    )


def with_raw_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return data records with untrimmed values in ``texts``. Any parse error fails the read."""
    data_records = with_ordered_fields(
        records, ["file_path"], columns, exact_text
    ).filter(is_data_line())
    validated = F.when(F.isnull("fault"), F.col("texts")).otherwise(
        raise_line_error(F.col("fault"))
    )
    return data_records.withColumn("texts", validated)


def raise_line_error(reason: Column) -> Column:
    """Build an expression that raises an error with the row's file path and line number."""
    return F.raise_error(
        F.format_string("%s, line %d: %s", "file_path", "line_no", reason)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    fallback: str = LEGACY_ENCODING,
) -> DataFrame:
    """Read delimited files at or under ``path`` as typed rows with ``file_path`` and ``encoding``.

    Encoding, separator and column order are detected per file. Strings are preserved exactly, and
    quoted fields may span lines. Unparseable dates and numbers become null; a malformed line fails
    the read.
    """

    def parse_value(text: Column, sql_type: str) -> Column:
        return text if sql_type == "string" else parse_as(F.trim(text), sql_type)

    values = [
        parse_value(F.col("texts")[i], columns[name]).alias(name)
        for i, name in enumerate(columns)
    ]
    records = with_raw_values(read_records(spark, path, fallback), list(columns))
    return records.select(*values, "file_path", "encoding")


def _read_decoded_lines(
    spark: SparkSession, path: str, fallback: str, utf16: bool
) -> DataFrame:
    files_by_bom = _group_files_by_bom(spark, path) if utf16 else {}
    utf16_encodings = [
        encoding for encoding in _UTF16_CHAR_PATTERNS if encoding in files_by_bom
    ]
    dfs = [
        _read_utf16_lines(spark, path, encoding, files_by_bom[encoding])
        for encoding in utf16_encodings
    ]
    if None in files_by_bom or not utf16_encodings:
        dfs.append(_read_8bit_lines(spark, path, fallback, files_by_bom.get(None)))
    return union_all(dfs).select(*_LINE_COLUMNS, "separator")


def _group_files_by_bom(spark: SparkSession, path: str) -> dict[str | None, DataFrame]:
    """Group file paths by the encoding of their UTF-16 BOM, using None for files without one."""
    first_bytes = F.substring("content", 1, 2)
    encodings = [None, *_UTF16_CHAR_PATTERNS]
    boms = F.array(
        *[F.lit(BYTE_ORDER_MARK.encode(encoding)) for encoding in _UTF16_CHAR_PATTERNS]
    )
    files, metrics = materialize_with(
        _read_raw_lines(spark, path, "\n")
        .filter("split = 0")
        .groupBy("file_path")
        .agg(F.min_by(F.array_position(boms, first_bytes), "position").alias("mark")),
        marks=F.concat_ws(" ", F.collect_set(F.col("mark").cast("string"))),
    )
    bom_indexes = map(int, metrics["marks"].split())
    return {
        encodings[i]: files.filter(F.col("mark") == i).drop("mark") for i in bom_indexes
    }


def _read_8bit_lines(
    spark: SparkSession, path: str, fallback: str, files: DataFrame | None
) -> DataFrame:
    is_utf8 = F.col("is_utf8")
    text = F.when(is_utf8, F.col("content").cast("string")).otherwise(
        _decode("content", fallback)
    )
    return _read_numbered_lines(spark, path, "\n", files).withColumns(
        {"encoding": F.when(is_utf8, "utf-8").otherwise(fallback), "line_text": text}
    )


def _read_utf16_lines(
    spark: SparkSession, path: str, encoding: str, files: DataFrame
) -> DataFrame:
    """Read UTF-16 files of one byte order. Corrupt lines stay as raw bytes, making them malformed.

    Adjacent bytes of two characters can match a line feed. The fragments on either side of such a
    false line break have odd lengths and are merged again, leaving a gap in the line numbers.
    """
    line_feed = "\n".encode(encoding).decode("latin-1")
    fragments = _read_numbered_lines(spark, path, line_feed, files)
    latin1_fragments = fragments.withColumn(
        "line_text", F.decode("content", "ISO-8859-1")
    ).drop("content")
    lines = _merge_multiline_records(
        latin1_fragments, F.length("line_text") % 2 == 1, line_feed
    )
    content = F.encode("line_text", "ISO-8859-1")
    is_valid = F.hex(content).rlike(rf"\A(?:{_UTF16_CHAR_PATTERNS[encoding]})*+\z")
    text = F.when(is_valid, F.decode(content, encoding.upper())).otherwise(
        F.col("line_text")
    )
    return lines.withColumns({"encoding": F.lit(encoding), "line_text": text})


def _read_raw_lines(spark: SparkSession, path: str, line_feed: str) -> DataFrame:
    """Read lines as bytes, with a ``position`` that increases within each ``split``."""
    return spark.read.text(
        str(path), lineSep=line_feed, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "binary(value) AS content",
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, line_feed: str, files: DataFrame | None
) -> DataFrame:
    """Read numbered lines as bytes, restricted to ``files`` if given.

    Each line also has its file's ``separator`` and ``is_utf8``.
    """
    lines = _read_raw_lines(spark, path, line_feed)
    # Materialize the lines so that both passes see the same positions.
    lines = materialize(
        lines
        if files is None
        else lookup_join(lines, files, ["file_path"], "left_semi")
    )
    utf8_text = F.col("content").cast("string")
    file_window = Window.partitionBy("file_path")
    preceding_splits = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = materialize(
        lines.groupBy("file_path", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min("position").alias("first_position"),
            F.every(F.is_valid_utf8(utf8_text)).alias("is_utf8"),
            # Aggregate the character code, since a string would make Spark sort all the lines.
            F.min_by(F.ascii(detect_separator(utf8_text)), "position").alias(
                "separator"
            ),
        )
        .select(
            "file_path",
            "split",
            (
                zero_if_null(F.sum("lines").over(preceding_splits))
                + 1
                - F.col("first_position")
            ).alias("shift"),
            F.every("is_utf8").over(file_window).alias("is_utf8"),
            F.char(F.min_by("separator", "split").over(file_window)).alias("separator"),
        )
    )
    return lookup_join(lines, splits, ["file_path", "split"]).selectExpr(
        *_LINE_COLUMNS[:3],
        "position + shift AS line_no",
        "content",
        "is_utf8",
        "separator",
    )


def _decode(column_name: str, encoding: str) -> Column:
    """Decode bytes in any single-byte encoding, most of which Spark's ``decode`` doesn't support."""
    latin1_chars = _NON_ASCII_BYTES.decode("latin-1")
    target_chars = _NON_ASCII_BYTES.decode(encoding, "replace")
    return F.translate(F.decode(column_name, "ISO-8859-1"), latin1_chars, target_chars)


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return lines.withColumn("line_text", stripped)


def _merge_multiline_records(
    lines: DataFrame,
    is_odd: Column,
    line_feed: str,
    may_open: Column | bool = True,
    may_close: Column | bool = True,
) -> DataFrame:
    """Merge each multiline record into one row with the line number of its first line.

    Within a file, boundary lines (matching ``is_odd`` and either ``may_open`` or ``may_close``)
    alternately open and close a record. A record's boundaries and length are validated before its
    lines are collected. Only blocks that contain a boundary have their lines shuffled, and only once.
    """
    flagged_lines = lines.withColumns(
        {
            "opens": is_odd & may_open,
            "closes": is_odd & may_close,
            "block": F.expr(f"line_no DIV {MOST_LINES_PER_RECORD}"),
        }
    )
    blocks, metrics = materialize_with(
        _find_boundary_blocks(flagged_lines), blocks=F.count("*")
    )
    if not metrics["blocks"]:
        return lines
    lookup = LookupTable(blocks, _BLOCK_KEY, None)
    file_columns = [
        name for name in lines.columns if name not in ("line_no", "line_text")
    ]
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged = materialize(
        _with_record_start_line(lookup.join(flagged_lines, _BLOCK_KEY, "inner"))
        .groupBy("first_line", "block", *file_columns)
        .agg(F.array_join(sorted_texts, line_feed).alias("line_text"))
        .withColumnRenamed("first_line", "line_no")
        .drop("block")
    )
    return (
        lookup.join(flagged_lines, _BLOCK_KEY, "left_anti")
        .select(*lines.columns)
        .unionByName(merged)
    )


def _find_boundary_blocks(lines: DataFrame) -> DataFrame:
    """Find the blocks containing a line that ``opens`` or ``closes`` a multiline record.

    If a record continues from an earlier block, ``continued_to`` is its last line number and
    ``is_whole`` indicates whether it is complete.
    """
    boundary = F.expr("if(opens OR closes, line_no, NULL)")
    file_window = Window.partitionBy("file_path").orderBy("block")
    starts_mid_record = (F.sum("ends").over(file_window) - F.col("ends")) % 2 == 1
    prev_boundary = [F.lag(name).over(file_window) for name in ("last_end", "opens")]
    return (
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            F.count(boundary).alias("ends"),
            F.min(boundary).alias("first_end"),
            F.max(boundary).alias("last_end"),
            F.min_by("closes", boundary).alias("closes"),
            F.max_by("opens", boundary).alias("opens"),
        )
        .filter("ends > 0")
        .select(
            *_BLOCK_KEY,
            F.when(starts_mid_record, F.col("first_end")).alias("continued_to"),
            _is_complete_record(
                *prev_boundary, F.col("first_end"), F.col("closes")
            ).alias("is_whole"),
        )
    )


def _with_record_start_line(lines: DataFrame) -> DataFrame:
    """Add ``first_line``, the start of each line's record, using the joined block metadata.

    Continuation lines of a complete record are reassigned to the block where it started, and the
    closing boundary of an incomplete one is ignored. As a result, the first remaining boundary in
    a block always starts a record.
    """
    line_no = F.col("line_no")
    boundary = F.col("end")
    is_complete = F.col("is_whole")
    is_continuation = line_no <= F.col("continued_to")
    is_boundary = F.when(is_continuation & ~is_complete, False).otherwise(
        F.col("opens") | F.col("closes")
    )
    start_block = F.col("block") - F.when(is_continuation & is_complete, 1).otherwise(0)
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    boundary_count = F.count(boundary).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Multiline records get odd group IDs, and the lines between them get even ones.
    group_id = F.expr("ends - if(end IS NOT NULL AND ends % 2 = 0, 1, 0)")
    group_window = Window.partitionBy(*_BLOCK_KEY, "run_no")
    first_line = F.min(boundary).over(group_window)
    last_line = F.max(boundary).over(group_window)
    opens = F.min_by("opens", boundary).over(group_window)
    closes = F.max_by("closes", boundary).over(group_window)
    should_merge = (first_line < last_line) & _is_complete_record(
        first_line, opens, last_line, closes
    )
    return (
        lines.withColumns({"block": start_block, "end": F.when(is_boundary, line_no)})
        .withColumn("ends", boundary_count)
        .withColumn("run_no", group_id)
        .withColumn("first_line", F.when(should_merge, first_line).otherwise(line_no))
    )


def _is_complete_record(
    first_line: Column, opens: Column, last_line: Column, closes: Column
) -> Column:
    return opens & closes & (last_line - first_line < MOST_LINES_PER_RECORD)
