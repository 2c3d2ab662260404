"""Read and write the trial balance report as a delimited text file.

A report has one row per ledger account and characteristic, regardless of ledger size. This keeps
it small enough to write as a single sorted file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import any_of
from saldo.functions.delimited import BYTE_ORDER_MARK, join_fields
from saldo.functions.parsing import parse_iso_date, parse_report_amount
from saldo.operators import union_all
from saldo.schemas import (
    FILING_KEY,
    FILING_ORDER,
    REPORT_ROW_KEY,
    TRIAL_BALANCE,
    TRIAL_BALANCE_FEED,
)
from saldo.scratch import materialize, create_scratch_folder, scratch_scope
from saldo.session import observe_metrics
from saldo.sources.deliveries import Delivery, filter_feed_lines
from saldo.sources.lines import is_data_line, with_ordered_fields
from saldo.sources.storage import Storage
from saldo.sources.text_files import raise_line_error, with_raw_values

_REPORT_COLUMNS = list(TRIAL_BALANCE.columns)
_DATE_COLUMNS = ("from_date", "to_date")


@dataclass(frozen=True)
class Dialect:
    """CSV formatting options for a report file.

    ``quote_empty`` distinguishes empty strings from nulls. ``byte_order_mark`` helps spreadsheet
    applications detect the encoding.
    """

    separator: str = ";"
    quote_empty: bool = False
    byte_order_mark: bool = False


FILING_DIALECT = Dialect()


def write_report_file(
    report: DataFrame, path: str, dialect: Dialect = FILING_DIALECT
) -> int:
    """Write the report as a single sorted UTF-8 file with a header and return its data row count.

    Amounts use plain notation with 8 decimal places. An existing file is overwritten only after
    the Spark write completes.
    """
    spark = report.sparkSession
    header = (
        BYTE_ORDER_MARK if dialect.byte_order_mark else ""
    ) + dialect.separator.join(_REPORT_COLUMNS)
    record = join_fields(
        TRIAL_BALANCE.columns, dialect.separator, quote_empty=dialect.quote_empty
    )
    header_df = spark.range(1, numPartitions=1).select(
        F.lit(header).alias("line"), "id"
    )
    lines, observation = observe_metrics(
        union_all([header_df, report.select(record.alias("line"), *FILING_ORDER)])
        .repartition(1)
        .sortWithinPartitions(*map(F.asc_nulls_last, ("id", *FILING_ORDER)))
        .select("line"),
        lines=F.count("*"),
    )
    with scratch_scope():
        staging_folder = f"{create_scratch_folder(spark)}/report"
        lines.write.text(staging_folder, lineSep="\n", compression="none")
        (part_file,) = Storage(spark, staging_folder).names(staging_folder)
        Storage(spark, str(path)).copy_in(f"{staging_folder}/{part_file}", str(path))
    return observation.get["lines"] - 1


def parse_report_rows(records: DataFrame) -> DataFrame:
    """Parse report records, preserving string values verbatim. Any bad line fails the read."""
    typed_rows = _cast_report_columns(with_raw_values(records, _REPORT_COLUMNS))
    validated_from_date = F.when(
        F.col("has_bad_date"), raise_line_error(F.lit("date"))
    ).otherwise(F.col("from_date"))
    return typed_rows.withColumn("from_date", validated_from_date).select(
        *_REPORT_COLUMNS
    )


def validate_delivered_reports(lines: DataFrame) -> Delivery:
    """Validate the manually edited report files in the delivered lines.

    Unparseable amounts become null without rejecting the file. A file is rejected if any line is
    'malformed' or has an invalid 'header', an invalid 'date', a 'null key' or a 'repeated key'.
    """
    has_null_key = any_of(map(F.isnull, FILING_KEY))
    value_error = F.when(F.col("has_bad_date"), "date").when(has_null_key, "null key")
    reason = F.coalesce("fault", value_error)
    parsed_lines = materialize(
        _cast_report_columns(
            with_ordered_fields(
                filter_feed_lines(lines, TRIAL_BALANCE_FEED),
                ["file_id"],
                _REPORT_COLUMNS,
            )
        )
        .withColumns(
            {"is_data": is_data_line(), "reason": F.when(is_data_line(), reason)}
        )
        .drop("line_text")
    )
    duplicates = (
        parsed_lines.filter("is_data AND reason IS NULL")
        .groupBy("file_id", *FILING_KEY)
        .agg(F.max("line_no").alias("line_no"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("file_id", "line_no", F.lit("repeated key").alias("reason"))
    )
    return Delivery(
        TRIAL_BALANCE_FEED, union_all([parsed_lines, materialize(duplicates)])
    )


def _cast_report_columns(lines: DataFrame) -> DataFrame:
    """Replace ``texts`` with typed report columns and add a ``has_bad_date`` flag.

    All amounts are parsed by a single expression to keep the generated code small.
    """
    raw_keys = {name: F.col("texts")[i] for i, name in enumerate(TRIAL_BALANCE.key)}
    raw_amounts = F.slice("texts", len(raw_keys) + 1, len(TRIAL_BALANCE.attributes))
    parsed_cols = {
        **{name: parse_iso_date(F.trim(raw_keys[name])) for name in _DATE_COLUMNS},
        **{name: raw_keys[name] for name in REPORT_ROW_KEY},
        "amounts": F.transform(
            raw_amounts, lambda amount: parse_report_amount(F.trim(amount))
        ),
    }
    derived_cols = {
        **{
            name: F.get("amounts", i) for i, name in enumerate(TRIAL_BALANCE.attributes)
        },
        "has_bad_date": any_of(
            F.isnull(name) & raw_keys[name].isNotNull() for name in _DATE_COLUMNS
        ),
    }
    return (
        lines.withColumns(parsed_cols)
        .withColumns(derived_cols)
        .drop("texts", "amounts")
    )
