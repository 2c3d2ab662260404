"""Parse input text into typed values. Every parser returns null for invalid input.

Spark's casts are lenient ('2018-1' is a date, '1e3' a decimal), so each value is validated with a
regex and the cast only converts it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions import any_of
from saldo.functions.money import MONEY_TYPE

# Formats used by the source systems.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE = r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"
DAY_FIRST_DATE = r"\A([0-9]{1,2})([-./])([0-9]{1,2})\2(?!0000)([0-9]{4})\z"
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
SCIENTIFIC_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A column whose name contains one of these keywords is treated as a date column.
DATE_COLUMN_KEYWORDS = ("date", "data")

# An amount below ten to this power rounds to zero at 8 decimal places.
_UNDERFLOW_EXPONENT = -9


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_dotted_date(text: Column) -> Column:
    """Parse a valid calendar date in dd.MM.yyyy format."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(DOTTED_DATE), iso_text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid day-month-year date separated by dashes, dots or slashes, such as 9/1/2018."""
    year_first = F.regexp_replace(text, DAY_FIRST_DATE, "$4-$3-$1")
    return F.when(text.rlike(DAY_FIRST_DATE), year_first.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse an ISO or dotted date. The format is detected per value, so a column may mix both."""
    return F.coalesce(parse_iso_date(text), parse_dotted_date(text))


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse a number such as ``1 234,56``, rounding half away from zero; null on overflow."""
    cleaned = F.replace(F.replace(text, F.lit(" ")), F.lit(","), F.lit("."))
    pattern = DECIMAL_NUMBER if is_decimal_type(sql_type) else WHOLE_NUMBER
    return F.when(cleaned.rlike(pattern), cleaned.try_cast(sql_type))


def parse_report_amount(text: Column) -> Column:
    """Parse a machine-formatted amount: decimal point, no digit grouping, optional exponent.

    Zeros and amounts that underflow are handled before the cast, which would treat ``0E+99`` as an
    overflow and spend minutes rescaling ``1E-999999999``.
    """
    exponent = F.regexp_substr(text, F.lit("(?<=[eE]).+")).try_cast("double")
    is_zero = text.rlike("^[+-]?[0.]+[eE]") | (
        exponent + F.length(text) < _UNDERFLOW_EXPONENT
    )
    amount = F.when(is_zero, "0").otherwise(text).try_cast(MONEY_TYPE)
    return F.when(text.rlike(SCIENTIFIC_NUMBER), amount)


def is_decimal_type(sql_type: str) -> bool:
    """Check whether the SQL type is a decimal, as used for amounts and rates."""
    return sql_type.startswith("decimal")


def is_number_type(sql_type: str) -> bool:
    """Check whether ``parse_number`` supports the SQL type."""
    return sql_type in ("int", "bigint") or is_decimal_type(sql_type)


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse text as the given SQL type. String columns are returned unchanged."""
    if sql_type == "string":
        return text
    if sql_type == "date":
        return parse_date(text)
    if is_number_type(sql_type):
        return parse_number(text, sql_type)
    raise ValueError(f"delivered text can't be read as {sql_type}")


def is_date_column_name(column_name: Column) -> Column:
    """Check whether a lowercase header name contains a date keyword."""
    return any_of(column_name.contains(keyword) for keyword in DATE_COLUMN_KEYWORDS)
