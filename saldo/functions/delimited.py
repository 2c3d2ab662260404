"""Column expressions for splitting and joining the fields of delimited text.

Spark's CSV reader takes one dialect per read and silently repairs malformed quoting. Input files mix
dialects and must be rejected when their quoting is malformed, so lines are split with expressions.
The regexes are possessive: they run in linear time and constant stack space on lines of any length.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'


def detect_separator(header: Column) -> Column:
    """Detect a file's separator: a semicolon if the header contains one, otherwise a comma."""
    return F.when(header.contains(";"), ";").otherwise(",")


def is_non_blank(line: Column) -> Column:
    """Check that a line is not null, empty or all spaces."""
    return line.isNotNull() & (F.trim(line) != "")


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into raw fields, keeping quotes; return null if the quoting is malformed."""
    return F.when(separator == ";", _split_at(line, ";")).otherwise(
        _split_at(line, ",")
    )


def _split_at(line: Column, separator: str) -> Column:
    pattern = _field_pattern(separator)
    has_valid_quoting = _is_well_quoted_at(line, separator)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({pattern}){separator}")
    )
    return F.when(~line.contains('"'), F.split(line, separator)).when(
        has_valid_quoting, fields
    )


def _field_pattern(separator: str) -> str:
    return f'(?>{_QUOTED_FIELD}|[^"{separator}]*+)'


def _is_well_quoted_at(line: Column, separator: str) -> Column:
    return line.rlike(
        rf"\A{_field_pattern(separator)}(?:{separator}{_field_pattern(separator)})*+\z"
    )


def _is_well_quoted(line: Column, separator: Column) -> Column:
    valid_with_semicolon, valid_with_comma = (
        _is_well_quoted_at(line, sep) for sep in ";,"
    )
    return (
        F.when(separator == ";", valid_with_semicolon)
        .otherwise(valid_with_comma)
        .eqNullSafe(True)
    )


def opens_quoted_field(line: Column, separator: Column) -> Column:
    """Check whether a line ends in an unclosed quoted field and otherwise has valid quoting."""
    return _is_well_quoted(F.concat(line, F.lit('"')), separator)


def closes_quoted_field(line: Column, separator: Column) -> Column:
    """Check whether a line closes a multiline quoted field and has valid quoting after it."""
    return _is_well_quoted(F.concat(F.lit('"'), line), separator)


def split_records(text: Column) -> Column:
    """Split text into records on line feeds outside quotes."""
    record_pattern = r'(?!\z)((?:[^"\n]++|"[^"]*+"?)*+)\n?'
    return F.regexp_extract_all(text, F.lit(record_pattern))


def trimmed_text(field: Column) -> Column:
    """Unquote and trim a field; return null if the result is empty."""
    text = F.trim(_unquote(field))
    return F.when(text != "", text)


def exact_text(field: Column) -> Column:
    """Unquote a field without trimming. An empty field is null, but ``""`` is an empty string."""
    return F.when(field != "", _unquote(field))


def header_name(field: Column) -> Column:
    """Normalize a header field to a trimmed, lowercase column name.

    ASCII names skip ``lower``, whose first call in a JVM spends seconds loading Unicode tables.
    """
    name = trimmed_text(field)
    is_ascii = F.octet_length(field) == F.length(field)
    ascii_lower = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, ascii_lower).otherwise(F.lower(name))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def join_fields(
    columns: Mapping[str, str], separator: str, *, quote_empty: bool = False
) -> Column:
    """Serialize columns (a name-to-type mapping) as a delimited record. Nulls become empty fields.

    With ``quote_empty``, an empty string is written as ``""`` so that it isn't read back as null.
    """
    needs_quotes_pattern = rf'[{separator}"\r\n]' + (r"|\A\z" if quote_empty else "")

    def format_field(value: Column, sql_type: str) -> Column:
        if sql_type != "string":
            # Unlike cast, this writes decimals without an exponent whether or not ANSI mode is on.
            return value.try_cast("string")
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(needs_quotes_pattern), quoted).otherwise(value)

    fields = [format_field(F.col(name), sql_type) for name, sql_type in columns.items()]
    return F.array_join(F.array(*fields), separator, null_replacement="")
