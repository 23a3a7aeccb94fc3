"""Strict parsing of CSV lines.

``from_csv`` tolerates malformed quoting and needs the column count in advance. That makes it unsuitable for validating
input files, where malformed lines must be detected and each file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    trim,
    when,
)
from pyspark.sql.types import DataType, NumericType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'[^,"]*+'


def line_body(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    line = when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of quotes, as when it opens or closes a multi-line quoted field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def split_fields(body: Column, padded: bool = False) -> Column:
    """Split a line into fields and strip their enclosing quotes, or return null if the quoting is malformed.

    Inner quotes stay escaped (doubled). ``padded`` allows spaces around a quoted field.
    """
    padding = " *+" if padded else ""
    line_pattern = rf'\A(?:(?:{padding}"{_QUOTED_CONTENT_PATTERN}"{padding}|{_UNQUOTED_FIELD_PATTERN}),)*+\z'
    field_pattern = rf'(?:{padding}")?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})(?:"{padding})?+,'
    terminated_line = concat(body, lit(","))
    return when(~body.contains('"'), split(body, ",")).when(
        terminated_line.rlike(line_pattern),
        regexp_extract_all(terminated_line, lit(field_pattern), 1),
    )


def field_text(field: Column) -> Column:
    """Unescape the doubled quotes in a parsed field, or return null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, or return null if the cast fails.

    Common placeholders for missing numbers are nulled out first, because each failed cast throws an internal exception.
    """
    if isinstance(data_type, NumericType):
        text = when(~trim(text).isin("", "NA"), text)
    return text.try_cast(data_type)
