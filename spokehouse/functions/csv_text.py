"""Split CSV text into lines and fields.

Spark's CSV reader matches columns by position and silently accepts unterminated quotes. Trip files
vary in column order and can be truncated mid-record, so they are parsed here and matched by name.

A line ends with LF, CRLF or EOF; a carriage return anywhere else is treated as data. A leading
byte-order mark (BOM) is stripped from the header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from spokehouse.functions import ColumnOrName, as_column

# Matches a field and its trailing comma. A quoted field matches only if it has a closing quote.
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+"|(?!"))[^,]*+),'


def split_lines(content: ColumnOrName) -> Column:
    return split(content, r"\r?\n")


def first_line(content: ColumnOrName) -> Column:
    line = strip_byte_order_mark(substring_index(content, "\n", 1))
    return when(
        as_column(content).contains("\n"), strip_carriage_return(line)
    ).otherwise(line)


def strip_byte_order_mark(header: ColumnOrName) -> Column:
    return regexp_replace(header, r"\A\uFEFF", "")


def strip_carriage_return(line: ColumnOrName) -> Column:
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted field values, or return null if a quote is unterminated."""
    line = as_column(line)
    terminated_line = concat(line, lit(","))
    parsed_fields = transform(
        regexp_extract_all(terminated_line, lit(_FIELD_PATTERN), 1), _unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z"), parsed_fields
    )


def _unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner_text = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def parse_header(header: ColumnOrName) -> Column:
    """Return the column names in a header line, or an empty array if the line is empty or malformed."""
    column_names = when(as_column(header) != "", split_fields(header))
    return coalesce(column_names, array().cast("array<string>"))
