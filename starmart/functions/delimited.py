"""Parsing for source CSV files: comma-separated, double-quoted and backslash-escaped.

Spark's CSV reader is lenient about stray or unclosed quotes. Input with such a line must be
rejected instead, so lines are split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

# The quantifiers are possessive, so matching neither backtracks nor recurses on long fields.
_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"|[^",]*+)'
_RECORD = rf"(?s)\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_WITH_DELIMITER = rf"(?s)({_FIELD}),"
_ESCAPE = r'\\(["\\])'
_NUMBER = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"


def strip_carriage_return(line: Column) -> Column:
    """A line without the one carriage return that a Windows line end leaves on it."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed.

    Most records contain no quotes and take the fast path of a plain split.
    """
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_WITH_DELIMITER), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), regexp_replace(content, _ESCAPE, "$1")
    ).otherwise(field)


def is_number(text: Column) -> Column:
    """Return true for decimal digits with an optional sign, fraction and surrounding spaces."""
    return text.rlike(_NUMBER)


def truncate_to_long(text: Column) -> Column:
    """Parse a numeric string as a long, truncating toward zero. Return null on 64-bit overflow."""
    return substring_index(trim(text), ".", 1).try_cast("bigint")
