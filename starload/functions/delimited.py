"""Strict parsing of individual CSV lines.

Spark's CSV reader maps columns by position and tolerates malformed quotes. Neither suits these
source files: column order varies per file, and malformed lines must be returned to the sender.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

# Matches a quoted field, or an unquoted field in which quotes are literal. The quantifiers are
# possessive, so matching takes linear time and constant stack space regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        transform(raw_fields, _unquote),
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, or return an empty array if it is malformed.

    Any leading byte order mark (BOM) is stripped.
    """
    return coalesce(split_fields(ltrim(line, lit("\ufeff"))), array())


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign, returning null on invalid input or overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
