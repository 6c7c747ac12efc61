"""Parse lines from many CSV files into typed records, using each file's own header.

`lines` has one `line_text` per line and `headers` one `header_text` per file; both include the
`file_keys` that identify a file. Lines are not repartitioned by file, regardless of file size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_remove,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    transform,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from starload.functions.delimited import parse_header, parse_integer, split_fields
from starload.functions.text import ascii_lower
from starload.operators.frames import with_computed_once, sorted_aggregate
from starload.operators.joins import lookup_join
from starload.scratch import materialise


def get_first_lines(
    lines: DataFrame, file_keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return each file's first line (`header_text`), its position and the non-blank line count."""
    return sorted_aggregate(
        lines,
        file_keys,
        min_by("line_text", position_col).alias("header_text"),
        F.min(position_col).alias("header_position"),
        count_if(_is_non_blank("line_text")).alias("filled_lines"),
    )


def parse_records(
    lines: DataFrame,
    headers: DataFrame,
    file_keys: Sequence[str],
    schema: StructType,
    column_to_header: Mapping[str, str],
) -> DataFrame:
    """Parse each line into the columns of `schema` and add the first applicable reject `reason`.

    The reason is 'blank' for an empty or space-only line, 'missing_column' if the header lacks a
    schema column, 'malformed' if a quote is unclosed or the field count differs from the header's,
    'bad_number' if an integer column cannot be parsed, and null for a valid line.
    Header lines are parsed like any other line; use `header_position` to identify them.
    """
    layouts = headers.withColumn("_names", parse_header(col("header_text"))).select(
        *file_keys,
        "header_position",
        size("_names").alias("_width"),
        _header_positions(
            "_names", [column_to_header[name] for name in schema.names]
        ).alias("_positions"),
    )
    joined = lookup_join(lines, materialise(layouts), file_keys)
    raw_records = with_computed_once(
        joined, "_fields", split_fields(col("line_text"))
    ).withColumns(
        {
            name: expr(f"nullif(get(_fields, _positions[{index}] - 1), '')")
            for index, name in enumerate(schema.names)
        }
    )
    integer_columns = {
        field.name: parse_integer(col(field.name), field.dataType)
        for field in schema
        if isinstance(field.dataType, IntegralType)
    }
    reason = (
        when(~_is_non_blank("line_text"), "blank")
        .when(array_contains("_positions", 0), "missing_column")
        .when(expr("array_size(_fields) IS DISTINCT FROM _width"), "malformed")
    )
    for name, parsed_value in integer_columns.items():
        reason = reason.when(isnotnull(name) & isnull(parsed_value), "bad_number")
    validated = with_computed_once(raw_records, "reason", reason)
    return validated.withColumns(integer_columns).drop(
        "_width", "_positions", "_fields"
    )


def audit_headers(
    headers: DataFrame, file_keys: Sequence[str], expected: Sequence[str]
) -> DataFrame:
    """Compare each file's header with the expected column names and count its data lines."""
    expected_lower = lit([name.lower() for name in expected])
    missing = F.filter(
        lit(list(expected)), lambda _, index: get("positions", index) == 0
    )
    extra = F.filter(
        "names", lambda name: ~array_contains(expected_lower, ascii_lower(name))
    )
    found_positions = array_remove("positions", 0)
    return (
        headers.withColumn("names", parse_header(col("header_text")))
        .withColumn("positions", _header_positions("names", expected))
        .select(
            *file_keys,
            array_join(missing, ",").alias("missing_columns"),
            array_join(extra, ",").alias("extra_columns"),
            (found_positions != sort_array(found_positions)).alias("reordered"),
            (~array_contains("positions", 0)).alias("loadable"),
            (col("filled_lines") - _is_non_blank("header_text").cast("long")).alias(
                "data_lines"
            ),
        )
    )


def _header_positions(names_col: str, expected: Sequence[str]) -> Column:
    """Return each expected name's first 1-based header position, ignoring case; 0 if absent."""
    names_lower = transform(names_col, ascii_lower)
    return transform(
        lit([name.lower() for name in expected]),
        lambda name: array_position(names_lower, name).cast("int"),
    )


def _is_non_blank(line_col: str) -> Column:
    return trim(line_col) != ""
