"""Tests for column expressions."""

import csv
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType

from starload.functions.delimited import parse_integer, split_fields
from starload.functions.sales import (
    date_block,
    model_category,
    revenue_per_unit,
    sale_date,
)
from starload.functions.text import (
    partition_folder_name,
    normalise_name,
    extract_partition_value,
    trim_to_null,
)
from starload.operators.frames import create_local_df


def evaluate_column(spark, schema, inputs, column):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = create_local_df(spark, rows, schema).select(column).collect()
    return {value: result[0] for value, result in zip(inputs, results)}


def test_model_category_returns_text_before_first_hyphen(spark):
    expected = {
        "a-b-c": "a",
        "ab": "ab",
        "-b": "",
        "": "",
        None: None,
        "a–b": "a–b",
        " a-b": " a",
    }
    assert (
        evaluate_column(spark, "model_id string", expected, model_category())
        == expected
    )


def test_revenue_per_unit_is_null_for_zero_or_null_units(spark):
    expected = {
        (101, 2): 50.5,
        (-9, -3): 3.0,
        (5, 0): None,
        (5, None): None,
        (None, 1): None,
    }
    assert (
        evaluate_column(
            spark, "revenue long, units_sold int", expected, revenue_per_unit()
        )
        == expected
    )


def test_sale_date_accepts_only_valid_dates(spark):
    valid = [(2024, 2, 29), (2000, 2, 29), (1, 1, 1), (9999, 12, 31), (1582, 10, 10)]
    invalid = [(1900, 2, 29), (2023, 4, 31), (2020, 13, 1), (2020, 1, None)]
    invalid += [(0, 1, 1), (10000, 1, 1)]
    expected = {parts: date(*parts) for parts in valid} | dict.fromkeys(invalid)
    schema = "sale_year int, sale_month int, sale_day int"
    assert evaluate_column(spark, schema, expected, sale_date()) == expected


def test_date_block_groups_consecutive_date_ids(spark):
    malformed = ["dt00100", "DT00100 ", "DT00100\n", "", None, "DT" + "9" * 30]
    expected = {"DT00000": 0, "DT00099": 0, "DT00100": 1} | dict.fromkeys(malformed, -1)
    assert (
        evaluate_column(spark, "date_id string", expected, date_block(100)) == expected
    )


def test_trim_to_null_removes_only_spaces(spark):
    expected = {
        " a b ": "a b",
        "\ta\u00a0": "\ta\u00a0",
        "  ": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_column(spark, "text string", expected, trim_to_null("text"))
        == expected
    )


def test_normalise_name_preserves_accents(spark):
    expected = {"  ÉBRU   Cars ": "ébru cars", "ВЕЛЬ\tX": "вель\tx", "   ": None}
    assert (
        evaluate_column(spark, "name string", expected, normalise_name("name"))
        == expected
    )


def test_partition_folder_names_are_unique_and_filesystem_safe(spark):
    values = [None, "", " ", "a", "A", "a ", "a/b", "x" * 300, "x" * 301]
    names = evaluate_column(
        spark, "value string", values, partition_folder_name("value")
    ).values()
    assert len({name.lower() for name in names}) == len(values)
    assert all(name.replace("_", "").isalnum() and len(name) < 50 for name in names)


def test_extract_partition_value_uses_innermost_match(spark):
    expected = {"file:/n=1/inbox/n=20/m=3/a.csv": "20"}
    assert (
        evaluate_column(
            spark, "path string", expected, extract_partition_value("path", "n")
        )
        == expected
    )


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict_csv(line):
        try:
            return next(csv.reader([line], strict=True)) or [""]
        except csv.Error:
            return None

    lines = [
        "".join(chars) for size in range(7) for chars in product('a,"\\', repeat=size)
    ]
    fields = split_fields(col("line"))
    assert evaluate_column(spark, "line string", lines, fields) == {
        line: parse_strict_csv(line) for line in lines
    }


def test_split_fields_handles_very_long_quoted_line(spark):
    line = '"' + 'a""' * 100_000 + '",' + "b," * 50_000
    field_counts = evaluate_column(
        spark, "line string", [line], F.size(split_fields(col("line")))
    )
    assert field_counts[line] == 50_002


@pytest.mark.parametrize(("kind", "bits"), [(IntegerType(), 31), (LongType(), 63)])
def test_parse_integer_accepts_optional_sign_and_ascii_digits_within_range(
    spark, kind, bits
):
    valid = ["+7", "-0", "0" * 30 + "12", str(2**bits - 1), str(-(2**bits))]
    invalid = ["2.0", " 1", "1\n", "1e3", "٣", "+", "4,180", str(2**bits)]
    expected = {text: int(text) for text in valid} | dict.fromkeys(invalid)
    assert (
        evaluate_column(
            spark, "text string", expected, parse_integer(col("text"), kind)
        )
        == expected
    )
