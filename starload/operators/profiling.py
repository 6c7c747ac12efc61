"""Table row counts and column profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType

from starload.operators.frames import create_local_df, stack, union_with_label


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its `table_name` and `row_count`."""
    counts = {
        name: rows.selectExpr("count(*) AS row_count") for name, rows in tables.items()
    }
    return union_with_label("table_name", counts)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile string and integer columns: null count, exact distinct count, min/max and max length.

    All columns share one scan and one shuffle of their distinct values.
    """
    null_number = lit(None).cast("long")
    null_text = lit(None).cast("string")
    exprs = {}
    for field in rows.schema:
        value = col(field.name)
        is_integer = isinstance(field.dataType, IntegralType)
        number, text = (
            (value.cast("long"), null_text) if is_integer else (null_number, value)
        )
        exprs[field.name] = [number.alias("number"), text.alias("text")]
    profiles = (
        rows.select(stack("column_name", exprs))
        .groupBy("column_name", "number", "text")
        .count()
        .withColumn("shown", expr("coalesce(text, CAST(number AS STRING))"))
        .groupBy("column_name")
        .agg(
            expr("sum(count) FILTER (WHERE shown IS NULL) AS null_rows"),
            expr("count(shown) AS distinct_values"),
            expr("coalesce(min(text), CAST(min(number) AS STRING)) AS min_value"),
            expr("coalesce(max(text), CAST(max(number) AS STRING)) AS max_value"),
            expr("max(length(shown)) AS max_length"),
        )
    )
    names = create_local_df(
        rows.sparkSession, [(name,) for name in exprs], "column_name string"
    )
    return names.join(profiles, "column_name", "left").fillna(
        0, ["null_rows", "distinct_values"]
    )
