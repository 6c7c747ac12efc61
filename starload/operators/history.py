"""Rebuild from source data the history that an SCD Type 1 dimension overwrites.

Rows are first deduplicated per member and point in time, so each window partition is bounded by
the number of loads or time tokens, regardless of how many sales the member has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lead, row_number, struct, when

from starload.operators.duplicates import get_latest_versions


def build_change_log(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    recency_col: str,
    load_col: str,
) -> DataFrame:
    """Return the loads in which each member was 'inserted' or 'updated', with old and new values.

    After each load, a member's value comes from its row with the greatest `recency_col` so far,
    with ties going to the greatest value. Late-arriving rows never overwrite a newer value.
    """
    window = Window.partitionBy(*keys).orderBy(load_col)
    is_first = row_number().over(window) == 1
    return (
        get_latest_versions(rows, [*keys, load_col], [recency_col, value_col])
        .withColumn(
            "new_value", F.max(struct(recency_col, value_col)).over(window)[value_col]
        )
        .select(
            *keys,
            load_col,
            when(is_first, "inserted").otherwise("updated").alias("outcome"),
            lag("new_value").over(window).alias("old_value"),
            "new_value",
        )
        .filter("outcome = 'inserted' OR old_value IS DISTINCT FROM new_value")
    )


def build_scd2_versions(
    rows: DataFrame, key_col: str, value_col: str, time_col: str
) -> DataFrame:
    """Build SCD Type 2 rows with `valid_from` and `valid_to`, one per consecutive run of a value.

    Rows with a null key, value or time are ignored. Ties on time go to the greatest value.
    `valid_to` is exclusive, and null for the current version.
    """
    window = Window.partitionBy(key_col).orderBy(time_col)
    non_null = rows.filter(
        isnotnull(key_col) & isnotnull(value_col) & isnotnull(time_col)
    )
    valid_to = lead(time_col).over(window)
    return (
        get_latest_versions(non_null, [key_col, time_col], [value_col])
        .withColumn("continues", lag(value_col).over(window).eqNullSafe(col(value_col)))
        .filter("NOT continues")
        .select(
            key_col,
            row_number().over(window).alias("version_no"),
            value_col,
            col(time_col).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
