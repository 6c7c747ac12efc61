"""Reshape dimensions to long format with a `dimension` column, so one job can validate them all."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starload.operators.dimensions import Dimension, DimensionTables
from starload.operators.frames import create_local_df, stack, union_with_label


def unpivot_ids(dimensions: Iterable[Dimension]) -> Column:
    """Unpivot a sale's natural keys into `member_id`, one row per dimension. Use in `select`."""
    ids = {d.name: [col(d.natural_key).alias("member_id")] for d in dimensions}
    return stack("dimension", ids)


def unpivot_keys(dimensions: Iterable[Dimension]) -> Column:
    """Unpivot a fact's surrogate keys into `key`, one row per dimension. Use in `select`."""
    return stack(
        "dimension", {d.name: [col(d.surrogate_key).alias("key")] for d in dimensions}
    )


def union_dimension_keys(dimensions: DimensionTables) -> DataFrame:
    """Union the natural key (`member_id`) and surrogate key (`key`) of all dimension rows."""
    keys_by_dimension = {
        d.name: table.selectExpr(
            f"{d.natural_key} AS member_id", f"{d.surrogate_key} AS key"
        )
        for d, table in dimensions.items()
    }
    return union_with_label("dimension", keys_by_dimension)


def fill_missing_dimensions(
    dimensions: Iterable[Dimension], metrics: DataFrame
) -> DataFrame:
    """Return the metrics for every dimension, with a row of nulls for any that has none."""
    names = create_local_df(
        metrics.sparkSession, [(d.name,) for d in dimensions], "dimension string"
    )
    return names.join(metrics, "dimension", "left")
