"""Row numbers, running totals and top-k over a global order, without a single-partition window.

Rows are range-partitioned by the sort order. Only one row of totals per partition is collected to
the driver, where it is used to compute each partition's starting offset.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starload.scratch import checkpoint

_SLICE = "_slice"
_ROW_ID = "_row_id"


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at `start`."""
    partitioned = _range_partition(rows, order_by)
    stats = sorted(
        partitioned.groupBy(_SLICE).agg(count("*"), F.min(_ROW_ID)).collect()
    )
    starts = accumulate((size for _, size, _ in stats), initial=start)
    offsets = {
        part_id: first - min_id for (part_id, _, min_id), first in zip(stats, starts)
    }
    return partitioned.withColumn(
        output_col, col(_ROW_ID) + _value_for_slice(offsets)
    ).drop(_SLICE, _ROW_ID)


def running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], measures: dict[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums of non-null integers in the given order; also return the grand totals."""
    partitioned = _range_partition(rows, order_by)
    sums = [F.sum(value).alias(name) for name, value in measures.items()]
    subtotals = sorted(partitioned.groupBy(_SLICE).agg(*sums).collect())
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, grand_totals = {}, {}
    for name, value in measures.items():
        *prefix_sums, grand_totals[name] = accumulate(
            (part[name] for part in subtotals), initial=0
        )
        offsets = {part[_SLICE]: total for part, total in zip(subtotals, prefix_sums)}
        columns[name] = F.sum(value).over(window) + _value_for_slice(offsets)
    return partitioned.withColumns(columns).drop(_SLICE, _ROW_ID), grand_totals


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a one-based rank in `place`.

    Spark limits each input partition to `k` rows per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, then checkpoint so Spark cannot resample the boundaries."""
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {_SLICE: spark_partition_id(), _ROW_ID: monotonically_increasing_id()}
    return checkpoint(ordered.withColumns(id_cols))


def _value_for_slice(values: dict[int, int]) -> Column:
    """Build an expression that looks up each row's partition ID in `values`."""
    literals = (
        f"{values.get(part_id, 0)}L" for part_id in range(max(values, default=0) + 1)
    )
    return expr(f"array({', '.join(literals)})[{_SLICE}]")
