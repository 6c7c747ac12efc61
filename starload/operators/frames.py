"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    explode,
    inline,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.session import shuffle_partitions

_WRITERS_PER_PARTITION = 8
_FILES_PER_TASK = 16


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, recording the name of each row's source in `label_col`."""
    return union_all(
        rows.select(lit(name).alias(label_col), "*") for name, rows in dfs.items()
    )


def stack(label_col: str, variants: Mapping[str, Sequence[Column]]) -> Column:
    """Build a `select` expression that unpivots to one row per variant in a single scan."""
    structs = [
        struct(lit(name).alias(label_col), *cols) for name, cols in variants.items()
    ]
    return inline(array(*structs))


def sorted_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)`, optimised for sort-based aggregates of strings or structs.

    Spark sorts on an eight-byte prefix of the first key and compares whole rows on a tie. IDs
    share a common prefix, so a hash of all keys is used as the leading grouping column.
    """
    grouped = rows.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)
    return grouped.agg(*aggregates).drop("_key_hash")


def with_computed_once(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so Catalyst cannot inline it into later filters."""
    return rows.withColumn(output_col, explode(array(expr)))


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all tasks before a fan-out or expensive per-row step.

    By default Spark sizes tasks by input bytes, which would leave such a step little parallelism.
    """
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), xxhash64(*rows.columns)
    )


def rebalance_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance rows so that each table partition gets few files but is still written in parallel.

    Adaptive execution then coalesces small shuffle partitions and splits oversized ones.
    """
    salted = rows.withColumn("_writer", spark_partition_id() % _WRITERS_PER_PARTITION)
    return salted.hint("rebalance", partition_by, "_writer").drop("_writer")


def rebalance_if_scattered(
    rows: DataFrame, partition_by: str, source: DataFrame
) -> DataFrame:
    """Apply `rebalance_for_write` only if the tasks reading `source` would write too many files.

    This avoids a shuffle when the input is ordered by time or read from the table's own partitions.
    """
    files = source.select(spark_partition_id().alias("_task"), partition_by).distinct()
    files_per_task = files.groupBy("_task").count().agg(avg("count")).first()[0] or 0
    return (
        rebalance_for_write(rows, partition_by)
        if files_per_task > _FILES_PER_TASK
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed.

    The cache is populated eagerly so that downstream jobs are planned with its actual size.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
