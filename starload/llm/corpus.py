"""Shared helpers for operators that process document DataFrames."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.arrays import bounded_slices, run_offsets

SLICE_BYTES = 2**19
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def document_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return an (ID, text hash) key that identifies documents even with duplicate or null IDs."""
    return struct(document_id(), xxhash64("text").alias("text_hash"))


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo `folds` is `fold`. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `value`, using binary search."""
    bounds_array = long_array(bounds)

    def advance(count: Column, step: Column) -> Column:
        bound = get(bounds_array, (count + step - 1).cast("int"))
        return when(bound <= value, count + step).otherwise(count)

    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(long_array(steps), lit(0).cast("long"), advance).cast("int")


def long_array(values: Sequence[int]) -> Column:
    """Return an `array<bigint>` literal."""
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func`, which returns columns, to batch slices with about `slice_bytes` of text.

    Working memory scales with the longest text rather than Spark's batch size, and mostly fits in
    the CPU cache.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(_text_bytes(batch.columns), slice_bytes):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to text columns, sliced as in `map_slices`."""

    def apply_in_slices(*texts: pa.Array) -> pa.Array:
        slices = bounded_slices(_text_bytes(texts), SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in texts)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, result_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `func`, which returns columns, to sorted batches of complete groups.

    `key` must be a non-null integer column. Small groups are batched into a single call. The caller
    is responsible for bounding group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *then_by)
        .mapInArrow(process_batches, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to group boundaries, copying each group only once."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = run_offsets(keys)[-2]
        if last_group_start or (pending and keys[0] != pending_key):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        pending_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def _text_bytes(columns: Sequence[pa.Array]) -> np.ndarray:
    texts = (
        column for column in columns if column.type in (pa.string(), pa.large_string())
    )
    sizes = (pc.binary_length(column).fill_null(0).to_numpy() for column in texts)
    return sum(sizes, np.ones(len(columns[0]), np.int64))
