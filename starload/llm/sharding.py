"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Documents are ordered by a pseudo-random key. Each pass scans a narrow table of keys and sizes to
count the exact bytes below candidate boundaries, and the next pass refines the histogram wherever
no candidate was within tolerance. Documents are shuffled only once, after all splitters are final.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from starload.llm.arrays import lengths_to_offsets
from starload.llm.corpus import bisect_right, long_array, text_or_empty
from starload.scratch import materialise, unique_name
from starload.session import shuffle_partitions

# The sort key is a text hash followed by an id hash. Each pass resolves one more byte of it.
_TEXT_BITS, _ID_BITS, _PROBE_BITS = 32, 24, 8


class _Boundary(NamedTuple):
    """A boundary key with the exact cumulative byte and row counts below it."""

    key: int
    size: int
    rows: int


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` and a gapless position within it, `slot`, in a seeded random order.

    Each boundary deviates from its ideal position by at most `tolerance` times the target shard
    size, or the size of the largest document if that is greater. Identical texts share a shard
    unless that would violate this bound. A shard can be sorted by several tasks, so the shard
    count does not limit parallelism.

    Null and empty texts have size 1. Null ids and duplicate rows are assigned slots normally, but
    rows with the same id and text always share a shard. Shards may be empty if there are few or no
    rows, or rows larger than a shard. Existing `shard` and `slot` columns are overwritten, and all
    other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    ranges_per_shard = -(-shuffle_partitions(docs.sparkSession) // n_shards)
    sort_key = _sort_key(seed)
    sizes_df = materialise(
        docs.select(sort_key.alias("key"), document_size().alias("size"))
    )
    boundaries = _find_range_boundaries(
        sizes_df, n_shards * ranges_per_shard, tolerance / n_shards
    )
    slot_offsets = [
        boundary.rows - boundaries[i - i % ranges_per_shard].rows
        for i, boundary in enumerate(boundaries)
    ]

    key_col = unique_name("key")
    range_col = unique_name("range")
    splitters = [boundary.key for boundary in boundaries[1:]]
    partitioned_df = (
        docs.withColumn(key_col, sort_key)
        .withColumn(range_col, bisect_right(splitters, col(key_col)))
        .repartitionById(len(boundaries), range_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, "doc_id")
    )
    shard_cols = {
        "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
        "slot": long_array(slot_offsets)[col(range_col)] + row_number - 1,
    }
    return partitioned_df.withColumns(shard_cols).drop(key_col, range_col)


def _sort_key(seed: int) -> Column:
    def hash_bits(value: Column, n_bits: int) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), value), 64 - n_bits)

    text_prefix = shiftleft(hash_bits(text_or_empty(), _TEXT_BITS), _ID_BITS)
    return text_prefix + hash_bits(col("doc_id"), _ID_BITS)


def _find_range_boundaries(
    sizes_df: DataFrame, n_ranges: int, tolerance: float
) -> list[_Boundary]:
    """Return the lower bounds of `n_ranges` key ranges of near-equal size in bytes.

    `tolerance` is the allowed boundary error as a fraction of the total size.
    """
    total_size, max_doc_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
    origin = _Boundary(0, 0, 0)
    if not total_size:
        return [origin] * n_ranges
    boundaries = [origin]
    pending = {total_size * i / n_ranges: origin for i in range(1, n_ranges)}
    shift = _TEXT_BITS + _ID_BITS
    while pending:
        shift -= _PROBE_BITS
        histogram = _Histogram(
            sizes_df, {lower_bound.key for lower_bound in pending.values()}, shift
        )
        next_pending = {}
        for target, lower_bound in pending.items():
            below, above, is_single_text = histogram.around(target, lower_bound)
            nearest = below if target - below.size <= above.size - target else above
            max_error = max(
                tolerance * total_size, max_doc_size if is_single_text else 0
            )
            if abs(nearest.size - target) <= max_error or shift == 0:
                boundaries.append(nearest)
            else:
                next_pending[target] = below
        pending = next_pending
    return sorted(boundaries)


class _Histogram:
    """Byte and row counts for the 256 bins of `2 ** shift` keys starting at each lower bound."""

    def __init__(self, sizes_df: DataFrame, lower_bounds: set[int], shift: int) -> None:
        prefix_shift = shift + _PROBE_BITS
        text_hash = shiftright("key", _ID_BITS)
        prefixes = ", ".join(
            f"{lower_bound >> prefix_shift}L" for lower_bound in lower_bounds
        )
        bins = (
            sizes_df.filter(f"shiftright(key, {prefix_shift}) IN ({prefixes})")
            .groupBy(shiftright("key", shift).alias("cell"))
            .agg(F.sum("size"), count("*"), F.min(text_hash) == F.max(text_hash))
            .toArrow()
            .sort_by("cell")
        )
        self._shift = shift
        self._cells, byte_counts, row_counts, self._one_text = (
            column.to_numpy() for column in bins.columns
        )
        self._size_before = lengths_to_offsets(byte_counts)
        self._rows_before = lengths_to_offsets(row_counts)

    def around(
        self, target: float, lower_bound: _Boundary
    ) -> tuple[_Boundary, _Boundary, bool]:
        """Return the bounds of the bin at byte offset `target` and whether it has one text hash."""
        first_bin = np.searchsorted(self._cells, lower_bound.key >> self._shift)
        size_offset = lower_bound.size - int(self._size_before[first_bin])
        row_offset = lower_bound.rows - int(self._rows_before[first_bin])
        bin_index = (
            np.searchsorted(self._size_before, int(target) - size_offset, "right") - 1
        )
        below, above = (
            _Boundary(
                (int(self._cells[bin_index]) + side) << self._shift,
                size_offset + int(self._size_before[bin_index + side]),
                row_offset + int(self._rows_before[bin_index + side]),
            )
            for side in (0, 1)
        )
        return below, above, bool(self._one_text[bin_index])
