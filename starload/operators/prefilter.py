"""Bloom filter prefiltering that keeps non-matching rows out of a join's shuffle.

The filter is built from the other side's join keys as a table of 64-bit words, bounded in size so
that it can be broadcast. It has no false negatives, even for null keys. Exceeding its capacity only
sends more false positives to the exact join, so results are unaffected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from starload.operators.frames import rebalance_for_write
from starload.operators.joins import is_broadcastable, lookup_join

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**21
# Bitmask of the three bits that a key sets in its word.
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def split_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `table` and definite non-matches, shuffling neither.

    Rows with equal keys end up in the same output. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    word_idx = pmod("_hash", lit(min(table.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)))
    bits = expr(f"bit_or({_MASK}) AS _bits")
    bloom = table.select(key_hash).groupBy(word_idx.alias("_word")).agg(bits)
    probed = rows.select("*", key_hash).join(
        broadcast(bloom), word_idx == col("_word"), "left"
    )
    may_match = expr(f"(({_MASK}) & ~coalesce(_bits, 0L)) = 0")
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.drop("_hash", *bloom.columns), unmatched.drop(
        "_hash", *bloom.columns
    )


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `rows` for an inner join with `table`, unless the table can be broadcast."""
    return rows if is_broadcastable(table) else split_by_keys(rows, table, keys)[0]


def apply_with_prefilter(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[[DataFrame], DataFrame],
    partition_by: str | None = None,
) -> DataFrame:
    """Apply `join_fn` to `rows`, letting rows that cannot match `table` bypass the join.

    `join_fn` must preserve every row whose keys are not in `table`. Set `partition_by` to the
    output's partition column to rebalance the shuffled rows for writing.
    """
    if is_broadcastable(table):
        return join_fn(rows)
    candidates, unmatched = split_by_keys(rows, table, keys)
    joined = join_fn(candidates)
    return unmatched.unionByName(
        rebalance_for_write(joined, partition_by) if partition_by else joined
    )


def anti_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    partition_by: str | None = None,
) -> DataFrame:
    """Run a null-safe anti join against `table`. See `apply_with_prefilter` for `partition_by`."""
    excluded_keys = table.select(*keys)

    def drop_matches(candidates: DataFrame) -> DataFrame:
        return lookup_join(
            candidates, excluded_keys.distinct(), keys, "anti", null_safe=True
        )

    return apply_with_prefilter(rows, excluded_keys, keys, drop_matches, partition_by)
