"""Partitioning and sort order for the warehouse's large tables."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from starload.functions.sales import date_block, parse_token_number
from starload.operators.joins import estimated_bytes, coalesce_if_small, lookup_join
from starload.scratch import materialise
from starload.sources.tables import VersionedTable

BATCH = "batch"
DELIVERY = "delivery_no"
TOKEN_NO = "token_no"

# Sentinel `token_no` for null and malformed tokens.
_MISSING_TOKEN_NO = -1
# Maximum token ranges pushed down to a scan; excess ranges are merged across the smallest gaps.
_MAX_PUSHDOWN_RANGES = 32
_BLOCK_BYTES = 128 * 2**20
# Token cardinality grows by about one per day, regardless of sales volume.
_TYPICAL_TOKEN_COUNT = 2500


def batched_table(
    spark: SparkSession, location: str, name: str | None = None
) -> VersionedTable:
    """Return a table partitioned by load batch, so that a rerun overwrites its own partition."""
    return VersionedTable(spark, location, name, partition_by=BATCH)


def delivery_numbers(df: DataFrame) -> list[int]:
    """Return the distinct delivery numbers in `df`, oldest first."""
    return sorted(row[0] for row in df.select(DELIVERY).distinct().collect())


def cluster_by_token(sales: DataFrame) -> DataFrame:
    """Add `token_no` and sort by it within partitions to enable data skipping."""
    sort_columns = [BATCH, TOKEN_NO] if BATCH in sales.columns else [TOKEN_NO]
    return _with_token_no(sales.drop(TOKEN_NO)).sortWithinPartitions(*sort_columns)


def filter_to_incoming_dates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the existing rows whose `date_id` appears in `incoming`, using null-safe matching.

    The token numbers (at most 100,001) are collected and pushed down as range predicates. For a
    table written with `cluster_by_token`, the scan then reads only the matching pages.
    """
    tokens = materialise(incoming.select("date_id").distinct())
    token_numbers = (
        coalesce_if_small(_with_token_no(tokens).select(TOKEN_NO)).distinct().collect()
    )
    pruned = _with_token_no(existing).filter(
        _in_ranges(sorted(row[0] for row in token_numbers))
    )
    return lookup_join(pruned, tokens, ["date_id"], "semi", null_safe=True).select(
        existing.columns
    )


def _with_token_no(df: DataFrame) -> DataFrame:
    if TOKEN_NO in df.columns:
        return df
    return df.withColumn(
        TOKEN_NO, coalesce(parse_token_number(), lit(_MISSING_TOKEN_NO))
    )


def _in_ranges(token_numbers: list[int]) -> Column:
    """Build a `token_no` predicate covering the sorted numbers with a bounded set of ranges."""
    if not token_numbers:
        return lit(False)
    gaps = sorted((end - start, start, end) for start, end in pairwise(token_numbers))
    edges = [
        edge
        for width, *ends in gaps[1 - _MAX_PUSHDOWN_RANGES :]
        if width > 1
        for edge in ends
    ]
    bounds = sorted([token_numbers[0], *edges, token_numbers[-1]])
    lows, highs = bounds[::2], bounds[1::2]
    predicates = (
        f"{TOKEN_NO} BETWEEN {low} AND {high}" for low, high in zip(lows, highs)
    )
    return expr(" OR ".join(predicates))


@dataclass(frozen=True)
class DateBlocks:
    """Partitioning scheme for merge targets that groups consecutive date tokens into blocks.

    A merge rewrites only the affected blocks. Each block should fill at least one file: hundreds
    of tokens for a small warehouse, a single token for a large one.
    """

    tokens: int = 256

    @classmethod
    def fitting(cls, sales: DataFrame, max_tokens: int = tokens) -> "DateBlocks":
        """Choose the smallest block size that fills a file, given the estimated size of `sales`."""
        tokens_per_block = (
            _BLOCK_BYTES * _TYPICAL_TOKEN_COUNT // max(estimated_bytes(sales), 1)
        )
        return cls(min(max(tokens_per_block, 1), max_tokens))

    @property
    def column(self) -> str:
        """The partition column name. Includes the block size to prevent reads with another size."""
        return f"date_block_{self.tokens}"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the block partition column, derived from `date_id`."""
        return df.withColumn(self.column, date_block(self.tokens))

    def table(
        self, spark: SparkSession, location: str, name: str | None = None
    ) -> VersionedTable:
        """Return a table that uses this partitioning scheme."""
        return VersionedTable(spark, location, name, partition_by=self.column)
