"""Find, remove and count duplicate rows. All comparisons are null-safe.

Rows are compared by aggregation rather than by a join or a window, so partial aggregation collapses
any number of duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, struct, xxhash64

from starload.operators.frames import sorted_aggregate, repartition_evenly
from starload.operators.joins import is_broadcastable
from starload.operators.prefilter import split_by_keys
from starload.scratch import materialise

_COPIES_PER_CHUNK = 10_000


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's greatest `order_by` tuple (nulls lowest) and row count (`versions`)."""
    latest = F.max(struct(*order_by)).alias("latest")
    groups = sorted_aggregate(rows, keys, latest, count("*").alias("versions"))
    return groups.select(*keys, "latest.*", "versions")


def split_candidate_duplicates(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates on `columns` and rows guaranteed to be unique.

    Only row hashes are shuffled, and only the candidates then need a full comparison.
    """
    if is_broadcastable(rows):
        return rows, rows.filter(lit(False))
    hashed = rows.withColumn("_row_hash", xxhash64(*columns))
    dup_hashes = materialise(
        hashed.groupBy("_row_hash").count().filter("count > 1").drop("count")
    )
    candidates, unique_rows = split_by_keys(hashed, dup_hashes, ["_row_hash"])
    return candidates.drop("_row_hash"), unique_rows.drop("_row_hash")


def count_copies(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in `source` (`offered`) and `target` (`held`)."""
    return _count_by_source(_union_with_source_flag(source, target), source.columns)


def find_new_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct source rows that are not in the target."""
    columns = source.columns
    candidates, unique_rows = split_candidate_duplicates(
        _union_with_source_flag(source, target), columns
    )
    new_rows = (
        _count_by_source(candidates, columns).filter("held = 0").drop("offered", "held")
    )
    return new_rows.unionByName(unique_rows.filter("is_offered").drop("is_offered"))


def find_missing_copies(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the multiset difference of `source` minus `target`, preserving duplicates.

    `exceptAll` returns the same rows, but builds all copies of a row in one task's memory. This
    distributes them across tasks in chunks.
    """
    chunk_starts = expr(f"sequence(held + 1, offered, {_COPIES_PER_CHUNK}L)")
    copy_ids = expr(
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_CHUNK - 1}, offered))"
    )
    missing = count_copies(source, target).filter("offered > held")
    chunks = repartition_evenly(missing.withColumn("first_copy", explode(chunk_starts)))
    return chunks.withColumn("copy", explode(copy_ids)).select(source.columns)


def _union_with_source_flag(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.withColumn("is_offered", lit(True)).unionByName(
        target.select(*source.columns, lit(False).alias("is_offered"))
    )


def _count_by_source(combined: DataFrame, columns: Sequence[str]) -> DataFrame:
    return combined.groupBy(*columns).agg(
        expr("count_if(is_offered) AS offered"),
        expr("count_if(NOT is_offered) AS held"),
    )
