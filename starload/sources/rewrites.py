"""Merge and compaction operations that rewrite an existing table."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, spark_partition_id, xxhash64

from starload.operators.frames import (
    rebalance_for_write,
    rebalance_if_scattered,
    create_local_df,
)
from starload.operators.joins import lookup_join
from starload.operators.merge import upsert
from starload.operators.prefilter import anti_join
from starload.sources.tables import VersionedTable


def merge_into(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    source_keys: DataFrame | None = None,
    partitions: DataFrame | None = None,
) -> None:
    """Upsert into a table, creating it if needed. Readers see the old version until this succeeds.

    For a partitioned table, only the affected partitions are read and rewritten, so the merge keys
    must determine the partition. The source is scanned more than once unless a cheaper DataFrame
    is passed as `source_keys` (its keys and partition values) or `partitions` (partition values
    only). Keys in `source_keys` that are absent from the source are deleted. If `partitions` is
    also given, `source_keys` may omit keys that are known not to exist in the table.
    """
    partition_col = table.partition_by
    if partitions is None:
        partitions = source if source_keys is None else source_keys
    if not table.exists():
        table.overwrite(
            rebalance_for_write(source, partition_col) if partition_col else source
        )
    elif partition_col is None:
        table.overwrite(upsert(table.read(), source, keys, source_keys))
    elif affected := [
        row[0] for row in partitions.select(partition_col).distinct().collect()
    ]:
        _merge_partitions(table, source, keys, source_keys, affected)


def _merge_partitions(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    source_keys: DataFrame | None,
    affected_partitions: list[str | int],
) -> None:
    """Stage the source so its keys can be read back, then append the unmatched target rows."""
    partition_col = table.partition_by
    target = table.read()
    existing_partitions = table.partitions()
    aligned_df = target.filter(lit(False)).unionByName(source)
    staged = table.stage(
        rebalance_for_write(aligned_df, partition_col), replaces_table=False
    )
    if to_rewrite := [
        value for value in affected_partitions if str(value) in existing_partitions
    ]:
        partition_filter = col(partition_col).isin(to_rewrite)
        replaced_keys = table.read_draft(staged) if source_keys is None else source_keys
        if partition_col in replaced_keys.columns:
            replaced_keys = replaced_keys.filter(partition_filter)
        target = target.filter(partition_filter)
        unmatched_df = anti_join(target, replaced_keys, keys, partition_col)
        table.extend(
            staged, rebalance_if_scattered(unmatched_df, partition_col, target)
        )
    table.publish_partitions(staged, covering=affected_partitions)


def compact(
    table: VersionedTable,
    partition_expr: Column,
    sort_by: Sequence[str],
    target_file_bytes: int,
) -> None:
    """Repartition a partitioned table by `partition_expr`, preserving every row.

    Each partition is split into files of roughly the target size, so large partitions are written
    in parallel. The result is published only if its row counts and checksums match the original.
    """
    partition_col = table.partition_by
    df = table.read().withColumn(partition_col, partition_expr)
    expected_checksums = _partition_checksums(df, partition_col)
    if not expected_checksums:
        return
    total_bytes = sum(
        table.files.size(folder) for folder in table.partitions().values()
    )
    bytes_per_row = total_bytes / sum(count for count, _ in expected_checksums.values())

    # Each partition gets a contiguous range of task IDs, and each task writes one file.
    task_ranges, num_tasks = [], 0
    for value, (count, _) in expected_checksums.items():
        num_files = min(count, math.ceil(count * bytes_per_row / target_file_bytes))
        task_ranges.append((value, num_tasks, num_files))
        num_tasks += num_files
    schema = (
        f"{partition_col} {dict(df.dtypes)[partition_col]}, _first_task int, _files int"
    )
    row_hash = F.hash(spark_partition_id(), *df.columns)
    compacted_df = (
        lookup_join(
            df, create_local_df(table.spark, task_ranges, schema), [partition_col]
        )
        .withColumn("_task", col("_first_task") + pmod(row_hash, col("_files")))
        .repartitionById(num_tasks, col("_task"))
        .select(df.columns)
        .sortWithinPartitions(partition_col, *sort_by)
    )
    staged = table.stage(compacted_df)
    if (
        _partition_checksums(table.read_draft(staged), partition_col)
        != expected_checksums
    ):
        raise RuntimeError(
            f"Compaction changed the rows of {table.location}; it is not published"
        )
    table.publish(staged)


def _partition_checksums(
    df: DataFrame, partition_col: str
) -> dict[object, tuple[int, Decimal]]:
    """Return a row count and checksum per partition to detect lost, duplicated or modified rows."""
    # Hash functions skip nulls, so include null flags to detect a value swapped with a null column.
    columns = sorted(df.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    totals = df.groupBy(partition_col).agg(F.count("*"), F.sum(row_hash)).collect()
    return {value: (count, checksum) for value, count, checksum in totals}
