"""Upserts on plain tables. Key matching is null-safe, and keys need not be unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from starload.operators.duplicates import count_copies
from starload.operators.joins import is_broadcastable, lookup_join
from starload.operators.prefilter import apply_with_prefilter, anti_join
from starload.scratch import materialise


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    source_keys: DataFrame | None = None,
    *,
    require_unique: bool = False,
) -> DataFrame:
    """Return all source rows plus the target rows whose keys are not in the source.

    A key's source rows replace all of its target rows, so duplicates are allowed on either side.
    Set `require_unique` to reject duplicate source keys, as SQL MERGE does.
    `source_keys` is a cheaper-to-compute DataFrame containing the source's keys; any extra keys
    in it are deleted from the target.
    """
    if require_unique and (
        duplicate := source.groupBy(*keys).count().filter("count > 1").first()
    ):
        raise ValueError(f"The source of the merge repeats a key: {duplicate.asDict()}")
    unmatched = anti_join(target, source if source_keys is None else source_keys, keys)
    return unmatched.unionByName(source)


def get_latest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    version_col: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Return all rows with the greatest `version_col` for each key, for use as an upsert source.

    Only keys with multiple versions are joined back, and only to potentially stale rows; no other
    row is shuffled in full. See `apply_with_prefilter` for `partition_by`.
    """
    multi_version_keys = materialise(
        rows.groupBy(*keys)
        .agg(F.min(version_col).alias("_earliest"), F.max(version_col).alias("_latest"))
        .filter("_earliest < _latest")
    )

    def keep_latest(candidates: DataFrame) -> DataFrame:
        return (
            lookup_join(candidates, multi_version_keys, keys, null_safe=True)
            .filter(isnull("_latest") | (col(version_col) == col("_latest")))
            .drop("_earliest", "_latest")
        )

    if is_broadcastable(multi_version_keys):
        return keep_latest(rows)
    is_max_version = col(version_col).eqNullSafe(
        multi_version_keys.agg(F.max("_latest")).first()[0]
    )
    remaining = apply_with_prefilter(
        rows.filter(~is_max_version),
        multi_version_keys,
        keys,
        keep_latest,
        partition_by,
    )
    return rows.filter(is_max_version).unionByName(remaining)


def with_merge_outcome(
    merged: DataFrame, before: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table with its `outcome`: 'kept', 'updated' or 'inserted'."""
    existing_keys = (
        count_copies(source.select(*keys), before)
        .filter("held > 0")
        .select(*keys, expr("IF(offered > 0, 'updated', 'kept') AS outcome"))
    )
    labelled = lookup_join(merged, existing_keys, keys, null_safe=True)
    return labelled.fillna({"outcome": "inserted"})


def preview_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Dry-run an upsert and report its effect on each key.

    `effect` is 'inserted' (source only), 'kept' (target only), 'unchanged' (same values and counts
    on both sides) or 'changed'. `source_rows` and `target_rows` are the row counts per key.
    """
    effect = """
        CASE WHEN target_rows = 0 THEN 'inserted'
             WHEN source_rows = 0 THEN 'kept'
             WHEN same_values THEN 'unchanged'
             ELSE 'changed'
        END AS effect
    """
    return (
        count_copies(source.select(*keys, *value_cols), target)
        .groupBy(*keys)
        .agg(
            F.sum("offered").alias("source_rows"),
            F.sum("held").alias("target_rows"),
            expr("bool_and(offered = held) AS same_values"),
        )
        .select(*keys, "source_rows", "target_rows", expr(effect))
    )
