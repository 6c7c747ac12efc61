"""SCD Type 1 dimensions with stable surrogate keys, and fact-to-dimension joins."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starload.operators.duplicates import get_latest_versions
from starload.operators.frames import union_all
from starload.operators.joins import coalesce_if_small, lookup_join, lookup_join_all
from starload.operators.ordering import number_rows


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension and how it is derived from its source.

    Each member takes its attributes from the source row with the greatest `recency`. Ties go to the
    greatest attribute values (nulls lowest), so the result does not depend on row order.
    """

    name: str
    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...] = ()
    recency: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The dimension table's column names, in schema order."""
        return (self.natural_key, *self.attributes, self.surrogate_key)


DimensionTables = Mapping[Dimension, DataFrame]


def extract_distinct_members(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null natural key in the source, with its latest attributes."""
    columns = (dimension.natural_key, *dimension.attributes)
    rows = source.filter(isnotnull(dimension.natural_key))
    if dimension.recency is None:
        rows = rows.select(*columns).distinct()
    if dimension.attributes:
        order_by = list(filter(None, (dimension.recency, *dimension.attributes)))
        rows = get_latest_versions(rows, [dimension.natural_key], order_by)
    return rows.select(*columns)


def create_empty_dimension(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Create an empty dimension so that initial and incremental loads share one code path."""
    null_key = lit(None).cast("long").alias(dimension.surrogate_key)
    return source.select(dimension.natural_key, *dimension.attributes, null_key).filter(
        lit(False)
    )


def build_key_map(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each natural key to its surrogate key, using the smallest if there are duplicates."""
    return (
        coalesce_if_small(table.filter(isnotnull(dimension.natural_key)))
        .groupBy(dimension.natural_key)
        .agg(F.min(dimension.surrogate_key).alias(dimension.surrogate_key))
    )


def get_next_surrogate_key(dimension: Dimension, *tables: DataFrame) -> int:
    """Return the maximum surrogate key across `tables` plus one, or 1 if there are no keys."""
    keys = union_all(table.select(dimension.surrogate_key) for table in tables)
    return (keys.agg(F.max(dimension.surrogate_key)).first()[0] or 0) + 1


def compute_member_changes(
    table: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    start_key: int,
    allow_update: Column | bool = True,
) -> DataFrame:
    """Compute and checkpoint the SCD Type 1 inserts and updates for distinct `members`.

    New members get consecutive surrogate keys from `start_key`, in natural key order. Existing
    members get a null key and are included only if they have changed and `allow_update` is true.
    """
    record = struct(dimension.natural_key, *dimension.attributes)
    existing = (
        coalesce_if_small(table)
        .groupBy(dimension.natural_key)
        .agg(F.min(record).alias("least"), F.max(record).alias("greatest"))
    )
    is_new = isnull("least")
    is_unchanged = record.eqNullSafe(col("least")) & record.eqNullSafe(col("greatest"))
    changes = (
        members.join(existing, dimension.natural_key, "left")
        .filter(is_new | (~is_unchanged & allow_update))
        .select(dimension.natural_key, *dimension.attributes, is_new.alias("is_new"))
    )
    key_col = dimension.surrogate_key
    numbered = number_rows(
        changes, [desc("is_new"), dimension.natural_key], key_col, start_key
    )
    return numbered.withColumn(key_col, when(col("is_new"), col(key_col))).drop(
        "is_new"
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert the output of `compute_member_changes`, preserving all existing rows and keys.

    Columns outside the dimension definition are preserved, and are null for new members.
    """
    is_new = isnotnull(dimension.surrogate_key)
    if dimension.attributes:
        attributes = struct(*dimension.attributes)
        updates = changes.filter(~is_new).select(
            dimension.natural_key, attributes.alias("update")
        )
        current = coalesce("update", attributes)
        table = (
            lookup_join(table, updates, [dimension.natural_key])
            .withColumns({name: current[name] for name in dimension.attributes})
            .drop("update")
        )
    return union_all([table, changes.filter(is_new)])


def add_load_outcome(
    after: DataFrame, before: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add each row's pre-load surrogate key (`stored_key`) and its load `outcome`."""
    record = struct(dimension.natural_key, *dimension.attributes)
    stored = before.select(
        col(dimension.surrogate_key).alias("stored_key"), record.alias("old")
    )
    outcome = (
        when(col("stored_key").isNull(), "inserted")
        .when(record.eqNullSafe(col("old")), "unchanged")
        .otherwise("updated")
    )
    join_condition = col(dimension.surrogate_key) == col("stored_key")
    return (
        after.join(stored, join_condition, "left")
        .withColumn("outcome", outcome)
        .drop("old")
    )


def resolve_keys(rows: DataFrame, tables: DimensionTables) -> DataFrame:
    """Left-join each dimension's surrogate key. Null or unmatched natural keys resolve to null."""
    key_maps = {
        dim.natural_key: build_key_map(table, dim) for dim, table in tables.items()
    }
    return lookup_join_all(rows, key_maps)


def describe_keys(
    facts: DataFrame, tables: DimensionTables, key_source: DataFrame | None = None
) -> DataFrame:
    """Enrich facts with natural keys and attributes. Null or orphaned surrogate keys yield nulls.

    See `lookup_join` for `key_source`.
    """
    members = {
        dim.surrogate_key: table.select(*dim.columns) for dim, table in tables.items()
    }
    return lookup_join_all(facts, members, key_source)


def map_to_surviving_keys(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each `old_key` to `new_key`, the smallest key for its natural key (null if missing)."""
    rows = table.select(
        dimension.natural_key, col(dimension.surrogate_key).alias("old_key")
    )
    return resolve_keys(rows, {dimension: table}).select(
        "old_key", col(dimension.surrogate_key).alias("new_key")
    )
