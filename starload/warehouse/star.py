"""Gold layer: a star schema with a sales fact table and four SCD Type 1 dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when, zeroifnull

from starload.model import DATE, DIMENSIONS, FACT_KEYS
from starload.operators.dimensions import (
    Dimension,
    DimensionTables,
    apply_changes,
    describe_keys,
    extract_distinct_members,
    create_empty_dimension,
    compute_member_changes,
    get_next_surrogate_key,
    resolve_keys,
)
from starload.operators.frames import union_all
from starload.operators.joins import coalesce_if_small
from starload.operators.profiling import row_counts
from starload.scratch import materialise
from starload.session import run_concurrently
from starload.sources.catalog import ensure_schema
from starload.sources.tables import VersionedTable
from starload.warehouse.facts import FactTable, build_facts
from starload.warehouse.layout import DateBlocks, filter_to_incoming_dates
from starload.warehouse.members import (
    ALL_MEMBERS,
    belongs_to,
    aggregate_members,
    stack_dimensions,
    unstack_dimension,
)

FACT_TABLE = "fact_sales"


class Star:
    """The gold tables stored under `location` and registered in the catalog under `schema`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        blocks: DateBlocks = DateBlocks(),
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self.fact = FactTable(self.table(FACT_TABLE, blocks.column), blocks)
        # Tracks which sale supplied each member's name, so loads never rescan historical sales.
        self.namings = VersionedTable(spark, f"{location}/namings")
        self._reserved_keys = VersionedTable(spark, f"{location}/reserved_keys")
        ensure_schema(spark, schema, location)

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        """Return a gold table with its own qualified name and location."""
        location = f"{self.location}/{name}"
        qualified_name = f"{self.schema}.{name}"
        return VersionedTable(self.spark, location, qualified_name, partition_by)

    def dimension_table(self, dimension: Dimension) -> VersionedTable:
        """Return the table that stores a dimension."""
        return self.table(f"dim_{dimension.name}")

    def tables(self) -> list[VersionedTable]:
        """Return the four dimension tables and the fact table."""
        return [*map(self.dimension_table, DIMENSIONS), self.fact.table]

    def register(self) -> None:
        """Find the published tables in storage and register them in the catalog."""
        for table in self.tables():
            table.register()

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension by its qualified name."""
        return self.dimension_table(dimension).read_by_name()

    def dimensions(self) -> dict[Dimension, DataFrame]:
        """Read all four dimensions."""
        return {dimension: self.dimension(dimension) for dimension in DIMENSIONS}

    def snapshot(self) -> tuple[DataFrame, DimensionTables]:
        """Return a snapshot of the fact and dimension tables, unaffected by later loads."""
        dimensions = {
            dimension: self.dimension_table(dimension).read()
            for dimension in DIMENSIONS
        }
        return self.fact.table.read(), dimensions

    def described_facts(self) -> DataFrame:
        """Return all facts enriched with their dimensions' natural keys and attributes."""
        return describe_keys(self.fact.read(), self.dimensions())

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each of the five tables."""
        tables = {dimension.name: df for dimension, df in self.dimensions().items()}
        return dict(row_counts({**tables, "fact": self.fact.read()}).collect())

    def adopt(
        self, dimensions: DimensionTables, facts: DataFrame | None = None
    ) -> None:
        """Bootstrap the star by copying existing dimensions and, optionally, their fact table.

        If `facts` is given, the maximum surrogate keys are reserved, so an orphaned key is never
        assigned to a new member and no imported member is ever deleted. Regular loads never
        produce orphaned keys.
        """
        writes = [
            partial(self.dimension_table(dimension).overwrite, df)
            for dimension, df in dimensions.items()
        ]
        if facts is not None:
            max_keys = _max_surrogate_keys([facts, *dimensions.values()])
            writes.append(partial(self._reserved_keys.overwrite, max_keys))
            writes.append(partial(self.fact.overwrite, facts, dimensions[DATE]))
        run_concurrently(self.spark, writes)

    def load(self, silver: DataFrame, replace_fact: bool = False) -> None:
        """Upsert the dimensions, then merge or overwrite the fact table, so every key resolves.

        A merge replaces all facts for a key combination at once, so `silver` must contain every
        row for each date token it includes. Members take their name from their latest sale.
        """
        self._load_named(silver, afresh=replace_fact)
        dimensions = self._stored_dimensions(silver)
        if replace_fact:
            self.fact.overwrite(build_facts(silver, dimensions), dimensions[DATE])
        else:
            self.fact.merge(silver, dimensions)

    def load_additions(self, silver: DataFrame) -> None:
        """Merge all rows for the date tokens with new sales. Only a newer sale updates a name."""
        self._load_named(silver, may_update=col("is_renamed"))
        self.fact.merge(silver, self._stored_dimensions(silver))

    def load_corrections(self, silver: DataFrame, is_delivered: Column) -> None:
        """Merge the sales matching `is_delivered` and recompute their members' names.

        `silver` must contain every row for the affected date tokens.
        """
        self._load_named(silver, counted=is_delivered)
        self.fact.merge(silver.filter(is_delivered), self._stored_dimensions(silver))

    def withdraw(self, withdrawn: DataFrame, silver: DataFrame) -> None:
        """Remove the withdrawn sales from the fact table, then from the dimensions.

        `silver` holds all remaining sales. Affected members take their name from those sales, or
        are deleted if they have none left.
        """
        dimensions = self._stored_dimensions(silver)
        # If a sale's member is already deleted, an earlier attempt removed it from the fact table.
        key_checks = (
            f"({d.natural_key} IS NULL) = ({d.surrogate_key} IS NULL)"
            for d in DIMENSIONS
        )
        resolved = resolve_keys(withdrawn, dimensions).filter(" AND ".join(key_checks))
        self.fact.merge(
            filter_to_incoming_dates(withdrawn, silver), dimensions, withdrawn=resolved
        )

        self.namings.overwrite(aggregate_members(silver))
        affected_members = materialise(
            aggregate_members(withdrawn)
            .select("member")
            .join(self.namings.read(), "member", "left")
        ).select("member", "naming.attribute", isnull("naming").alias("is_gone"))
        to_delete = affected_members.filter("is_gone")
        run_concurrently(
            self.spark, [partial(self._delete, to_delete, d) for d in DIMENSIONS]
        )
        self._upsert(
            affected_members.filter("NOT is_gone"), self._stored_dimensions(silver)
        )

    def add_members(self, silver: DataFrame) -> None:
        """Insert new members into all four dimensions without updating existing ones."""
        members = aggregate_members(silver).select("member", "naming.attribute")
        self._upsert(members, self._stored_dimensions(silver), may_update=False)

    def load_dimension(self, dimension: Dimension, silver: DataFrame) -> None:
        """Create or upsert one dimension, skipping the write if nothing changed."""
        existing = self._stored(dimension, silver)
        next_key = get_next_surrogate_key(dimension, existing, *self._reserved())
        changes = compute_member_changes(
            existing, extract_distinct_members(silver, dimension), dimension, next_key
        )
        self._publish(dimension, existing, None if changes.isEmpty() else changes)

    def _load_named(
        self,
        silver: DataFrame,
        counted: Column | bool = True,
        may_update: Column | bool = True,
        afresh: bool = False,
    ) -> None:
        """Upsert all four dimensions in a single pass over the sales."""
        previous = self.namings.read() if self.namings.exists() and not afresh else None
        staged = self.namings.stage(aggregate_members(silver, counted, previous))
        members = (
            self.namings.read_draft(staged)
            .filter("is_sold")
            .select("*", "naming.attribute")
        )
        self._upsert(members, self._stored_dimensions(silver), may_update)
        # Publish last, so a retry can still detect which names changed.
        self.namings.publish(staged)

    def _upsert(
        self,
        members: DataFrame,
        dimensions: DimensionTables,
        may_update: Column | bool = True,
    ) -> None:
        """Upsert members, numbering all new ones together and offsetting the keys per dimension."""
        changes = materialise(
            compute_member_changes(
                stack_dimensions(dimensions), members, ALL_MEMBERS, 1, may_update
            )
        )
        combined = union_all([changes, *dimensions.values(), *self._reserved()])
        (stats,) = (
            coalesce_if_small(combined).agg(*map(_change_stats, dimensions)).collect()
        )
        writes = []
        for (dimension, df), (change_count, key_offset) in zip(
            dimensions.items(), stats
        ):
            dim_changes = unstack_dimension(
                changes, dimension, col("key") + (key_offset or 0)
            )
            writes.append(
                partial(
                    self._publish, dimension, df, dim_changes if change_count else None
                )
            )
        run_concurrently(self.spark, writes)

    def _publish(
        self, dimension: Dimension, existing: DataFrame, changes: DataFrame | None
    ) -> None:
        table = self.dimension_table(dimension)
        if changes is not None:
            table.overwrite(apply_changes(existing, changes, dimension))
        else:
            table.ensure_exists(existing.schema)
            table.register()

    def _delete(self, members: DataFrame, dimension: Dimension) -> None:
        table = self.dimension_table(dimension)
        key = dimension.surrogate_key
        natural_keys = unstack_dimension(members, dimension, lit(None)).select(
            dimension.natural_key
        )
        deletable = table.read().filter(col(key) >= self._first_own_key(dimension))
        keys_to_delete = deletable.join(
            natural_keys, dimension.natural_key, "semi"
        ).select(key)
        if not keys_to_delete.isEmpty():
            table.overwrite(
                table.read().join(keys_to_delete, key, "anti").select(deletable.columns)
            )

    def _first_own_key(self, dimension: Dimension) -> int:
        return (
            get_next_surrogate_key(dimension, *reserved)
            if (reserved := self._reserved())
            else 1
        )

    def _reserved(self) -> list[DataFrame]:
        return [self._reserved_keys.read()] if self._reserved_keys.exists() else []

    def _stored(self, dimension: Dimension, silver: DataFrame) -> DataFrame:
        table = self.dimension_table(dimension)
        return (
            table.read()
            if table.exists()
            else create_empty_dimension(silver, dimension)
        )

    def _stored_dimensions(self, silver: DataFrame) -> dict[Dimension, DataFrame]:
        return {dimension: self._stored(dimension, silver) for dimension in DIMENSIONS}


def _change_stats(dimension: Dimension) -> Column:
    """Return a dimension's change count and the offset that maps its new members to unused keys."""
    min_provisional_key = F.min(when(belongs_to(dimension), col("key")))
    next_key = zeroifnull(F.max(dimension.surrogate_key)) + 1
    return struct(count_if(belongs_to(dimension)), next_key - min_provisional_key)


def _max_surrogate_keys(tables: list[DataFrame]) -> DataFrame:
    return union_all(tables).agg(*(F.max(key).alias(key) for key in FACT_KEYS))
