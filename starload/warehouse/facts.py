"""The fact table: three measures and four surrogate keys per sale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from starload.functions.sales import UNDATED_BLOCK, revenue_per_unit
from starload.model import DATE, FACT_COLUMNS, FACT_KEYS, FACT_SCHEMA, SALE_ID_COLUMNS
from starload.operators.dimensions import DimensionTables, resolve_keys
from starload.operators.frames import rebalance_for_write
from starload.operators.joins import lookup_join
from starload.scratch import materialise
from starload.sources.rewrites import merge_into
from starload.sources.tables import VersionedTable
from starload.warehouse.layout import DateBlocks, filter_to_incoming_dates


def build_facts(sales: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Build one fact row per sale. IDs missing from a dimension get a null surrogate key."""
    keyed_df = resolve_keys(
        sales.select(*SALE_ID_COLUMNS, "revenue", "units_sold"), dimensions
    )
    return keyed_df.withColumn("rev_per_unit", revenue_per_unit()).select(*FACT_COLUMNS)


class FactTable:
    """The fact table, partitioned by date block as looked up through the date dimension.

    Appended batches get their own partitions, numbered below `UNDATED_BLOCK`, until a merge moves
    their rows into date blocks.
    """

    def __init__(self, table: VersionedTable, blocks: DateBlocks) -> None:
        self.table = table
        self.blocks = blocks

    def read(self) -> DataFrame:
        """Read the fact table by its qualified name."""
        return self.table.read_by_name().select(*FACT_COLUMNS)

    def ensure_exists(self) -> None:
        """Create an empty table for readers if nothing has been loaded yet."""
        self.table.ensure_exists(
            StructType(list(FACT_SCHEMA)).add(self.blocks.column, "integer")
        )

    def overwrite(self, facts: DataFrame, dim_date: DataFrame) -> None:
        """Create or replace the table. `dim_date` is the date dimension the facts reference."""
        df = self._in_blocks(facts, dim_date)
        self.table.overwrite(rebalance_for_write(df, self.blocks.column))

    def append(self, batch_id: int, facts: DataFrame) -> None:
        """Append a batch of facts unless it was already loaded. Existing data is not rewritten."""
        partition = UNDATED_BLOCK - 1 - batch_id
        if str(partition) in self.table.partitions():
            self.table.register()
        else:
            self.table.overwrite_partition(partition, facts)

    def merge(
        self,
        sales: DataFrame,
        dimensions: DimensionTables,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert the facts for `sales`, matching on the four surrogate keys.

        Unmatched existing facts are kept, unless their keys match a `withdrawn` sale.
        """
        dim_date = dimensions[DATE]
        self._sort_in_appended(dim_date)
        facts = build_facts(sales, dimensions)
        source_keys = None
        date_ids = sales.select("date_id")
        if withdrawn is not None:
            source_keys = facts.union(build_facts(withdrawn, dimensions))
            date_ids = date_ids.union(withdrawn.select("date_id"))
        affected_blocks = self._in_blocks(date_ids.distinct(), dim_date, by="date_id")
        merge_into(
            self.table,
            self._in_blocks(facts, dim_date),
            FACT_KEYS,
            source_keys,
            affected_blocks,
        )

    def refresh_dates(
        self, sales: DataFrame, incoming_df: DataFrame, dimensions: DimensionTables
    ) -> DataFrame:
        """Rebuild facts from `sales` for the dates in `incoming_df` and return their date keys.

        Late-arriving rows are included. Only sales for those dates are read, and only their blocks
        are rewritten. All unknown date tokens map to the null key, so if that key is affected, the
        date tokens of all sales are scanned.
        """
        dim_date = dimensions[DATE]
        key = DATE.surrogate_key
        self._sort_in_appended(dim_date)

        def resolve_date_keys(df: DataFrame) -> DataFrame:
            return resolve_keys(df.select("date_id").distinct(), {DATE: dim_date})

        date_keys = materialise(resolve_date_keys(incoming_df))
        if not date_keys.filter(isnull(key)).isEmpty():
            date_keys = materialise(
                date_keys.union(resolve_date_keys(sales).filter(isnull(key)))
            )
        facts = self._in_blocks(
            build_facts(filter_to_incoming_dates(date_keys, sales), dimensions),
            dim_date,
        )
        affected_keys = date_keys.select(key).distinct()
        merge_into(
            self.table,
            facts,
            [key],
            source_keys=self._in_blocks(affected_keys, dim_date),
        )
        return affected_keys

    def _sort_in_appended(self, dim_date: DataFrame) -> None:
        """Move appended facts into date blocks in one commit, truncating their batch partitions."""
        block_col = self.blocks.column
        if all(int(value) >= UNDATED_BLOCK for value in self.table.partitions()):
            return
        existing_df = self.table.read()
        appended_df = existing_df.filter(
            col(block_col) < UNDATED_BLOCK
        ).withColumnRenamed(block_col, "origin")
        reassigned_df = self._in_blocks(appended_df, dim_date)
        if (
            partition_moves := reassigned_df.select("origin", block_col)
            .distinct()
            .collect()
        ):
            source_partitions, target_blocks = map(set, zip(*partition_moves))
            merged_df = existing_df.filter(
                col(block_col).isin(target_blocks)
            ).unionByName(reassigned_df.drop("origin"))
            self.table.overwrite_partitions(
                rebalance_for_write(merged_df, block_col), covering=source_partitions
            )

    def _in_blocks(
        self, df: DataFrame, dim_date: DataFrame, by: str = DATE.surrogate_key
    ) -> DataFrame:
        """Add each row's date block from `dim_date`. Unmatched rows get `UNDATED_BLOCK`."""
        block_col = self.blocks.column
        block_lookup = self.blocks.assign(dim_date).select(by, block_col)
        return lookup_join(df, block_lookup, [by]).fillna({block_col: UNDATED_BLOCK})
