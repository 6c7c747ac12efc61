"""Bronze layer: unmodified landing sales, partitioned by load and sorted by date token."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from starload.functions.sales import date_block
from starload.model import INITIAL_WATERMARK, SALE_COLUMNS, SALE_ID_COLUMNS, SALE_SCHEMA
from starload.operators.duplicates import find_missing_copies, find_new_rows
from starload.operators.frames import rebalance_if_scattered, create_local_df
from starload.operators.merge import get_latest_rows
from starload.scratch import unique_name
from starload.sources.database import DatabaseTable
from starload.sources.rewrites import compact
from starload.sources.tables import VersionedTable
from starload.sources.watermark import HighWaterMark
from starload.warehouse.layout import (
    BATCH,
    DELIVERY,
    TOKEN_NO,
    DateBlocks,
    batched_table,
    cluster_by_token,
    filter_to_incoming_dates,
)

ADOPTED_BATCH = "adopted"
TARGET_FILE_BYTES = 128 * 2**20

# Name prefixes for batches that hold a single delivery or a single streaming micro-batch.
_DELIVERED, _STREAMED = "delivery_", "stream_"
# Precedes the source table version in the name of a compacted batch.
_COMPACTED_MARKER = "_as_of_"


def batch_name(watermark: str) -> str:
    """Derive a batch name from its starting watermark, so a retry overwrites the prior attempt."""
    return f"above_{hashlib.sha256(watermark.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class Batch:
    """The result of an incremental load: `rows` rows with `low < date_id <= high`."""

    low: str
    high: str
    rows: int


class Bronze:
    """Manages the bronze table, its high watermark and withdrawn deliveries."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.table = batched_table(spark, f"{location}/sales")
        self.mark = HighWaterMark(
            VersionedTable(spark, f"{location}/mark"), INITIAL_WATERMARK
        )
        self.withdrawn = VersionedTable(
            spark, f"{location}/withdrawn", partition_by=DELIVERY
        )

    def read(self) -> DataFrame:
        """Return all sales with their `batch` name. The result is empty before the first load."""
        return self._stored().drop(TOKEN_NO)

    def batches_since(self, version: int) -> list[str] | None:
        """Return the batches changed since a table version, or None if all must be reprocessed.

        Compaction does not modify rows, but loses track of which load each row came from.
        """
        written = self.table.partitions(after_version=version)
        source_versions = [
            int(name.rpartition(_COMPACTED_MARKER)[2])
            for name in written
            if _COMPACTED_MARKER in name
        ]
        if written and (version == 0 or max(source_versions, default=0) > version):
            return None
        return [name for name in written if _COMPACTED_MARKER not in name]

    def adopt(self, sales: DataFrame, watermark_df: DataFrame | None = None) -> None:
        """Bootstrap from a copy of an existing bronze table and, if given, its watermark table."""
        self.table.overwrite_partition(ADOPTED_BATCH, cluster_by_token(sales))
        if watermark_df is not None:
            self.mark.table.overwrite(watermark_df)

    def load(self, landing: DataFrame | DatabaseTable) -> Batch:
        """Append landing rows above the watermark, advancing it only after the write succeeds."""
        batch = self.copy_above_mark(landing)
        if batch.rows:
            self.mark.advance(batch.high)
        return batch

    def copy_above_mark(self, landing: DataFrame | DatabaseTable) -> Batch:
        """Copy rows above the watermark without advancing it. This is the first step of `load`.

        If the job fails after this step, the next load overwrites the batch. The upper bound is
        fixed before the copy, so higher date tokens that arrive meanwhile are deferred to the next
        load. Late and undated rows are handled by `recover_late_rows`.
        """
        low = self.mark.read()
        if isinstance(landing, DatabaseTable):
            incremental_df, high, row_count = landing.extract("date_id", low)
        else:
            incremental_df = landing.filter(col("date_id") > low)
            high, row_count = incremental_df.agg(F.max("date_id"), count("*")).first()
        if not row_count:
            return Batch(low, low, 0)
        batch_df = incremental_df.filter(col("date_id") <= high).drop(DELIVERY)
        self.table.overwrite_partition(batch_name(low), cluster_by_token(batch_df))
        return Batch(low, high, row_count)

    def insert_new_only(self, landing: DataFrame) -> None:
        """Append distinct landing sales that are not already in bronze, ignoring the watermark."""
        existing_df = filter_to_incoming_dates(landing, self._stored())
        self._append(
            "unseen", find_new_rows(landing.select(*SALE_COLUMNS), existing_df)
        )

    def append_deliveries(self, landing: DataFrame) -> None:
        """Write each delivery in full as its own batch, which `withdraw` can permanently remove."""
        active_df = landing.filter(
            ~col(DELIVERY).isin(*map(int, self.withdrawn.partitions()))
        )
        batch = concat(lit(_DELIVERED), col(DELIVERY)).alias(BATCH)
        self.table.overwrite_partitions(
            cluster_by_token(active_df.select(*SALE_COLUMNS, batch))
        )

    def append_streamed(self, batch_id: int, sales: DataFrame) -> None:
        """Write a streaming micro-batch. A replayed batch overwrites its own partition."""
        clustered_df = cluster_by_token(sales.select(*SALE_COLUMNS))
        self.table.overwrite_partition(f"{_STREAMED}{batch_id:012d}", clustered_df)

    def recover_late_rows(self, landing: DataFrame) -> DataFrame:
        """Backfill and return missing rows that are undated or at or below the watermark.

        Identical rows may be separate sales, so every copy missing from bronze is recovered.
        """
        is_skipped = isnull("date_id") | (col("date_id") <= self.mark.read())
        candidates = landing.filter(is_skipped).select(*SALE_COLUMNS)
        return self._append(
            "late", find_missing_copies(candidates, self.read().filter(is_skipped))
        )

    def withdraw(self, delivery: int) -> str | None:
        """Move a delivery's rows to `withdrawn` and return the truncated batch's name, if any."""
        batch = f"{_DELIVERED}{delivery}"
        if batch not in self.table.partitions():
            return None
        delivery_df = self._stored().filter(col(BATCH) == batch).drop(BATCH)
        if str(delivery) not in self.withdrawn.partitions():
            self.withdrawn.overwrite_partition(delivery, delivery_df.drop(TOKEN_NO))
        self.table.overwrite_partition(batch, delivery_df.filter(lit(False)))
        return batch

    def compact(
        self, target_file_bytes: int = TARGET_FILE_BYTES, *downstream: VersionedTable
    ) -> None:
        """Compact the batches into one per sale year, with files of roughly the target size.

        Delivery batches stay separate so they can be withdrawn, as does the latest micro-batch,
        which may be replayed. `downstream` tables that mirror the batches are compacted to match.
        """
        batches = self.table.partitions()
        if self.mark.table.exists() and batch_name(self.mark.read()) in batches:
            raise RuntimeError(
                "A load stopped before it stored its mark; run it again first"
            )
        last_streamed = max(
            (name for name in batches if name.startswith(_STREAMED)), default=""
        )
        preserve_batch = col(BATCH).startswith(_DELIVERED) | (
            col(BATCH) == last_streamed
        )
        year_batch = format_string(
            f"year_%s{_COMPACTED_MARKER}{self.table.version()}", "sale_year"
        )
        batch = when(preserve_batch, col(BATCH)).otherwise(year_batch)
        for table in (self.table, *downstream):
            compact(table, batch, [TOKEN_NO], target_file_bytes)

    def _stored(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        return create_local_df(self.spark, [], SALE_SCHEMA).withColumn(
            BATCH, lit(ADOPTED_BATCH)
        )

    def _append(self, prefix: str, sales: DataFrame) -> DataFrame:
        staged = self.table.stage_partition(
            unique_name(prefix), cluster_by_token(sales)
        )
        staged_df = self.table.read_draft(staged).drop(BATCH, TOKEN_NO)
        if not staged_df.isEmpty():
            self.table.publish(staged)
        return staged_df


class CorrectedBronze(Bronze):
    """Bronze layer for sources that correct a sale by resending it with the same four IDs.

    Each batch is a block of date tokens. Rows carry a `delivery_no`, null if loaded by `adopt`.
    """

    def __init__(
        self, spark: SparkSession, location: str, blocks: DateBlocks = DateBlocks()
    ) -> None:
        super().__init__(spark, location)
        self._prefix = f"{blocks.column}_"
        self._block = concat(lit(self._prefix), date_block(blocks.tokens)).alias(BATCH)
        # Contains a `<version>_<delivery>` marker for each delivery applied to each table version.
        self._applied = f"{location}/_applied"

    def delivered_since(self, version: int) -> Column:
        """Return a predicate for rows that may have been delivered since a table version.

        All rows of a sale come from the same delivery, so it matches either all of them or none.
        """
        applied = [
            [*map(int, name.split("_"))]
            for name in self.table.files.names(self._applied)
        ]
        if all(base_version != version for base_version, _ in applied):
            return isnotnull(DELIVERY)
        deliveries = {
            delivery for base_version, delivery in applied if base_version >= version
        }
        return isnotnull(DELIVERY) & col(DELIVERY).isin(deliveries)

    def adopt(self, sales: DataFrame, watermark_df: DataFrame | None = None) -> None:
        """Bootstrap from a copy of an existing bronze table. Corrections do not use a watermark."""
        null_delivery = lit(None).cast("int").alias(DELIVERY)
        df = sales.select(*SALE_COLUMNS, null_delivery, self._block)
        self.table.overwrite(cluster_by_token(rebalance_if_scattered(df, BATCH, df)))

    def apply(self, landing: DataFrame) -> None:
        """Upsert sales, keeping the rows from each sale's latest delivery, existing or incoming.

        Deliveries may arrive out of order or be replayed. Only affected blocks are rewritten.
        """
        if not all(name.startswith(self._prefix) for name in self.table.partitions()):
            raise ValueError(f"{self.table.location} is not laid out in these blocks")
        incoming_df = landing.select(*SALE_COLUMNS, DELIVERY, self._block)
        affected_blocks, deliveries = incoming_df.agg(
            collect_set(BATCH), collect_set(DELIVERY)
        ).first()
        if not affected_blocks:
            return
        version = self.table.version()
        for delivery in deliveries:
            self.table.files.make_folder(f"{self._applied}/{version}_{delivery}")
        rank = coalesce(col(DELIVERY).cast("long") * 2, lit(-(2**63)))
        existing_df = self.read().filter(col(BATCH).isin(affected_blocks))
        candidates = (
            incoming_df.withColumn("is_landed", lit(1))
            .unionByName(
                existing_df.withColumn("is_landed", lit(0)), allowMissingColumns=True
            )
            .withColumn("rank", rank + col("is_landed"))
        )
        latest_df = get_latest_rows(candidates, SALE_ID_COLUMNS, "rank", BATCH).select(
            incoming_df.columns
        )
        self.table.overwrite_partitions(
            cluster_by_token(rebalance_if_scattered(latest_df, BATCH, candidates))
        )

    def compact(
        self, target_file_bytes: int = TARGET_FILE_BYTES, *downstream: VersionedTable
    ) -> None:
        """No-op, since every correction already rewrites entire blocks."""
