"""Streaming loads for the warehouse.

Each micro-batch is stored under its batch ID, which comes from the checkpoint. A checkpoint is
therefore tied to its stream's output tables: a new checkpoint requires new tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starload.model import DEALER
from starload.operators.dimensions import Dimension
from starload.session import run_concurrently
from starload.sources.csv_files import read_lines
from starload.sources.tables import VersionedTable
from starload.streaming.runner import run_available, stream_reader
from starload.warehouse.bronze import Bronze
from starload.warehouse.facts import build_facts
from starload.warehouse.landing import (
    PARSED_SALE_SCHEMA,
    REFUSED_LINE_SCHEMA,
    parsed_batch,
)
from starload.warehouse.layout import BATCH, batched_table
from starload.warehouse.quality import validate
from starload.warehouse.refresh import Warehouse
from starload.warehouse.silver import add_derived_columns
from starload.warehouse.star import Star

# Streaming variant of the dealer dimension. `name_date_id` is the date token of the sale that
# supplied the name. `named_by_sale` distinguishes an undated sale's name from an unconfirmed one.
STREAMED_DEALER = Dimension(
    DEALER.name,
    DEALER.natural_key,
    DEALER.surrogate_key,
    attributes=("name_date_id", "dealer_name", "named_by_sale"),
)


def ingest_files(
    spark: SparkSession,
    inbox: str,
    bronze: VersionedTable,
    refused: VersionedTable,
    checkpoint: str,
    line_end: str | None = None,
) -> None:
    """Ingest each new CSV file in `inbox` once, into `bronze` and `refused`, partitioned by batch.

    The checkpoint tracks files rather than date tokens, so late and undated rows are kept.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with parsed_batch(lines) as (sales, rejected_lines):
            _write_batch(batch_id, (bronze, sales), (refused, rejected_lines))

    run_available(
        read_lines(stream_reader(spark), inbox, line_end), checkpoint, process_batch
    )
    _ensure_exists(bronze, PARSED_SALE_SCHEMA)
    _ensure_exists(refused, REFUSED_LINE_SCHEMA)


def validate_sales(
    sales: DataFrame,
    silver: VersionedTable,
    quarantine: VersionedTable,
    checkpoint: str,
) -> None:
    """Append valid sales to silver and invalid sales to quarantine, both partitioned by batch."""

    def route_rows(df: DataFrame) -> list[tuple[VersionedTable, DataFrame]]:
        valid_df, rejected_df = validate(df)
        return [(silver, add_derived_columns(valid_df)), (quarantine, rejected_df)]

    run_available(
        sales, checkpoint, lambda df, batch_id: _write_batch(batch_id, *route_rows(df))
    )
    for table, df in route_rows(sales):
        _ensure_exists(table, df.schema)


def admit_new_sales(sales: DataFrame, bronze: Bronze, checkpoint: str) -> None:
    """Append each distinct sale to bronze once, no matter how late a duplicate arrives.

    Rows are deduplicated against bronze itself. A streaming `dropDuplicates` without a watermark
    would keep a second copy of every sale in the state store indefinitely.
    """
    run_available(sales, checkpoint, lambda df, _: bronze.insert_new_only(df))


def upsert_dealers(sales: DataFrame, star: Star, checkpoint: str) -> None:
    """Upsert the dealer dimension without letting late-arriving rows overwrite newer names.

    The sale that supplied a dealer's current name is ranked together with each batch's sales, so
    the result does not depend on arrival order.
    """
    table = star.dimension_table(STREAMED_DEALER)
    if table.exists() and "named_by_sale" not in table.read().columns:
        defaults = {
            "name_date_id": lit(None).cast("string"),
            "named_by_sale": lit(False),
        }
        table.overwrite(table.read().withColumns(defaults))

    def process_batch(dealers: DataFrame, _: int) -> None:
        if table.exists():
            dealers = dealers.union(
                table.read().filter("named_by_sale").select(dealers.columns)
            )
        star.load_dimension(STREAMED_DEALER, dealers)

    columns = [
        "dealer_id",
        "date_id AS name_date_id",
        "dealer_name",
        "true AS named_by_sale",
    ]
    run_available(sales.selectExpr(*columns), checkpoint, process_batch)


def load_star(sales: DataFrame, star: Star, checkpoint: str) -> None:
    """Insert each batch's new dimension members, then append its facts exactly once.

    Existing members keep their attributes, since it is unknown whether a batch's names are newer.
    """

    def process_batch(silver_df: DataFrame, batch_id: int) -> None:
        star.add_members(silver_df)
        star.fact.append(batch_id, build_facts(silver_df, star.dimensions()))

    run_available(add_derived_columns(sales), checkpoint, process_batch)
    star.fact.ensure_exists()


def load_warehouse(
    warehouse: Warehouse, inbox: str, line_end: str | None = None
) -> None:
    """Load each new CSV file in `inbox` exactly once into bronze, silver and the star schema.

    Late and undated rows are kept. The checkpoint and rejected lines are stored in the warehouse's
    `stream` folder. Batch jobs may share the warehouse, but not the inbox.
    """
    spark = warehouse.spark
    folder = f"{warehouse.location}/stream"
    rejected_table = batched_table(spark, f"{folder}/refused")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with parsed_batch(lines) as (sales, rejected_lines):
            rejected_table.overwrite_partition(batch_id, rejected_lines)
            warehouse.bronze.append_streamed(batch_id, sales)
        warehouse.propagate()

    if warehouse.intake in ("unseen", "corrections"):
        raise ValueError(
            f"A stream appends every row, unlike the intake {warehouse.intake!r}"
        )
    run_available(
        read_lines(stream_reader(spark), inbox, line_end),
        f"{folder}/checkpoint",
        process_batch,
    )
    warehouse.propagate()


def _write_batch(batch_id: int, *outputs: tuple[VersionedTable, DataFrame]) -> None:
    """Write a micro-batch to multiple tables. A replayed batch overwrites its partition in each."""
    writes = [partial(table.overwrite_partition, batch_id, df) for table, df in outputs]
    run_concurrently(outputs[0][0].spark, writes)


def _ensure_exists(table: VersionedTable, schema: StructType) -> None:
    """Create an empty table for readers if no data has arrived yet."""
    table.ensure_exists(StructType(list(schema)).add(BATCH, "integer"))
