"""Load and refresh pipelines that span multiple warehouse layers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload.analytics import fact_audits
from starload.model import FACT_COLUMNS
from starload.operators.frames import create_local_df
from starload.plans.workspace import Workspace
from starload.sources.csv_files import CRLF
from starload.sources.datasets import DataFolder
from starload.warehouse.layout import DELIVERY, delivery_numbers
from starload.warehouse.refresh import Audit, IngestMode, Warehouse
from starload.warehouse.silver import add_derived_columns
from starload.warehouse.upkeep import DESCRIPTIVE_COLUMNS

logger = logging.getLogger(__name__)

# DuckDB reference query for `fact_point_in_time_load`. Omits surrogate keys, which are unspecified.
POINT_IN_TIME_FACTS_SQL = """
WITH renamings AS (
    SELECT dealer_id, date_id AS valid_from, max(dealer_name) AS name
    FROM landing
    WHERE dealer_id IS NOT NULL AND date_id IS NOT NULL AND dealer_name IS NOT NULL
    GROUP BY dealer_id, date_id
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY dealer_id ORDER BY date_id)
), versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY dealer_id ORDER BY valid_from) AS valid_to
    FROM renamings
)
SELECT branch_id, l.dealer_id, model_id, date_id, revenue, units_sold,
       name AS dealer_name, valid_from, valid_to
FROM landing l
LEFT JOIN versions v
    ON v.dealer_id = l.dealer_id AND valid_from <= date_id AND coalesce(date_id < valid_to, true)
"""


def gold_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schemas, four dimensions and fact table from scratch; return the joined tables."""
    sales = DataFolder(spark, data_dir).sales()
    star = Workspace.fitting(sales).warehouse().star
    star.load(add_derived_columns(sales))
    logger.info("Rows in the new star: %s", star.row_counts())
    return star.described_facts().select(*DESCRIPTIVE_COLUMNS, *FACT_COLUMNS)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV to star schema once per delivery; return one audit row per run."""
    lines = DataFolder(spark, data_dir).table("csv_lines")
    workspace = Workspace.fitting(lines)
    warehouse, audits = workspace.warehouse(), []
    for delivery in workspace.pack_csv(lines):
        workspace.deliver(delivery)
        audits.append((delivery, *warehouse.refresh(workspace.inbox, line_end=CRLF)))
    watermark_col, *count_cols = Audit._fields
    columns = [
        "delivery_no int",
        f"{watermark_col} string",
        *(f"{name} bigint" for name in count_cols),
    ]
    return create_local_df(spark, audits, ", ".join(columns))


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored warehouse from landing; return the denormalised facts."""
    data = DataFolder(spark, data_dir)
    warehouse = _init_stored_warehouse(
        data, data.table("stored_mark"), up_to_date=False
    )
    warehouse.refresh_from(data.landing())
    return _denormalise_facts(warehouse)


def warehouse_late_row_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored star schema with late-arriving and undated rows the watermark skipped.

    Only their date tokens are merged, and no rename is reverted. Returns the denormalised facts.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _init_stored_warehouse(data, data.table("stored_mark"), up_to_date=True)
    warehouse.recover_from(data.landing())
    return _denormalise_facts(warehouse)


def warehouse_correction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the stored warehouse, keeping the latest version of each sale."""
    data = DataFolder(spark, data_dir)
    warehouse = _init_stored_warehouse(data, intake="corrections", up_to_date=True)
    for _, delivery_df in _split_by_delivery(data.landing()):
        warehouse.refresh_from(delivery_df)
    return _denormalise_facts(warehouse)


def warehouse_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from stored bronze, purging stale facts but preserving keys."""
    warehouse = _init_stored_warehouse(DataFolder(spark, data_dir), up_to_date=False)
    warehouse.propagate(full=True)
    return warehouse.star.described_facts().select(*DESCRIPTIVE_COLUMNS, *FACT_COLUMNS)


def warehouse_trusted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only new rows into bronze, and only cleaned, valid, deduplicated sales into gold.

    Runs once for all earlier deliveries and again for the latest one. Returns the facts and the
    valid bronze rows of each sale.
    """
    data = DataFolder(spark, data_dir)
    landing = data.landing()
    warehouse = Workspace.fitting(landing).warehouse(intake="unseen", clean=True)
    warehouse.bronze.adopt(data.table("stored_bronze"))
    is_latest = col(DELIVERY) == lit(landing.agg(F.max(DELIVERY)).first()[0])
    for delivery_filter in (~is_latest, is_latest):
        warehouse.refresh_from(landing.filter(delivery_filter))
    star = warehouse.star
    return fact_audits.audit_cleaned_sales(
        star.fact.read(), star.dimensions(), warehouse.bronze.read()
    )


def warehouse_delivery_withdrawal(
    spark: SparkSession, data_dir: str, delivery: int = 4
) -> DataFrame:
    """Load all deliveries, roll one back in every layer, and compare members before and after."""
    landing = DataFolder(spark, data_dir).landing()
    warehouse = Workspace.fitting(landing).warehouse(intake="deliveries")
    warehouse.refresh_from(landing)
    snapshot_before = warehouse.star.snapshot()
    warehouse.withdraw(delivery)
    return fact_audits.compare_members(snapshot_before, warehouse.star.snapshot())


def fact_point_in_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema in which each fact references the dealer name as of the sale date."""
    landing = DataFolder(spark, data_dir).landing()
    star = Workspace.fitting(landing).history_star()
    for delivery_no, delivery_df in _split_by_delivery(landing):
        star.load(delivery_no, delivery_df)
    return star.read()


def _split_by_delivery(landing: DataFrame) -> list[tuple[int, DataFrame]]:
    return [(n, landing.filter(col(DELIVERY) == n)) for n in delivery_numbers(landing)]


def _init_stored_warehouse(
    data: DataFolder,
    watermark: DataFrame | None = None,
    *,
    intake: IngestMode = "mark",
    up_to_date: bool,
) -> Warehouse:
    bronze = data.table("stored_bronze")
    warehouse = Workspace.fitting(bronze).warehouse(intake)
    warehouse.adopt(
        bronze, watermark, data.dimensions(), data.facts(), up_to_date=up_to_date
    )
    return warehouse


def _denormalise_facts(warehouse: Warehouse) -> DataFrame:
    facts = warehouse.star.described_facts()
    return facts.select(*DESCRIPTIVE_COLUMNS, "revenue", "units_sold").drop(
        "model_category"
    )
