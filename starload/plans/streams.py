"""Streaming jobs that run against a data directory.

Deliveries are moved into a monitored directory in a few groups (waves). After each wave, the query
starts, processes the available data and stops. Each run after the first resumes from the checkpoint.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starload.functions.text import extract_partition_value
from starload.model import (
    DEALER,
    FACT_COLUMNS,
    FACT_MEASURES,
    SALE_COLUMNS,
    SALE_ID_COLUMNS,
    SALE_NAME_COLUMNS,
)
from starload.operators.dimensions import add_load_outcome
from starload.operators.frames import union_all
from starload.plans.workspace import Workspace
from starload.session import setting
from starload.sources.csv_files import CRLF
from starload.sources.datasets import DataFolder
from starload.sources.tables import VersionedTable
from starload.streaming import loads, reports
from starload.streaming.runner import read_parquet_stream
from starload.warehouse.bronze import ADOPTED_BATCH
from starload.warehouse.layout import BATCH, DELIVERY
from starload.warehouse.summaries import DealerSessions
from starload.warehouse.upkeep import DESCRIPTIVE_COLUMNS

WAVES = 3
_SALE_DATE = ("sale_year", "sale_month", "sale_day")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file into bronze exactly once, including late-arriving and undated rows."""
    workspace = Workspace(spark)
    bronze = workspace.table("bronze", BATCH)
    rejected = workspace.table("refused", BATCH)
    checkpoint_dir = workspace.path("checkpoint")
    for wave in _group_into_waves(
        workspace.pack_csv(DataFolder(spark, data_dir).table("csv_lines"))
    ):
        workspace.deliver(*wave)
        loads.ingest_files(
            spark, workspace.inbox, bronze, rejected, checkpoint_dir, CRLF
        )
    file_id = (
        extract_partition_value("source_file", "file_id").cast("long").alias("file_id")
    )
    return bronze.read().select(*SALE_COLUMNS, file_id)


def stream_silver_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming sales to silver or quarantine; return all rows with their `destination`."""
    workspace = Workspace(spark)
    sinks = {name: workspace.table(name, BATCH) for name in ("silver", "quarantine")}
    _stream_landing(
        workspace, data_dir, SALE_COLUMNS, loads.validate_sales, *sinks.values()
    )
    labelled_dfs = (
        table.read().withColumn("destination", lit(n)) for n, table in sinks.items()
    )
    return union_all(labelled_dfs).drop(BATCH, "reasons")


def stream_insert_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new sales into the stored bronze table and return the inserted rows."""
    workspace = Workspace(spark)
    bronze = workspace.bronze()
    bronze.adopt(DataFolder(spark, data_dir).table("stored_bronze"))
    _stream_landing(workspace, data_dir, SALE_COLUMNS, loads.admit_new_sales, bronze)
    return bronze.read().filter(col(BATCH) != ADOPTED_BATCH).drop(BATCH)


def stream_dim_dealer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream into the stored dealer dimension; late rows never overwrite a newer name."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark)
    star = workspace.star()
    columns = ("dealer_id", "dealer_name", "date_id")
    star.adopt(data.dimensions(DEALER))
    _stream_landing(workspace, data_dir, columns, loads.upsert_dealers, star)
    return add_load_outcome(
        star.dimension(DEALER), data.dimension(DEALER), DEALER
    ).select("dealer_id", "dealer_name", "name_date_id", "dim_dealer_key", "stored_key")


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored dimensions and append facts from a stream; return facts with their IDs."""
    workspace = Workspace(spark)
    star = workspace.star()
    columns = (*SALE_ID_COLUMNS, *SALE_NAME_COLUMNS, "revenue", "units_sold")
    star.adopt(DataFolder(spark, data_dir).dimensions())
    _stream_landing(workspace, data_dir, columns, loads.load_star, star)
    return star.described_facts().select(*SALE_ID_COLUMNS, *FACT_COLUMNS)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file into the star schema exactly once and return the denormalized facts."""
    lines_df = DataFolder(spark, data_dir).table("csv_lines")
    workspace = Workspace.fitting(lines_df)
    for wave in _group_into_waves(workspace.pack_csv(lines_df)):
        workspace.deliver(*wave)
        loads.load_warehouse(workspace.warehouse(), workspace.inbox, CRLF)
    return (
        workspace.star().described_facts().select(*DESCRIPTIVE_COLUMNS, *FACT_MEASURES)
    )


def stream_units_by_year_branch(
    spark: SparkSession, data_dir: str, state_stores: int | None = None
) -> DataFrame:
    """Run a streaming aggregation of units sold per year and branch name."""
    columns = ("sale_year", "branch_name", "units_sold")
    return _run_streaming_report(
        spark, data_dir, columns, reports.units_by_year_branch, state_stores
    )


def stream_rolling_category_sales(
    spark: SparkSession, data_dir: str, state_stores: int | None = None
) -> DataFrame:
    """Aggregate streamed sales by model category in four-week sliding windows starting Mondays."""
    columns = (*_SALE_DATE, "model_id", "units_sold", "revenue")
    return _run_streaming_report(
        spark, data_dir, columns, reports.rolling_category_sales, state_stores
    )


def stream_dealer_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each dealer's sales; a gap of more than 30 days ends a session."""
    workspace = Workspace(spark)
    columns = (*_SALE_DATE, "dealer_id", "units_sold")
    sessions = DealerSessions(spark, workspace.path("spells"))
    _stream_landing(
        workspace, data_dir, columns, reports.dealer_activity_spells, sessions
    )
    return sessions.read()


def _run_streaming_report(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    job: Callable[[DataFrame, VersionedTable, str], None],
    state_stores: int | None,
) -> DataFrame:
    """Run a report with the given number of state stores (default: one per shuffle partition)."""
    workspace = Workspace(spark)
    report = workspace.table("report")
    partitions_key = "spark.sql.shuffle.partitions"
    with (
        setting(spark, partitions_key, state_stores) if state_stores else nullcontext()
    ):
        _stream_landing(workspace, data_dir, columns, job, report)
    return report.read()


def _stream_landing(
    workspace: Workspace,
    data_dir: str,
    columns: Sequence[str],
    job: Callable[..., None],
    *sinks: object,
) -> None:
    """Stream the given landing columns to `job(stream_df, *sinks, checkpoint)`, once per wave."""
    landing_df = (
        DataFolder(workspace.spark, data_dir).landing().select(*columns, DELIVERY)
    )
    for wave in _group_into_waves(workspace.pack_parquet(landing_df)):
        workspace.deliver(*wave)
        stream_df = read_parquet_stream(
            workspace.spark, workspace.inbox, landing_df.drop(DELIVERY).schema
        )
        job(stream_df, *sinks, workspace.path("checkpoint"))


def _group_into_waves(deliveries: list[int]) -> list[list[int]]:
    """Split deliveries into waves. Empty input yields one empty wave so the query still starts."""
    size = max(math.ceil(len(deliveries) / WAVES), 1)
    return [
        deliveries[start : start + size] for start in range(0, len(deliveries), size)
    ] or [[]]
