"""Jobs that ingest delivered files into landing, and load or extract a SQL landing table."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from starload.model import SALE_COLUMNS
from starload.operators.frames import rebalance_for_write
from starload.plans.workspace import Workspace
from starload.scratch import checkpoint
from starload.sources.csv_files import CRLF
from starload.sources.database import Database, DatabaseTable, embedded_database
from starload.sources.datasets import DataFolder
from starload.warehouse import landing
from starload.warehouse.layout import DELIVERY

JDBC_URL_SETTING = "spark.starload.jdbc.url"
LANDING_TABLE = "landed_sales"


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into the typed landing table, mapping columns by header.

    Malformed lines and files missing a sale column are rejected, never repaired.
    """
    workspace = Workspace(spark)
    workspace.deliver(
        *workspace.pack_csv(DataFolder(spark, data_dir).table("csv_lines"))
    )
    layer = landing.Landing(spark, workspace.path("landing"))
    layer.load(workspace.inbox, CRLF)
    return layer.read()


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each delivered file before loading it."""
    return landing.audit_files(DataFolder(spark, data_dir).table("csv_lines"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines, partitioned by delivery, so they can be returned to the sender."""
    rejected = landing.get_rejected_lines(
        DataFolder(spark, data_dir).table("csv_lines")
    )
    quarantine = Workspace(spark).table("quarantine", partition_by=DELIVERY)
    quarantine.overwrite(rebalance_for_write(rejected, DELIVERY))
    return quarantine.read().select(rejected.columns)


def landing_database_write(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table_name: str = LANDING_TABLE,
) -> DataFrame:
    """Write the landed rows that fit the declared column lengths to a SQL table, and read it back.

    Connects to `url` or `spark.starload.jdbc.url`, falling back to an embedded database.
    """
    with _open_database(spark, url) as database:
        table = _populate_landing_table(
            database, table_name, DataFolder(spark, data_dir), Workspace(spark)
        )
        return checkpoint(table.read(split_by="date_id"))


def landing_database_extract(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table_name: str = LANDING_TABLE,
) -> DataFrame:
    """Extract the rows above the stored watermark from a SQL landing table into a Parquet batch.

    Connects to `url` or `spark.starload.jdbc.url`, falling back to an embedded database.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark)
    bronze = workspace.bronze()
    bronze.mark.table.overwrite(data.table("stored_mark"))
    with _open_database(spark, url) as database:
        table = _populate_landing_table(database, table_name, data, workspace)
        bronze.load(table)
    return bronze.read().select(*SALE_COLUMNS)


def _open_database(
    spark: SparkSession, url: str | None
) -> AbstractContextManager[Database]:
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    return nullcontext(Database(spark, url)) if url else embedded_database(spark)


def _populate_landing_table(
    database: Database, name: str, data: DataFolder, workspace: Workspace
) -> DatabaseTable:
    table = landing.landing_table(database, name)
    landing.load_database(
        table, data.landing(), workspace.table("too_long", partition_by=DELIVERY)
    )
    return table
