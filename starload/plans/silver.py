"""Jobs that transform, validate and export sales, using the landing data as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starload.model import SALE_COLUMNS, SALE_ID_COLUMNS
from starload.operators.duplicates import get_latest_versions
from starload.plans.workspace import Workspace
from starload.sources.csv_files import csv_table
from starload.sources.datasets import DataFolder
from starload.warehouse import silver
from starload.warehouse.layout import DELIVERY


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table by adding model category and revenue per unit to every bronze row."""
    table = Workspace(spark).table("silver")
    silver.build(DataFolder(spark, data_dir).sales(), table)
    return table.read()


def silver_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver table of deduplicated, cleaned and valid sales, quarantining rejected rows."""
    workspace = Workspace(spark)
    table = workspace.table("silver")
    silver.build_clean(
        DataFolder(spark, data_dir).sales(), table, workspace.table("quarantine")
    )
    return table.read()


def sales_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales and store them as valid or quarantined; return all rows with any failed rules."""
    landing_df = DataFolder(spark, data_dir).landing()
    workspace = Workspace(spark)
    valid = workspace.table("valid")
    quarantine = workspace.table("quarantine")
    silver.split_valid(landing_df, valid, quarantine)
    combined_df = (
        valid.read().withColumn("reasons", lit("")).unionByName(quarantine.read())
    )
    return combined_df.selectExpr(
        *landing_df.columns, "reasons = '' AS is_valid", "reasons"
    )


def sales_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, adding each sale's occurrence count and first and last delivery."""
    landing_df = DataFolder(spark, data_dir).landing()
    return landing_df.groupBy(*SALE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(DELIVERY).alias("first_delivery"),
        F.max(DELIVERY).alias("last_delivery"),
    )


def latest_sale_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest row per merge key, breaking ties by highest revenue, then units sold."""
    landing_df = DataFolder(spark, data_dir).landing()
    return get_latest_versions(
        landing_df, SALE_ID_COLUMNS, [DELIVERY, "revenue", "units_sold"]
    )


def silver_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as CSV for file-based consumers and read it back as string columns."""
    export = csv_table(spark, Workspace(spark).path("export"))
    silver.export_text(
        silver.add_derived_columns(DataFolder(spark, data_dir).sales()), export
    )
    return export.read().toDF(*silver.EXPORT_HEADERS)
