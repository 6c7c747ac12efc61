"""Jobs that load and maintain the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
)

from starload.model import SALE_COLUMNS
from starload.operators.frames import create_local_df
from starload.operators.joins import lookup_join
from starload.plans.workspace import Workspace
from starload.sources.datasets import DataFolder
from starload.warehouse.bronze import (
    ADOPTED_BATCH,
    TARGET_FILE_BYTES,
    Bronze,
    CorrectedBronze,
)
from starload.warehouse.layout import (
    BATCH,
    DELIVERY,
    cluster_by_token,
    delivery_numbers,
)


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed rows above the stored watermark to bronze, then advance the watermark.

    Returns all of bronze, with `is_new` set on appended rows and the new watermark as `last_load`.
    """
    data = DataFolder(spark, data_dir)
    bronze = Workspace(spark).bronze()
    bronze.adopt(data.table("stored_bronze"), data.table("stored_mark"))
    bronze.load(data.landing())
    return _with_is_new(bronze).withColumn("last_load", lit(bronze.mark.read()))


def bronze_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load per delivery, starting from an empty bronze table.

    Watermark-based loads skip late-arriving and undated rows. Returns their counts per delivery.
    """
    landing = DataFolder(spark, data_dir).landing()
    bronze = Workspace(spark).bronze()
    load_stats = []
    for delivery in delivery_numbers(landing):
        batch = bronze.load(landing.filter(col(DELIVERY) <= delivery))
        load_stats.append(
            (delivery, batch.low, batch.high, batch.rows, bronze.read().count())
        )
    history = create_local_df(
        spark,
        load_stats,
        "delivery_no int, low_mark string, high_mark string, copied_rows long, bronze_rows long",
    )
    return (
        lookup_join(landing.select(DELIVERY, "date_id"), history, [DELIVERY])
        .groupBy(DELIVERY, "low_mark", "high_mark", "copied_rows")
        .agg(
            expr("count_if(date_id <= low_mark) AS late_rows"),
            expr("count_if(date_id IS NULL) AS undated_rows"),
            F.max("bronze_rows").alias("bronze_rows"),
        )
    )


def bronze_insert_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the deduplicated landed sales missing from stored bronze, flagged as `is_new`."""
    data = DataFolder(spark, data_dir)
    bronze = Workspace(spark).bronze()
    bronze.adopt(data.table("stored_bronze"))
    bronze.insert_new_only(data.landing())
    return _with_is_new(bronze)


def late_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the late-arriving and undated rows missing from stored bronze."""
    data = DataFolder(spark, data_dir)
    bronze = Workspace(spark).bronze()
    bronze.adopt(data.table("stored_bronze"), data.table("stored_mark"))
    return bronze.recover_late_rows(data.landing())


def bronze_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed sales into stored bronze on their four ids; the latest delivery wins."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace.fitting(data.landing())
    bronze = CorrectedBronze(spark, workspace.path("bronze"), workspace.blocks)
    bronze.adopt(data.table("stored_bronze"))
    bronze.apply(data.landing())
    return bronze.read().drop(BATCH)


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write one bronze batch per delivery, compact them by year, and return per-year statistics."""
    bronze = Workspace(spark).bronze()
    batch = concat(lit("load_"), col(DELIVERY)).alias(BATCH)
    landed = DataFolder(spark, data_dir).landing().select(*SALE_COLUMNS, batch)
    bronze.table.overwrite(cluster_by_token(landed))
    bronze.compact(target_file_bytes)
    return (
        bronze.read()
        .withColumn("file", input_file_name())
        .groupBy("sale_year")
        .agg(
            count("*").alias("sale_rows"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("units_sold").alias("total_units"),
            F.min("date_id").alias("min_date_id"),
            F.max("date_id").alias("max_date_id"),
            count_distinct("file").alias("data_files"),
        )
    )


def _with_is_new(bronze: Bronze) -> DataFrame:
    return bronze.read().select(
        *SALE_COLUMNS, (col(BATCH) != ADOPTED_BATCH).alias("is_new")
    )
