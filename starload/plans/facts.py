"""Jobs that build, merge and repair the fact table, using landed sales in place of silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starload.analytics import fact_audits
from starload.model import DATE, FACT_KEYS, SALE_ID_COLUMNS
from starload.operators.joins import lookup_join
from starload.operators.merge import with_merge_outcome
from starload.plans.workspace import Workspace
from starload.sources.datasets import DataFolder
from starload.warehouse import upkeep
from starload.warehouse.facts import build_facts
from starload.warehouse.layout import BATCH, DELIVERY, DateBlocks, cluster_by_token


def fact_sales_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table, replacing each sale's four ids with the stored surrogate keys."""
    data = DataFolder(spark, data_dir)
    fact = Workspace.fitting(data.landing()).star().fact
    fact.overwrite(build_facts(data.sales(), data.dimensions()), data.dimension(DATE))
    return fact.read()


def fact_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales into the stored fact table on its four keys and report each row's `outcome`."""
    data = DataFolder(spark, data_dir)
    fact = Workspace.fitting(data.landing()).star().fact
    sales = data.sales()
    dimensions = data.dimensions()
    fact.overwrite(data.facts(), dimensions[DATE])
    fact.merge(sales, dimensions)
    source = build_facts(sales, dimensions)
    return with_merge_outcome(fact.read(), data.facts(), source, FACT_KEYS)


def fact_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of sales into the stored fact table and report the changes per date key."""
    data = DataFolder(spark, data_dir)
    source = build_facts(data.sales(), data.dimensions())
    return fact_audits.fact_merge_preview(data.facts(), source)


def fact_refresh_touched_dates(
    spark: SparkSession, data_dir: str, max_block_tokens: int = 16
) -> DataFrame:
    """Load facts from earlier deliveries, then refresh only the dates affected by the latest one.

    Returns one row per date key with a `touched` flag, row counts before and after, and totals.
    """
    data = DataFolder(spark, data_dir)
    landing = data.landing()
    dimensions = data.dimensions()
    date_key = DATE.surrogate_key
    is_latest = col(DELIVERY) == lit(landing.agg(F.max(DELIVERY)).first()[0])
    workspace = Workspace(spark, DateBlocks.fitting(landing, max_block_tokens))
    sales = workspace.table("sales", BATCH)
    fact = workspace.star().fact
    columns = (*SALE_ID_COLUMNS, "revenue", "units_sold")

    sales.overwrite_partition(
        "earlier", cluster_by_token(landing.filter(~is_latest).select(*columns))
    )
    fact.overwrite(build_facts(sales.read(), dimensions), dimensions[DATE])
    counts_before = (
        fact.table.read().groupBy(date_key).agg(count("*").alias("rows_before"))
    )
    sales.overwrite_partition(
        "newest", cluster_by_token(landing.filter(is_latest).select(*columns))
    )
    affected_dates = fact.refresh_dates(
        sales.read(), sales.read().filter("batch = 'newest'"), dimensions
    )

    report = (
        fact.read()
        .groupBy(date_key)
        .agg(
            count("*").alias("rows_after"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("units_sold").alias("total_units"),
        )
    )
    for metrics in (counts_before, affected_dates.withColumn("touched", lit(True))):
        report = lookup_join(report, metrics, [date_key], null_safe=True)
    return report.fillna({"touched": False, "rows_before": 0}).select(
        date_key, "touched", "rows_before", "rows_after", "total_revenue", "total_units"
    )


def dimension_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimension members, drop those without an id, and remap the fact foreign keys."""
    data = DataFolder(spark, data_dir)
    star = Workspace(spark).star()
    star.adopt(data.dimensions(), data.facts())
    return upkeep.repair_duplicates(star)


def sales_wide_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored star schema as a denormalised table that can be read by model category."""
    data = DataFolder(spark, data_dir)
    wide_table = upkeep.WideSales(Workspace(spark).star())
    wide_table.publish(data.facts(), data.dimensions())
    return wide_table.read()
