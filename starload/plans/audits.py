"""Data quality audits of the landed sales and the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starload.analytics import drift, fact_audits, landing_audits, member_audits, prices
from starload.model import DATE, INITIAL_WATERMARK
from starload.operators.profiling import profile_columns, row_counts
from starload.sources.datasets import DIMENSION_TABLES, DataFolder
from starload.sources.watermark import get_max_watermark


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in landing, bronze, each dimension and the fact table."""
    data = DataFolder(spark, data_dir)
    table_names = (
        "landing",
        "stored_bronze",
        *DIMENSION_TABLES.values(),
        "stored_facts",
    )
    return row_counts({name: data.table(name) for name in table_names})


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each validation rule per delivery."""
    return landing_audits.audit_delivery_quality(DataFolder(spark, data_dir).landing())


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's drift in members, order sizes and prices against all earlier ones."""
    return drift.compute_delivery_drift(DataFolder(spark, data_dir).landing())


def date_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed date tokens in landing and flag those that would stall the watermark."""
    data = DataFolder(spark, data_dir)
    watermark = get_max_watermark(data.table("stored_mark"), INITIAL_WATERMARK)
    return landing_audits.find_malformed_tokens(data.landing(), watermark)


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, range and maximum length of each sale column."""
    return profile_columns(DataFolder(spark, data_dir).sales())


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in roughly 1% or more of the landed rows, which would skew star schema joins."""
    return landing_audits.find_skewed_ids(DataFolder(spark, data_dir).sales())


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above five times or below a fifth of their model's median for the year."""
    return prices.find_price_outliers(DataFolder(spark, data_dir).sales())


def dimension_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch and dealer ids with multiple names, which DISTINCT would not deduplicate."""
    return member_audits.find_name_conflicts(DataFolder(spark, data_dir).sales())


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned fact keys, unused dimension rows and duplicate ids in gold."""
    data = DataFolder(spark, data_dir)
    return fact_audits.audit_referential_integrity(data.facts(), data.dimensions())


def fact_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key combinations in the stored fact table."""
    return fact_audits.find_grain_duplicates(DataFolder(spark, data_dir).facts())


def bronze_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored bronze with the fact table per date token to find days to reload."""
    data = DataFolder(spark, data_dir)
    return fact_audits.reconcile(
        data.table("stored_bronze"), data.facts(), data.dimension(DATE)
    )
