"""Reports on the landing data and the stored star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.analytics import prices, reports, star_reports
from starload.model import BRANCH, DATE, DEALER, MODEL
from starload.plans.workspace import Workspace
from starload.sources.datasets import DataFolder
from starload.warehouse.layout import DELIVERY, delivery_numbers
from starload.warehouse.summaries import ActiveMemberSketches, YearlyTotals


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per year and branch name, ordered by year, then units descending."""
    return reports.units_by_year_branch(DataFolder(spark, data_dir).sales())


def top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten branch names by units sold in each year."""
    return reports.top_branches(DataFolder(spark, data_dir).sales())


def branch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly units sold and year-over-year growth for each branch name."""
    return reports.branch_trend(DataFolder(spark, data_dir).sales())


def branch_year_matrix(
    spark: SparkSession, data_dir: str, years: Sequence[int] = range(2020, 2026)
) -> DataFrame:
    """Pivot units sold per branch name into one column per year, for comparison charts."""
    return reports.branch_year_matrix(DataFolder(spark, data_dir).sales(), years)


def branch_monthly_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per branch with year-to-date and trailing twelve-month totals."""
    return reports.branch_monthly_running_totals(DataFolder(spark, data_dir).sales())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, model category and branch, with all subtotals for drill-down."""
    return reports.sales_cube(DataFolder(spark, data_dir).sales())


def category_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model category's yearly share of units sold, rank and average price."""
    return reports.category_market_share(DataFolder(spark, data_dir).sales())


def dealer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all dealers by revenue and compute their cumulative share of the total."""
    return reports.dealer_revenue_concentration(DataFolder(spark, data_dir).sales())


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly unit price index, adjusted for changes in the model mix."""
    return prices.compute_monthly_price_index(DataFolder(spark, data_dir).sales())


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper unit price quantiles per year and model category."""
    return prices.compute_price_quantiles(DataFolder(spark, data_dir).sales())


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active branch and dealer counts by year and category from per-delivery sketches."""
    sketches = ActiveMemberSketches(spark, Workspace(spark).path("active_members"))
    sketches.summarise(DataFolder(spark, data_dir).landing())
    return sketches.estimate()


def yearly_totals_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update totals per year and branch name from new and corrected sales."""
    landing_df = DataFolder(spark, data_dir).landing()
    totals = YearlyTotals(spark, Workspace(spark).path("yearly_totals"))
    for delivery in delivery_numbers(landing_df):
        totals.apply(delivery, landing_df.filter(col(DELIVERY) == delivery))
    return totals.read()


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored fact table by current branch name and model category."""
    data = DataFolder(spark, data_dir)
    group_cols = ["branch_name", "model_category"]
    return star_reports.star_report(
        data.facts(), data.dimensions(BRANCH, MODEL), group_cols
    )


def gold_units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units in the stored star schema by year (from bronze) and current branch name."""
    data = DataFolder(spark, data_dir)
    dimensions = data.dimensions(BRANCH, DATE)
    bronze_df = data.table("stored_bronze")
    return star_reports.units_by_year_branch(data.facts(), dimensions, bronze_df)


def top_models_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's top three models by revenue from the stored star schema."""
    data = DataFolder(spark, data_dir)
    return star_reports.top_models_per_dealer(
        data.facts(), data.dimensions(DEALER, MODEL)
    )
