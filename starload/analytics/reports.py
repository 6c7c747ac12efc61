"""Aggregate sales reports. Names are used as recorded on each sale, and nulls form their own group.

Each report aggregates before applying window functions. Windows then hold one row per year, month
or category, so a high-volume branch or dealer does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    lit,
    rank,
    try_divide,
    when,
)

from starload.functions.sales import (
    is_priced,
    model_category,
    month_number,
    revenue_per_unit,
)
from starload.operators.ordering import running_totals, top_per_group


def units_by_year_branch(sales: DataFrame) -> DataFrame:
    """Return units sold per year and branch name, sorted by year and then by units descending."""
    return _aggregate_yearly_units(sales).orderBy(
        "sale_year", desc("total_units"), "branch_name"
    )


def top_branches(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` branch names by units per year, breaking ties by name ascending."""
    order_by = [desc("total_units"), "branch_name"]
    top_k = top_per_group(_aggregate_yearly_units(sales), ["sale_year"], order_by, k)
    return top_k.select("sale_year", "place", "branch_name", "total_units")


def branch_trend(sales: DataFrame) -> DataFrame:
    """Compare each branch name's yearly units with the immediately preceding calendar year."""
    year = col("sale_year").cast("long")
    prior_year_window = (
        Window.partitionBy("branch_name").orderBy(year).rangeBetween(-1, -1)
    )
    return (
        _aggregate_yearly_units(sales.filter("sale_year IS NOT NULL"))
        .select("branch_name", "sale_year", "total_units")
        .withColumn("prior_units", F.sum("total_units").over(prior_year_window))
        .withColumn("units_change", expr("total_units - prior_units"))
        .withColumn(
            "growth", expr("IF(prior_units > 0, units_change / prior_units, NULL)")
        )
    )


def branch_year_matrix(sales: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot units per branch name into a column per given year, one for other years and a total."""
    columns = [f"units_{year}" for year in (*years, "other")]
    year = col("sale_year")
    pivot_key = when(year.isin(*years), concat(lit("units_"), year)).otherwise(
        columns[-1]
    )
    pivot_aggs = [
        expr(f"coalesce(sum(units_sold) FILTER (WHERE cell = '{name}'), 0) AS {name}")
        for name in columns
    ]
    return (
        sales.withColumn("cell", pivot_key)
        .groupBy("branch_name")
        .agg(*pivot_aggs, expr("coalesce(sum(units_sold), 0) AS total_units"))
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Compute totals and distinct dealer counts over a cube of year, model category and branch.

    The `all_*` flags distinguish subtotals from nulls in the data. Sales are pre-aggregated per
    dealer, so the cube's eightfold row expansion applies to the aggregates, not the raw sales.
    """
    grouping_flags = {
        "sale_year": "all_years",
        "model_category": "all_categories",
        "branch_id": "all_branches",
    }
    per_dealer = (
        sales.withColumn("model_category", model_category())
        .groupBy(*grouping_flags, "dealer_id")
        .agg(
            count("*").alias("sale_rows"),
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    return per_dealer.cube(*grouping_flags).agg(
        *(
            (grouping(column) == 1).alias(flag)
            for column, flag in grouping_flags.items()
        ),
        *(
            F.sum(metric).alias(metric)
            for metric in ("sale_rows", "total_units", "total_revenue")
        ),
        count_distinct("dealer_id").alias("dealers"),
    )


def category_market_share(sales: DataFrame) -> DataFrame:
    """Return each model category's unit share, rank and average price per year."""
    year_window = Window.partitionBy("sale_year")
    return (
        sales.filter(is_priced())
        .groupBy("sale_year", model_category().alias("model_category"))
        .agg(
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumns(
            {
                "rev_per_unit": revenue_per_unit("total_revenue", "total_units"),
                "unit_share": col("total_units")
                / F.sum("total_units").over(year_window),
                "units_rank": rank().over(year_window.orderBy(desc("total_units"))),
            }
        )
    )


def branch_monthly_running_totals(sales: DataFrame) -> DataFrame:
    """Return each branch's monthly revenue with year-to-date and trailing twelve-month totals."""
    ttm_window = Window.partitionBy("branch_id").orderBy(month_number())
    ytd_window = Window.partitionBy("branch_id", "sale_year").orderBy("sale_month")
    group_keys = ("branch_id", "sale_year", "sale_month")
    return (
        sales.filter("branch_id IS NOT NULL")
        .filter("sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12")
        .groupBy(*group_keys)
        .agg(expr("coalesce(sum(revenue), 0) AS month_revenue"))
        # Apply the per-branch window first, so the year-to-date window can reuse its shuffle.
        .withColumn(
            "trailing_revenue",
            F.sum("month_revenue").over(ttm_window.rangeBetween(-11, 0)),
        )
        .withColumn("ytd_revenue", F.sum("month_revenue").over(ytd_window))
        .select(*group_keys, "month_revenue", "ytd_revenue", "trailing_revenue")
    )


def dealer_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank dealers by revenue and compute their cumulative share of total revenue."""
    dealers = (
        sales.filter("dealer_id IS NOT NULL AND revenue > 0")
        .groupBy("dealer_id")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    ranked, totals = running_totals(
        dealers,
        [desc("total_revenue"), "dealer_id"],
        {"place": lit(1), "running_revenue": col("total_revenue")},
    )
    share = try_divide("running_revenue", lit(totals["running_revenue"]))
    return ranked.withColumn("running_share", share)


def _aggregate_yearly_units(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sale_year", "branch_name").agg(
        F.sum("units_sold").alias("total_units")
    )
