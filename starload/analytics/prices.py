"""Unit price analytics: outliers, quantiles and a monthly price index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, exp, ln, percentile_approx, when

from starload.functions.sales import (
    is_priced,
    model_category,
    month_number,
    revenue_per_unit,
)
from starload.model import SALE_ID_COLUMNS
from starload.operators.effects import fit_period_effects
from starload.operators.joins import lookup_join
from starload.operators.statistics import exact_median
from starload.scratch import materialise

_MONTH_COLUMNS = ("sale_year", "sale_month")


def find_price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Find sales priced over `factor` times above or below the median for their model and year."""
    group_keys = ["model_id", "sale_year"]
    priced_sales = sales.filter(is_priced()).select(
        *SALE_ID_COLUMNS,
        "sale_year",
        "revenue",
        "units_sold",
        revenue_per_unit().alias("rev_per_unit"),
    )
    with_model = priced_sales.filter("model_id IS NOT NULL")
    medians = materialise(
        exact_median(with_model, group_keys, "rev_per_unit", "median_price")
    )
    price = col("rev_per_unit")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(priced_sales, medians, group_keys, "inner", null_safe=True)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def compute_price_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate unit price quantiles per year and model category using mergeable sketches.

    Each estimate is an observed price whose rank is off by at most `rank_error` of the group size.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(revenue_per_unit(), quantiles, round(1 / rank_error))
    return (
        sales.filter(is_priced())
        .groupBy("sale_year", model_category().alias("model_category"))
        .agg(
            count("*").alias("sale_rows"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def compute_monthly_price_index(sales: DataFrame) -> DataFrame:
    """Compute a monthly price index adjusted for model mix; the month with the most sales is 100.

    Log unit price is fitted by least squares as a model effect plus a month effect. The index is
    null for months not connected to the base month through a chain of shared models.
    """
    model_month_stats = materialise(
        sales.filter(is_priced())
        .filter(
            "model_id IS NOT NULL AND sale_year IS NOT NULL AND sale_month BETWEEN 1 AND 12"
        )
        .groupBy(
            col("model_id").alias("item"),
            month_number().alias("period"),
            *_MONTH_COLUMNS,
        )
        .agg(count("*").alias("rows"), F.sum(ln(revenue_per_unit())).alias("total"))
    )
    monthly_counts = model_month_stats.groupBy("period", *_MONTH_COLUMNS).agg(
        F.sum("rows").alias("sale_rows")
    )
    base_month = monthly_counts.orderBy(desc("sale_rows"), "period").first()
    effects = fit_period_effects(
        model_month_stats, base=base_month.period if base_month else 0
    )
    price_index = (100 * exp("effect")).alias("price_index")
    return monthly_counts.join(effects, "period", "left").select(
        *_MONTH_COLUMNS, "sale_rows", price_index
    )
