"""Forecasting next year's monthly units per model category."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, posexplode

from starload.functions.sales import model_category
from starload.scratch import checkpoint

# Historical unit volume at which a category's trend is shrunk by half.
_TREND_SHRINKAGE_UNITS = 1000


def aggregate_monthly_units(sales: DataFrame) -> DataFrame:
    """Sum the `units` sold per model category, year and month, excluding returns."""
    return (
        sales.filter(
            "model_id IS NOT NULL AND units_sold > 0 AND sale_month BETWEEN 1 AND 12"
        )
        .groupBy(model_category().alias("model_category"), "sale_year", "sale_month")
        .agg(F.sum("units_sold").alias("units"))
    )


def forecast_year(
    monthly_units: DataFrame, year: int, history_years: int = 5
) -> DataFrame:
    """Compute monthly `forecast_units` for each category sold in the `history_years` before `year`.

    A single category's monthly series is too noisy to extrapolate, so the forecast multiplies
    three more stable components: the market's linear trend, the market's seasonality, and the
    category's market share. The share trend is shrunk more strongly for low-volume categories.
    """
    history = monthly_units.withColumn(
        "age", lit(year).cast("long") - col("sale_year")
    ).filter(col("age").between(1, history_years))
    market_units = np.zeros((history_years, 12))
    for age, month, units in (
        history.groupBy("age", "sale_month").sum("units").collect()
    ):
        market_units[age - 1, month - 1] = units
    ages = np.arange(1, history_years + 1)
    yearly_units = market_units.sum(axis=1)
    total_units = max(market_units.sum(), 1)
    market_forecast = (
        _forecast_market_total(ages, yearly_units)
        * market_units.sum(axis=0)
        / total_units
    )

    # Fit a linear trend to the yearly shares, weighted by each year's market volume.
    mean_age = float(ages @ yearly_units / total_units)
    age_sum_of_squares = float((ages - mean_age) ** 2 @ yearly_units)
    units = F.sum("units")
    share_slope = F.sum(col("units") * (mean_age - col("age"))) / (
        age_sum_of_squares or np.inf
    )
    trend_weight = units / (units + _TREND_SHRINKAGE_UNITS)
    share = greatest(
        units / float(total_units) + trend_weight * share_slope * mean_age, lit(0.0)
    )
    return (
        history.groupBy("model_category")
        .agg(share.alias("share"))
        .select("*", posexplode(lit(market_forecast.tolist())).alias("index", "market"))
        .selectExpr(
            "model_category",
            "index + 1 AS sale_month",
            "share * market AS forecast_units",
        )
    )


def backtest_forecast(sales: DataFrame, year: int, history_years: int = 5) -> DataFrame:
    """Compare the monthly forecast for `year` with actuals for that year and the prior year."""
    keys = ["model_category", "sale_month"]
    monthly_units = checkpoint(aggregate_monthly_units(sales))
    actuals = monthly_units.groupBy(*keys).agg(
        expr(f"sum(units) FILTER (WHERE sale_year = {year}) AS actual_units"),
        expr(f"sum(units) FILTER (WHERE sale_year = {year - 1}) AS prior_units"),
    )
    return (
        forecast_year(monthly_units, year, history_years)
        .join(actuals, keys, "left")
        .select(*keys, "actual_units", "prior_units", "forecast_units")
        .fillna(0, ["actual_units", "prior_units"])
    )


def _forecast_market_total(ages: np.ndarray, yearly_units: np.ndarray) -> float:
    """Extrapolate total market units to age 0 with a linear fit over the years that had sales."""
    has_sales = yearly_units > 0
    if has_sales.sum() < 2:
        return float(yearly_units.sum())
    return max(float(np.polyfit(ages[has_sales], yearly_units[has_sales], 1)[1]), 0.0)
