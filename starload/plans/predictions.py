"""Jobs that train models on the landed sales. The predicted data is held out from training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starload.analytics import forecast, recommendations, segments
from starload.analytics.revenue import RevenueModel
from starload.model import SALE_ID_COLUMNS
from starload.sources.datasets import DataFolder

PREDICTED_YEAR = 2025


def revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for sales where it is missing.

    Sales on every fifth day of the month are held out from training and also scored, so the
    result can be used to evaluate the estimates.
    """
    sales = DataFolder(spark, data_dir).sales().filter("units_sold > 0")
    should_predict = expr("revenue IS NULL OR sale_day % 5 <=> 0")
    model = RevenueModel.fit(sales.filter(~should_predict))
    columns = (
        *SALE_ID_COLUMNS,
        "sale_day",
        "sale_month",
        "sale_year",
        "units_sold",
        "revenue",
    )
    return model.predict(sales.filter(should_predict).select(*columns))


def category_units_forecast(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Forecast each model category's monthly units for `year` from the previous five years."""
    return forecast.backtest_forecast(DataFolder(spark, data_dir).sales(), year)


def dealer_model_recommendations(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Recommend five models that each dealer has not yet sold, training on sales before `year`."""
    sales = DataFolder(spark, data_dir).sales()
    return recommendations.recommend_models(sales.filter(col("sale_year") < year))


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dealer to one of four segments by volume, order size and price level."""
    return segments.segment_dealers(DataFolder(spark, data_dir).sales())
