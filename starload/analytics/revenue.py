"""Regression model for imputing missing sales revenue."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    percentile,
    percentile_approx,
)

from starload.functions.sales import is_priced, revenue_per_unit
from starload.operators.joins import lookup_join
from starload.scratch import checkpoint, materialise

_FACTOR_COLUMNS = ["_model", "_year", "_month"]
# Outlier threshold: a price this far from the model's median is a decimal error, not a discount.
_PLAUSIBLE_LOG_DEVIATION = math.log(3)
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class RevenueModel:
    """Predicts log unit price as the vehicle model's median plus a linear regression adjustment.

    The regression captures inflation from the year, discounts from the month and order size,
    and the remaining bias in each vehicle model's median.
    """

    medians: DataFrame
    overall_median: float
    adjustment: PipelineModel | None

    @classmethod
    def fit(cls, sales: DataFrame) -> "RevenueModel":
        """Fit on sales with positive revenue and units."""
        log_price = ln(revenue_per_unit())
        priced = _add_factor_columns(sales.filter(is_priced())).withColumn(
            "_log", log_price
        )
        medians = materialise(
            priced.groupBy("_model").agg(
                percentile_approx("_log", 0.5, 1000).alias("_median"),
                count("*").alias("rows"),
            )
        )
        overall_median = medians.agg(percentile("_median", 0.5, col("rows"))).first()[0]
        medians = medians.drop("rows")
        if overall_median is None:
            return cls(medians, 0.0, None)
        # Aggregate sales with identical features into one weighted training row.
        training_data = checkpoint(
            lookup_join(priced, medians, ["_model"])
            .filter(f"abs(_log - _median) < {_PLAUSIBLE_LOG_DEVIATION}")
            .groupBy(*_FACTOR_COLUMNS, "_log_units")
            .agg(expr("avg(_log - _median) AS label"), count("*").alias("weight"))
        )
        return cls(
            medians, overall_median, _build_regression_pipeline().fit(training_data)
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_revenue` to sales with positive units.

        Unseen vehicle models fall back to the overall median.
        """
        df = lookup_join(_add_factor_columns(sales), self.medians, ["_model"])
        log_price = coalesce("_median", lit(self.overall_median))
        if self.adjustment:
            df = self.adjustment.transform(df)
            limit = lit(_PLAUSIBLE_LOG_DEVIATION)
            log_price += greatest(-limit, least("prediction", limit))
        revenue = col("units_sold") * exp(log_price)
        return df.select(*sales.columns, revenue.alias("predicted_revenue"))


def _add_factor_columns(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "*",
        "concat('model ', coalesce(upper(trim(model_id)), '')) AS _model",
        "coalesce(CAST(sale_year AS STRING), 'unknown') AS _year",
        "IF(sale_month BETWEEN 1 AND 12, CAST(sale_month AS STRING), 'unknown') AS _month",
        "ln(units_sold) AS _log_units",
    )


def _build_regression_pipeline() -> Pipeline:
    index_columns = [f"{factor}_index" for factor in _FACTOR_COLUMNS]
    one_hot_columns = [f"{factor}_dummies" for factor in _FACTOR_COLUMNS]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=_FACTOR_COLUMNS,
                outputCols=index_columns,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(
                inputCols=[*one_hot_columns, "_log_units"], outputCol="features"
            ),
            LinearRegression(weightCol="weight", regParam=_RIDGE_PENALTY),
        ]
    )
