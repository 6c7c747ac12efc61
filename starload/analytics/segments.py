"""Dealer segmentation by sales volume, order size and price level."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    ln,
    stddev_pop,
    struct,
)

from starload.functions.sales import is_priced, revenue_per_unit
from starload.scratch import checkpoint
from starload.session import run_concurrently

FEATURES = ("sale_rows", "mean_units", "typical_price")
# Below this standard deviation, a log feature is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def build_dealer_profiles(sales: DataFrame) -> DataFrame:
    """Aggregate priced sales per dealer into a count, mean units and geometric mean unit price."""
    return (
        sales.filter(is_priced())
        .filter("dealer_id IS NOT NULL")
        .groupBy("dealer_id")
        .agg(
            count("*").alias("sale_rows"),
            avg("units_sold").alias("mean_units"),
            exp(avg(ln(revenue_per_unit()))).alias("typical_price"),
        )
    )


def segment_dealers(sales: DataFrame, k: int = 4, restarts: int = 6) -> DataFrame:
    """Return dealer profiles with a `segment` assigned by k-means on standardised log features.

    K-means can converge to a poor local optimum, so the lowest-cost model across restarts is used.
    Segments are numbered from 0 in ascending order of sales volume.
    """
    profiles = checkpoint(build_dealer_profiles(sales))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    training_data = profiles.withColumn("features", _standardise_log_features(profiles))
    # The block solver fails when there are fewer distinct dealers than segments.
    estimators = [
        KMeans(k=k, seed=seed, initSteps=4, solver="row") for seed in range(restarts)
    ]
    fit_tasks = [partial(estimator.fit, training_data) for estimator in estimators]
    best_model = min(
        run_concurrently(sales.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return best_model.transform(training_data).select(*profiles.columns, segment)


def _standardise_log_features(profiles: DataFrame) -> Column:
    logs = [ln(feature) for feature in FEATURES]
    stats = profiles.select([struct(avg(log), stddev_pop(log)) for log in logs]).first()
    scaled = [
        (log - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for log, (mean, stddev) in zip(logs, stats)
    ]
    return array_to_vector(array(*scaled))
