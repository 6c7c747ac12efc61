"""Distribution drift of each delivery from all earlier ones, to catch valid-looking bad exports."""

from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from starload.functions.sales import revenue_per_unit
from starload.operators.frames import create_local_df, stack
from starload.operators.joins import lookup_join
from starload.operators.ordering import running_totals
from starload.scratch import materialise

_CATEGORICAL_FEATURES = ("branch_id", "dealer_id", "model_id")
_NUMERIC_FEATURES = ("units_sold", "rev_per_unit")
_SAMPLE_SIZES_SCHEMA = (
    "delivery_no int, feature string, value_rows bigint, baseline_rows bigint"
)

Distances = dict[tuple[int, str], float | None]


def compute_delivery_drift(landing: DataFrame) -> DataFrame:
    """Compute each delivery's `distance` (0 to 1) from all earlier deliveries, per feature.

    Uses total variation distance for ids and Kolmogorov-Smirnov distance for numeric features.
    The first delivery is omitted. Nulls are ignored, and the distance is null if either side has
    no values. A single scan aggregates the sales into a histogram; only a few statistics per
    delivery are collected to the driver.
    """
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    values = {name: (col(name), null_double) for name in _CATEGORICAL_FEATURES}
    values |= {
        name: (null_string, col(name).cast("double")) for name in _NUMERIC_FEATURES
    }
    feature_columns = {
        name: [text.alias("id"), n.alias("number")]
        for name, (text, n) in values.items()
    }
    histogram = materialise(
        landing.withColumn("rev_per_unit", revenue_per_unit())
        .select("delivery_no", stack("feature", feature_columns))
        .groupBy("delivery_no", "feature", "id", "number")
        .agg(expr("count(id) + count(number) AS rows"))
    )
    totals = histogram.groupBy("delivery_no", "feature").sum("rows").collect()
    sample_sizes, baseline_counts = [], Counter()
    for delivery, feature, row_count in sorted(totals):
        if feature in baseline_counts:
            sample_sizes.append(
                (delivery, feature, row_count, baseline_counts[feature])
            )
        baseline_counts[feature] += row_count

    spark = landing.sparkSession
    non_empty_bins = histogram.filter("rows > 0")
    distances = _compute_total_variation_distances(
        non_empty_bins.filter("id IS NOT NULL"),
        create_local_df(spark, sample_sizes, _SAMPLE_SIZES_SCHEMA),
    )
    for feature in _NUMERIC_FEATURES if sample_sizes else ():
        distances |= _compute_ks_distances(
            non_empty_bins, feature, sorted({row[0] for row in totals})
        )
    report_rows = [(*row, distances.get(row[:2])) for row in sample_sizes]
    return create_local_df(
        spark, report_rows, f"{_SAMPLE_SIZES_SCHEMA}, distance double"
    )


def _compute_total_variation_distances(
    histogram: DataFrame, sample_sizes: DataFrame
) -> Distances:
    """Compute total variation distance as the sum of positive differences in relative frequency.

    This equals half the sum of absolute differences but needs only the ids in each delivery.
    """
    cumulative_window = Window.partitionBy("feature", "id").orderBy("delivery_no")
    with_baseline = histogram.withColumn(
        "before", F.sum("rows").over(cumulative_window) - col("rows")
    )
    positive_diff = expr("greatest(rows / value_rows - before / baseline_rows, 0)")
    distances = (
        lookup_join(
            with_baseline,
            sample_sizes.filter("baseline_rows > 0"),
            ["delivery_no", "feature"],
            "inner",
        )
        .groupBy("delivery_no", "feature")
        .agg(F.sum(positive_diff))
    )
    return {
        (delivery, feature): min(total, 1.0)
        for delivery, feature, total in distances.collect()
    }


def _compute_ks_distances(
    histogram: DataFrame, feature: str, deliveries: list[int]
) -> Distances:
    """Compute the maximum difference between empirical CDFs, using a running count per delivery."""
    count_columns = [f"rows_{index}" for index in range(len(deliveries))]
    count_exprs = (
        F.sum(expr(f"IF(delivery_no = {delivery}, rows, 0)")) for delivery in deliveries
    )
    counts_by_value = (
        histogram.filter(col("feature") == feature).groupBy("number").agg(*count_exprs)
    )
    cumulative_counts, totals = running_totals(
        counts_by_value.toDF("number", *count_columns),
        ["number"],
        {name: col(name) for name in count_columns},
    )
    baselines = zip(accumulate(map(col, count_columns)), accumulate(totals.values()))
    distance_exprs = [
        F.max(
            F.abs(
                try_divide(name, lit(totals[name]))
                - try_divide(baseline_cumulative, lit(baseline_total))
            )
        )
        for name, (baseline_cumulative, baseline_total) in zip(
            count_columns[1:], baselines
        )
    ]
    return {
        (d, feature): distance
        for d, distance in zip(
            deliveries[1:], cumulative_counts.agg(*distance_exprs).first()
        )
    }
