"""Per-group statistics that avoid buffering all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    percentile_approx,
    struct,
)

from starload.operators.joins import lookup_join
from starload.operators.ordering import running_totals
from starload.scratch import materialise

_SKETCH_ACCURACY = 2000


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the middle two values for even counts.

    Values must be finite and non-null.

    Spark's `median` buffers all values of a group in one task. Here a quantile sketch first bounds
    each group's median, with a margin of three times its guaranteed error. Values outside the
    bounds are only counted, and the few inside are ranked across all tasks.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    df = df.select(*group_by, value_col)
    group_bounds = materialise(df.groupBy(*group_by).agg(bounds.alias("bracket")))
    clamped = expr(f"least(greatest(`{value_col}`, bracket[0]), bracket[1])")
    histogram = (
        lookup_join(df, group_bounds, group_by, null_safe=True)
        .groupBy(*group_by, clamped.alias(value_col))
        .agg(count("*").alias("copies"))
    )
    ranked, _ = running_totals(
        histogram, [*group_by, value_col], {"last_rank": col("copies")}
    )
    ranked = ranked.withColumn("first_rank", expr("last_rank - copies + 1"))
    median_ranks = ranked.groupBy(*group_by).agg(
        expr("(min(first_rank) + max(last_rank)) DIV 2 AS lower_middle"),
        expr("(min(first_rank) + max(last_rank) + 1) DIV 2 AS upper_middle"),
    )
    return (
        lookup_join(ranked, median_ranks, group_by, null_safe=True)
        .filter("first_rank <= upper_middle AND last_rank >= lower_middle")
        .groupBy(*group_by)
        .agg(avg(value_col).alias(output_col))
    )


def majority_vote(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent non-null value, choosing the smallest on ties.

    `votes` is that value's row count and `candidates` is the number of distinct non-null values.
    """
    value_counts = df.filter(isnotnull(value_col)).groupBy(*group_by, value_col).count()
    most_frequent = F.min(struct((-col("count")).alias("negated_votes"), value_col))
    return (
        value_counts.groupBy(*group_by)
        .agg(most_frequent.alias("winner"), count("*").alias("candidates"))
        .selectExpr(
            *group_by,
            f"winner.{value_col}",
            "-winner.negated_votes AS votes",
            "candidates",
        )
    )
