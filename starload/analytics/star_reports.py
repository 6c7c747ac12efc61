"""Star schema reports that use the current names in the dimension tables.

Facts are pre-aggregated by surrogate key, so the dimension joins only process aggregated rows.
Null or orphaned keys yield null attributes, and no fact row is dropped or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from starload.functions.sales import revenue_per_unit
from starload.model import BRANCH, DATE, DEALER, MODEL
from starload.operators.dimensions import DimensionTables, describe_keys
from starload.operators.joins import lookup_join
from starload.scratch import materialise
from starload.operators.ordering import top_per_group
from starload.operators.statistics import majority_vote


def star_report(
    facts: DataFrame, dimensions: DimensionTables, by: Sequence[str]
) -> DataFrame:
    """Aggregate row count, revenue and units by any columns of the fact or the given dimensions.

    `rev_per_unit` is total revenue divided by total units, not the mean of the per-row ratios.
    """
    keys = [dimension.surrogate_key for dimension in dimensions]
    fact_columns = [name for name in by if name in facts.columns and name not in keys]
    totals_by_key = facts.groupBy(*keys, *fact_columns).agg(
        count("*").alias("fact_rows"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("units_sold").alias("total_units"),
    )
    return (
        describe_keys(totals_by_key, dimensions, key_source=facts)
        .groupBy(*by)
        .agg(*map(_sum_column, ("fact_rows", "total_revenue", "total_units")))
        .withColumn("rev_per_unit", revenue_per_unit("total_revenue", "total_units"))
    )


def units_by_year_branch(
    facts: DataFrame, dimensions: DimensionTables, bronze: DataFrame
) -> DataFrame:
    """Return fact row counts and units per year and current branch name.

    The star schema has no year column, so each date token gets its most frequent year in bronze.
    """
    token_years = majority_vote(bronze, ["date_id"], "sale_year")
    year_lookup = materialise(lookup_join(dimensions[DATE], token_years, ["date_id"]))
    facts_with_year = lookup_join(
        facts, year_lookup.select(DATE.surrogate_key, "sale_year"), [DATE.surrogate_key]
    )
    group_keys = ["sale_year", "branch_name"]
    return star_report(
        facts_with_year, {BRANCH: dimensions[BRANCH]}, group_keys
    ).select(*group_keys, "fact_rows", "total_units")


def top_models_per_dealer(
    facts: DataFrame, dimensions: DimensionTables, k: int = 3
) -> DataFrame:
    """Return each dealer's top `k` models by revenue, summing across duplicate natural keys."""
    ids = ["dealer_id", "model_id"]
    required_dims = {dimension: dimensions[dimension] for dimension in (DEALER, MODEL)}
    totals = star_report(
        facts.filter("revenue IS NOT NULL"), required_dims, ids
    ).dropna(subset=ids)
    top_k = top_per_group(totals, ["dealer_id"], [desc("total_revenue"), "model_id"], k)
    return top_k.select("dealer_id", "place", "model_id", "total_revenue", "fact_rows")


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
