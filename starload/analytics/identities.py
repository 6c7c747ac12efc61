"""Entity resolution for ids and names: misspellings, shared names and trading networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, when

from starload.functions.text import normalise_name
from starload.model import MAX_ID_LENGTH, MAX_NAME_LENGTH
from starload.operators.components import group_by_shared_values
from starload.operators.frames import union_with_label
from starload.operators.joins import lookup_join
from starload.operators.similarity import find_similar_pairs
from starload.scratch import checkpoint

PLACEHOLDER_ID = "UNKNOWN"


def is_valid_id(column: str) -> Column:
    """Check that an id identifies one member. Blanks and placeholders would link unrelated ones."""
    return expr(
        f"trim({column}) <> '' AND {column} <> '{PLACEHOLDER_ID}' AND length({column}) <= {MAX_ID_LENGTH}"
    )


def name_match_key(column: str) -> Column:
    """Return the normalised name, or null if it is blank or exceeds `MAX_NAME_LENGTH`."""
    normalised = normalise_name(column)
    return when(length(normalised) <= MAX_NAME_LENGTH, normalised)


def find_similar_dealer_names(sales: DataFrame) -> DataFrame:
    """Find all pairs of normalised dealer names at edit distance 1 or 2, with their sale counts."""
    name_counts = checkpoint(
        sales.groupBy("dealer_name")
        .count()
        .groupBy(normalise_name("dealer_name").alias("name"))
        .agg(F.sum("count").alias("rows"))
    ).filter("name IS NOT NULL")
    pairs = checkpoint(
        find_similar_pairs(name_counts.select("name")).toDF(
            "name_a", "name_b", "distance"
        )
    )
    with_rows_a = lookup_join(pairs, name_counts.toDF("name_a", "rows_a"), ["name_a"])
    return lookup_join(
        with_rows_a, name_counts.toDF("name_b", "rows_b"), ["name_b"], key_source=pairs
    )


def group_dealers_by_shared_name(sales: DataFrame) -> DataFrame:
    """Group valid dealer ids into connected components linked by shared names."""
    name_variants = (
        sales.filter(is_valid_id("dealer_id"))
        .select("dealer_id", "dealer_name")
        .distinct()
    )
    with_match_key = name_variants.withColumn("name", name_match_key("dealer_name"))
    return group_by_shared_values(with_match_key, "dealer_id", "name")


def find_trading_networks(sales: DataFrame) -> DataFrame:
    """Return each branch and dealer with its trading network and that network's size.

    A network is a connected component of the sales graph, identified by its smallest branch id.
    """
    valid_sales = sales.filter(is_valid_id("branch_id") & is_valid_id("dealer_id"))
    edges = checkpoint(valid_sales.select("branch_id", "dealer_id").distinct())
    branches = checkpoint(group_by_shared_values(edges, "branch_id", "dealer_id"))
    min_branch_per_dealer = edges.groupBy("dealer_id").agg(
        F.min("branch_id").alias("branch_id")
    )
    dealers = checkpoint(
        lookup_join(min_branch_per_dealer, branches, ["branch_id"]).drop("branch_id")
    )

    columns = ("member_id", "network_id", "branches")
    members = {"branch": branches.toDF(*columns), "dealer": dealers.toDF(*columns)}
    dealer_counts = (
        members["dealer"].groupBy("network_id").agg(count("*").alias("dealers"))
    )
    return lookup_join(
        union_with_label("dimension", members), dealer_counts, ["network_id"]
    )
