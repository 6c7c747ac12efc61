"""Jobs that load, enrich and track changes to dimensions, using landed sales in place of silver.

Each load returns the full resulting dimension. Every row includes its `stored_key` from before the
load and its `outcome`: 'inserted', 'updated' or 'unchanged'.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starload.analytics import member_audits
from starload.model import BRANCH, DATE, DEALER, DIMENSIONS, MODEL
from starload.operators.dimensions import (
    Dimension,
    extract_distinct_members,
    compute_member_changes,
    get_next_surrogate_key,
    add_load_outcome,
)
from starload.operators.frames import union_with_label
from starload.operators.history import build_scd2_versions
from starload.plans.workspace import Workspace
from starload.session import run_concurrently
from starload.sources.datasets import DataFolder
from starload.warehouse import upkeep
from starload.warehouse.silver import add_derived_columns


def dim_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing branches to their latest name and assign surrogate keys to new ones."""
    return _load_dimension(spark, data_dir, BRANCH)


def dim_dealer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing dealers to their latest name and assign surrogate keys to new ones."""
    return _load_dimension(spark, data_dir, DEALER)


def dim_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each existing model's category from its id and assign surrogate keys to new models."""
    return _load_dimension(spark, data_dir, MODEL)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each new date token. Tokens are never parsed as dates."""
    return _load_dimension(spark, data_dir, DATE)


def dimension_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a gold load: existing, new and absent member counts and next key per dimension."""
    data = DataFolder(spark, data_dir)
    return member_audits.count_member_changes(data.sales(), data.dimensions())


def dimension_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each distinct silver member's stored key before a gold load, flagging new members."""
    data = DataFolder(spark, data_dir)
    return member_audits.lookup_member_keys(
        add_derived_columns(data.sales()), data.dimensions()
    )


def surrogate_keys_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new members' surrogate keys: consecutive, in id order, after the stored keys."""
    data = DataFolder(spark, data_dir)

    def assign_new_keys(dimension: Dimension) -> DataFrame:
        existing = data.dimension(dimension)
        id_only_dim = replace(dimension, attributes=(), recency=None)
        members = extract_distinct_members(data.sales(), id_only_dim)
        inserts = compute_member_changes(
            existing, members, id_only_dim, get_next_surrogate_key(dimension, existing)
        )
        return inserts.toDF("member_id", "new_key")

    new_keys = run_concurrently(
        spark, [partial(assign_new_keys, dimension) for dimension in DIMENSIONS]
    )
    return union_with_label(
        "dimension", {d.name: df for d, df in zip(DIMENSIONS, new_keys)}
    )


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts and renames in the branch and dealer dimensions per delivery."""
    return member_audits.find_name_changes(DataFolder(spark, data_dir).landing())


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of dealer names, with date tokens as validity bounds."""
    return build_scd2_versions(
        DataFolder(spark, data_dir).sales(), "dealer_id", "dealer_name", "date_id"
    )


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each stored date token's most frequent calendar date so gold can be queried by month."""
    data = DataFolder(spark, data_dir)
    star = Workspace(spark).star()
    star.adopt(data.dimensions(DATE))
    upkeep.add_calendar(star, data.sales().unionByName(data.table("stored_bronze")))
    return _select_key_first(star.dimension(DATE), DATE)


def dim_model_add_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored model with its most frequent product name in the delivered CSV lines."""
    data = DataFolder(spark, data_dir)
    star = Workspace(spark).star()
    star.adopt(data.dimensions(MODEL))
    upkeep.add_product_names(star, data.table("csv_lines"))
    return _select_key_first(star.dimension(MODEL), MODEL)


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    star = Workspace(spark).star()
    star.adopt(data.dimensions(dimension))
    star.load_dimension(dimension, add_derived_columns(data.sales()))
    return add_load_outcome(
        star.dimension(dimension), data.dimension(dimension), dimension
    )


def _select_key_first(rows: DataFrame, dimension: Dimension) -> DataFrame:
    return rows.select(
        dimension.surrogate_key, *rows.drop(dimension.surrogate_key).columns
    )
