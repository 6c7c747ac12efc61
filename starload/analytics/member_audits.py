"""Audits of the dimension members found in the sales, without loading the dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit

from starload.analytics.stacking import (
    fill_missing_dimensions,
    unpivot_ids,
    union_dimension_keys,
)
from starload.model import BRANCH, DEALER
from starload.operators.dimensions import (
    DimensionTables,
    extract_distinct_members,
    resolve_keys,
)
from starload.operators.frames import (
    sorted_aggregate,
    stack,
    union_all,
    union_with_label,
)
from starload.operators.history import build_change_log
from starload.operators.joins import lookup_join
from starload.scratch import checkpoint


def count_member_changes(sales: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Count source, existing, new and absent members per dimension, with its next surrogate key."""
    source_ids = sales.select(unpivot_ids(dimensions))
    dimension_keys = union_dimension_keys(dimensions)
    members = (
        union_all([source_ids.withColumn("in_source", lit(True)), dimension_keys])
        .groupBy("dimension", "member_id")
        .agg(expr("count(in_source) > 0 AS in_source"), F.max("key").alias("key"))
    )
    conditions = {
        "source_members": "in_source",
        "existing_members": "in_source AND key IS NOT NULL",
        "new_members": "key IS NULL",
        "absent_members": "NOT in_source",
    }
    counts = members.groupBy("dimension").agg(
        *(
            expr(f"count(member_id) FILTER (WHERE {conditions[metric]}) AS {metric}")
            for metric in conditions
        ),
        expr("max(key) + 1 AS next_key"),
    )
    return fill_missing_dimensions(dimensions, counts).fillna(
        dict.fromkeys(conditions, 0) | {"next_key": 1}
    )


def lookup_member_keys(silver: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Return each member in silver with its current attribute and surrogate key (null if `is_new`)."""
    resolved_members = {
        d.name: resolve_keys(
            extract_distinct_members(silver, d), {d: dimension_df}
        ).select(
            col(d.natural_key).alias("member_id"),
            coalesce(*d.attributes, lit(None).cast("string")).alias("attribute"),
            col(d.surrogate_key).alias("member_key"),
            isnull(d.surrogate_key).alias("is_new"),
        )
        for d, dimension_df in dimensions.items()
    }
    return union_with_label("dimension", resolved_members)


def find_name_conflicts(sales: DataFrame) -> DataFrame:
    """Find branch and dealer ids with multiple names, with each name's row count and date range."""
    member_columns = ["dimension", "member_id"]
    name_stats = checkpoint(
        sorted_aggregate(
            _unpivot_named_members(sales),
            [*member_columns, "member_name"],
            count("*").alias("sale_rows"),
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
        )
    )
    name_counts = name_stats.groupBy(*member_columns).agg(
        count("*").alias("name_count")
    )
    conflicts = name_counts.filter("name_count > 1")
    return lookup_join(name_stats, conflicts, member_columns, "inner").select(
        *member_columns,
        "member_name",
        "name_count",
        "sale_rows",
        "first_date_id",
        "last_date_id",
    )


def find_name_changes(landing: DataFrame) -> DataFrame:
    """Build a change log of branch and dealer inserts and name updates for each delivery."""
    members = _unpivot_named_members(landing, "delivery_no")
    change_log = build_change_log(
        members, ["dimension", "member_id"], "member_name", "date_id", "delivery_no"
    )
    return change_log.withColumnsRenamed(
        {"old_value": "old_name", "new_value": "new_name"}
    )


def _unpivot_named_members(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each sale into a branch row and a dealer row, dropping rows with a null id."""
    members = {
        d.name: [
            col(d.natural_key).alias("member_id"),
            col(*d.attributes).alias("member_name"),
        ]
        for d in (BRANCH, DEALER)
    }
    unpivoted = sales.select(stack("dimension", members), "date_id", *extra_columns)
    return unpivoted.filter("member_id IS NOT NULL")
