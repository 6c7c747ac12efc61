"""Members of all four dimensions in one DataFrame, computed in a single pass over the sales.

`member` has the form `<dimension name>:<natural key>`. `naming` is a struct of the `date_id` and
`attribute` from the member's sale with the highest token, with ties going to the highest attribute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from starload.functions.sales import format_token, parse_token_number
from starload.model import DIMENSIONS
from starload.operators.dimensions import Dimension, DimensionTables
from starload.operators.frames import with_computed_once, sorted_aggregate, union_all

ALL_MEMBERS = Dimension("member", "member", "key", attributes=("attribute",))


def aggregate_members(
    silver: DataFrame, is_sold: Column | bool = True, previous: DataFrame | None = None
) -> DataFrame:
    """Return one row per member with its `naming` and the `is_renamed` and `is_sold` flags.

    A member is sold if any of its rows satisfies `is_sold`. For incremental loads, `previous` is
    the result for earlier sales. Its `naming` is retained unless `silver` has the member at an
    equal or higher token, in which case `silver` must contain all rows for that token.
    """
    # Compare well-formed tokens as numbers, since Spark uses sort-based aggregation for strings.
    parsed = with_computed_once(
        silver.withColumn("is_sold", lit(is_sold)), "number", parse_token_number()
    )
    malformed_token = when(isnull("number"), col("date_id"))
    member_structs = [
        struct(
            *_member_columns(dimension),
            when(lit(bool(dimension.recency)), malformed_token).alias("odd_token"),
            when(lit(bool(dimension.recency)), col("number")).alias("number"),
        )
        for dimension in DIMENSIONS
    ]
    latest_token = coalesce("odd_token", format_token(F.max("number"))).alias("date_id")
    candidates = (
        parsed.select(inline(array(*member_structs)), "is_sold")
        .filter("member IS NOT NULL")
        .groupBy("member", "attribute", "odd_token")
        .agg(
            struct(latest_token, "attribute").alias("offered"),
            F.max("is_sold").alias("is_sold"),
        )
    )
    if previous is None:
        previous = candidates.filter(lit(False)).withColumnRenamed("offered", "naming")
    combined = union_all(
        [
            candidates,
            previous.selectExpr("member", "naming AS held", "false AS is_sold"),
        ]
    )
    incoming = F.max("offered")
    existing = F.max("held")
    is_existing_newer = struct(existing["date_id"]) > struct(incoming["date_id"])
    latest = when(incoming.isNull() | is_existing_newer, existing).otherwise(incoming)
    return sorted_aggregate(
        combined,
        ["member"],
        latest.alias("naming"),
        (~latest.eqNullSafe(existing)).alias("is_renamed"),
        F.max("is_sold").alias("is_sold"),
    )


def stack_dimensions(tables: DimensionTables) -> DataFrame:
    """Union dimension tables into one DataFrame with the `ALL_MEMBERS` schema."""
    return union_all(
        df.select(
            *_member_columns(dimension), col(dimension.surrogate_key).alias("key")
        )
        for dimension, df in tables.items()
    )


def belongs_to(dimension: Dimension) -> Column:
    """Return a predicate that matches the members of `dimension`."""
    return col("member").startswith(f"{dimension.name}:")


def unstack_dimension(
    members: DataFrame, dimension: Dimension, surrogate_key: Column
) -> DataFrame:
    """Extract one dimension's members into its own schema, using the given surrogate key."""
    natural_key = substr("member", lit(len(dimension.name) + 2))
    attributes = ["attribute"] * len(dimension.attributes)
    filtered = members.filter(belongs_to(dimension))
    return filtered.select(natural_key, *attributes, surrogate_key.cast("long")).toDF(
        *dimension.columns
    )


def _member_columns(dimension: Dimension) -> list[Column]:
    member = concat(lit(f"{dimension.name}:"), dimension.natural_key)
    attribute = coalesce(*dimension.attributes, lit(None).cast("string"))
    return [member.alias("member"), attribute.alias("attribute")]
