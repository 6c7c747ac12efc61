"""Audits of the fact table against its dimensions, its source and the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from starload.analytics.stacking import (
    fill_missing_dimensions,
    unpivot_keys,
    union_dimension_keys,
)
from starload.model import DATE, FACT_KEYS, SALE_ID_COLUMNS, SALE_NAME_COLUMNS
from starload.operators.dimensions import DimensionTables, describe_keys, resolve_keys
from starload.operators.frames import union_all, union_with_label
from starload.operators.merge import preview_merge
from starload.warehouse.quality import validate

StarSnapshot = tuple[DataFrame, DimensionTables]


def audit_referential_integrity(
    facts: DataFrame, dimensions: DimensionTables
) -> DataFrame:
    """Count null and dangling foreign keys, unused rows, and null or duplicate ids per dimension."""
    dimension_keys = union_dimension_keys(dimensions)
    foreign_keys = facts.select(unpivot_keys(dimensions), lit(1).alias("facts"))
    key_metrics = (
        union_all(
            [
                foreign_keys,
                dimension_keys.select("dimension", "key", lit(0).alias("facts")),
            ]
        )
        .groupBy("dimension", "key")
        .agg(expr("sum(facts) AS facts"), expr("min(facts) = 0 AS is_stored"))
        .selectExpr(
            "dimension",
            "IF(is_stored, facts, 0) AS matched_facts",
            "IF(key IS NULL, facts, 0) AS null_key_facts",
            "IF(key IS NULL OR is_stored, 0, facts) AS dangling_facts",
            "IF(key IS NULL OR is_stored, 0, 1) AS dangling_keys",
            "IF(facts = 0, 1, 0) AS unused_rows",
        )
    )
    id_metrics = (
        dimension_keys.groupBy("dimension", "member_id")
        .count()
        .selectExpr(
            "dimension",
            "IF(member_id IS NULL, count, 0) AS null_id_rows",
            "IF(member_id IS NOT NULL AND count > 1, 1, 0) AS repeated_ids",
        )
    )
    metrics = union_all([key_metrics, id_metrics])
    totals = metrics.groupBy("dimension").agg(
        *(F.sum(c).alias(c) for c in metrics.columns[1:])
    )
    return fill_missing_dimensions(dimensions, totals).fillna(0)


def audit_member_usage(
    facts: DataFrame, dimensions: DimensionTables, previous_dimensions: DimensionTables
) -> DataFrame:
    """Return each dimension row with its fact count, and its `stored_key` if it already existed."""
    join_keys = ["dimension", "key"]
    fact_counts = facts.select(unpivot_keys(dimensions)).groupBy(*join_keys).count()
    previous_keys = union_dimension_keys(previous_dimensions).selectExpr(
        *join_keys, "key AS stored_key"
    )
    return (
        union_dimension_keys(dimensions)
        .join(previous_keys, join_keys, "left")
        .join(fact_counts, join_keys, "left")
        .selectExpr(
            "dimension",
            "member_id",
            "stored_key",
            "key AS member_key",
            "coalesce(count, 0) AS fact_rows",
        )
    )


def compare_members(before: StarSnapshot, after: StarSnapshot) -> DataFrame:
    """Compare the key, name and fact count of each member in `before` with those in `after`."""
    join_keys = ["dimension", "member_id"]
    compare_columns = ("key", "name", "facts", "revenue")
    before_stats, after_stats = (
        _compute_member_stats(*snapshot).withColumnsRenamed(
            {name: f"{name}_{side}" for name in compare_columns}
        )
        for side, snapshot in (("before", before), ("after", after))
    )
    columns = [
        f"{name}_{side}" for name in compare_columns for side in ("before", "after")
    ]
    compared = (
        before_stats.join(after_stats, join_keys, "left")
        .select(*join_keys, *columns)
        .drop("revenue_before")
    )
    return compared.fillna(0, ["facts_before", "facts_after", "revenue_after"])


def _compute_member_stats(facts: DataFrame, dimensions: DimensionTables) -> DataFrame:
    members = {
        d.name: dimension_df.select(
            col(d.natural_key).alias("member_id"),
            col(d.surrogate_key).alias("key"),
            *(
                col(name).alias("name")
                for name in d.attributes
                if name in SALE_NAME_COLUMNS
            ),
        )
        for d, dimension_df in dimensions.items()
    }
    fact_totals = (
        facts.select(unpivot_keys(dimensions), "revenue")
        .groupBy("dimension", "key")
        .agg(count("*").alias("facts"), F.sum("revenue").alias("revenue"))
    )
    return union_with_label("dimension", members).join(
        fact_totals, ["dimension", "key"], "left"
    )


def audit_cleaned_sales(
    facts: DataFrame, dimensions: DimensionTables, bronze: DataFrame
) -> DataFrame:
    """Return the fact count, totals and valid bronze row count per sale in a cleaned star schema.

    Both sides are aggregated by surrogate key before ids and names are joined back, so natural
    keys must be unique within each dimension.
    """
    bronze_keys = resolve_keys(
        validate(bronze)[0].select(*SALE_ID_COLUMNS), dimensions
    ).select(*FACT_KEYS)
    flagged_facts = facts.select(
        *FACT_KEYS, "revenue", "units_sold", lit(True).alias("is_fact")
    )
    metrics = {
        "fact_rows": count("is_fact"),
        "total_revenue": F.sum("revenue"),
        "total_units": F.sum("units_sold"),
        "bronze_rows": count_if(isnull("is_fact")),
    }
    totals = (
        flagged_facts.unionByName(bronze_keys.dropna(), allowMissingColumns=True)
        .groupBy(*FACT_KEYS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter("fact_rows > 0")
    )
    return describe_keys(totals, dimensions, facts).select(
        *SALE_ID_COLUMNS, *SALE_NAME_COLUMNS, *metrics
    )


def find_grain_duplicates(facts: DataFrame) -> DataFrame:
    """Find key combinations with multiple fact rows and report whether their measures differ."""
    return (
        facts.groupBy(*FACT_KEYS)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(struct("revenue", "units_sold")).alias("distinct_measures"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("units_sold").alias("total_units"),
        )
        .filter("fact_rows > 1")
    )


def fact_merge_preview(target: DataFrame, source: DataFrame) -> DataFrame:
    """Count the key combinations a merge would insert, update or leave unchanged, per date key.

    `ambiguous` counts target keys matched by multiple source rows, which would fail a SQL MERGE.
    """
    effects = ("inserted", "changed", "unchanged", "kept")
    return (
        preview_merge(target, source, FACT_KEYS, ["revenue", "units_sold"])
        .groupBy(DATE.surrogate_key)
        .agg(
            *(count_if(col("effect") == effect).alias(effect) for effect in effects),
            expr("count_if(target_rows > 0 AND source_rows > 1) AS ambiguous"),
        )
    )


def reconcile(bronze: DataFrame, facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Reconcile row counts, units and revenue between bronze and the fact table per date token."""

    def build_aggregations(side: str) -> list[Column]:
        metrics = {
            "rows": count("*"),
            "units": F.sum("units_sold"),
            "revenue": F.sum("revenue"),
        }
        return [metric.alias(f"{side}_{name}") for name, metric in metrics.items()]

    bronze_totals = bronze.groupBy("date_id").agg(*build_aggregations("bronze"))
    fact_totals = describe_keys(
        facts.groupBy(DATE.surrogate_key).agg(*build_aggregations("fact")),
        {DATE: dates},
    )
    columns = [
        f"{side}_{n}"
        for n in ("rows", "units", "revenue")
        for side in ("bronze", "fact")
    ]
    verdict = """
        CASE WHEN fact_rows = 0 THEN 'bronze_only'
             WHEN bronze_rows = 0 THEN 'fact_only'
             WHEN bronze_rows = fact_rows AND bronze_units = fact_units
                  AND bronze_revenue = fact_revenue THEN 'equal'
             ELSE 'different'
        END
    """
    return (
        union_all([bronze_totals, fact_totals])
        .groupBy("date_id")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns))
        .withColumn("verdict", expr(verdict))
    )
