"""Star schema maintenance jobs: key repair, dimension enrichment and denormalisation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from starload.functions.sales import sale_date
from starload.functions.text import partition_folder_name
from starload.model import (
    CSV_HEADERS,
    DATE,
    DIMENSIONS,
    FACT_MEASURES,
    MODEL,
    PRODUCT_HEADER,
)
from starload.operators.dimensions import (
    Dimension,
    DimensionTables,
    describe_keys,
    map_to_surviving_keys,
)
from starload.operators.frames import rebalance_for_write, union_with_label
from starload.operators.joins import HotKeys, lookup_join
from starload.operators.statistics import majority_vote
from starload.session import run_concurrently
from starload.warehouse.landing import parse_delivered_records
from starload.warehouse.star import Star

DESCRIPTIVE_COLUMNS = tuple(
    name
    for dimension in DIMENSIONS
    for name in (dimension.natural_key, *dimension.attributes)
)
_CATEGORY_FOLDER = "category_folder"


def repair_duplicates(star: Star) -> DataFrame:
    """Deduplicate members by natural key, drop those without one, and remap the fact keys.

    The mapping is stored in the `key_repairs` table. The fact table is published before any
    dimension rows are deleted, so referential integrity holds throughout. Returns the repaired
    facts with a `changed_keys` count per row.
    """
    dimensions = {
        dimension: star.dimension_table(dimension).read() for dimension in DIMENSIONS
    }
    repairs_table = star.table("key_repairs")
    mappings_by_dimension = {
        d.name: map_to_surviving_keys(df, d) for d, df in dimensions.items()
    }
    staged = repairs_table.stage(union_with_label("dimension", mappings_by_dimension))
    mapping = repairs_table.read_draft(staged)
    facts = _remap_fact_keys(star.fact.table.read(), mapping)

    dropped_members = mapping.filter("new_key IS DISTINCT FROM old_key")
    if not (dropped_members.isEmpty() and facts.filter("changed_keys > 0").isEmpty()):
        repairs_table.publish(staged)
        star.fact.table.overwrite(facts.drop("changed_keys"))
        writes = [
            partial(
                star.dimension_table(d).overwrite,
                _filter_surviving_members(df, d, mapping),
            )
            for d, df in dimensions.items()
        ]
        run_concurrently(star.spark, writes)
    return facts.drop(star.fact.blocks.column)


def _get_key_mapping(dimension: Dimension, mapping: DataFrame) -> DataFrame:
    dim_mapping = mapping.filter(col("dimension") == dimension.name)
    return dim_mapping.selectExpr(f"old_key AS {dimension.surrogate_key}", "new_key")


def _filter_surviving_members(
    df: DataFrame, dimension: Dimension, mapping: DataFrame
) -> DataFrame:
    surviving_keys = _get_key_mapping(dimension, mapping).filter(
        f"new_key = {dimension.surrogate_key}"
    )
    return df.join(surviving_keys, dimension.surrogate_key, "semi").select(df.columns)


def _remap_fact_keys(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = facts.withColumn("changed_keys", lit(0))
    hot_keys = HotKeys(facts, *([dimension.surrogate_key] for dimension in DIMENSIONS))
    for dimension in DIMENSIONS:
        key = dimension.surrogate_key
        change_count = expr(
            f"changed_keys + CAST({key} IS DISTINCT FROM new_key AS INT)"
        )
        remapped = (
            lookup_join(
                remapped,
                _get_key_mapping(dimension, mapping),
                [key],
                key_source=hot_keys,
            )
            .withColumns({"changed_keys": change_count, key: col("new_key")})
            .drop("new_key")
        )
    return remapped


def add_calendar(star: Star, sales: DataFrame) -> None:
    """Enrich the date dimension with the most frequent sale date for each date token.

    A token is not a calendar day and may span several; `distinct_dates` records how many.
    """
    table = star.dimension_table(DATE)
    sale_dates = sales.select("date_id", sale_date().alias("calendar_date"))
    most_frequent = majority_vote(sale_dates, ["date_id"], "calendar_date")
    enriched = lookup_join(
        table.read().select(*DATE.columns), most_frequent, ["date_id"]
    ).selectExpr(
        *DATE.columns,
        "calendar_date",
        "year(calendar_date) AS calendar_year",
        "quarter(calendar_date) AS calendar_quarter",
        "month(calendar_date) AS calendar_month",
        "coalesce(candidates, 0) AS distinct_dates",
    )
    table.overwrite(enriched)


def add_product_names(star: Star, raw_lines: DataFrame) -> None:
    """Enrich the model dimension with the most frequent product name for each model.

    The landing table omits that column, so it is parsed from the raw delivered lines.
    """
    table = star.dimension_table(MODEL)
    schema = StructType().add("model_id", "string").add("product_name", "string")
    records = parse_delivered_records(
        raw_lines, schema, CSV_HEADERS | {"product_name": PRODUCT_HEADER}
    )
    most_frequent = majority_vote(
        records.filter("reason IS NULL"), ["model_id"], "product_name"
    )
    enriched = lookup_join(
        table.read().select(*MODEL.columns), most_frequent, ["model_id"]
    ).selectExpr(*MODEL.columns, "product_name", "coalesce(votes, 0) AS votes")
    table.overwrite(enriched)


class WideSales:
    """A denormalised gold table for dashboards, partitioned by model category."""

    def __init__(self, star: Star) -> None:
        self.table = star.table("sales_wide", _CATEGORY_FOLDER)

    def publish(self, facts: DataFrame, dimensions: DimensionTables) -> None:
        """Overwrite the table with one row per fact."""
        partition_col = partition_folder_name("model_category").alias(_CATEGORY_FOLDER)
        wide = describe_keys(facts, dimensions).select(
            *DESCRIPTIVE_COLUMNS, *FACT_MEASURES, partition_col
        )
        self.table.overwrite(rebalance_for_write(wide, _CATEGORY_FOLDER))

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.table.read_by_name().drop(_CATEGORY_FOLDER)

    def read_category(self, category: str | None) -> DataFrame:
        """Read the rows for one category, scanning only its partition."""
        value = lit(category).cast("string")
        return (
            self.table.read_by_name()
            .filter(col(_CATEGORY_FOLDER) == partition_folder_name(value))
            .filter(col("model_category").eqNullSafe(value))
            .drop(_CATEGORY_FOLDER)
        )
