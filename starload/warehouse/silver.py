"""Silver layer: bronze with derived columns, optionally cleaned and deduplicated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starload.functions.sales import model_category, revenue_per_unit
from starload.model import CSV_HEADERS, SALE_COLUMNS
from starload.operators.duplicates import split_candidate_duplicates
from starload.operators.frames import sorted_aggregate
from starload.session import run_concurrently
from starload.sources.tables import VersionedTable
from starload.warehouse.layout import BATCH, filter_to_incoming_dates
from starload.warehouse.quality import clean_sales, validate

EXPORT_HEADERS = CSV_HEADERS | {"model_category": "Model_category"}


@dataclass(frozen=True)
class RowCounts:
    """Row counts by outcome, which sum to the bronze row count."""

    kept: int
    duplicates: int
    rejected: int


def add_derived_columns(sales: DataFrame) -> DataFrame:
    """Add `model_category` and `rev_per_unit`, leaving the rows otherwise unchanged."""
    derived = {"model_category": model_category(), "rev_per_unit": revenue_per_unit()}
    return sales.withColumns(derived)


def build(bronze: DataFrame, silver: VersionedTable) -> int:
    """Overwrite an unpartitioned silver table from all of bronze and return the row count."""
    silver.overwrite(add_derived_columns(bronze))
    return silver.spark.sql(
        f"SELECT count(*) FROM parquet.`{silver.folder()}`"
    ).first()[0]


def split_valid(
    sales: DataFrame, accepted: VersionedTable, quarantine: VersionedTable
) -> None:
    """Clean the sales, write valid rows to `accepted` and quarantine the rest with reasons."""
    valid, rejected = validate(sales)
    writes = [lambda: accepted.overwrite(valid), lambda: quarantine.overwrite(rejected)]
    run_concurrently(sales.sparkSession, writes)


def build_clean(
    bronze: DataFrame, silver: VersionedTable, quarantine: VersionedTable
) -> RowCounts:
    """Overwrite `silver` with deduplicated valid sales and `quarantine` with invalid rows.

    Neither table is published unless the row counts reconcile with bronze.
    """
    valid, rejected = validate(bronze)
    silver_metrics = Observation()
    quarantine_metrics = Observation()
    deduplicated = (
        valid.groupBy(*SALE_COLUMNS)
        .count()
        .observe(
            silver_metrics,
            expr("count(*) AS kept"),
            expr("sum(count - 1) AS duplicates"),
        )
        .drop("count")
    )
    staged_silver, staged_quarantine, bronze_count = run_concurrently(
        bronze.sparkSession,
        [
            lambda: silver.stage(add_derived_columns(deduplicated)),
            lambda: quarantine.stage(
                rejected.observe(quarantine_metrics, expr("count(*) AS rows"))
            ),
            bronze.count,
        ],
    )
    counts = RowCounts(
        silver_metrics.get["kept"],
        silver_metrics.get["duplicates"] or 0,
        quarantine_metrics.get["rows"],
    )
    if counts.kept + counts.duplicates + counts.rejected != bronze_count:
        raise RuntimeError(
            f"Bronze has {bronze_count} rows, but silver accounts for {counts}"
        )
    quarantine.publish(staged_quarantine)
    silver.publish(staged_silver)
    return counts


def deduplicate_and_validate(
    sales: DataFrame, existing: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned, deduplicated valid sales not in `existing`, and the rejected rows.

    A sale that appears in several batches is assigned to the batch whose name sorts first.
    """
    valid, rejected = validate(sales)
    candidates = valid.withColumn("is_held", lit(False))
    if existing is not None:
        overlapping = filter_to_incoming_dates(clean_sales(sales), existing).withColumn(
            "is_held", lit(True)
        )
        candidates = candidates.union(overlapping.select(candidates.columns))
    possible_duplicates, unique = split_candidate_duplicates(candidates, SALE_COLUMNS)
    aggregated = sorted_aggregate(
        possible_duplicates,
        SALE_COLUMNS,
        F.min(BATCH).alias(BATCH),
        F.max("is_held").alias("is_held"),
    )
    deduplicated = aggregated.unionByName(unique.select(aggregated.columns))
    return deduplicated.filter("NOT is_held").drop("is_held"), rejected


def export_text(silver: DataFrame, target: VersionedTable) -> None:
    """Overwrite a `csv_table` with silver cast to strings, using the source file headers."""
    cast_exprs = [
        f"CAST({name} AS STRING) AS {header}" for name, header in EXPORT_HEADERS.items()
    ]
    target.overwrite(silver.selectExpr(*cast_exprs))
