"""Summary tables updated incrementally per delivery, so reports avoid rescanning old sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from starload.functions.sales import model_category, sale_date
from starload.model import SALE_ID_COLUMNS
from starload.operators.frames import create_local_df, union_all
from starload.operators.joins import lookup_join
from starload.scratch import checkpoint, materialise
from starload.sources.rewrites import merge_into
from starload.sources.tables import VersionedTable
from starload.warehouse.layout import (
    DELIVERY,
    cluster_by_token,
    filter_to_incoming_dates,
)

_GROUP_KEYS = ("sale_year", "branch_name")
_TOTAL_COLUMNS = ("sale_rows", "total_units", "total_revenue")
_SUMMARY_SCHEMA = (
    "sale_year int, branch_name string, sale_rows bigint, total_units bigint, "
    "total_revenue bigint, ledger_version int"
)
_SPELL_SCHEMA = (
    "dealer_id string, first_date date, last_date date, sale_rows bigint, total_units bigint, "
    "last_batch bigint, last_year int"
)

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
_SKETCH_PRECISION = 14


class YearlyTotals:
    """Row count, units and revenue per year and branch name, with support for corrections.

    An append-only ledger records each delivery's contribution per sale, so it can be retracted
    if the sale is redelivered. Ledger reads are limited to the incoming delivery's date tokens.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.summary = VersionedTable(spark, f"{location}/summary")
        self.ledger = VersionedTable(spark, f"{location}/ledger", partition_by=DELIVERY)

    def read(self) -> DataFrame:
        """Return one summary row per year and branch name with sales."""
        return _stored(self.summary, _SUMMARY_SCHEMA).drop("ledger_version")

    def apply(self, delivery_no: int, sales: DataFrame) -> None:
        """Apply one delivery. Deliveries may arrive out of order, and duplicates are ignored."""
        if str(delivery_no) not in self.ledger.partitions():
            contributions = sales.groupBy(*SALE_ID_COLUMNS, *_GROUP_KEYS).agg(
                expr("count(*) AS sale_rows"),
                expr("coalesce(sum(units_sold), 0) AS total_units"),
                expr("coalesce(sum(revenue), 0) AS total_revenue"),
            )
            self.ledger.overwrite_partition(
                delivery_no, cluster_by_token(contributions)
            )
        summary = _stored(self.summary, _SUMMARY_SCHEMA)
        (applied_version,) = summary.select("ledger_version").first() or (0,)
        if pending := self.ledger.partitions(after_version=applied_version):
            deltas = self._changes(col(DELIVERY).isin(*map(int, pending)))
            self.summary.overwrite(
                union_all([summary, deltas])
                .groupBy(*_GROUP_KEYS)
                .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
                .filter("sale_rows > 0")
                .withColumn("ledger_version", lit(self.ledger.version()))
            )

    def _changes(self, is_pending: Column) -> DataFrame:
        """Return signed deltas that add pending deliveries and retract superseded entries."""
        ledger = self.ledger.read()
        delivery = col(DELIVERY)
        entries = filter_to_incoming_dates(ledger.filter(is_pending), ledger)
        redelivered = materialise(
            entries.groupBy(*SALE_ID_COLUMNS)
            .agg(
                F.max(delivery).alias("counts_now"),
                F.max(when(~is_pending, delivery)).alias("counted"),
                F.min(delivery).alias("earliest"),
            )
            .filter("earliest < counts_now")
        )
        is_current = delivery == coalesce("counts_now", delivery)
        was_current = ~is_pending & (delivery == coalesce("counted", delivery))
        sign = is_current.cast("int") - was_current.cast("int")
        return lookup_join(
            entries, redelivered, SALE_ID_COLUMNS, null_safe=True
        ).select(
            *_GROUP_KEYS, *((sign * col(name)).alias(name) for name in _TOTAL_COLUMNS)
        )


class DealerSessions:
    """Sales sessions per dealer: runs of sale dates at most `max_gap_days` apart.

    Sessions are partitioned by end year. Each batch is merged with its dealers' existing
    sessions, and only partitions with changed sessions are rewritten.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_gap_days: int = 30
    ) -> None:
        self.table = VersionedTable(spark, location, partition_by="last_year")
        self.max_gap_days = max_gap_days

    def read(self) -> DataFrame:
        """Return one row per dealer and session, including open sessions."""
        return _stored(self.table, _SPELL_SCHEMA).drop("last_batch", "last_year")

    def apply(self, batch_id: int, sales: DataFrame) -> None:
        """Start, extend or merge sessions from a batch. Replaying the last batch is a no-op."""
        existing = _stored(self.table, _SPELL_SCHEMA)
        if not existing.filter(col("last_batch") == batch_id).isEmpty():
            return
        daily_totals = checkpoint(
            sales.groupBy("dealer_id", sale_date().alias("first_date"))
            .agg(
                count("*").alias("sale_rows"), F.sum("units_sold").alias("total_units")
            )
            .dropna(subset=["dealer_id", "first_date"])
            .withColumn("last_date", col("first_date"))
        )
        candidates = existing.join(
            daily_totals.select("dealer_id").distinct(), "dealer_id", "semi"
        )
        changed = checkpoint(
            self._joined(union_all([candidates, daily_totals])).filter("has_new_day")
        )
        sessions = changed.withColumns(
            {"last_batch": lit(batch_id).cast("long"), "last_year": F.year("last_date")}
        )
        end_dates = explode(array_append("stored_ends", col("last_date"))).alias(
            "last_date"
        )
        replaced = changed.select("dealer_id", end_dates).withColumn(
            "last_year", F.year("last_date")
        )
        merge_into(
            self.table,
            sessions.select(existing.columns),
            ["dealer_id", "last_date"],
            replaced,
        )

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Sessionise existing sessions together with new days, which have a null `last_batch`."""
        window = Window.partitionBy("dealer_id").orderBy("first_date")
        max_previous_end = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = datediff("first_date", max_previous_end) > self.max_gap_days
        return (
            intervals.withColumn("after_pause", exceeds_gap)
            .withColumn("spell", count_if("after_pause").over(window))
            .groupBy("dealer_id", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("sale_rows").alias("sale_rows"),
                F.sum("total_units").alias("total_units"),
                expr("bool_or(last_batch IS NULL) AS has_new_day"),
                expr(
                    "collect_list(IF(last_batch IS NULL, NULL, last_date)) AS stored_ends"
                ),
            )
        )


class ActiveMemberSketches:
    """HyperLogLog sketches of the branches and dealers per delivery, year and category."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.sketches = VersionedTable(spark, location, partition_by=DELIVERY)

    def summarise(self, landing: DataFrame) -> None:
        """Write sketches for the given deliveries, overwriting their existing partitions."""
        self.sketches.overwrite_partitions(
            landing.groupBy(
                DELIVERY, "sale_year", model_category().alias("model_category")
            ).agg(
                count("*").alias("sale_rows"),
                _sketch("branch_id").alias("branches"),
                _sketch("dealer_id").alias("dealers"),
            )
        )

    def estimate(self) -> DataFrame:
        """Estimate distinct branch and dealer counts per year and category.

        Rows flagged `all_years` hold the rollup for each category.
        """
        year = col("sale_year")
        category = col("model_category")
        return (
            self.sketches.read()
            .groupingSets([[year, category], [category]], year, category)
            .agg(
                (grouping(year) == 1).alias("all_years"),
                F.sum("sale_rows").alias("sale_rows"),
                hll_sketch_estimate(hll_union_agg("branches")).alias("branches"),
                hll_sketch_estimate(hll_union_agg("dealers")).alias("dealers"),
            )
        )


def _stored(table: VersionedTable, schema: str) -> DataFrame:
    return table.read() if table.exists() else create_local_df(table.spark, [], schema)


def _sketch(id_column: str) -> Column:
    # Add a prefix because sketches skip empty strings, which are valid ids here. Nulls stay null.
    return hll_sketch_agg(concat(lit("#"), id_column), _SKETCH_PRECISION)
