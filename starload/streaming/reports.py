"""Streaming reports that are updated incrementally as sales arrive.

No watermark is set, so late-arriving sales are always counted. Spark keeps the aggregates in its
state store, which is as large as the report, and each micro-batch syncs them to a table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starload.functions.sales import model_category, sale_date
from starload.operators.frames import cached
from starload.sources.rewrites import merge_into
from starload.sources.tables import VersionedTable
from starload.streaming.runner import run_available
from starload.warehouse.summaries import DealerSessions

# Windows are aligned to 1970-01-01, a Thursday. A four-day offset makes them start on Monday.
_MONDAY_WINDOW_OFFSET = "4 days"


def units_by_year_branch(
    sales: DataFrame, report: VersionedTable, checkpoint: str
) -> None:
    """Maintain the row count and total units per year and branch name."""
    keys = ["sale_year", "branch_name"]
    totals = sales.groupBy(*keys).agg(
        count("*").alias("sale_rows"), F.sum("units_sold").alias("total_units")
    )
    _upsert_report_stream(totals, keys, report, checkpoint)


def rolling_category_sales(
    sales: DataFrame, report: VersionedTable, checkpoint: str, weeks: int = 4
) -> None:
    """Maintain row count, units and revenue per model category in Monday-aligned sliding windows."""
    window = F.window("sold_at", f"{weeks} weeks", "1 week", _MONDAY_WINDOW_OFFSET)
    totals = (
        _with_event_time(sales)
        .groupBy(window, model_category().alias("model_category"))
        .agg(
            count("*").alias("sale_rows"),
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
        )
        .selectExpr("CAST(window.start AS DATE) AS window_start", "* EXCEPT (window)")
    )
    _upsert_report_stream(
        totals, ["window_start", "model_category"], report, checkpoint
    )


def dealer_activity_spells(
    sales: DataFrame, spells: DealerSessions, checkpoint: str
) -> None:
    """Maintain each dealer's sales activity sessions. The stored sessions are the only state."""
    run_available(sales, checkpoint, lambda df, batch_id: spells.apply(batch_id, df))


def _with_event_time(sales: DataFrame) -> DataFrame:
    """Add `sold_at` (midnight on the sale date, no time zone) and drop rows with no valid date."""
    timestamped_df = sales.withColumn("sold_at", sale_date().cast("timestamp_ntz"))
    return timestamped_df.filter("sold_at IS NOT NULL")


def _upsert_report_stream(
    totals: DataFrame, keys: Sequence[str], report: VersionedTable, checkpoint: str
) -> None:
    """Upsert changed groups into the report. Rows hold full totals, so replays are idempotent."""

    def upsert_batch(updates: DataFrame, _: int) -> None:
        with cached(updates):
            merge_into(report, updates, keys)

    run_available(totals, checkpoint, upsert_batch, "update")
    report.ensure_exists(totals.schema)
