"""Pipeline orchestration from source files through landing, bronze, silver and the star schema."""

import logging
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starload.operators.dimensions import DimensionTables
from starload.operators.frames import union_with_label
from starload.session import run_concurrently
from starload.sources.catalog import ensure_schema
from starload.sources.database import DatabaseTable
from starload.sources.files import FileSystem
from starload.sources.tables import VersionedTable
from starload.sources.watermark import CompletionMarkers
from starload.warehouse.bronze import TARGET_FILE_BYTES, Bronze, CorrectedBronze
from starload.warehouse.landing import Landing, load_database
from starload.warehouse.layout import (
    BATCH,
    DELIVERY,
    DateBlocks,
    batched_table,
    cluster_by_token,
    filter_to_incoming_dates,
)
from starload.warehouse.members import aggregate_members
from starload.warehouse.quality import validate
from starload.warehouse.silver import deduplicate_and_validate, add_derived_columns
from starload.warehouse.star import Star

logger = logging.getLogger(__name__)

IngestMode = Literal["mark", "unseen", "deliveries", "corrections"]
INGEST_MODES = get_args(IngestMode)


class Audit(NamedTuple):
    """The high-water mark, per-layer row counts and fact totals of the stored tables."""

    last_load: str
    landing_rows: int
    bronze_rows: int
    silver_rows: int
    branch_rows: int
    dealer_rows: int
    model_rows: int
    date_rows: int
    fact_rows: int
    fact_revenue: int
    fact_units: int


class Warehouse:
    """All warehouse layers under one root folder. Each step derives its pending work from storage.

    `intake` sets the ingest mode, which determines the landing rows loaded into bronze:

    - "mark": rows above the high-water mark; `recover_late_rows` backfills skipped rows.
    - "unseen": distinct rows not already in bronze, regardless of token.
    - "deliveries": all rows, tracked by delivery so that a delivery can be rolled back.
    - "corrections": all rows, replacing rows from earlier deliveries with the same four IDs.

    With `clean`, silver is cleaned, validated and deduplicated, and invalid rows are quarantined.
    Neither setting can change after the first load.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        silver_schema: str = "silver",
        gold_schema: str = "gold",
        blocks: DateBlocks = DateBlocks(),
        *,
        intake: IngestMode = "mark",
        clean: bool = False,
    ) -> None:
        if intake not in INGEST_MODES or (intake == "corrections" and clean):
            raise ValueError(
                f"The intake is one of {INGEST_MODES}, and corrections are not cleaned"
            )
        self.spark = spark
        self.location = location
        self.intake = intake
        self.clean = clean
        self.landing = Landing(spark, f"{location}/landing")
        self.bronze = (
            CorrectedBronze(spark, f"{location}/bronze", blocks)
            if intake == "corrections"
            else Bronze(spark, f"{location}/bronze")
        )
        ensure_schema(spark, silver_schema, f"{location}/silver")
        self.silver, self.quarantine = (
            batched_table(spark, f"{location}/silver/{name}", f"{silver_schema}.{name}")
            for name in ("sales", "quarantine")
        )
        self.star = Star(spark, f"{location}/gold", gold_schema, blocks)
        # Track the landing versions loaded into bronze and the bronze versions loaded into gold.
        self._taken_in = CompletionMarkers(spark, f"{location}/bronze/_taken_in")
        self._absorbed = CompletionMarkers(spark, f"{location}/gold/_absorbed")
        self._withdrawn = CompletionMarkers(spark, f"{location}/gold/_withdrawn")

    def tables(self) -> list[VersionedTable]:
        """Return every table that a refresh writes."""
        landing = [self.landing.lines, self.landing.refused, self.landing.too_long]
        bronze = [self.bronze.table, self.bronze.mark.table, self.bronze.withdrawn]
        gold = [self.star.namings, *self.star.tables()]
        return [*landing, *bronze, self.silver, self.quarantine, *gold]

    def register(self) -> None:
        """Register the stored silver and gold tables in the session catalog."""
        for table in self.tables():
            table.register()

    def adopt(
        self,
        bronze: DataFrame,
        watermark: DataFrame | None,
        dimensions: DimensionTables,
        facts: DataFrame,
        *,
        up_to_date: bool = False,
    ) -> None:
        """Bootstrap from copies of an existing bronze table, high-water mark and star schema.

        Unless `up_to_date` is set, the next run merges all of bronze into the star schema.
        """
        self._keep_choices()
        run_concurrently(
            self.spark,
            [
                lambda: self.bronze.adopt(bronze, watermark),
                lambda: self.star.adopt(dimensions, facts),
            ],
        )
        if up_to_date:
            self.star.namings.overwrite(aggregate_members(self._refine()))
            self._absorbed.record(self.bronze.table.version())

    def refresh(
        self,
        inbox: str,
        *,
        full: bool = False,
        line_end: str | None = None,
        through: DatabaseTable | None = None,
    ) -> Audit:
        """Load new deliveries from the inbox through every layer and return an audit.

        If `through` specifies a SQL landing table, deliveries are also copied there. Bronze is then
        loaded from that table by high-water mark, including any rows written by other systems.
        """
        deliveries = self.landing.load(inbox, line_end)
        logger.info("Landed the deliveries %s", deliveries)
        landing = self.landing.read()
        landing_version = self.landing.lines.version()
        pending = self.landing.lines.partitions(after_version=self._taken_in.latest())
        if through:
            load_database(through, landing, self.landing.too_long)
            self._take_in(through)
        elif pending:
            self._take_in(landing.filter(col(DELIVERY).isin(*map(int, pending))))
        self._taken_in.record(landing_version)
        self.propagate(full=full)
        return self.audit(landing)

    def refresh_from(self, landing: DataFrame, *, full: bool = False) -> None:
        """Ingest rows from any landing table, then update silver and gold."""
        self._take_in(landing)
        self.propagate(full=full)

    def recover_late_rows(self, through: DatabaseTable | None = None) -> Audit:
        """Backfill late-arriving rows skipped by the high-water mark and return an audit.

        If refreshes use a SQL landing table, pass it as `through` to read the rows from there.
        """
        landing = self.landing.read()
        self.recover_from(through.read(split_by="date_id") if through else landing)
        return self.audit(landing)

    def recover_from(self, landing: DataFrame) -> None:
        """Backfill rows skipped by the high-water mark from any landing table through to gold."""
        self._require("mark")
        self.bronze.recover_late_rows(landing)
        self.propagate()

    def propagate(self, *, full: bool = False) -> None:
        """Load unprocessed bronze batches through silver into gold.

        Only the tokens in those batches are reread. With `full`, silver and the fact table are
        rebuilt from all of bronze instead, which purges stale facts and preserves surrogate keys.
        """
        self._keep_choices()
        bronze_version = self.bronze.table.version()
        processed_version = self._absorbed.latest()
        pending = self.bronze.batches_since(processed_version)
        if full or pending is None or not self.star.fact.table.exists():
            self.star.load(self._refine(), replace_fact=full)
        elif pending:
            logger.info("Carrying %d bronze batches through to the star", len(pending))
            silver = self._refine(pending)
            changed = silver.filter(col(BATCH).isin(pending))
            if self.intake == "corrections":
                is_new = self.bronze.delivered_since(processed_version)
                self.star.load_corrections(
                    filter_to_incoming_dates(changed.filter(is_new), changed), is_new
                )
            else:
                self.star.load_additions(filter_to_incoming_dates(changed, silver))
        else:
            self.register()
        self._absorbed.record(bronze_version)

    def withdraw(self, delivery_no: int) -> None:
        """Roll back a delivery from bronze, silver and gold, as if it had never been loaded.

        Its rows are archived in `bronze.withdrawn`. Rerun a failed rollback to complete it.
        """
        self._require("deliveries")
        self.propagate()
        if delivery_no in self._withdrawn or not (
            batch := self.bronze.withdraw(delivery_no)
        ):
            return
        removed_sales = self.bronze.withdrawn.read().filter(
            col(DELIVERY) == delivery_no
        )
        if self.clean:
            # Rebuild all of silver: a duplicate in any other batch may now replace a removed sale.
            self.star.withdraw(
                add_derived_columns(validate(removed_sales)[0]), self._refine()
            )
        else:
            self.star.withdraw(
                add_derived_columns(removed_sales), self._refine([batch])
            )
        self._absorbed.record(self.bronze.table.version())
        self._withdrawn.record(delivery_no)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact bronze and silver into a few files per sale year. Gold needs no rewrite."""
        self.propagate()
        self.bronze.compact(target_file_bytes, self.silver)
        self._absorbed.record(self.bronze.table.version())

    def audit(self, landing: DataFrame) -> Audit:
        """Count the rows in each layer and sum the fact table's revenue and units."""
        layers = {
            "landing": landing,
            "bronze": self.bronze.read(),
            "silver": self.silver.read(),
        }
        layers |= {
            dimension.name: df for dimension, df in self.star.dimensions().items()
        }
        inputs = {f"{name}_rows": df.select() for name, df in layers.items()}
        inputs["fact_rows"] = self.star.fact.read().select("revenue", "units_sold")
        totals = (
            union_with_label("layer", inputs)
            .groupBy("layer")
            .agg(count("*"), F.sum("revenue"), F.sum("units_sold"))
        )
        metrics = dict.fromkeys(inputs, (0, 0, 0)) | {
            row[0]: row[1:] for row in totals.collect()
        }
        counts = {name: values[0] for name, values in metrics.items()}
        _, revenue, units = (value or 0 for value in metrics["fact_rows"])
        return Audit(
            self.bronze.mark.read(), **counts, fact_revenue=revenue, fact_units=units
        )

    def _take_in(self, landing: DataFrame | DatabaseTable) -> None:
        self._require("mark" if isinstance(landing, DatabaseTable) else self.intake)
        if self.intake == "mark":
            batch = self.bronze.load(landing)
            logger.info(
                "Copied %d rows to bronze; the mark is now %r", batch.rows, batch.high
            )
        elif self.intake == "unseen":
            self.bronze.insert_new_only(landing)
        elif self.intake == "deliveries":
            self.bronze.append_deliveries(landing)
        else:
            self.bronze.apply(landing)

    def _refine(self, batches: list[str] | None = None) -> DataFrame:
        """Rebuild the given silver batches (default: all) from bronze and return all of silver."""
        is_selected = lit(True) if batches is None else col(BATCH).isin(batches)

        def overwrite_batches(table: VersionedTable, df: DataFrame) -> None:
            if batches is None:
                table.overwrite(df)
            else:
                table.overwrite_partitions(df, covering=batches)

        sales = self.bronze.read().filter(is_selected)
        if self.clean:
            existing = (
                None if batches is None else self.silver.read().filter(~is_selected)
            )
            sales, rejected = deduplicate_and_validate(sales, existing)
            overwrite_batches(self.quarantine, rejected)
        overwrite_batches(self.silver, cluster_by_token(add_derived_columns(sales)))
        return self.silver.read()

    def _require(self, intake: IngestMode) -> None:
        if self.intake != intake:
            raise ValueError(f"This takes a warehouse with the intake {intake!r}")
        self._keep_choices()

    def _keep_choices(self) -> None:
        """Persist the load settings on first use, and raise if they differ on a later run."""
        fs = FileSystem(self.spark, self.location)
        path = f"{self.location}/_CHOICES"
        settings = f"intake={self.intake!r}, clean={self.clean}"
        if not fs.glob(path):
            fs.create_text(path, settings)
        elif (stored_settings := fs.read_text(path)) != settings:
            raise ValueError(f"{self.location} is loaded with {stored_settings}")
