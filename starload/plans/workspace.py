"""Isolated storage for the tables of a single run."""

from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from starload.scratch import new_scratch_folder
from starload.sources.csv_files import write_lines
from starload.sources.files import FileSystem
from starload.sources.tables import VersionedTable
from starload.warehouse.bronze import Bronze
from starload.warehouse.history import Scd2Star
from starload.warehouse.landing import FILE_KEYS, delivery_folders
from starload.warehouse.layout import DELIVERY, DateBlocks
from starload.warehouse.refresh import IngestMode, Warehouse
from starload.warehouse.star import Star


class Workspace:
    """A unique directory in shared scratch space, with an inbox for incoming deliveries."""

    def __init__(self, spark: SparkSession, blocks: DateBlocks = DateBlocks()) -> None:
        self.spark = spark
        self.blocks = blocks
        self.location = new_scratch_folder(spark, "run")
        self.inbox = self.path("inbox")
        self._outbox = self.path("outbox")
        self._files = FileSystem(spark, self.location)

    @classmethod
    def fitting(cls, sales_df: DataFrame) -> "Workspace":
        """Create a workspace whose partition granularity suits the size of `sales_df`."""
        return cls(sales_df.sparkSession, DateBlocks.fitting(sales_df))

    def path(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return f"{self.location}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        """Return a path-based table in the workspace."""
        return VersionedTable(self.spark, self.path(name), partition_by=partition_by)

    def bronze(self) -> Bronze:
        """Return the bronze layer."""
        return Bronze(self.spark, self.path("bronze"))

    def star(self) -> Star:
        """Return the gold layer."""
        return Star(self.spark, self.path("gold"), self._schema("gold"), self.blocks)

    def history_star(self) -> Scd2Star:
        """Return the gold layer with an SCD Type 2 dealer dimension."""
        return Scd2Star(
            self.spark, self.path("gold"), self._schema("gold"), self.blocks
        )

    def warehouse(self, intake: IngestMode = "mark", clean: bool = False) -> Warehouse:
        """Return the warehouse with all of its layers."""
        schemas = self._schema("silver"), self._schema("gold")
        return Warehouse(
            self.spark, self.location, *schemas, self.blocks, intake=intake, clean=clean
        )

    def pack_csv(self, lines_df: DataFrame) -> list[int]:
        """Stage raw lines as CSV files and return the staged delivery numbers."""
        write_lines(lines_df, FILE_KEYS, self._outbox)
        return list(delivery_folders(self.spark, self._outbox))

    def pack_parquet(self, landing_df: DataFrame) -> list[int]:
        """Stage landing rows as Parquet files and return the staged delivery numbers."""
        landing_df.write.partitionBy(DELIVERY).parquet(self._outbox)
        return list(delivery_folders(self.spark, self._outbox))

    def deliver(self, *deliveries: int) -> None:
        """Atomically move each of the given staged deliveries into the inbox."""
        self._files.make_folder(self.inbox)
        for delivery in deliveries:
            partition_dir = f"{DELIVERY}={delivery}"
            self._files.move(
                f"{self._outbox}/{partition_dir}", f"{self.inbox}/{partition_dir}"
            )

    def _schema(self, layer: str) -> str:
        return f"{layer}_{basename(self.location)}"
