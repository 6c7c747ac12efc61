"""Landing layer: parse delivered CSV files into typed rows in Parquet or a SQL database."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from starload.functions.text import extract_partition_value
from starload.model import CSV_HEADERS, LANDING_SCHEMA, SALE_SCHEMA, MAX_TEXT_LENGTHS
from starload.operators.frames import cached, create_local_df
from starload.operators.records import audit_headers, get_first_lines, parse_records
from starload.sources import csv_files
from starload.sources.database import Database, DatabaseTable
from starload.sources.files import FileSystem
from starload.sources.tables import VersionedTable
from starload.warehouse.layout import DELIVERY, delivery_numbers
from starload.warehouse.quality import is_too_long

# Columns that identify a file in a table of raw lines.
FILE_KEYS = (DELIVERY, "file_id")

PARSED_SALE_SCHEMA = StructType(list(SALE_SCHEMA)).add("source_file", "string")
REFUSED_LINE_SCHEMA = (
    StructType()
    .add("source_file", "string")
    .add("line_no", "long")
    .add("line_text", "string")
    .add("reason", "string")
)

# Manifest stored with each loaded delivery, listing its source files.
_RECEIPT = "_RECEIPT"
# Parquet v2 delta-encodes the sequential line numbers, so they take almost no space.
_DELTA_ENCODED = {"parquet.writer.version": "v2"}


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate the header of each file in `lines` against the landing schema."""
    headers = get_first_lines(lines, FILE_KEYS, "line_no")
    return audit_headers(headers, FILE_KEYS, list(CSV_HEADERS.values()))


def parse_delivered_records(
    lines: DataFrame,
    schema: StructType = SALE_SCHEMA,
    header_by_column: Mapping[str, str] = CSV_HEADERS,
) -> DataFrame:
    """Parse the raw lines that follow each file's header using `parse_records`."""
    headers = get_first_lines(lines, FILE_KEYS, "line_no")
    records = parse_records(lines, headers, FILE_KEYS, schema, header_by_column)
    return records.filter("line_no > header_position")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, source location and rejection reason."""
    rejected = parse_delivered_records(lines).filter("reason <> 'blank'")
    return rejected.select(*FILE_KEYS, "line_no", "line_text", "reason")


@contextmanager
def parsed_batch(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse and cache a bounded batch from `read_lines`, yielding its sales and rejected lines."""
    with cached(_parse_sale_lines(lines)) as parsed:
        yield parsed.filter("reason IS NULL").select(
            PARSED_SALE_SCHEMA.names
        ), _select_rejected(parsed)


def _parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into sales with their source location; rejects have raw text and a `reason`."""
    headers = csv_files.read_headers(lines, CSV_HEADERS["units_sold"])
    ordered = csv_files.with_read_order(lines)
    records = parse_records(ordered, headers, ["source_file"], SALE_SCHEMA, CSV_HEADERS)
    rejected_text = when(isnotnull("reason"), col("line_text"))
    return records.withColumn("line_text", rejected_text).drop("header_position")


def _select_rejected(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    rejected = csv_files.with_line_numbers(parsed.filter("reason <> 'blank'"), parsed)
    return rejected.filter("line_no > 1").select(
        *REFUSED_LINE_SCHEMA.names, *extra_columns
    )


def delivery_folders(spark: SparkSession, inbox: str) -> dict[int, str]:
    """The folders named `delivery_no=N` in an inbox by their number, oldest first."""
    folders = FileSystem(spark, inbox).glob(f"{inbox}/{DELIVERY}=*")
    return dict(sorted((int(folder.rpartition("=")[2]), folder) for folder in folders))


class Landing:
    """Parsed lines, rejected lines and sales over SQL length limits, partitioned by delivery."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.lines = VersionedTable(
            spark, f"{location}/sales", partition_by=DELIVERY, options=_DELTA_ENCODED
        )
        self.refused = VersionedTable(
            spark, f"{location}/refused", partition_by=DELIVERY
        )
        self.too_long = VersionedTable(
            spark, f"{location}/too_long", partition_by=DELIVERY
        )

    def read(self) -> DataFrame:
        """Return the landed sales with their delivery numbers; empty before the first load."""
        if self.lines.exists():
            return (
                self.lines.read().filter("reason IS NULL").select(LANDING_SCHEMA.names)
            )
        return create_local_df(self.spark, [], LANDING_SCHEMA)

    def load(self, inbox: str, line_end: str | None = None) -> list[int]:
        """Load new or changed deliveries from the inbox and return their numbers.

        A delivery is loaded in full, and reloaded if a file is added or corrected. Loaded files may
        be deleted from the inbox, but a delivery with deleted files cannot accept new ones.
        """
        folders = delivery_folders(self.spark, inbox)
        loaded_partitions = self.lines.partitions()
        pending = {
            delivery_no: manifest
            for delivery_no, manifest in self._receipts(inbox, folders).items()
            if self._is_waiting(
                delivery_no, manifest, loaded_partitions.get(str(delivery_no))
            )
        }
        if not pending:
            return []
        lines = csv_files.read_lines(
            self.spark.read, [folders[n] for n in pending], line_end
        )
        delivery_column = extract_partition_value("source_file", DELIVERY).cast("int")
        parsed = _parse_sale_lines(lines).withColumn(DELIVERY, delivery_column)
        staged = self.lines.stage(parsed, replaces_table=False)
        rejected = _select_rejected(self.lines.read_draft(staged), DELIVERY)
        self.refused.overwrite_partitions(rejected, covering=pending)
        for delivery_no, manifest in pending.items():
            path = f"{staged.folder}/{DELIVERY}={delivery_no}/{_RECEIPT}"
            self.lines.files.create_text(path, json.dumps(manifest))
        # Publish the lines last, because doing so marks the delivery as loaded.
        self.lines.publish(staged)
        return list(pending)

    def _receipts(self, inbox: str, folders: Mapping[int, str]) -> dict[int, dict]:
        """Build a manifest of `files` and total `bytes` for each delivery that contains files."""
        files_by_delivery = defaultdict(list)
        fs = FileSystem(self.spark, inbox)
        for path in csv_files.read_lines(
            self.spark.read, list(folders.values())
        ).inputFiles():
            delivery_no, _, file_name = path.rpartition(f"/{DELIVERY}=")[2].partition(
                "/"
            )
            files_by_delivery[int(delivery_no)].append(file_name)
        return {
            delivery_no: {
                "files": sorted(file_names),
                "bytes": fs.size(folders[delivery_no]),
            }
            for delivery_no, file_names in sorted(files_by_delivery.items())
        }

    def _is_waiting(
        self, delivery_no: int, manifest: dict, partition_path: str | None
    ) -> bool:
        if partition_path is None:
            return True
        stored_manifest = json.loads(
            self.lines.files.read_text(f"{partition_path}/{_RECEIPT}")
        )
        loaded_files = set(stored_manifest["files"])
        current_files = set(manifest["files"])
        if loaded_files - current_files and current_files - loaded_files:
            raise ValueError(
                f"Delivery {delivery_no} is landed and partly cleared; "
                f"send {sorted(current_files - loaded_files)} as a new delivery"
            )
        return loaded_files <= current_files and manifest != stored_manifest


def landing_table(database: Database, name: str) -> DatabaseTable:
    """Return the SQL landing table with its declared column types and lengths."""
    return DatabaseTable(database, name, LANDING_SCHEMA, MAX_TEXT_LENGTHS)


def load_database(
    table: DatabaseTable, landing: DataFrame, quarantine: VersionedTable
) -> None:
    """Append the deliveries that are not yet in the database table.

    Strings are never truncated. Rows that exceed the declared lengths go to `quarantine`, which is
    partitioned by delivery.
    """
    table.create()
    loaded_deliveries = delivery_numbers(table.distinct_values(DELIVERY))
    pending = landing.filter(~col(DELIVERY).isin(loaded_deliveries))
    quarantine.overwrite_partitions(pending.filter(is_too_long()))
    table.append(pending.filter(~is_too_long()))
