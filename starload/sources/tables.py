"""Versioned tables that stage each write in a new folder and then publish it to readers.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses
the table and a merge cannot read the table it replaces. Here, every write goes to a new version
folder, which is committed by adding a marker file:

    dim_branch/table_version=000000001/_PUBLISHED
    dim_branch/table_version=000000002/_PUBLISHED     current version
    dim_branch/table_version=000000003/               failed write; ignored

A table supports one writer at a time. Old versions are never deleted; see `unused_folders`.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from posixpath import basename

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starload.operators.frames import create_local_df
from starload.sources import catalog
from starload.sources.files import FileSystem

_VERSION = "table_version"
_FULL_MARKER = "_PUBLISHED"
_PARTIAL_MARKER = "_PUBLISHED_PARTITIONS"
_MARKERS = {_FULL_MARKER, _PARTIAL_MARKER}
# IDs and names in large tables overflow Parquet's dictionaries, and Snappy compresses text poorly.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}

# Maps each version folder to the names of its entries.
Versions = dict[str, set[str]]


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is not yet visible to readers."""

    folder: str
    schema: StructType
    replaces_table: bool


@dataclass(frozen=True)
class VersionedTable:
    """A table stored at `location` and optionally registered in the catalog as `name`.

    Values of the `partition_by` column must be path-safe: numbers or simple strings.
    """

    spark: SparkSession
    location: str
    name: str | None = None
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether a published version exists in storage, regardless of the catalog."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        schema, folders = self._snapshot()
        return self._scan(schema, folders)

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, registering it first if needed."""
        if not self.spark.catalog.tableExists(self.name):
            self.register()
        return self.spark.table(self.name)

    def folder(self) -> str:
        """Return the current data folder of an unpartitioned table."""
        _, (folder,) = self._snapshot()
        return folder

    def version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return max(map(_parse_version_number, self._live_versions()), default=0)

    def partitions(self, after_version: int = 0) -> dict[str, str]:
        """Map partition values to folders, optionally only those written after `after_version`."""
        live = self._live_versions()
        return self._partitions_of(
            {f: live[f] for f in live if _parse_version_number(f) > after_version}
        )

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders that a retention policy can delete."""
        in_use = self._live_versions().keys()
        latest = max(in_use, default="")
        unused = {folder for folder in self._versions() if folder < latest} - in_use
        if self.partition_by:
            for folder in in_use:
                unused.update(self._partitions_in(folder))
            unused.difference_update(self.partitions().values())
        return sorted(unused)

    def ensure_exists(self, schema: StructType) -> None:
        """Publish an empty table if no version has been published yet."""
        if not self.exists():
            self.publish(StagedWrite(self._next_folder(), schema, replaces_table=True))

    def overwrite(self, df: DataFrame) -> None:
        """Create or replace the entire table."""
        self.publish(self.stage(df))

    def overwrite_partitions(
        self, df: DataFrame, covering: Iterable[str | int] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `covering`."""
        self.publish_partitions(self.stage(df, replaces_table=False), covering)

    def overwrite_partition(self, value: str | int, df: DataFrame) -> None:
        """Overwrite a single partition with `df`. Can be used as an idempotent append."""
        self.publish(self.stage_partition(value, df))

    def stage(self, df: DataFrame, replaces_table: bool = True) -> StagedWrite:
        """Write `df` to a new version folder without publishing it."""
        folder = self._next_folder()
        self._writer(df).save(folder, partitionBy=self.partition_by)
        return StagedWrite(folder, df.schema, replaces_table)

    def stage_partition(self, value: str | int, df: DataFrame) -> StagedWrite:
        """Write a single partition without sorting its rows or publishing it."""
        folder = self._next_folder()
        self._writer(df).save(f"{folder}/{self.partition_by}={value}")
        value_type = "integer" if isinstance(value, int) else "string"
        schema = StructType(list(df.schema)).add(self.partition_by, value_type)
        return StagedWrite(folder, schema, replaces_table=False)

    def extend(self, staged: StagedWrite, df: DataFrame) -> None:
        """Add rows to a draft that is not published yet."""
        writer = self._writer(df.to(staged.schema))
        writer.save(staged.folder, mode="append", partitionBy=self.partition_by)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write so it can be validated before publishing."""
        folders = (
            self._partitions_in(staged.folder) if self.partition_by else [staged.folder]
        )
        return self._scan(staged.schema, folders)

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write, making it visible to readers."""
        marker = _FULL_MARKER if staged.replaces_table else _PARTIAL_MARKER
        self.files.create_text(f"{staged.folder}/{marker}", staged.schema.json())
        self.register()

    def publish_partitions(
        self, staged: StagedWrite, covering: Iterable[str | int]
    ) -> None:
        """Publish the staged partitions and truncate any others in `covering`."""
        for value in set(map(str, covering)) - set(
            map(_parse_partition_value, self._partitions_in(staged.folder))
        ):
            self.files.make_folder(f"{staged.folder}/{self.partition_by}={value}")
        self.publish(staged)

    def register(self) -> None:
        """Sync the catalog with storage. Required in a new session or after a job restart."""
        if not (self.name and (live := self._live_versions())):
            return
        schema, folders = self._snapshot(live)
        if self.partition_by:
            partition_locations = {
                _parse_partition_value(folder): folder for folder in folders
            }
            catalog.set_partition_locations(
                self.spark,
                self.name,
                schema,
                self.location,
                self.partition_by,
                partition_locations,
            )
        else:
            catalog.set_table_location(self.spark, self.name, schema, *folders)

    @cached_property
    def files(self) -> FileSystem:
        """The file system that stores the table."""
        return FileSystem(self.spark, self.location)

    @cached_property
    def _published(self) -> Versions:
        """Cached listings of published folders. They are immutable, so each is listed only once."""
        return {}

    def _versions(self) -> list[str]:
        return self.files.glob(f"{self.location}/{_VERSION}=*")

    def _live_versions(self) -> Versions:
        """Return the latest full overwrite and all versions published since, oldest first."""
        live = []
        for folder in reversed(self._versions()):
            names = self._published.get(folder) or self.files.names(folder)
            if names & _MARKERS:
                self._published[folder] = names
                live.append((folder, names))
            if _FULL_MARKER in names:
                break
        return dict(reversed(live))

    def _snapshot(self, live: Versions | None = None) -> tuple[StructType, list[str]]:
        """Return the schema and data folders of the current snapshot."""
        if not (live := live or self._live_versions()):
            raise FileNotFoundError(f"No table is published at {self.location}")
        latest = max(live)
        (marker,) = live[latest] & _MARKERS
        schema = StructType.fromJson(
            json.loads(self.files.read_text(f"{latest}/{marker}"))
        )
        return schema, (
            list(self._partitions_of(live).values()) if self.partition_by else [latest]
        )

    def _partitions_of(self, versions: Versions) -> dict[str, str]:
        return {
            _parse_partition_value(name): f"{folder}/{name}"
            for folder, names in versions.items()
            for name in sorted(names)
            if name.startswith(f"{self.partition_by}=")
        }

    def _next_folder(self) -> str:
        next_version = max(map(_parse_version_number, self._versions()), default=0) + 1
        return f"{self.location}/{_VERSION}={next_version:09d}"

    def _partitions_in(self, folder: str) -> list[str]:
        return self.files.glob(f"{folder}/{self.partition_by}=*")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {**_WRITE_OPTIONS.get(self.file_format, {}), **self.options}
        return df.write.format(self.file_format).options(**options)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if self.partition_by and self.partition_by not in schema.names:
            raise ValueError(
                f"{self.location} is not partitioned by {self.partition_by}"
            )
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        if not self.partition_by:
            return reader.load(folders)
        return reader.option("basePath", self.location).load(folders).drop(_VERSION)


def _parse_partition_value(folder: str) -> str:
    """Extract the value from a folder name of the form `column=value`."""
    return basename(folder).partition("=")[2]


def _parse_version_number(version_folder: str) -> int:
    return int(_parse_partition_value(version_folder))
