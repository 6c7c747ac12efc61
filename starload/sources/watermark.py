"""Watermarks and completion markers that track the progress of batch loads."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from starload.operators.frames import create_local_df
from starload.sources.files import FileSystem
from starload.sources.tables import VersionedTable

_SCHEMA = StructType().add("last_load", "string")


def get_max_watermark(state_df: DataFrame, seed: str) -> str:
    """Return the maximum `last_load` in a state table, or `seed` if there is none."""
    max_row = state_df.orderBy(desc("last_load")).first()
    return seed if max_row is None or max_row.last_load is None else max_row.last_load


@dataclass(frozen=True)
class HighWaterMark:
    """A monotonically increasing string watermark, stored as `last_load` in a state table."""

    table: VersionedTable
    seed: str
    # Caches the watermark of each table version read or written here, to avoid extra Spark jobs.
    _of_version: dict[int, str] = field(default_factory=dict, init=False, compare=False)

    def read(self) -> str:
        """Return the stored watermark or the seed, creating the state table if it is missing."""
        if not (version := self.table.version()):
            return self._store(self.seed)
        if version not in self._of_version:
            self._of_version[version] = get_max_watermark(self.table.read(), self.seed)
        return self._of_version[version]

    def advance(self, value: str) -> None:
        """Update the watermark if `value` is greater than the current one."""
        if value > self.read():
            self._store(value)

    def _store(self, value: str) -> str:
        self.table.overwrite(create_local_df(self.table.spark, [(value,)], _SCHEMA))
        self._of_version[self.table.version()] = value
        return value


class CompletionMarkers:
    """Tracks completed steps by number, using one empty marker file per step in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark, folder)
        self._folder = folder

    def __contains__(self, number: int) -> bool:
        return bool(self._files.glob(f"{self._folder}/{number}"))

    def latest(self) -> int:
        """Return the highest completed step number, or 0 if there is none."""
        return max(
            map(int, filter(str.isdecimal, self._files.names(self._folder))), default=0
        )

    def record(self, number: int) -> None:
        """Mark a step as completed."""
        if number not in self:
            self._files.create_text(f"{self._folder}/{number}", "")
