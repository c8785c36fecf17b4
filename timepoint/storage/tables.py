"""Plain Parquet tables with atomic appends and replacements.

Every change atomically publishes a new directory; nothing is overwritten or deleted. For tables
that change every few seconds, see :mod:`timepoint.storage.live`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from timepoint.schemas import column_names
from timepoint.storage import files


@dataclass(frozen=True)
class Table:
    """A table's location and declared schema."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return column_names(self.schema)


class BatchLog(Table):
    """An append-only, multi-writer table with one ``delivery=<id>`` directory per batch.

    Files are never compacted, so a stream can read each one exactly once.
    """

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append rows unless the batch is already committed; return whether they were added."""
        if files.exists(self.spark, self.folder_of(batch_id)):
            return False
        files.publish_folder(df.select(self.columns), self.path, f"delivery={batch_id}")
        return True

    def folder_of(self, batch_id: str) -> str:
        """Return the directory for a batch."""
        return f"{self.path}/delivery={batch_id}"

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return files.read_folders(self.spark, self.schema, paths).select(self.columns)


@dataclass(frozen=True)
class VersionedTable(Table):
    """A table replaced by numbered versions, laid out as ``edition=<n>/<partition>=<value>``."""

    partition: str

    def editions(self) -> list[str]:
        """List the directories of all versions, oldest first."""
        return [
            f"{self.path}/{name}"
            for name in files.list_dir(self.spark, self.path, "edition=")
        ]

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        latest_version = max(
            (int(version_dir.rpartition("=")[2]) for version_dir in self.editions()),
            default=0,
        )
        name = f"edition={latest_version + 1:09d}"
        files.publish_folder(df.select(self.columns), self.path, name, [self.partition])

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._read(self.editions()[-1:])

    def read_newest_partitions(self) -> DataFrame:
        """Read every partition ever written, each from the latest version that contains it."""
        latest_paths = {
            name: f"{version_dir}/{name}"
            for version_dir in self.editions()
            for name in files.list_dir(self.spark, version_dir, f"{self.partition}=")
        }
        return self._read(list(latest_paths.values()))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return files.read_folders(self.spark, self.schema, paths, self.path).select(
            self.columns
        )
