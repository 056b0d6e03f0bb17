"""Versioned storage for tables and sets of tables, so readers never see partial writes."""

from collections.abc import Callable, Sequence
from json import loads

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.sources import folders
from loanloom.sources.scratch import materialize_parquet

_MARKER = "_COMPLETE"


class VersionStore:
    """Numbered version folders, each committed by writing a marker file.

    An interrupted job leaves an uncommitted folder, which readers ignore. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._own = folders.ManagedFolders(spark)
        self._begun: set[int] = set()

    def path(self, version: int) -> str:
        """Return the folder path of a version."""
        return f"{self.folder}/{version:010d}"

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in folders.list_subfolders(self.spark, self.folder)
            if name.isdigit()
        ]

    def is_finished(self, version: int) -> bool:
        """Return whether the version is committed and safe to read."""
        return folders.exists(self.spark, f"{self.path(version)}/{_MARKER}")

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list(filter(self.is_finished, self._numbers()))

    def newest(self) -> int | None:
        """Return the latest committed version, if any, without checking older versions."""
        return next(filter(self.is_finished, reversed(self._numbers())), None)

    def unused(self) -> int:
        """Return the next version number after all existing versions, committed or not."""
        return max(self._numbers(), default=0) + 1

    def begin(self, version: int) -> str:
        """Create a version's folder and return its path."""
        self._begun.add(version)
        return self._own.make(self.path(version))

    def finish(self, version: int, metadata: str = "") -> None:
        """Commit the version atomically, storing `metadata` in its marker file."""
        folders.write_note(self.spark, f"{self.path(version)}/{_MARKER}", metadata)

    def note(self, version: int) -> str:
        """Return the metadata stored when the version was committed."""
        return folders.read_text_file(self.spark, f"{self.path(version)}/{_MARKER}")

    def discard(self, version: int) -> None:
        """Delete a version if this instance created it. Versions from earlier runs are kept."""
        self._begun.discard(version)
        self._own.remove(self.path(version))

    def expire(self, before: int) -> None:
        """Delete this instance's versions that are older than `before`."""
        for version in [version for version in self._begun if version < before]:
            self.discard(version)


class VersionedTable(VersionStore):
    """Stores one Parquet table per version. The next run overwrites an uncommitted version."""

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read one or more committed versions."""
        schema = StructType.fromJson(loads(self.note(versions[-1])))
        return self.spark.read.schema(schema).parquet(*map(self.path, versions))

    def latest(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        latest_version = self.newest()
        return None if latest_version is None else self.read([latest_version])

    def write(
        self,
        version: int,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write the rows as the given version and read them back.

        Committed versions are never rewritten, so replays are idempotent.
        `check` validates the written rows before they are visible and raises to abort the commit.
        """
        if self.is_finished(version):
            return self.read([version])
        written_df = materialize_parquet(rows, self.begin(version))
        if check is not None:
            check(written_df)
        self.finish(version, written_df.schema.json())
        return written_df

    def publish(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Write and commit the rows as the next version."""
        return self.write((self.newest() or 0) + 1, rows, check)
