"""Versioned Parquet tables with atomic multi-table commits."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill import folders, schemas
from reelmill.operators.stacking import create_small_dataframe

# A snapshot's files remain available to its readers for this many subsequent versions.
MAX_RETAINED_VERSIONS = 100


class TableSet:
    """Named Parquet tables with explicit schemas under one folder. Supports one writer at a time.

    Each write creates a new Parquet folder, called a *part*, and a versioned JSON manifest lists the parts of each
    table. Readers use the latest manifest. A job that fails before committing its manifest leaves the tables
    unchanged and is safe to rerun. ``notes`` holds job progress metadata and is committed with the manifest.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, StructType]
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = dict(tables)
        # Track the parts written by this instance and the last version that may reference each one.
        self._written: dict[str, DataFrame] = {}
        self._needed_until: dict[str, int] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest, discarding uncommitted changes."""
        path = folders.find_last_file(self.spark, f"{self.folder}/_published", "*.json")
        manifest = json.loads(folders.read_file(self.spark, path)) if path else {}
        self.version: int = manifest.get("version", 0)
        self.parts: dict[str, list[str]] = {
            name: [] for name in self.schemas
        } | manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Atomically commit the changes made in the block on exit, or roll them back on failure."""
        try:
            yield
            manifest = {
                "version": self.version + 1,
                "tables": self.parts,
                "notes": self.notes,
            }
            folders.create_file_atomically(
                self.spark,
                self._list_path(self.version + 1),
                json.dumps(manifest, indent=1).encode(),
            )
            self.version += 1
            self._needed_until |= dict.fromkeys(
                self._needed_until.keys() & self._listed(), self.version
            )
        except BaseException:
            self.refresh()
            raise

    def read(self, name: str, parts: slice = slice(None)) -> DataFrame:
        """Read a snapshot of the table, or of a slice of its parts. Later changes do not affect the result."""
        schema = self.schemas[name]
        paths = [f"{self.folder}/{part}" for part in self.parts[name][parts]]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def recreate(self, *names: str) -> None:
        """Reset the given tables to empty, keeping their declared schemas."""
        for name in names:
            self.parts[name] = []

    def append(
        self, name: str, rows: DataFrame, also: tuple[str, ...] = ()
    ) -> DataFrame:
        """Append rows, matching columns by name, and return a DataFrame backed by the written files.

        ``also`` lists extra columns to write beyond the table schema. They are visible only in the returned DataFrame.
        """
        typed_df = rows.select(
            *(F.col(f.name).cast(f.dataType) for f in self.schemas[name]), *also
        )
        written_df, subfolder = folders.write_fresh(typed_df, f"{self.folder}/{name}")
        part = f"{name}/{subfolder}"
        self.parts[name].append(part)
        self._written[part], self._needed_until[part] = written_df, self.version
        return written_df

    def replace(
        self, name: str, rows: DataFrame, also: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.recreate(name)
        return self.append(name, rows, also)

    def compact(self, name: str, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact a table's latest parts into one, stopping at an older part larger than all later parts combined."""
        parts = self.parts[name]
        sizes = [
            folders.get_folder_size(self.spark, f"{self.folder}/{part}")
            for part in parts
        ]
        start = max(len(parts) - 2, 0)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        recent_df = self.read(name, slice(start, None))
        del parts[start:]
        self.append(name, merge_fn(recent_df))

    def reclaim(self, keep_versions: int = MAX_RETAINED_VERSIONS) -> None:
        """Delete parts written by this instance that none of the latest ``keep_versions`` manifests references.

        Nothing else is deleted, including parts from earlier runs; use ``superseded`` to list those.
        """
        if keep_versions < 1:
            raise ValueError("the newest version has to be kept")
        for part in self._needed_until.keys() - self._listed():
            if self._needed_until[part] <= self.version - keep_versions:
                folders.release_materialized(self._written.pop(part))
                del self._needed_until[part]

    def superseded(self, keep_versions: int = MAX_RETAINED_VERSIONS) -> list[str]:
        """Return the paths of committed parts that none of the latest ``keep_versions`` manifests references."""
        older_parts = set()
        retained_parts = self._listed()
        for version in range(1, self.version + 1):
            tables = json.loads(
                folders.read_file(self.spark, self._list_path(version))
            )["tables"]
            (
                retained_parts
                if version > self.version - keep_versions
                else older_parts
            ).update(*tables.values())
        paths = (
            f"{self.folder}/{part}" for part in sorted(older_parts - retained_parts)
        )
        return [path for path in paths if folders.exists(self.spark, path)]

    def _listed(self) -> set[str]:
        return set().union(*self.parts.values())

    def _list_path(self, version: int) -> str:
        return f"{self.folder}/_published/{version:010d}.json"


def open_catalog(spark: SparkSession, folder: str) -> TableSet:
    """Open the ``movies`` and ``episodes`` tables under a folder. Both are empty if nothing has been loaded."""
    return TableSet(
        spark, folder, {"movies": schemas.MOVIES, "episodes": schemas.EPISODES}
    )
