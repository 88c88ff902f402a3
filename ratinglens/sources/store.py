"""Output directories with atomic commits, safe against interrupted or retried runs.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker exists::

    000001/titles/...   _commits/000001.snapshot       supersedes all earlier commits
    000002/titles/...   _commits/000002.batch-monday   appends to the snapshot
    000003/titles/...                                  no marker: the run was interrupted

Nothing is renamed, overwritten or deleted, so this is safe on object stores, and readers always
see a complete, consistent output. Each directory supports only one writer at a time.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratinglens.sources import filesystem

_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class Commit:
    """An in-progress write whose tables become visible atomically."""

    store: "Store"
    number: int

    def path(self, table: str) -> str:
        """Return a table's path within this commit, for writing it in a custom format."""
        return f"{self.store.folder(self.number)}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.parquet(self.path(table))
        self.store.schemas[table] = df.schema
        return self.store.spark.read.schema(df.schema).parquet(
            filesystem.escape_glob(self.path(table))
        )

    def write_all(self, **tables: DataFrame) -> None:
        """Write each DataFrame as a Parquet table named after its keyword."""
        for table, df in tables.items():
            self.write(table, df)


class Store:
    """A directory of named tables that are updated only through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = f"{self.path}/_commits"
        self.schemas: dict[str, StructType] = {}

    def snapshot(self) -> AbstractContextManager[Commit]:
        """Begin a commit that replaces the store's contents."""
        return self._commit(_SNAPSHOT, self._markers())

    def batch(self, label: str | int) -> AbstractContextManager[Commit]:
        """Begin a commit that appends to the store. Each label can be committed only once."""
        markers = self._markers()
        if _batch_marker(label) in markers.values():
            raise FileExistsError(f"{self.path} already holds the batch {label}.")
        return self._commit(_batch_marker(label), markers)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the store's contents with a single table and read it back."""
        with self.snapshot() as commit:
            return commit.write(table, df)

    def append(self, label: str | int, **tables: DataFrame) -> None:
        """Append rows to the named tables in one commit, unless the batch is already committed."""
        markers = self._markers()
        if _batch_marker(label) not in markers.values():
            with self._commit(_batch_marker(label), markers) as commit:
                commit.write_all(**tables)

    def has_batch(self, label: str | int) -> bool:
        """Return whether a batch with this label was ever committed."""
        return _batch_marker(label) in self._markers().values()

    def current(self) -> list[int]:
        """Return the active commit numbers: the latest snapshot and all subsequent batches."""
        markers = self._markers()
        latest_snapshot = max(
            (number for number, marker in markers.items() if marker == _SNAPSHOT),
            default=0,
        )
        return sorted(number for number in markers if number >= latest_snapshot)

    def locations(self, table: str, commits: list[int] | None = None) -> list[str]:
        """Return a table's directories in the given commits, defaulting to the active commits."""
        commits = self.current() if commits is None else commits
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no complete output.")
        return [
            filesystem.escape_glob(Commit(self, number).path(table))
            for number in commits
        ]

    def read(self, table: str, commits: list[int] | None = None) -> DataFrame:
        """Read a Parquet table from the given or active commits. Later commits do not affect the result."""
        reader = (
            self.spark.read.schema(self.schemas[table])
            if table in self.schemas
            else self.spark.read
        )
        df = reader.parquet(*self.locations(table, commits))
        self.schemas[table] = df.schema
        return df

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Read several tables from the same commits, so they stay consistent despite concurrent writes."""
        commits = self.current()
        return [self.read(table, commits) for table in tables]

    def superseded(self) -> list[str]:
        """Return the directories older than the active commits, which a retention job may delete."""
        first_active = min(self.current(), default=0)
        names = filesystem.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.isdigit() and int(name) < first_active
        ]

    def folder(self, number: int) -> str:
        """Return the directory for a commit number."""
        return f"{self.path}/{number:06d}"

    @contextmanager
    def _commit(self, marker: str, markers: dict[int, str]) -> Iterator[Commit]:
        number = max(markers, default=0) + 1
        while filesystem.exists(self.spark, self.folder(number)):
            number += 1
        filesystem.make_folder(self.spark, self.folder(number))
        yield Commit(self, number)
        filesystem.create_marker(self.spark, f"{self._log}/{number:06d}.{marker}")

    def _markers(self) -> dict[int, str]:
        names = filesystem.list_names(self.spark, self._log, "[0-9]*.*")
        return {
            int(number): marker
            for number, marker in (name.split(".", 1) for name in names)
        }


def _batch_marker(label: str | int) -> str:
    return "batch-" + quote(str(label), safe="")
