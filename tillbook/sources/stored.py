"""Parquet tables with atomic commits.

A plain overwrite deletes a table before its replacement exists. Here each write goes to a new
directory and then commits a JSON manifest listing the directories that make up the table. A failed
or cancelled job leaves the previous version intact, and writes never delete data.
"""

from collections.abc import Callable, Collection
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import MissingInputError
from tillbook.session import run_concurrently
from tillbook.sources.files import PARQUET_CODEC, VersionedDocument, Folder
from tillbook.sources.scratch import new_scratch_path

Partitions = Collection[int | None]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A single-writer table, optionally partitioned by an integer column.

    `notes` is metadata committed atomically with the data. Jobs use it to track which batch has
    already been written.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._commits = VersionedDocument(spark, self._folder.join("_commits"))

    def exists(self) -> bool:
        return self._commits.exists()

    def notes(self) -> dict:
        return self._current()["notes"] if self.exists() else {}

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions, unaffected by later writes."""
        commit = self._current()
        folders = commit["folders"]
        if partitions is not None:
            folders = self._folders_of(partitions, folders)
        return self._scan(StructType.fromJson(commit["schema"]), folders)

    def create_if_missing(self, schema: StructType) -> None:
        if not self.exists():
            self._commit(schema, [], None)

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written data. `check` can raise to abort the commit."""
        folders = self._write(df)
        written_df = self._scan(df.schema, folders)
        if check:
            check(written_df)
        self._commit(df.schema, folders, notes)
        return written_df

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, notes: dict | None = None
    ) -> None:
        """Overwrite `partitions` with `df`. A listed partition with no new rows becomes empty."""
        existing = self._current()["folders"] if self.exists() else []
        retained = sorted(set(existing) - set(self._folders_of(partitions, existing)))
        self._commit(df.schema, retained + self._write(df), notes)

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        self.replace_partitions(df, (), notes)

    def note(self, notes: dict) -> None:
        """Replace the commit metadata without changing the data."""
        self._commits.write({**self._current(), "notes": notes})

    def unused_paths(self) -> list[str]:
        """List the data directories that the current commit does not reference.

        They come from superseded, failed or in-progress writes. A retention job may expire the
        old ones.
        """
        referenced = set(self._current()["folders"])
        write_dirs = [
            name for name in self._folder.children() if name.startswith("write=")
        ]
        folders = [
            folder
            for name in write_dirs
            for folder in self._partitions_in(name) or [name]
        ]
        return [
            self._folder.join(folder) for folder in folders if folder not in referenced
        ]

    def _current(self) -> dict:
        if not self.exists():
            raise MissingInputError(f"no table is stored at {self._folder.path}")
        return self._commits.read()

    def _commit(
        self, schema: StructType, folders: list[str], notes: dict | None
    ) -> None:
        commit = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": notes or {},
        }
        self._commits.write(commit)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        path = self._folder.join(write_dir)
        df.write.parquet(path, partitionBy=self.partition_by, compression=PARQUET_CODEC)
        return self._partitions_in(write_dir) if self.partition_by else [write_dir]

    def _partitions_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.children(write_dir)
            if "=" in name
        ]

    def _folders_of(self, partitions: Partitions, folders: list[str]) -> list[str]:
        values = {
            _NULL_PARTITION_VALUE if value is None else str(value)
            for value in partitions
        }
        return [folder for folder in folders if folder.rpartition("=")[2] in values]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*map(self._folder.join, folders)).select(*schema.names)


class Store:
    """A job's output directory. Defaults to a scratch path that is deleted on application exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")

    def join(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.join(name), partition_by)

    def tables(self, folder: str) -> dict[str, StoredTable]:
        """Return the tables stored in a subdirectory, keyed by name."""
        names = Folder(self.spark, self.path).children(folder)
        candidates = {name: self.table(f"{folder}/{name}") for name in names}
        return {name: table for name, table in candidates.items() if table.exists()}

    def document(self, name: str) -> VersionedDocument:
        return VersionedDocument(self.spark, self.join(name))

    def replace_all(self, folder: str, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several tables in a subdirectory concurrently and return the written data."""
        writes = (
            partial(self.table(f"{folder}/{name}").replace, df)
            for name, df in tables.items()
        )
        return run_concurrently(self.spark, *writes)

    def report(self, **reports: DataFrame) -> None:
        """Write each DataFrame to the table `reports/<name>`, replacing its contents."""
        self.replace_all("reports", **reports)
