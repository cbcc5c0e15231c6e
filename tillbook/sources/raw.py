"""The raw layer: a directory of `<name>.parquet` datasets or stored tables from CSV loads."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import MissingInputError
from tillbook.session import apply_runtime_defaults, run_concurrently
from tillbook.sources.files import Folder, unglobbed
from tillbook.sources.schemas import RAW_TABLES, SCHEMAS, require_columns
from tillbook.sources.stored import StoredTable


class RawLayer(Mapping[str, DataFrame]):
    """Reads raw tables by name, with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_runtime_defaults(spark)
        self.spark = spark
        self._folder = Folder(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            schema = SCHEMAS[table].struct
            if self._is_plain(table):
                df = self.spark.read.schema(schema).parquet(self._plain_path(table))
            else:
                df = self._stored(table).select(*schema.names)
            self._opened[table] = df
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def files(self, table: str) -> dict[str, str]:
        """Return a table's file paths, each keyed by a fingerprint that changes on rewrite."""
        paths = [unglobbed(unquote(uri)) for uri in self[table].inputFiles()]
        files_df = self.spark.read.format("binaryFile").load(paths)
        fingerprint_expr = "hex(xxhash64(path, length, modificationTime))"
        return dict(files_df.selectExpr(fingerprint_expr, "path").collect())

    def read_files(self, table: str, paths: Iterable[str]) -> DataFrame:
        """Read a subset of a table's `files` without opening any others."""
        return self.spark.read.schema(SCHEMAS[table].struct).parquet(
            *map(unglobbed, paths)
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's Parquet files as a stream that picks up new files as they arrive."""
        if not self._is_plain(table):
            raise MissingInputError(
                f"a stream needs Parquet files at {self._plain_path(table)}"
            )
        reader = self.spark.readStream.schema(SCHEMAS[table].struct)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a directory or a single file.
        return reader.parquet(self._folder.join(f"{{{table}.parquet}}"))

    def check(self) -> None:
        """Validate that all raw tables and their required columns exist.

        Reading with a declared schema would otherwise silently fill missing columns with nulls.
        """
        run_concurrently(
            self.spark, *(partial(self._check, table) for table in RAW_TABLES)
        )

    def _check(self, table: str) -> None:
        if self._is_plain(table):
            df = self.spark.read.parquet(self._plain_path(table))
        else:
            df = self._stored(table)
        require_columns(df, SCHEMAS[table].columns, f"raw table {table}")

    def _is_plain(self, table: str) -> bool:
        return self._folder.exists(f"{table}.parquet")

    def _plain_path(self, table: str) -> str:
        return self._folder.join(f"{table}.parquet")

    def _stored(self, table: str) -> DataFrame:
        stored_table = StoredTable(self.spark, self._folder.join(table))
        if not stored_table.exists():
            raise MissingInputError(
                f"raw table {table} is missing from {self._folder.path}"
            )
        return stored_table.read()
