"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.definitions import build_definition_sql
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.stored import StoredTable

LOADED_AT = datetime(2024, 1, 1, 3, tzinfo=UTC)


def make_calendar_rows(
    start_date=date(2023, 1, 29), end_date=date(2026, 1, 31)
) -> list[dict]:
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        {
            "date_id": int(day.strftime("%Y%m%d")),
            "calendar_date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": day.strftime("%B"),
            "week_of_year": day.isocalendar().week,
            "day_of_week": day.isoweekday(),
            "day_name": day.strftime("%A"),
            "is_weekend": day.isoweekday() >= 6,
            "is_holiday_season": day.month >= 11,
        }
        for day in days
    ]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build a raw table with default keys and load metadata. Other omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table].struct)
    records = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        key = row_number if table == "landing_csv" else f"K{row_number:05d}"
        record = {
            SCHEMAS[table].key: key,
            "created_at": LOADED_AT,
            "received_at": LOADED_AT,
        }
        record |= {"file_name": "landed.csv", **row}
        records.append({f.name: _coerce(record.get(f.name), f.type) for f in schema})
    return pa.Table.from_pylist(records, schema)


def _coerce(value, arrow_type):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def append_parquet_file(data_dir, table: str, rows: list[dict] | pa.Table) -> None:
    """Atomically add a Parquet file to a raw table, so streams never read a partial file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_raw(data_dir, **tables) -> str:
    """Write a raw layer. Omitted tables are empty, except the calendar, which gets default rows."""
    for table in SCHEMAS:
        default_rows = make_calendar_rows() if table == "dim_calendar" else []
        append_parquet_file(data_dir, table, tables.get(table, default_rows))
    return str(data_dir)


def read_raw(data_dir, table: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table}.parquet")


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final AQE plan once `df` is collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle bytes it writes."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def get_compression_codecs(df: DataFrame) -> set[str]:
    """Return the compression codecs of the DataFrame's non-empty Parquet input files."""
    footers = [pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def run_jobs_concurrently(
    spark: SparkSession, jobs: dict, data_dir: str
) -> dict[str, Future]:
    """Run jobs in a thread pool. Return futures so errors surface in the test that reads them."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in jobs.items()
        }


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_after_commit(table: str):
    """Stop a job right after it has committed to the stored table whose path ends in `table`."""
    original_commit = StoredTable._commit

    def commit_and_stop(self, *args):
        original_commit(self, *args)
        if self._folder.path.endswith(table):
            raise Stopped(table)

    with patch.object(StoredTable, "_commit", commit_and_stop):
        yield


def index_by_key(rows: DataFrame | list[dict], *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    records = collect_records(rows) if isinstance(rows, DataFrame) else rows
    by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in records
    }
    assert len(by_key) == len(records), f"{keys} is not unique"
    return by_key


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir) -> list[dict]:
    return run_sql(build_definition_sql(name), data_dir).to_pylist()


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir
) -> None:
    assert_matches_sql(result, build_definition_sql(name), data_dir)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows are equal, ignoring order. Floats use a tolerance; other values must be exact."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []

    def sort_key(row: dict) -> list:
        values = map(row.get, columns)
        return [
            () if value is None or type(value) is float else (value,)
            for value in values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: actual_row[name]
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"found {mismatches} in place of {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
