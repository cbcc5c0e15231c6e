"""Full loads that overwrite a raw table from CSV, leaving it unchanged if the input is invalid."""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tillbook.errors import InvalidDataError
from tillbook.ingest.layout import (
    PARTITION_COLUMN,
    partition_by_month,
    can_skip_shuffle,
    sort_for_write,
)
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import faults_explained, read_csv
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import LOAD_TIME, SCHEMAS, TableSchema
from tillbook.sources.stored import Store

RAW_FOLDER = "raw"


def load_table(store: Store, csv_dir: str, table: str) -> DataFrame:
    """Overwrite `raw/<table>` with the rows of `<table>.csv`, adding a load timestamp."""
    schema = SCHEMAS[table]
    df = read_csv(store.spark, csv_dir, schema).withColumn(
        LOAD_TIME, current_timestamp()
    )
    target = store.table(
        f"{RAW_FOLDER}/{table}", PARTITION_COLUMN if schema.is_fact else None
    )
    with faults_explained(table):
        if schema.is_fact:
            df = sort_for_write(
                partition_by_month(df, table, can_skip_shuffle(df, table)), table
            )
        return target.replace(df, check=partial(_validate_primary_key, schema)).drop(
            PARTITION_COLUMN
        )


def load_tables(store: Store, csv_dir: str, *tables: str) -> dict[str, DataFrame]:
    load_tasks = (partial(load_table, store, csv_dir, table) for table in tables)
    return dict(zip(tables, run_concurrently(store.spark, *load_tasks)))


def resolve_related_tables(
    loaded_tables: dict[str, DataFrame], store: Store, related_dir: str | None
) -> Mapping[str, DataFrame]:
    """Return the loaded tables with a fallback to `related_dir`, or to the raw layer if unset."""
    return ChainMap(
        loaded_tables, RawLayer(store.spark, related_dir or store.join(RAW_FOLDER))
    )


def _validate_primary_key(schema: TableSchema, rows: DataFrame) -> None:
    key_counts = rows.groupBy(schema.key).count()
    violation = key_counts.filter(f"{schema.key} IS NULL OR count > 1").first()
    if violation:
        value, row_count = violation
        reason = "is null" if value is None else f"has the value {value!r}"
        raise InvalidDataError(
            f"primary key {schema.name}.{schema.key} {reason} in {row_count} rows"
        )
