"""Upserts of landing records into a persisted copy of a raw table.

Each row tracks the `version` of its source records, so an older record never overwrites a newer
one and the result is independent of record order and batching. Updated rows also retain their
`original` values as the baseline for change reporting.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.functions.expressions import case_when, alias_expressions, struct_sql
from tillbook.ingest import landing
from tillbook.ingest.layout import (
    PARTITION_COLUMN,
    partition_by_month,
    can_skip_shuffle,
    sort_for_write,
    with_partition_column,
)
from tillbook.operators.joins import lookup
from tillbook.operators.key_filter import build_bloom_filter_condition
from tillbook.operators.merge import get_affected_partitions
from tillbook.operators.ordered import latest
from tillbook.session import run_concurrently
from tillbook.sources.files import PARQUET_CODEC
from tillbook.sources.raw import RawLayer
from tillbook.sources.schemas import LANDING, SCHEMAS, SHIPMENT_LANDING
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import Store

UPSERT_TABLES = (*landing.LANDED_TABLES, "fact_shipment")

_VERSION_STRUCT = f"struct({', '.join(landing.VERSION_COLUMNS)})"


class MergedTable:
    """The upsert target `merged/<name>`, where a record replaces the entire row for its key.

    The table is initialized from `base`, which is read only during the first merge.
    """

    landing_table = LANDING.name

    def __init__(self, store: Store, name: str, base: DataFrame):
        self._store = store
        self._name = name
        self._base = base
        self._key = SCHEMAS[name].key
        self._columns = list(SCHEMAS[name].columns)
        self._values = f"struct({', '.join(self._columns)})"
        self._table = store.table(f"merged/{name}", PARTITION_COLUMN)

    def catch_up(self, raw: RawLayer) -> None:
        """Merge unprocessed landing files. No rows are read if the table is already up to date."""
        landing_files = raw.files(self.landing_table)
        new_files = landing_files.keys() - self._table.notes().get("files", [])
        if new_files or not self._table.exists():
            self.merge(
                raw.read_files(self.landing_table, map(landing_files.get, new_files)),
                landing_files,
            )

    def merge(self, batch: DataFrame, applied_files: Iterable[str] = ()) -> None:
        """Quarantine rejected records, then commit the rest together with the applied file list."""
        classified = materialize(self._classified(batch), "landed", PARQUET_CODEC)
        records = landing.accepted(classified, self._name)
        updates, _ = run_concurrently(
            self._store.spark,
            lambda: materialize(self._winners(records), "winners", PARQUET_CODEC),
            lambda: landing.quarantine(self._store, self._name, classified),
        )
        metadata = {"files": sorted(applied_files), "revision": self.revision() + 1}
        if self._table.exists():
            self._update(updates, metadata)
        else:
            self._create(updates, metadata)

    def revision(self) -> int:
        """Return the revision number, which increments whenever the rows change."""
        return self._table.notes().get("revision", 0)

    def rows(self) -> DataFrame:
        """Return the current rows with only the columns defined in the table schema."""
        return self._table.read().select(*self._columns)

    def read(self, **original_columns: str) -> DataFrame:
        """Return the current rows with their source record ID and change type.

        Each `alias=column` keyword argument adds that column's original value as `alias`.
        """
        original_exprs = {
            alias: f"if(version IS NULL, {column}, original.{column})"
            for alias, column in original_columns.items()
        }
        change_conditions = {
            "unchanged": f"version IS NULL OR original <=> {self._values}",
            "inserted": "original IS NULL",
        }
        audit_columns = alias_expressions(
            source_record_id=f"{self._of_column('version', self._key)}.record_id",
            change=case_when(change_conditions, "updated"),
        )
        return self._table.read().select(
            *self._columns, *alias_expressions(**original_exprs), *audit_columns
        )

    def _classified(self, batch: DataFrame) -> DataFrame:
        return landing.filter_records_for_table(batch, self._name)

    def _winners(self, records: DataFrame) -> DataFrame:
        """Deduplicate records by key, returning the latest values and their `version`."""
        latest_records = latest(records, [self._key], landing.VERSION_COLUMNS)
        return latest_records.select(
            *self._columns, *alias_expressions(version=_VERSION_STRUCT)
        )

    def _of_column(self, version: str, column: str) -> str:
        return version

    def _newest(self, left: str, right: str) -> str:
        return f"greatest({left}, {right})"

    def _create(self, updates: DataFrame, metadata: dict) -> None:
        null_tracking_columns = alias_expressions(
            version=lit(None).cast(updates.schema["version"].dataType),
            original=f"if(false, {self._values}, NULL)",
        )
        base = self._base.select(*self._columns, *null_tracking_columns)
        self._table.replace(self._overlay(base, updates), notes=metadata)

    def _update(self, updates: DataFrame, metadata: dict) -> None:
        """Rewrite the month partitions that newer records move into or out of.

        Other partitions are read only to look up keys and their versions.
        """
        matched = self._table.read().join(updates, self._key, "left_semi")
        joined = lookup(updates, matched, self._key, PARTITION_COLUMN, held="version")
        is_newer = f"NOT held <=> {self._newest('held', 'version')}"
        newer_records = materialize(joined.filter(is_newer), "newer", PARQUET_CODEC)
        with_old_month = newer_records.dropna(subset=PARTITION_COLUMN)
        with_new_month = with_partition_column(newer_records, self._name)
        affected_months = get_affected_partitions(
            self._table, with_old_month.union(with_new_month)
        )
        if affected_months:
            target = self._table.read(affected_months).drop(PARTITION_COLUMN)
            merged = self._overlay(target, newer_records.select(*updates.columns))
            self._table.replace_partitions(merged, affected_months, metadata)
        else:
            self._table.note({**metadata, "revision": self.revision()})

    def _overlay(self, target: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert newer values from `updates` into `target`, then partition and sort for writing.

        A Bloom filter limits the join to target rows that may have a matching update.
        """
        merge_exprs = {}
        for column in self._columns[1:]:
            update_version, target_version = (
                self._of_column(version, column)
                for version in ("won.version", "version")
            )
            is_newer = f"coalesce({update_version} > {target_version}, {update_version} IS NOT NULL)"
            merge_exprs[column] = f"if({is_newer}, won.{column}, {column})"
        is_first_change = "is_held AND version IS NULL AND won IS NOT NULL"
        tracking_columns = alias_expressions(
            version=f"if(won IS NULL, version, {self._newest('version', 'won.version')})",
            original=f"if({is_first_change}, {self._values}, original)",
        )
        may_match = build_bloom_filter_condition(updates, self._key)
        candidates = target.filter(may_match).selectExpr("*", "true AS is_held")
        joined = candidates.join(
            updates.selectExpr(self._key, "struct(*) AS won"), self._key, "full"
        )
        merged = partition_by_month(
            joined.select(
                self._key, *alias_expressions(**merge_exprs), *tracking_columns
            ),
            self._name,
        )
        unchanged = partition_by_month(
            target.filter(~may_match), self._name, can_skip_shuffle(target, self._name)
        )
        return sort_for_write(merged.unionByName(unchanged), self._name)


class PatchedTable(MergedTable):
    """An upsert target for partial updates, with per-column versions and nulls ignored."""

    landing_table = SHIPMENT_LANDING.name

    def _classified(self, batch: DataFrame) -> DataFrame:
        return super()._classified(batch.withColumn("table_name", lit(self._name)))

    def _winners(self, records: DataFrame) -> DataFrame:
        column_versions = {
            name: f"if({name} IS NULL, NULL, {_VERSION_STRUCT})"
            for name in self._columns
        }
        latest_values = {
            name: f"max_by({name}, {column_versions[name]})"
            for name in self._columns[1:]
        }
        latest_versions = struct_sql(
            **{name: f"max({version})" for name, version in column_versions.items()}
        )
        return records.groupBy(self._key).agg(
            *alias_expressions(**latest_values, version=latest_versions)
        )

    def _of_column(self, version: str, column: str) -> str:
        return f"{version}.{column}"

    def _newest(self, left: str, right: str) -> str:
        return struct_sql(
            **{c: f"greatest({left}.{c}, {right}.{c})" for c in self._columns}
        )


def merge_landing(store: Store, raw: RawLayer, table: str) -> MergedTable:
    """Upsert a table's pending landing records and return the merged table."""
    table_cls = MergedTable if table in landing.LANDED_TABLES else PatchedTable
    merged = table_cls(store, table, raw[table])
    merged.catch_up(raw)
    return merged


def merge_all(store: Store, raw: RawLayer) -> dict[str, MergedTable]:
    merge_tasks = (partial(merge_landing, store, raw, table) for table in UPSERT_TABLES)
    return dict(zip(UPSERT_TABLES, run_concurrently(store.spark, *merge_tasks)))
