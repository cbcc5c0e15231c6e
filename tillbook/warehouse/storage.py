"""Storage paths and partitioning for warehouse tables in an output directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import apply_runtime_defaults
from tillbook.sources.stored import Store, StoredTable
from tillbook.warehouse.models import MARTS, Warehouse

# Row-level tables with a fiscal year are partitioned by it, so single-year reads prune partitions.
_YEAR_PARTITIONED_MODELS = (
    "sales_enriched",
    "returns_enriched",
    "shrink_enriched",
    "inventory_enriched",
)


def get_model_layer(model: str) -> str:
    if model.startswith("stg_"):
        return "staging"
    return "marts" if model in MARTS else "intermediate"


def get_model_table(store: Store, model: str) -> StoredTable:
    partition_by = "fiscal_year" if model in _YEAR_PARTITIONED_MODELS else None
    return store.table(f"{get_model_layer(model)}/{model}", partition_by)


class StoredWarehouse:
    """Reader for the enriched tables and marts materialized by a previous build."""

    def __init__(self, store: Store):
        apply_runtime_defaults(store.spark)
        self._store = store

    def model(self, name: str) -> DataFrame:
        return get_model_table(self._store, name).read()

    def models(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.model(name) for name in names}


def open_warehouse(
    spark: SparkSession, data_dir: str, refresh_dir: str | None
) -> Warehouse | StoredWarehouse:
    """Return a warehouse backed by `refresh_dir` if given, otherwise by the raw tables."""
    return (
        StoredWarehouse(Store(spark, refresh_dir))
        if refresh_dir
        else Warehouse(spark, data_dir)
    )
