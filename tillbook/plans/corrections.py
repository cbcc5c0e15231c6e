"""Apply landed corrections to a stored warehouse and report the resulting restatements."""

from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.expressions import literal, cast_money, alias_expressions
from tillbook.ingest.upserts import merge_all
from tillbook.operators.joins import union_all
from tillbook.plans.build import build_warehouse, get_mart_dependencies
from tillbook.session import run_concurrently
from tillbook.sources.stored import Store
from tillbook.warehouse.marts import KEYS_BY_MART
from tillbook.warehouse.models import ENRICHED_TABLES, MARTS, Warehouse
from tillbook.warehouse.storage import get_model_table

_UNCORRECTED = "uncorrected_marts"

# Model -> its source tables that can receive corrections.
_SOURCES = {
    "stg_stores": ["dim_store"],
    "sales_enriched": ["fact_sales", "dim_store"],
    "returns_enriched": ["fact_sales", "dim_store"],
    "shrink_enriched": ["dim_store"],
    "inventory_enriched": ["dim_store"],
    "fulfillment_enriched": ["fact_shipment", "fact_purchase_order", "dim_store"],
}

# The first of these columns present in a mart is used as its control total.
_TOTALS = ("net_sales_revenue", "delivered_units", "ending_inventory_units")


def apply_corrections(store: Store, data_dir: str) -> DataFrame:
    """Merge new landing files, rebuild the affected models, and return the restatements.

    Each model records its upstream table revisions as metadata, so an interrupted run can resume.
    A mart without this metadata is uncorrected and is snapshotted as the baseline for comparison.
    """
    spark = store.spark
    original = Warehouse(store.spark, data_dir)
    merged, _ = run_concurrently(
        spark,
        partial(merge_all, store, original.raw),
        partial(_snapshot_uncorrected_marts, store, original),
    )
    versions = {
        model: {
            table: merged[table].revision() for table in _get_upstream_tables(model)
        }
        for model in ENRICHED_TABLES + MARTS
    }
    corrected = Warehouse(
        spark, data_dir, **{name: table.rows() for name, table in merged.items()}
    )
    corrected_models = build_warehouse(corrected, store, versions)
    return union_all(
        compute_restatement(
            mart, store.table(f"{_UNCORRECTED}/{mart}").read(), corrected_models[mart]
        )
        for mart in MARTS
    )


def compute_restatement(mart: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the differences between two versions of a mart by fiscal year.

    Double columns are excluded from the comparison because of floating-point noise.
    """
    compared_columns = ", ".join(
        name for name, dtype in after.dtypes if dtype != "double"
    )
    total_column = next(name for name in _TOTALS if name in after.columns)
    keys = list(dict.fromkeys(["fiscal_year", *KEYS_BY_MART[mart]]))
    sides = [
        df.select(
            *alias_expressions(
                key=f"struct({', '.join(keys)})",
                **{side: f"struct({compared_columns})"},
            )
        )
        for side, df in (("before", before), ("after", after))
    ]
    grouped_by_year = sides[0].join(sides[1], "key", "full").groupBy("key.fiscal_year")
    return grouped_by_year.agg(
        *alias_expressions(
            inserted_rows="count_if(before IS NULL)",
            deleted_rows="count_if(after IS NULL)",
            updated_rows="count_if(before <> after)",
            unchanged_rows="count_if(before = after)",
            total_before=cast_money(f"coalesce(sum(before.{total_column}), 0)"),
            total_after=cast_money(f"coalesce(sum(after.{total_column}), 0)"),
        )
    ).select(*alias_expressions(mart=literal(mart)), "*")


def _snapshot_uncorrected_marts(store: Store, given: Warehouse) -> None:
    if not all(
        get_model_table(store, model).exists() for model in ENRICHED_TABLES + MARTS
    ):
        build_warehouse(given, store)
    tables = {mart: get_model_table(store, mart) for mart in MARTS}
    uncorrected = {
        mart: table.read() for mart, table in tables.items() if not table.notes()
    }
    store.replace_all(_UNCORRECTED, **uncorrected)


def _get_upstream_tables(model: str) -> set[str]:
    dependencies = get_mart_dependencies(model) if model in MARTS else [model]
    return {table for dependency in dependencies for table in _SOURCES[dependency]}
