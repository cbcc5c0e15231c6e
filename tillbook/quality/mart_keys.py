"""Grain checks: each mart should have exactly one row per key in its source facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions.expressions import literal, alias_expressions
from tillbook.operators.joins import lookup, union_all
from tillbook.sources.scratch import materialize
from tillbook.warehouse.marts import KEYS_BY_MART, QUARTER_KEYS, SUPPLIER_SEGMENT_KEYS
from tillbook.warehouse.models import Warehouse


def check_mart_keys(marts: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Return one key check per mart. In a plain row count, a duplicate can mask a missing row."""
    return union_all(
        _compare_keys(mart, marts[mart], facts_df)
        for mart, facts_df in _get_source_facts_by_mart(warehouse).items()
    )


def _get_source_facts_by_mart(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return each mart's source fact rows, including the mart's key columns."""
    calendar_df = warehouse.calendar.filter("fiscal_year IS NOT NULL")
    calendar_df = calendar_df.selectExpr(
        "calendar_date AS delivered_date", *QUARTER_KEYS, "fiscal_week"
    )
    deliveries_df = warehouse.with_category(
        warehouse.shipments.join(calendar_df, "delivered_date")
    )
    snapshots_df = lookup(
        warehouse.snapshots, warehouse.stores, "store_id", "region", "store_format"
    )
    snapshots_df = warehouse.classified(snapshots_df).withColumnRenamed(
        "calendar_date", "snapshot_date"
    )
    # Three marts derive their keys from sales, so materialize the keys to scan sales only once.
    sales_keys_df = warehouse.classified(warehouse.sales).select(
        *QUARTER_KEYS, "store_id", "category"
    )
    sales_keys_df = materialize(sales_keys_df.distinct(), "sold-keys")
    return {
        "mart_executive_kpis": sales_keys_df,
        "mart_inventory_health": snapshots_df,
        "mart_return_shrink_leakage": sales_keys_df,
        "mart_fulfillment_reliability": lookup(
            deliveries_df, warehouse.suppliers, "supplier_id", *SUPPLIER_SEGMENT_KEYS
        ),
        "mart_store_category_profitability": sales_keys_df,
        "mart_supplier_performance": deliveries_df,
    }


def _compare_keys(mart: str, stored: DataFrame, facts_df: DataFrame) -> DataFrame:
    keys = KEYS_BY_MART[mart]
    combined_df = union_all(
        [stored.selectExpr(*keys, "1 AS row"), facts_df.selectExpr(*keys, "1 AS fact")]
    )
    key_counts_df = combined_df.groupBy(*keys).agg(
        *alias_expressions(copies="count(row)", expected="count(fact) > 0")
    )
    return key_counts_df.select(
        *alias_expressions(
            mart=literal(mart),
            row_count="coalesce(sum(copies), 0)",
            expected_rows="count_if(expected)",
            missing_keys="count_if(copies = 0)",
            unexpected_keys="count_if(NOT expected)",
            repeated_rows="coalesce(sum(greatest(copies - 1, 0)), 0)",
        )
    ).select(
        "*",
        *alias_expressions(passed="missing_keys + unexpected_keys + repeated_rows = 0")
    )
