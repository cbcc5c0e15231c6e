"""Data quality test definitions for each warehouse layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions.expressions import literal, alias_expressions
from tillbook.operators.joins import union_all
from tillbook.quality.expectations import Expectations, find_orphans
from tillbook.sources.schemas import (
    CATEGORIES,
    CHANNELS,
    FACTS,
    ORDER_STATUSES,
    RAW_TABLES,
    RISK_LEVELS,
    SCHEMAS,
    SNAPSHOT_UNITS,
)
from tillbook.warehouse import columns
from tillbook.warehouse.marts import DELAY_CONCERN_THRESHOLDS, NO_DELAY_CONCERN_LABEL
from tillbook.warehouse.staging import FISCAL_YEARS

# Foreign key column -> the parent table it references.
PARENT_TABLES = {
    "date_id": "dim_calendar",
    "store_id": "dim_store",
    "product_id": "dim_product",
    "supplier_id": "dim_supplier",
    "sales_id": "fact_sales",
    "purchase_order_id": "fact_purchase_order",
}

ALLOWED_VALUES = {
    "fiscal_year": FISCAL_YEARS,
    "fiscal_quarter": (1, 2, 3, 4),
    "risk_profile": RISK_LEVELS,
    "return_risk_level": RISK_LEVELS,
    "shrink_risk_level": RISK_LEVELS,
    "delay_risk_level": RISK_LEVELS,
    "category": CATEGORIES,
    "channel": CHANNELS,
    "order_status": ORDER_STATUSES,
    "supplier_performance_status": (*DELAY_CONCERN_THRESHOLDS, NO_DELAY_CONCERN_LABEL),
}

# Non-null columns in the raw layer, in addition to each table's primary key.
_RAW_REQUIRED = {
    "fact_sales": "date_id store_id product_id",
    "fact_return": "sales_id",
    "fact_purchase_order": "purchase_order_id",
    "fact_shipment": "purchase_order_id",
    "fact_inventory_snapshot": "date_id store_id product_id",
}

# Non-null columns in the staging layer, in addition to each table's primary and foreign keys.
_STAGED_REQUIRED = {
    "dim_calendar": "calendar_date fiscal_year fiscal_week fiscal_quarter",
    "dim_store": "region store_format risk_profile fulfillment_enabled",
    "dim_product": "category unit_price unit_cost margin_rate return_risk_level shrink_risk_level",
    "dim_supplier": "supplier_region average_lead_time_days reliability_score delay_risk_level",
    "dim_promotion": "promotion_type discount_pct start_date end_date discount_band",
    "fact_sales": "transaction_id channel quantity_sold net_sales_revenue gross_margin",
    "fact_return": "returned_units refund_amount return_condition",
    "fact_shrink_event": "shrink_reason shrink_units estimated_shrink_value",
    "fact_purchase_order": "order_status ordered_units ordered_cost",
    "fact_shipment": "shipped_units delivered_units delayed_flag delay_days",
    "fact_inventory_snapshot": " ".join(
        (*SNAPSHOT_UNITS, "stockout_flag overstock_flag inventory_value")
    ),
}

_STAGED_ENUM_COLUMNS = {
    "dim_calendar": "fiscal_year fiscal_quarter",
    "dim_store": "risk_profile",
    "dim_product": "category return_risk_level shrink_risk_level",
    "dim_supplier": "delay_risk_level",
    "fact_sales": "channel",
    "fact_purchase_order": "order_status",
}

# Must be non-null in every enriched table or mart that has the column.
_ENRICHED_REQUIRED = "store_id product_id date_id fiscal_year"
_MART_REQUIRED = """
    fiscal_year fiscal_quarter fiscal_week category region store_format supplier_region
    delay_risk_level supplier_reliability_band units_sold net_sales_revenue gross_margin
    gross_margin_rate margin_at_risk delay_rate
"""
_MART_ENUM_COLUMNS = (
    "fiscal_year fiscal_quarter delay_risk_level supplier_performance_status"
)


def _filter_published_columns(
    published_columns: list[str], *column_groups: str
) -> list[str]:
    return [
        name for name in " ".join(column_groups).split() if name in published_columns
    ]


def _get_accepted_values(enum_columns: list[str]) -> dict:
    return {name: ALLOWED_VALUES[name] for name in enum_columns}


def _get_foreign_keys(table: str) -> list[str]:
    table_columns = SCHEMAS[table].columns
    return [
        column
        for column, parent in PARENT_TABLES.items()
        if column in table_columns and parent != table
    ]


def _get_staged_required_columns(table: str) -> list[str]:
    schema = SCHEMAS[table]
    key_columns = [
        name for name in schema.columns if name == schema.key or name in PARENT_TABLES
    ]
    return key_columns + _STAGED_REQUIRED[table].split()


def _build_enriched_expectations(
    published_columns: list[str], required: str
) -> Expectations:
    key = published_columns[0]
    return Expectations(
        [
            key,
            *_filter_published_columns(published_columns, _ENRICHED_REQUIRED, required),
        ],
        unique=[key],
    )


def _build_mart_expectations(
    published_columns: list[str], required: str
) -> Expectations:
    return Expectations(
        not_null=_filter_published_columns(published_columns, _MART_REQUIRED, required),
        accepted_values=_get_accepted_values(
            _filter_published_columns(published_columns, _MART_ENUM_COLUMNS)
        ),
    )


SOURCE_EXPECTATIONS = {
    table: Expectations(
        not_null=[SCHEMAS[table].key, *_RAW_REQUIRED.get(table, "").split()],
        unique=[SCHEMAS[table].key],
    )
    for table in RAW_TABLES
}

STAGING_EXPECTATIONS = {
    table: Expectations(
        not_null=_get_staged_required_columns(table),
        unique=[SCHEMAS[table].key],
        accepted_values=_get_accepted_values(
            _STAGED_ENUM_COLUMNS.get(table, "").split()
        ),
    )
    for table in RAW_TABLES
}

ENRICHED_EXPECTATIONS = {
    "sales_enriched": _build_enriched_expectations(
        columns.SALES_ENRICHED, "category net_sales_revenue gross_margin"
    ),
    "returns_enriched": _build_enriched_expectations(
        columns.RETURNS_ENRICHED, "sales_id refund_amount returned_units"
    ),
    "shrink_enriched": _build_enriched_expectations(
        columns.SHRINK_ENRICHED, "shrink_units estimated_shrink_value shrink_reason"
    ),
    "inventory_enriched": _build_enriched_expectations(
        columns.INVENTORY_ENRICHED,
        "ending_inventory_units inventory_value stockout_flag overstock_flag",
    ),
    "fulfillment_enriched": _build_enriched_expectations(
        columns.FULFILLMENT_ENRICHED,
        "purchase_order_id supplier_id delayed_flag delay_days fulfillment_status",
    ),
}

MART_EXPECTATIONS = {
    "mart_executive_kpis": _build_mart_expectations(
        columns.EXECUTIVE_KPIS,
        "total_transactions return_adjusted_revenue shrink_adjusted_margin",
    ),
    "mart_inventory_health": _build_mart_expectations(
        columns.INVENTORY_HEALTH,
        "snapshot_date snapshot_count sold_units ending_inventory_units avg_inventory_value "
        "stockout_rate overstock_rate",
    ),
    "mart_return_shrink_leakage": _build_mart_expectations(
        columns.RETURN_SHRINK_LEAKAGE,
        "refund_amount shrink_value return_shrink_leakage_value",
    ),
    "mart_fulfillment_reliability": _build_mart_expectations(
        columns.FULFILLMENT_RELIABILITY,
        "shipment_count on_time_delivery_rate avg_delay_days",
    ),
    "mart_store_category_profitability": _build_mart_expectations(
        columns.STORE_CATEGORY_PROFITABILITY, "store_id store_name transactions"
    ),
    "mart_supplier_performance": _build_mart_expectations(
        columns.SUPPLIER_PERFORMANCE,
        "supplier_id supplier_name shipment_count short_shipment_rate supplier_performance_status",
    ),
}


def only(
    test_type: str, expectations_by_table: Mapping[str, Expectations]
) -> dict[str, Expectations]:
    """Filter expectations to one test type, omitting tables with no tests of that type."""
    return {
        table: Expectations(**{test_type: getattr(expectations, test_type)})
        for table, expectations in expectations_by_table.items()
        if getattr(expectations, test_type)
    }


def run_relationship_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity, returning one row per fact foreign key. Null keys pass."""
    results = []
    for column, parent in PARENT_TABLES.items():
        child_tables = {
            fact: tables[fact] for fact in FACTS if column in _get_foreign_keys(fact)
        }
        labels = alias_expressions(
            column_name=literal(column), parent_table=literal(parent)
        )
        orphans_df = find_orphans(tables[parent], column, child_tables)
        results.append(
            orphans_df.select("table_name", *labels, "orphan_rows", "orphan_values")
        )
    return union_all(results).select("*", *alias_expressions(passed="orphan_rows = 0"))
