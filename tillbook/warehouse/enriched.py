"""Enrich staged facts with date, store, product, promotion and supplier attributes.

All fact rows are preserved. A null or unmatched foreign key leaves that dimension's columns null.
"""

from pyspark.sql import Column, DataFrame

from tillbook.functions.expressions import (
    band,
    case_when,
    alias_expressions,
    safe_divide,
)
from tillbook.operators.joins import skew_safe_left_join, lookup
from tillbook.operators.key_filter import build_bloom_filter_condition
from tillbook.warehouse import columns

SHRINK_VALUE_THRESHOLDS = {"High Value Event": 250, "Medium Value Event": 100}


def inventory_health_status() -> Column:
    status_conditions = {
        "Stockout Risk": "stockout_flag",
        "Overstock Risk": "overstock_flag",
    }
    return case_when(status_conditions, "Healthy")


def sales(
    sale_lines: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
) -> DataFrame:
    return _join_dimensions(
        sale_lines,
        columns.SALES_ENRICHED,
        product_id=products,
        store_id=_rename_store_columns(stores),
        date_id=calendar,
        promotion_id=promotions,
    )


def returns(
    return_lines: DataFrame,
    sale_lines: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    returns_with_sales = lookup(
        return_lines,
        sale_lines.filter(build_bloom_filter_condition(return_lines, "sales_id")),
        "sales_id",
        "transaction_id",
        original_quantity_sold="quantity_sold",
        original_net_sales_revenue="net_sales_revenue",
        original_gross_margin="gross_margin",
    )
    refund_ratio = safe_divide("refund_amount", "original_net_sales_revenue")
    return _join_dimensions(
        returns_with_sales.withColumn("refund_to_sale_ratio", refund_ratio),
        columns.RETURNS_ENRICHED,
        product_id=products,
        store_id=_rename_store_columns(stores),
        date_id=calendar.withColumnRenamed("calendar_date", "return_date"),
    )


def shrink(
    events: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    value_band = band(
        "estimated_shrink_value", SHRINK_VALUE_THRESHOLDS, "Low Value Event"
    )
    return _join_dimensions(
        events.withColumn("shrink_value_band", value_band),
        columns.SHRINK_ENRICHED,
        product_id=products,
        store_id=_rename_store_columns(stores),
        date_id=calendar,
    )


def inventory(
    snapshots: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    health_columns = alias_expressions(
        weeks_of_supply_proxy=safe_divide("ending_inventory_units", "sold_units"),
        inventory_health_status=inventory_health_status(),
    )
    return _join_dimensions(
        snapshots.select("*", *health_columns),
        columns.INVENTORY_ENRICHED,
        product_id=products,
        store_id=_rename_store_columns(stores),
        date_id=calendar.withColumnRenamed("calendar_date", "snapshot_date"),
    )


def fulfillment(
    shipments: DataFrame,
    order_lines: DataFrame,
    suppliers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Enrich shipments, repeating each once per line of its order because it has no line id."""
    order_details = order_lines.selectExpr(
        "purchase_order_id",
        "po_line_id",
        "order_date",
        "expected_delivery_date AS po_expected_delivery_date",
        "ordered_units",
        "ordered_cost",
    )
    status_conditions = {
        "Delayed": "delayed_flag",
        "Short Shipped": "short_shipment_flag",
    }
    derived_columns = alias_expressions(
        actual_lead_time_days="datediff(delivered_date, order_date)",
        fulfillment_status=case_when(status_conditions, "On Time / Complete"),
    )
    return _join_dimensions(
        skew_safe_left_join(shipments, order_details, "purchase_order_id").select(
            "*", *derived_columns
        ),
        columns.FULFILLMENT_ENRICHED,
        product_id=products,
        store_id=stores,
        supplier_id=suppliers,
    )


def _rename_store_columns(stores: DataFrame) -> DataFrame:
    return stores.withColumnRenamed("risk_profile", "store_risk_profile")


def _join_dimensions(
    facts: DataFrame, output_columns: list[str], **dimensions: DataFrame
) -> DataFrame:
    """Look up the output columns missing from `facts` in dimensions passed as `join_key=df`.

    Pass growing dimensions first, so any shuffle happens while the rows are still narrow.
    """
    missing_columns = set(output_columns) - set(facts.columns)
    for join_key, dimension in dimensions.items():
        lookup_columns = [name for name in dimension.columns if name in missing_columns]
        facts = lookup(facts, dimension, join_key, *lookup_columns)
        missing_columns -= set(lookup_columns)
    return facts.select(*output_columns)
