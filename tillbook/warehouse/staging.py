"""Staging models: add row-level derived columns, bands and flags to each raw table.

No rows are filtered or cleaned. String comparisons are exact, nulls propagate through arithmetic,
and a flag is false when its condition evaluates to null.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.functions.dates import fiscal_periods
from tillbook.functions.expressions import (
    band,
    literals,
    cast_money,
    alias_expressions,
    safe_divide,
)

# The years that the warehouse reports on. Dates outside them have null fiscal periods.
FISCAL_YEARS = (2023, 2024, 2025)

# Band label -> inclusive lower bound. 0.0001 is the smallest nonzero discount.
STORE_SIZE_THRESHOLDS = {"Large": 170_000, "Standard": 90_000}
PRICE_THRESHOLDS = {"High Price": 100, "Mid Price": 25}
RELIABILITY_THRESHOLDS = {"Reliable": 90, "Moderate": 80}
DISCOUNT_THRESHOLDS = {
    "Deep Discount": Decimal("0.30"),
    "Moderate Discount": Decimal("0.15"),
    "Light Discount": Decimal("0.0001"),
}

LOSS_CONDITIONS = ("Damaged", "Unsellable")
THEFT_REASONS = ("Theft", "Organized Retail Crime")


def calendar(days: DataFrame) -> DataFrame:
    periods = fiscal_periods("calendar_date")
    is_reporting_year = f"{periods['fiscal_year']} IN ({literals(FISCAL_YEARS)})"
    fiscal_exprs = {
        name: f"if({is_reporting_year}, {period}, NULL)"
        for name, period in periods.items()
    }
    column_renames = {name: f"calendar_{name}" for name in ("year", "quarter", "month")}
    return days.withColumnsRenamed(column_renames).select(
        "*", *alias_expressions(**fiscal_exprs)
    )


def stores(rows: DataFrame) -> DataFrame:
    size_band = band("store_size_sqft", STORE_SIZE_THRESHOLDS, "Small")
    return rows.select("*", *alias_expressions(store_size_band=size_band))


def products(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *alias_expressions(
            unit_margin="unit_price - unit_cost",
            price_band=band("unit_price", PRICE_THRESHOLDS, "Low Price"),
        ),
    )


def suppliers(rows: DataFrame) -> DataFrame:
    reliability_band = band("reliability_score", RELIABILITY_THRESHOLDS, "Unstable")
    return rows.select(
        "*", *alias_expressions(supplier_reliability_band=reliability_band)
    )


def promotions(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *alias_expressions(
            promotion_duration_days="datediff(end_date, start_date) + 1",
            discount_band=band("discount_pct", DISCOUNT_THRESHOLDS, "No Discount"),
        ),
    )


def sales(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *alias_expressions(
            gross_margin_rate=safe_divide("gross_margin", "net_sales_revenue"),
            markdown_amount_per_unit="unit_price - final_sale_price",
            markdown_loss=cast_money("quantity_sold * (unit_price - final_sale_price)"),
        ),
    )


def returns(rows: DataFrame) -> DataFrame:
    is_loss = f"(return_condition IN ({literals(LOSS_CONDITIONS)})) IS TRUE"
    return rows.select("*", *alias_expressions(return_loss_flag=is_loss))


def shrink_events(rows: DataFrame) -> DataFrame:
    is_theft_related = f"(shrink_reason IN ({literals(THEFT_REASONS)})) IS TRUE"
    return rows.select("*", *alias_expressions(theft_related_flag=is_theft_related))


def purchase_orders(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *alias_expressions(
            expected_lead_time_days="datediff(expected_delivery_date, order_date)",
            ordered_cost=cast_money("ordered_units * unit_cost"),
        ),
    )


def shipments(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *alias_expressions(
            actual_transit_days="datediff(delivered_date, shipped_date)",
            short_shipped_units="bigint(shipped_units) - delivered_units",
            short_shipment_flag="(delivered_units < shipped_units) IS TRUE",
        ),
    )


def inventory_snapshots(rows: DataFrame) -> DataFrame:
    available_units_expr = (
        "bigint(beginning_inventory_units) + received_units + returned_units"
    )
    return rows.select(
        "*",
        *alias_expressions(
            available_inventory_units=available_units_expr,
            sell_through_rate=safe_divide("sold_units", "beginning_inventory_units"),
            hard_stockout_flag="(sold_units > 0 AND ending_inventory_units = 0) IS TRUE",
        ),
    )


# Raw table -> (staging model name, transform function).
MODELS = {
    "dim_calendar": ("stg_calendar", calendar),
    "dim_store": ("stg_stores", stores),
    "dim_product": ("stg_products", products),
    "dim_supplier": ("stg_suppliers", suppliers),
    "dim_promotion": ("stg_promotions", promotions),
    "fact_sales": ("stg_sales", sales),
    "fact_return": ("stg_returns", returns),
    "fact_shrink_event": ("stg_shrink_events", shrink_events),
    "fact_purchase_order": ("stg_purchase_orders", purchase_orders),
    "fact_shipment": ("stg_shipments", shipments),
    "fact_inventory_snapshot": ("stg_inventory_snapshots", inventory_snapshots),
}
