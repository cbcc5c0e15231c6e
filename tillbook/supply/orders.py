"""Reconcile purchase order lines with shipments.

A shipment references an order and product but not an order line. Shipments are therefore aggregated
per order and product before being joined to the lines, which avoids double-counting units.
"""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import alias_expressions, safe_divide, sum_columns
from tillbook.functions.sketches import approximate_percentiles
from tillbook.operators.joins import join_aggregate, lookup
from tillbook.operators.ordered import with_running_sums

_ORDER_PRODUCT_KEYS = ["purchase_order_id", "product_id"]


def build_order_book(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add received and outstanding units to staged order lines, filling earlier lines first."""
    passthrough_columns = [
        "po_line_id",
        "purchase_order_id",
        "supplier_id",
        "product_id",
        "order_status",
        "ordered_units",
        "expected_lead_time_days",
        "ordered_cost",
    ]
    ordered_expr = "greatest(ordered_units, 0)"
    cumulative_orders = with_running_sums(
        order_lines.select(*passthrough_columns),
        _ORDER_PRODUCT_KEYS,
        ["po_line_id"],
        queued=ordered_expr,
    )
    delivered_totals = shipments.groupBy(*_ORDER_PRODUCT_KEYS).agg(
        *alias_expressions(arrived="sum(greatest(delivered_units, 0))")
    )
    outstanding_expr = (
        f"least(greatest(queued - coalesce(arrived, 0), 0), {ordered_expr})"
    )
    return join_aggregate(
        cumulative_orders, delivered_totals, _ORDER_PRODUCT_KEYS
    ).select(
        *passthrough_columns,
        *alias_expressions(
            received_units=f"{ordered_expr} - {outstanding_expr}",
            outstanding_units=outstanding_expr,
        ),
    )


def compute_fill_rates(
    order_lines: DataFrame,
    shipments: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute delivered / ordered units for completed orders by order year, supplier and category."""
    fiscal_years = calendar.filter("fiscal_year IS NOT NULL").selectExpr(
        "calendar_date AS order_date", "fiscal_year"
    )
    completed_lines = order_lines.filter("order_status = 'Delivered'").dropna(
        subset=_ORDER_PRODUCT_KEYS
    )
    order_product_totals = (
        completed_lines.join(fiscal_years, "order_date")
        .groupBy(*_ORDER_PRODUCT_KEYS)
        .agg(
            *sum_columns("ordered_units"),
            *alias_expressions(
                first_line="min(struct(po_line_id, fiscal_year, supplier_id))"
            ),
        )
        .join(
            shipments.groupBy(*_ORDER_PRODUCT_KEYS).agg(
                *sum_columns("delivered_units")
            ),
            _ORDER_PRODUCT_KEYS,
            "left",
        )
        .fillna(0, ["ordered_units", "delivered_units"])
        .select("first_line.*", "product_id", "ordered_units", "delivered_units")
    )
    totals_with_category = lookup(
        order_product_totals, products, "product_id", "category"
    )
    return totals_with_category.groupBy("fiscal_year", "supplier_id", "category").agg(
        *alias_expressions(
            positions="count(*)",
            short_positions="count_if(delivered_units < ordered_units)",
        ),
        *sum_columns("ordered_units", "delivered_units"),
        *alias_expressions(
            supplier_fill_rate=safe_divide("sum(delivered_units)", "sum(ordered_units)")
        ),
    )


def select_primary_suppliers(
    products: DataFrame, order_lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Select each product's known supplier with the most ordered units; break ties by lowest id."""
    valid_lines = order_lines.filter(
        "ordered_units > 0 AND NOT order_status <=> 'Cancelled'"
    )
    supplier_totals = (
        valid_lines.groupBy("product_id", "supplier_id")
        .agg(*sum_columns("ordered_units"))
        .join(suppliers.select("supplier_id", "average_lead_time_days"), "supplier_id")
    )
    sort_key = (
        "struct(-ordered_units, supplier_id, average_lead_time_days, ordered_units)"
    )
    top_suppliers = supplier_totals.groupBy("product_id").agg(
        *alias_expressions(
            leader=f"min({sort_key})",
            all_units="sum(ordered_units)",
            suppliers="count(*)",
        )
    )
    return products.join(top_suppliers, "product_id", "left").select(
        "product_id",
        "leader.supplier_id",
        "leader.average_lead_time_days",
        "leader.ordered_units",
        *alias_expressions(
            unit_share=safe_divide("leader.ordered_units", "all_units"),
            supplier_count="coalesce(suppliers, 0)",
        ),
    )


def compute_lead_time_stats(shipments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Summarize lead times per supplier, in days from an order's earliest line to each delivery."""
    order_dates = order_lines.groupBy("purchase_order_id").agg(
        *alias_expressions(order_date="min(order_date)")
    )
    lead_times = (
        join_aggregate(shipments, order_dates, ["purchase_order_id"], "inner")
        .selectExpr("supplier_id", "datediff(delivered_date, order_date) AS days")
        .filter("days IS NOT NULL")
    )
    return lead_times.groupBy("supplier_id").agg(
        *alias_expressions(
            shipments="count(*)",
            mean_days="avg(days)",
            stddev_days="stddev_samp(days)",
            min_days="min(days)",
            max_days="max(days)",
            **approximate_percentiles("days", 25, 50, 75, 95),
        )
    )
