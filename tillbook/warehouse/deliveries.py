"""Weighted shipments for the marts, which count each shipment once per line of its order.

Instead of duplicating the shipment, a delivery row stores the order's line count as its `weight`.
`ordered_units` and `lead_days` are summed over those lines, and `timed_lines` counts the lines that
have a lead time. This avoids join fan-out: the cost per order scales with lines + shipments rather
than lines * shipments.
"""

from pyspark.sql import Column, DataFrame

from tillbook.functions.expressions import alias_expressions, safe_divide
from tillbook.operators.joins import join_aggregate


def build_from_staged(
    shipments: DataFrame, order_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    order_totals = order_lines.groupBy("purchase_order_id").agg(
        *alias_expressions(
            order_lines="count(*)",
            ordered_units="sum(ordered_units)",
            timed_lines="count(order_date)",
            order_day_sum="sum(unix_date(order_date))",
        )
    )
    weighted_shipments = join_aggregate(
        shipments, order_totals, ["purchase_order_id"]
    ).select(
        "*",
        *alias_expressions(
            weight="coalesce(order_lines, 1)",
            lead_days="timed_lines * unix_date(delivered_date) - order_day_sum",
        ),
    )
    return _join_fiscal_periods(weighted_shipments, calendar)


def build_from_enriched(fulfillment: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build deliveries with weight 1, since the input already repeats shipments per order line."""
    weighted_shipments = fulfillment.select(
        "*",
        *alias_expressions(
            weight="1L",
            lead_days="actual_lead_time_days",
            timed_lines="int(actual_lead_time_days IS NOT NULL)",
        ),
    )
    return _join_fiscal_periods(weighted_shipments, calendar)


def build_measures() -> list[Column]:
    """Return aggregate expressions for deliveries. Spark prunes any that a mart does not select."""
    delayed_count = "sum(if(delayed_flag, weight, 0))"
    short_count = "sum(if(short_shipment_flag, weight, 0))"
    non_null_delay_count = "sum(if(delay_days IS NULL, 0, weight))"
    non_null_transit_count = "sum(if(actual_transit_days IS NULL, 0, weight))"
    return alias_expressions(
        shipment_count="sum(weight)",
        ordered_units="sum(ordered_units)",
        shipped_units="sum(weight * shipped_units)",
        delivered_units="sum(weight * delivered_units)",
        short_shipped_units="sum(weight * short_shipped_units)",
        delayed_shipments=delayed_count,
        short_shipments=short_count,
        delay_rate=safe_divide(delayed_count, "sum(weight)"),
        short_shipment_rate=safe_divide(short_count, "sum(weight)"),
        avg_delay_days=safe_divide("sum(weight * delay_days)", non_null_delay_count),
        max_delay_days="max(delay_days)",
        avg_actual_lead_time_days=safe_divide("sum(lead_days)", "sum(timed_lines)"),
        avg_actual_transit_days=safe_divide(
            "sum(weight * actual_transit_days)", non_null_transit_count
        ),
    )


def _join_fiscal_periods(deliveries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join fiscal periods on the delivery date, dropping deliveries with no matching period."""
    periods = calendar.filter("fiscal_year IS NOT NULL").selectExpr(
        "calendar_date AS delivered_date",
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_week",
    )
    return deliveries.join(periods, "delivered_date")
