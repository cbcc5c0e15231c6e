"""Purchase order, supplier and replenishment jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.raw import RawLayer
from tillbook.sources.stored import Store
from tillbook.supply import orders, replenishment
from tillbook.warehouse.models import Warehouse


def purchase_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its cost, planned lead time, and received and outstanding units."""
    warehouse = Warehouse(spark, data_dir)
    return orders.build_order_book(warehouse.order_lines, warehouse.shipments)


def supplier_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ordered units that each supplier delivered, by year and category."""
    warehouse = Warehouse(spark, data_dir)
    return orders.compute_fill_rates(
        warehouse.order_lines,
        warehouse.shipments,
        warehouse.calendar,
        warehouse.products,
    )


def primary_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's primary supplier by order history, with its share of ordered units."""
    raw = RawLayer(spark, data_dir)
    order_lines = raw["fact_purchase_order"]
    return orders.select_primary_suppliers(
        raw["dim_product"], order_lines, raw["dim_supplier"]
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual lead times per supplier with exact moments and approximate percentiles."""
    raw = RawLayer(spark, data_dir)
    return orders.compute_lead_time_stats(
        raw["fact_shipment"], raw["fact_purchase_order"]
    )


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold per store, product and week for replenishment planning."""
    raw = RawLayer(spark, data_dir)
    return replenishment.aggregate_weekly_demand(
        raw["fact_sales"], raw["dim_calendar"], raw["dim_product"]
    )


def replenishment_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan and store purchase orders by category cadence, weeks of cover, pack size and lead time."""
    planned_orders = replenishment.plan_orders(
        weekly_demand(spark, data_dir),
        primary_supplier(spark, data_dir),
        RawLayer(spark, data_dir)["dim_calendar"],
    )
    return (
        Store(spark, output_dir)
        .table("planning/replenishment_orders")
        .replace(planned_orders)
    )
