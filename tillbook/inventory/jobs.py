"""Jobs for inventory planning and auditing by store and product."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.inventory import audits, policy, roll_forward
from tillbook.inventory.movements import aggregate_weekly_movements
from tillbook.sources.raw import RawLayer
from tillbook.sources.stored import Store
from tillbook.warehouse.models import Warehouse


def stock_policy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock, overstock limit and opening balance per product a store carries."""
    raw = RawLayer(spark, data_dir)
    return policy.compute_stock_levels(
        _load_weekly_movements(raw), raw["dim_store"], raw["dim_product"]
    )


def inventory_snapshot_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll inventory forward from weekly movements and write the resulting snapshots."""
    raw = RawLayer(spark, data_dir)
    store = Store(spark, output_dir)
    snapshots = roll_forward.build_weekly_snapshots(
        _load_weekly_movements(raw),
        raw["dim_store"],
        raw["dim_product"],
        raw["dim_calendar"],
    )
    saved_snapshots = store.table("planning/inventory_snapshots").replace(snapshots)
    store.report(rolled_stock_totals=roll_forward.summarise_snapshots(saved_snapshots))
    return saved_snapshots


def inventory_movement_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks where a snapshot does not reconcile with sales, returns, shrink or deliveries."""
    raw = RawLayer(spark, data_dir)
    snapshots = raw["fact_inventory_snapshot"]
    return audits.find_movement_mismatches(
        _load_weekly_movements(raw), snapshots, raw["dim_calendar"]
    )


def inventory_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recounts, missing weeks and balance mismatches in each snapshot series."""
    raw = RawLayer(spark, data_dir)
    return audits.find_continuity_issues(
        raw["fact_inventory_snapshot"], raw["dim_calendar"]
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive stockout weeks and count the late deliveries that may have caused them."""
    raw = RawLayer(spark, data_dir)
    snapshots = raw["fact_inventory_snapshot"]
    return audits.find_stockout_runs(
        snapshots, raw["fact_shipment"], raw["dim_calendar"]
    )


def inventory_cover_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit shrink rate, sell-through and weeks of supply by year, store and category."""
    warehouse = Warehouse(spark, data_dir)
    return audits.compute_stock_cover_metrics(warehouse.classified(warehouse.snapshots))


def _load_weekly_movements(raw: RawLayer) -> DataFrame:
    source_tables = (
        "fact_sales",
        "fact_return",
        "fact_shrink_event",
        "fact_shipment",
        "dim_calendar",
    )
    return aggregate_weekly_movements(*(raw[table] for table in source_tables))
