"""Jobs that each build one warehouse model from the raw tables.

Jobs that take an `output_dir` write their table there, overwrite any previous one, and return it.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.raw import RawLayer
from tillbook.sources.stored import Store
from tillbook.warehouse import calendar
from tillbook.warehouse.incremental import IncrementalProfitability
from tillbook.warehouse.models import Warehouse
from tillbook.warehouse.storage import get_model_table


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with each day's fiscal year, week and quarter."""
    return Warehouse(spark, data_dir).calendar


def calendar_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a date spine with fiscal periods that covers all order and delivery dates."""
    raw = RawLayer(spark, data_dir)
    dates = calendar.extract_supply_dates(
        raw["fact_purchase_order"], raw["fact_shipment"]
    )
    table = Store(spark, output_dir).table("planning/calendar")
    return table.replace(calendar.build_date_spine(dates))


def sales_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich sale lines with period, store, product, promotion, margin rate and markdown loss."""
    return _materialize_model(spark, data_dir, output_dir, "sales_enriched")


def returns_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich returns with their original sale line, period, store and product."""
    return _materialize_model(spark, data_dir, output_dir, "returns_enriched")


def shrink_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich shrink events with period, store, product, a theft flag and a value band."""
    return _materialize_model(spark, data_dir, output_dir, "shrink_enriched")


def inventory_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich inventory snapshots with dimensions, sell-through, weeks of supply and health status."""
    return _materialize_model(spark, data_dir, output_dir, "inventory_enriched")


def fulfillment_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich shipments with order lines, supplier, store, product, lead times and status."""
    return _materialize_model(spark, data_dir, output_dir, "fulfillment_enriched")


def mart_executive_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales, margin, returns, shrink, stock health and delivery delays per fiscal quarter."""
    return _materialize_model(spark, data_dir, output_dir, "mart_executive_kpis")


def mart_inventory_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate stock levels, stockouts and overstock per week, region, store format and category."""
    return _materialize_model(spark, data_dir, output_dir, "mart_inventory_health")


def mart_return_shrink_leakage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue and margin lost to returns and shrink per quarter and category."""
    return _materialize_model(spark, data_dir, output_dir, "mart_return_shrink_leakage")


def mart_fulfillment_reliability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate delays, short shipments and lead times per week, supplier segment and category."""
    return _materialize_model(
        spark, data_dir, output_dir, "mart_fulfillment_reliability"
    )


def mart_store_category_profitability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue, margin and margin at risk per fiscal year, store and category."""
    return _materialize_model(
        spark, data_dir, output_dir, "mart_store_category_profitability"
    )


def mart_supplier_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a scorecard of coverage, delays and short shipments per quarter, supplier and category."""
    return _materialize_model(spark, data_dir, output_dir, "mart_supplier_performance")


def incremental_profitability_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge unprocessed loads into the stored profitability mart, including late-arriving rows."""
    mart = IncrementalProfitability(
        Store(spark, output_dir), Warehouse(spark, data_dir)
    )
    mart.catch_up()
    return mart.read()


def _materialize_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_name: str
) -> DataFrame:
    model_df = Warehouse(spark, data_dir).model(model_name)
    return get_model_table(Store(spark, output_dir), model_name).replace(model_df)
