"""Management reporting jobs.

When `refresh_dir` is set, a job reads the marts or predictions stored there instead of the facts.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import lookup
from tillbook.reports import estimates, margins, priorities, rollups
from tillbook.risk import features
from tillbook.risk.study import RiskArtifactLoader
from tillbook.warehouse.models import Warehouse
from tillbook.warehouse.storage import open_warehouse


def yearly_executive_trend(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Roll up the quarterly executive KPI mart to fiscal years."""
    quarterly_kpis = open_warehouse(spark, data_dir, refresh_dir).model(
        "mart_executive_kpis"
    )
    return rollups.rollup_executive_kpis_by_year(quarterly_kpis)


def category_leakage_ranking(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Rank categories within each year by the share of revenue lost to returns and shrink."""
    leakage = open_warehouse(spark, data_dir, refresh_dir).model(
        "mart_return_shrink_leakage"
    )
    return rollups.rank_categories_by_leakage(leakage, "fiscal_year")


def quarterly_leakage_ranking(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Rank categories within each quarter by the share of revenue lost to returns and shrink."""
    leakage = open_warehouse(spark, data_dir, refresh_dir).model(
        "mart_return_shrink_leakage"
    )
    return rollups.rank_categories_by_leakage(leakage, "fiscal_year", "fiscal_quarter")


def delay_risk_validation(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Check whether suppliers with higher risk ratings have higher observed delay rates."""
    scorecards = open_warehouse(spark, data_dir, refresh_dir).model(
        "mart_supplier_performance"
    )
    return rollups.rollup_delays_by_risk_level(scorecards)


def inventory_risk_by_category(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Compute yearly stockout and overstock rates per category."""
    weekly_inventory = open_warehouse(spark, data_dir, refresh_dir).model(
        "mart_inventory_health"
    )
    return rollups.rollup_inventory_by_year(weekly_inventory)


def margin_risk_flags(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Flag store-categories whose current margin risk is high or critical relative to all cases."""
    warehouse = open_warehouse(spark, data_dir, refresh_dir)
    cases = features.build_margin_cases(
        warehouse.model("mart_store_category_profitability")
    )
    return priorities.margin_risk_flags(cases)


def priority_ranking(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Rank store-categories within each year by margin, stockout and overstock exposure."""
    warehouse = open_warehouse(spark, data_dir, refresh_dir)
    cases = features.build_margin_cases(
        warehouse.model("mart_store_category_profitability")
    )
    enriched_cases = features.with_stock_features(
        cases, warehouse.model("mart_inventory_health")
    )
    return priorities.rank_by_priority(enriched_cases)


def revenue_exposed(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Summarize the revenue of predicted high-risk cases by year, region and category."""
    return priorities.summarize_risk_exposure(
        RiskArtifactLoader(spark, data_dir, refresh_dir).predictions
    )


def cost_and_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross sales less discounts and cost of goods sold, per year, store and category."""
    warehouse = Warehouse(spark, data_dir)
    return margins.summarize_costs_and_discounts(warehouse.classified(warehouse.sales))


def top_margin_risk_products(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products by margin at risk per category and year, with their share of it."""
    warehouse = Warehouse(spark, data_dir)
    facts = (warehouse.sales, warehouse.returns, warehouse.shrink_events)
    return margins.get_top_products(
        *map(warehouse.with_period, facts), warehouse.products, top
    )


def markdown_by_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue and markdowns by the previous week's stock status."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.with_period(warehouse.sales)
    products = warehouse.products
    return margins.summarize_markdowns_by_stock_status(
        sales, warehouse.snapshots, warehouse.calendar, products
    )


def supplier_margin_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute markdowns, refunds and shrink to suppliers and late deliveries."""
    warehouse = Warehouse(spark, data_dir)
    facts = (warehouse.sales, warehouse.returns, warehouse.shrink_events)
    sales, returns, shrink = map(warehouse.classified, facts)
    sale_cols = ["store_id", "product_id", "calendar_date"]
    enriched_returns = lookup(
        returns.drop(*sale_cols),
        warehouse.with_period(facts[0]),
        "sales_id",
        *sale_cols
    )
    return margins.compute_supplier_exposure(
        sales, enriched_returns, shrink, warehouse.shipments
    )


def approx_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions at each reporting level, as mart counts are non-additive."""
    warehouse = Warehouse(spark, data_dir)
    sales_with_region = lookup(warehouse.sales, warehouse.stores, "store_id", "region")
    return estimates.estimate_transactions_by_level(
        warehouse.classified(sales_with_region)
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line-level margin rates per year, category and channel."""
    warehouse = Warehouse(spark, data_dir)
    return estimates.estimate_margin_quantiles(warehouse.classified(warehouse.sales))
