"""Mart rollups. Rates are recomputed from summed numerators and denominators, not averaged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from tillbook.functions.expressions import (
    sum_money_columns,
    alias_expressions,
    safe_divide,
    sum_columns,
)


def rollup_executive_kpis_by_year(executive_kpis: DataFrame) -> DataFrame:
    """Roll up quarterly executive KPIs to fiscal years.

    A transaction with lines in two quarters counts in both, hence `sum_of_quarterly_transactions`.
    """
    return executive_kpis.groupBy("fiscal_year").agg(
        *alias_expressions(sum_of_quarterly_transactions="sum(total_transactions)"),
        *sum_columns("units_sold"),
        *sum_money_columns("net_sales_revenue", "gross_margin"),
        *alias_expressions(
            gross_margin_rate=safe_divide("sum(gross_margin)", "sum(net_sales_revenue)")
        ),
        *sum_money_columns(
            "refund_amount", "shrink_value", "markdown_loss", "margin_at_risk"
        ),
    )


def rank_categories_by_leakage(leakage: DataFrame, *period_cols: str) -> DataFrame:
    """Rank categories within each period by the share of revenue lost; ties share a rank."""
    # Divide in whole cents so that equal rates produce identical doubles.
    rate = safe_divide(
        "100 * sum(return_shrink_leakage_value)", "100 * sum(net_sales_revenue)"
    )
    totals = leakage.groupBy(*period_cols, "category").agg(
        *sum_columns("units_sold"),
        *sum_money_columns(
            "net_sales_revenue",
            "refund_amount",
            "shrink_value",
            "return_shrink_leakage_value",
        ),
        *alias_expressions(leakage_rate=rate),
    )
    rank_window = Window.partitionBy(*period_cols).orderBy(
        desc_nulls_last("leakage_rate")
    )
    rank = when(col("leakage_rate").isNotNull(), F.rank().over(rank_window))
    return totals.withColumn("leakage_rank", rank)


def rollup_delays_by_risk_level(supplier_performance: DataFrame) -> DataFrame:
    """Aggregate delays by risk level. `order_holds` checks that rates rank High > Medium > Low."""
    level_totals = supplier_performance.groupBy("delay_risk_level").agg(
        *alias_expressions(supplier_category_quarter_rows="count(*)"),
        *sum_columns("shipment_count", "delayed_shipments"),
        *alias_expressions(
            weighted_delay_rate=safe_divide(
                "sum(delayed_shipments)", "sum(shipment_count)"
            ),
            avg_delay_days="avg(avg_delay_days)",
        ),
    )
    # An unpartitioned window is safe here because there is only one row per risk level.
    high, medium, low = (
        f"max(if(delay_risk_level = '{level}', weighted_delay_rate, NULL)) OVER ()"
        for level in ("High", "Medium", "Low")
    )
    is_ordered = f"({high} > {medium} AND {medium} > {low}) IS TRUE"
    return level_totals.select("*", *alias_expressions(order_holds=is_ordered))


def rollup_inventory_by_year(inventory_health: DataFrame) -> DataFrame:
    return inventory_health.groupBy("fiscal_year", "category").agg(
        *sum_columns("snapshot_count", "stockout_snapshots"),
        *alias_expressions(
            stockout_rate=safe_divide("sum(stockout_snapshots)", "sum(snapshot_count)")
        ),
        *sum_columns("overstock_snapshots"),
        *alias_expressions(
            overstock_rate=safe_divide(
                "sum(overstock_snapshots)", "sum(snapshot_count)"
            )
        ),
        *sum_columns("sold_units", "ending_inventory_units"),
    )
