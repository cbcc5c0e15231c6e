"""Build the six marts from enriched facts, or any DataFrames with the required columns.

Each fact is aggregated to the mart's grain before joining. Sales-based marts left join the other
facts to sales, so they have one row per key present in sales. Null keys are retained but do not
match other facts, and measures from unmatched facts default to 0.
"""

from pyspark.sql import Column, DataFrame

from tillbook.functions.expressions import (
    band,
    cast_money,
    sum_money_columns,
    alias_expressions,
    safe_divide,
    sum_columns,
)
from tillbook.operators.joins import join_null_safe, lookup
from tillbook.sources.schemas import SNAPSHOT_UNITS
from tillbook.warehouse import columns, deliveries

QUARTER_KEYS = ["fiscal_year", "fiscal_quarter"]
STORE_CATEGORY_YEAR_KEYS = ["fiscal_year", "store_id", "category"]
SUPPLIER_SEGMENT_KEYS = [
    "supplier_region",
    "delay_risk_level",
    "supplier_reliability_band",
]
SUPPLIER_ATTRIBUTES = ["supplier_name", *SUPPLIER_SEGMENT_KEYS, "reliability_score"]

# Supplier status -> minimum delay rate for that status.
DELAY_CONCERN_THRESHOLDS = {"High Delay Concern": 0.25, "Moderate Delay Concern": 0.12}
NO_DELAY_CONCERN_LABEL = "Reliable"

# Mart name -> unique key columns.
KEYS_BY_MART = {
    "mart_executive_kpis": QUARTER_KEYS,
    "mart_inventory_health": ["snapshot_date", "region", "store_format", "category"],
    "mart_return_shrink_leakage": [*QUARTER_KEYS, "category"],
    "mart_fulfillment_reliability": [
        "fiscal_year",
        "fiscal_week",
        *SUPPLIER_SEGMENT_KEYS,
        "category",
    ],
    "mart_store_category_profitability": STORE_CATEGORY_YEAR_KEYS,
    "mart_supplier_performance": [*QUARTER_KEYS, "supplier_id", "category"],
}

_SALES_AMOUNT_COLUMNS = (
    "gross_revenue",
    "net_sales_revenue",
    "gross_margin",
    "markdown_loss",
)


def executive_kpis(
    sales: DataFrame,
    returns: DataFrame,
    shrink: DataFrame,
    inventory: DataFrame,
    delivered: DataFrame,
) -> DataFrame:
    quarterly_totals = _join_fact_totals(
        sales.groupBy(*QUARTER_KEYS).agg(*_build_sales_measures()),
        QUARTER_KEYS,
        returns.groupBy(*QUARTER_KEYS).agg(*_build_return_measures()),
        shrink.groupBy(*QUARTER_KEYS).agg(*_build_shrink_measures()),
        inventory.groupBy(*QUARTER_KEYS).agg(*_build_inventory_measures()),
        delivered.groupBy(*QUARTER_KEYS).agg(*deliveries.build_measures()),
    )
    kpi_columns = alias_expressions(
        total_transactions="transactions",
        inventory_snapshots="snapshot_count",
        avg_snapshot_inventory_value="avg_inventory_value",
        stockout_snapshot_rate=safe_divide("stockout_snapshots", "snapshot_count"),
        overstock_snapshot_rate=safe_divide("overstock_snapshots", "snapshot_count"),
        fulfillment_delay_rate=safe_divide("delayed_shipments", "shipment_count"),
    )
    totals_with_counts = _add_transaction_counts(quarterly_totals, sales, QUARTER_KEYS)
    return totals_with_counts.select("*", *kpi_columns).select(*columns.EXECUTIVE_KPIS)


def return_shrink_leakage(
    sales: DataFrame, returns: DataFrame, shrink: DataFrame
) -> DataFrame:
    grain = [*QUARTER_KEYS, "category"]
    return _join_fact_totals(
        sales.groupBy(*grain).agg(*_build_sales_measures()),
        grain,
        returns.groupBy(*grain).agg(*_build_return_measures()),
        shrink.groupBy(*grain).agg(*_build_shrink_measures()),
    ).select(*columns.RETURN_SHRINK_LEAKAGE)


def store_category_profitability(
    sales: DataFrame,
    returns: DataFrame,
    shrink: DataFrame,
    stores: DataFrame,
    stored: bool = False,
) -> DataFrame:
    """Aggregate profitability by fiscal year, store and category.

    By default, sums and transaction counts share one aggregation, so sales are scanned and joined
    to products once. Set `stored` when sales are materialized: they are cheap to rescan, and
    counting transactions separately uses less memory.
    """
    grain = STORE_CATEGORY_YEAR_KEYS
    if stored:
        sales_totals = _add_transaction_counts(
            sales.groupBy(*grain).agg(*_build_sales_measures()), sales, grain
        )
    else:
        # FILTER makes Spark expand the distinct count into separate rows that carry no amounts.
        transaction_count_expr = (
            "count(DISTINCT transaction_id) FILTER (WHERE transaction_id IS NOT NULL)"
        )
        sales_totals = sales.groupBy(*grain).agg(
            *alias_expressions(transactions=transaction_count_expr),
            *_build_sales_measures(),
        )
    totals = _join_fact_totals(
        sales_totals,
        grain,
        returns.groupBy(*grain).agg(*_build_return_measures()),
        shrink.groupBy(*grain).agg(*_build_shrink_measures()),
    )
    enriched_totals = lookup(
        totals, stores, "store_id", "region", "store_name", "store_format"
    )
    return enriched_totals.select(*columns.STORE_CATEGORY_PROFITABILITY)


def inventory_health(inventory: DataFrame) -> DataFrame:
    week_keys = ["fiscal_year", "fiscal_week", "snapshot_date"]
    inventory_totals = inventory.groupBy(
        *week_keys, "region", "store_format", "category"
    ).agg(
        *_build_inventory_measures(),
        *sum_columns(*SNAPSHOT_UNITS),
        *alias_expressions(
            cumulative_snapshot_inventory_value=cast_money("sum(inventory_value)"),
            hard_stockout_snapshots="count_if(hard_stockout_flag)",
            avg_weeks_of_supply_proxy="avg(try_divide(ending_inventory_units, sold_units))",
        ),
    )
    rate_columns = alias_expressions(
        stockout_rate=safe_divide("stockout_snapshots", "snapshot_count"),
        overstock_rate=safe_divide("overstock_snapshots", "snapshot_count"),
        sell_through_rate=safe_divide("sold_units", "beginning_inventory_units"),
    )
    return inventory_totals.select("*", *rate_columns).select(*columns.INVENTORY_HEALTH)


def fulfillment_reliability(delivered: DataFrame) -> DataFrame:
    weekly_totals = delivered.groupBy(
        *QUARTER_KEYS, "fiscal_week", *SUPPLIER_SEGMENT_KEYS, "category"
    ).agg(
        *deliveries.build_measures(),
        *alias_expressions(supplier_count="count(DISTINCT supplier_id)"),
    )
    rate_columns = alias_expressions(on_time_delivery_rate="1 - delay_rate")
    return weekly_totals.select("*", *rate_columns).select(
        *columns.FULFILLMENT_RELIABILITY
    )


def supplier_performance(delivered: DataFrame) -> DataFrame:
    scorecard = delivered.groupBy(
        *QUARTER_KEYS, "supplier_id", *SUPPLIER_ATTRIBUTES, "category"
    ).agg(
        *deliveries.build_measures(),
        *alias_expressions(
            stores_served="count(DISTINCT store_id)",
            products_supplied="count(DISTINCT product_id)",
        ),
    )
    status = band("delay_rate", DELAY_CONCERN_THRESHOLDS, NO_DELAY_CONCERN_LABEL)
    scorecard_with_status = scorecard.withColumn("supplier_performance_status", status)
    return scorecard_with_status.select(*columns.SUPPLIER_PERFORMANCE)


def build_margin_kpis() -> list[Column]:
    """Return the margin KPI columns derived from sales, return and shrink totals."""
    return alias_expressions(
        gross_margin_rate=safe_divide("gross_margin", "net_sales_revenue"),
        unit_return_rate=safe_divide("returned_units", "units_sold"),
        return_adjusted_revenue=cast_money("net_sales_revenue - refund_amount"),
        shrink_adjusted_margin=cast_money("gross_margin - shrink_value"),
        return_shrink_leakage_value=cast_money("refund_amount + shrink_value"),
        margin_at_risk=cast_money(
            "coalesce(markdown_loss, 0) + refund_amount + shrink_value"
        ),
    )


def _build_sales_measures() -> list[Column]:
    return [
        *alias_expressions(sales_lines="count(*)", units_sold="sum(quantity_sold)"),
        *sum_money_columns(*_SALES_AMOUNT_COLUMNS),
    ]


def _build_return_measures() -> list[Column]:
    return alias_expressions(
        return_lines="count(*)",
        returned_units="sum(returned_units)",
        refund_amount="sum(refund_amount)",
        damaged_unsellable_refund_amount="sum(refund_amount) FILTER (WHERE return_loss_flag)",
    )


def _build_shrink_measures() -> list[Column]:
    return alias_expressions(
        shrink_events="count(*)",
        shrink_units="sum(shrink_units)",
        shrink_value="sum(estimated_shrink_value)",
        theft_related_shrink_value="sum(estimated_shrink_value) FILTER (WHERE theft_related_flag)",
        investigation_events="count_if(investigation_flag)",
    )


def _build_inventory_measures() -> list[Column]:
    return alias_expressions(
        snapshot_count="count(*)",
        avg_inventory_value=safe_divide(
            "sum(inventory_value)", "count(inventory_value)"
        ),
        stockout_snapshots="count_if(stockout_flag)",
        overstock_snapshots="count_if(overstock_flag)",
    )


def _join_fact_totals(
    sales_totals: DataFrame, grain: list[str], *other_totals: DataFrame
) -> DataFrame:
    """Left join other fact totals to sales totals, fill their nulls with 0 and add margin KPIs."""
    joined = sales_totals
    for totals in other_totals:
        joined = joined.join(totals, grain, "left")
    zero_fill_exprs = {
        name: f"coalesce({name}, 0)"
        for name in joined.columns
        if name not in sales_totals.columns
    }
    return joined.select(
        *sales_totals.columns, *alias_expressions(**zero_fill_exprs)
    ).select("*", *build_margin_kpis())


def _add_transaction_counts(
    totals: DataFrame, sales: DataFrame, grain: list[str]
) -> DataFrame:
    """Add the distinct transaction count for each key.

    The count is aggregated separately to avoid carrying every partial sum for each transaction.
    """
    transaction_counts = sales.groupBy(*grain).agg(
        *alias_expressions(transactions="count(DISTINCT transaction_id)")
    )
    return join_null_safe(totals, transaction_counts, grain, "inner")
