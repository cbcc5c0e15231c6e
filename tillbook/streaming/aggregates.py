"""Live aggregate tables. The aggregations give the same results on streaming and batch input.

The calendar has one row per day regardless of data volume, so it is always broadcast. Stateful
streaming queries cannot use adaptive query execution to handle skewed dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, when

from tillbook.functions.dates import week_start
from tillbook.functions.expressions import cast_money, alias_expressions, safe_divide
from tillbook.inventory.movements import STORE_PRODUCT_KEYS, SNAPSHOT_VERSION_COLUMNS
from tillbook.operators.joins import union_all
from tillbook.operators.ordered import latest
from tillbook.sources.stored import Store
from tillbook.streaming.live_table import LiveTable, create_upsert_table
from tillbook.warehouse import staging
from tillbook.warehouse.enriched import inventory_health_status

STORE_WEEK_KEYS = ["store_id", "week_start"]


def build_live_margin_at_risk(
    store: Store,
    sales: DataFrame,
    returns: DataFrame,
    shrink: DataFrame,
    calendar: DataFrame,
) -> LiveTable:
    weekly_totals = weekly_margin_at_risk(sales, returns, shrink, calendar)
    return create_upsert_table(
        store, "weekly_margin_at_risk", weekly_totals, STORE_WEEK_KEYS
    )


def build_live_stock_positions(
    store: Store, snapshots: DataFrame, calendar: DataFrame
) -> LiveTable:
    return create_upsert_table(
        store,
        "stock_positions",
        stock_positions(snapshots, calendar),
        STORE_PRODUCT_KEYS,
    )


def weekly_margin_at_risk(
    sales: DataFrame, returns: DataFrame, shrink: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate revenue and margin at risk (markdowns, refunds and shrink) by store and week."""
    store_day_keys = ["store_id", "date_id"]
    events = union_all(
        [
            staging.sales(sales).select(
                *store_day_keys, "net_sales_revenue", "markdown_loss"
            ),
            returns.select(*store_day_keys, "refund_amount"),
            shrink.selectExpr(
                *store_day_keys, "estimated_shrink_value AS shrink_value"
            ),
        ]
    )
    amount_columns = (
        "net_sales_revenue",
        "markdown_loss",
        "refund_amount",
        "shrink_value",
    )
    week_lookup = calendar.select(
        "date_id", *alias_expressions(week_start=week_start("calendar_date"))
    )
    totals = (
        events.filter("store_id IS NOT NULL")
        .join(broadcast(week_lookup), "date_id")
        .groupBy(*STORE_WEEK_KEYS)
        .agg(
            *alias_expressions(
                **{
                    column: cast_money(f"coalesce(sum({column}), 0)")
                    for column in amount_columns
                }
            )
        )
    )
    at_risk_expr = "markdown_loss + refund_amount + shrink_value"
    risk_rate = when(
        expr("net_sales_revenue > 0"), safe_divide(at_risk_expr, "net_sales_revenue")
    )
    return totals.select(
        "*",
        *alias_expressions(
            margin_at_risk=cast_money(at_risk_expr), margin_risk_rate=risk_rate
        ),
    )


def stock_positions(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest inventory snapshot for each store and product.

    A late-arriving snapshot for an earlier week never replaces a more recent one.
    """
    date_lookup = calendar.selectExpr("date_id", "calendar_date AS snapshot_date")
    output_columns = [
        "inventory_snapshot_id",
        "snapshot_date",
        "ending_inventory_units",
        "inventory_value",
    ]
    dated_snapshots = snapshots.dropna(subset=STORE_PRODUCT_KEYS).join(
        broadcast(date_lookup), "date_id"
    )
    latest_snapshots = latest(
        dated_snapshots.select(
            *STORE_PRODUCT_KEYS,
            *output_columns,
            "created_at",
            "stockout_flag",
            "overstock_flag",
        ),
        STORE_PRODUCT_KEYS,
        ["snapshot_date", *SNAPSHOT_VERSION_COLUMNS],
        snapshots_seen="count(*)",
        last_stockout_date="max(if(stockout_flag, snapshot_date, NULL))",
    )
    health_columns = alias_expressions(
        inventory_health_status=inventory_health_status()
    )
    return latest_snapshots.select(
        *STORE_PRODUCT_KEYS,
        *output_columns,
        *health_columns,
        "snapshots_seen",
        "last_stockout_date",
    )
