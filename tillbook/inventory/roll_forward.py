"""Weekly inventory snapshots derived solely from stock movements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, least, lit, when

from tillbook.functions.expressions import (
    cast_money,
    alias_expressions,
    safe_divide,
    sum_columns,
)
from tillbook.inventory import policy
from tillbook.inventory.movements import MOVEMENT_UNIT_COLUMNS, STORE_PRODUCT_KEYS
from tillbook.warehouse.calendar import weeks


def build_weekly_snapshots(
    weekly_movements: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build one snapshot per calendar week for every known store-product pair with movements.

    Balances are computed only for weeks that have movements. The remaining weeks are gap-filled
    afterwards, so the full grid is never shuffled.
    """
    balances = _compute_running_balances(
        policy.join_store_product_dimensions(weekly_movements, stores, products)
    )

    calendar_weeks = weeks(calendar).selectExpr("week AS snapshot_week", "date_id")
    first_week = calendar_weeks.selectExpr("min(snapshot_week)").scalar()
    last_week = calendar_weeks.selectExpr("max(snapshot_week)").scalar()
    week_ranges = balances.withColumns(
        {
            "from_week": when(col("is_first"), first_week).otherwise(col("week")),
            "to_week": coalesce(F.expr("next_week - 1"), last_week),
        }
    )
    grid = week_ranges.withColumn(
        "snapshot_week", F.expr("explode(sequence(from_week, to_week))")
    )

    closing_stock = "if(snapshot_week < week, stock_before, stock_after)"
    movement_exprs = {
        column: f"if(snapshot_week = week, {column}, 0)"
        for column in MOVEMENT_UNIT_COLUMNS
    }
    # Include the store id's length so ids stay unique even if a store id contains the separator.
    snapshot_id = (
        "concat_ws('-', 'INV', date_id, length(store_id), store_id, product_id)"
    )
    return grid.join(calendar_weeks, "snapshot_week").select(
        *alias_expressions(inventory_snapshot_id=snapshot_id),
        "date_id",
        *STORE_PRODUCT_KEYS,
        *alias_expressions(
            beginning_inventory_units="if(snapshot_week <= week, stock_before, stock_after)",
            ending_inventory_units=closing_stock,
            **movement_exprs,
            stockout_flag=f"{closing_stock} <= safety_stock_units",
            overstock_flag=f"{closing_stock} >= overstock_threshold",
            inventory_value=cast_money(f"{closing_stock} * unit_cost"),
        ),
    )


def summarise_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row with the snapshot count, movement totals, and stockout and overstock rates."""
    return snapshots.select(
        *alias_expressions(snapshots="count(*)"),
        *sum_columns(*MOVEMENT_UNIT_COLUMNS),
        *alias_expressions(
            stockout_rate=safe_divide("count_if(stockout_flag)", "count(*)"),
            overstock_rate=safe_divide("count_if(overstock_flag)", "count(*)"),
        ),
    )


def _compute_running_balances(weekly_movements: DataFrame) -> DataFrame:
    """Compute the opening and closing stock for each week with movements.

    Stock is clamped at 0 and shortfalls are not carried forward. This recurrence has a closed
    form: the unclamped running balance minus its running minimum, when that minimum is negative.
    """
    week_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("week")
    running_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    demand_exprs = {
        name: F.expr(expr).over(full_window)
        for name, expr in policy.DEMAND_AGGREGATES.items()
    }
    levels_df = policy.with_stock_levels(
        weekly_movements.withColumns(demand_exprs)
    ).fillna(0, list(MOVEMENT_UNIT_COLUMNS))
    net_units = F.expr(
        "sum(received_units + returned_units - sold_units - shrink_units)"
    )
    shortfall = least(F.min("unclamped").over(running_window), lit(0))
    return (
        levels_df.withColumn(
            "unclamped", col("opening_units") + net_units.over(running_window)
        )
        .withColumn("stock_after", col("unclamped") - shortfall)
        .withColumns(
            {
                "stock_before": coalesce(
                    lag("stock_after").over(week_window), "opening_units"
                ),
                "is_first": lag("week").over(week_window).isNull(),
                "next_week": lead("week").over(week_window),
            }
        )
    )
