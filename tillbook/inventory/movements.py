"""Inventory movements and snapshots at a common grain: store, product and week.

All inputs are reduced to this grain before any window function runs. This limits each
store-product window partition to one row per calendar week, regardless of data skew.
"""

from pyspark.sql import DataFrame

from tillbook.functions.dates import week_number
from tillbook.functions.expressions import alias_expressions, sum_columns
from tillbook.operators.joins import union_all
from tillbook.operators.ordered import latest

STORE_PRODUCT_KEYS = ["store_id", "product_id"]
STORE_PRODUCT_WEEK_KEYS = [*STORE_PRODUCT_KEYS, "week"]
MOVEMENT_TYPES = ("received", "sold", "returned", "shrink")
MOVEMENT_UNIT_COLUMNS = tuple(f"{movement}_units" for movement in MOVEMENT_TYPES)

# When a week has multiple snapshots, keep the one that sorts highest on these columns.
SNAPSHOT_VERSION_COLUMNS = ["created_at", "inventory_snapshot_id"]


def aggregate_weekly_movements(
    sales: DataFrame,
    returns: DataFrame,
    shrink: DataFrame,
    shipments: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Sum units by store, product and week. A movement type with no rows in a week is null."""
    in_store_movements = union_all(
        df.selectExpr(
            "date_id",
            *STORE_PRODUCT_KEYS,
            f"coalesce({units_column}, 0) AS {movement}_units",
        )
        for movement, df, units_column in (
            ("sold", sales, "quantity_sold"),
            ("returned", returns, "returned_units"),
            ("shrink", shrink, "shrink_units"),
        )
    )
    date_lookup = calendar.selectExpr("date_id", "calendar_date AS delivered_date")
    receipts = shipments.join(date_lookup, "delivered_date").selectExpr(
        "date_id", *STORE_PRODUCT_KEYS, "coalesce(delivered_units, 0) AS received_units"
    )
    movements = join_calendar_weeks(union_all([in_store_movements, receipts]), calendar)
    return movements.groupBy(*STORE_PRODUCT_WEEK_KEYS).agg(
        *sum_columns(*MOVEMENT_UNIT_COLUMNS)
    )


def join_calendar_weeks(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar `week`, dropping rows with a null store or product, or an unmatched date."""
    week_lookup = calendar.select(
        "date_id", *alias_expressions(week=week_number("calendar_date"))
    )
    return df.dropna(subset=STORE_PRODUCT_KEYS).join(week_lookup, "date_id")


def get_latest_snapshots(
    snapshots: DataFrame, calendar: DataFrame, *columns: str
) -> DataFrame:
    """Return the given columns from the latest snapshot per store, product and week.

    The `counts` column holds the number of snapshots in each group before deduplication.
    """
    snapshots_with_week = join_calendar_weeks(snapshots, calendar).select(
        *STORE_PRODUCT_WEEK_KEYS, *SNAPSHOT_VERSION_COLUMNS, *columns
    )
    return latest(
        snapshots_with_week,
        STORE_PRODUCT_WEEK_KEYS,
        SNAPSHOT_VERSION_COLUMNS,
        counts="count(*)",
    )
