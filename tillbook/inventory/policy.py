"""Inventory policy: stock levels per store and product, based on average weekly sales."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit

from tillbook.functions.expressions import (
    map_column_values,
    ceil_divide,
    alias_expressions,
)
from tillbook.inventory.movements import STORE_PRODUCT_KEYS


class StockPolicy(NamedTuple):
    safety_weeks: float
    overstock_weeks: float
    overstock_min_units: int
    opening_weeks: float


# The `*_weeks` settings are weeks of supply, i.e. multiples of average weekly sales.
POLICIES = {
    "Food & Beverage": StockPolicy(0.75, 7, 18, 1.6),
    "Household Essentials": StockPolicy(0.75, 9, 22, 2.75),
    "Beauty": StockPolicy(1.1, 11, 24, 3.5),
    "Hardlines": StockPolicy(1.1, 13, 28, 4.25),
    "Apparel & Accessories": StockPolicy(1.25, 13, 28, 4.25),
    "Home Furnishings & Decor": StockPolicy(1.25, 15, 32, 5.5),
}
DEFAULT_POLICY = StockPolicy(1.25, 10, 24, 3.5)

# Demand floor for planning: at least one unit sold in this many weeks.
MAX_WEEKS_PER_UNIT = 4
OPENING_EXTRA_UNITS = 7
OPENING_UNITS_ABOVE_SAFETY = 2

STOCK_LEVEL_COLUMNS = [
    "avg_weekly_units",
    "safety_stock_units",
    "overstock_threshold",
    "opening_units",
]

# Aggregates over a store-product pair's weekly movements, used to derive its stock levels.
DEMAND_AGGREGATES = {
    "demand_units": "sum(sold_units)",
    "demand_weeks": "count(sold_units)",
}


def compute_stock_levels(
    weekly_movements: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute `STOCK_LEVEL_COLUMNS` for every known store-product pair that has movements."""
    demand_df = join_store_product_dimensions(
        weekly_movements.groupBy(*STORE_PRODUCT_KEYS).agg(
            *alias_expressions(**DEMAND_AGGREGATES)
        ),
        stores,
        products,
    )
    return with_stock_levels(demand_df).select(
        *STORE_PRODUCT_KEYS, "category", *STOCK_LEVEL_COLUMNS
    )


def join_store_product_dimensions(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add category and unit cost, keeping only rows that match both dimension tables."""
    enriched_df = df.join(
        products.select("product_id", "category", "unit_cost"), "product_id"
    )
    return enriched_df.join(stores, "store_id", "left_semi")


def with_stock_levels(df: DataFrame) -> DataFrame:
    """Add `STOCK_LEVEL_COLUMNS` to a DataFrame with `category` and the `DEMAND_AGGREGATES` columns.

    Demand is kept as an integer ratio to avoid floating-point error, so ceil(10 * 1.1) is 11, not 12.
    """
    max_weeks = MAX_WEEKS_PER_UNIT
    demand_df = df.select(
        "*",
        *alias_expressions(
            units="if(demand_weeks > 0, demand_units, 1)",
            weeks=f"if(demand_weeks > 0, demand_weeks, {max_weeks})",
            **{
                setting: _policy_setting_in_hundredths(setting)
                for setting in StockPolicy._fields
            },
        ),
    )
    planned_units = f"greatest({max_weeks} * units, weeks)"
    planned_weeks = f"100 * {max_weeks} * weeks"
    safety_stock = greatest(
        ceil_divide(f"{planned_units} * safety_weeks", planned_weeks), lit(1)
    )
    overstock = ceil_divide(f"{planned_units} * overstock_weeks", planned_weeks)
    opening_stock = (
        ceil_divide("units * opening_weeks", "100 * weeks") + OPENING_EXTRA_UNITS
    )
    return demand_df.select(
        *df.columns,
        *alias_expressions(
            avg_weekly_units="units / weeks",
            safety_stock_units=safety_stock,
            overstock_threshold=greatest(
                overstock, expr("overstock_min_units div 100")
            ),
            opening_units=greatest(
                opening_stock, safety_stock + OPENING_UNITS_ABOVE_SAFETY
            ),
        ),
    )


def _policy_setting_in_hundredths(setting: str) -> Column:
    def to_hundredths(policy: StockPolicy) -> int:
        return int(Decimal(str(getattr(policy, setting))) * 100)

    values_by_category = {
        category: to_hundredths(policy) for category, policy in POLICIES.items()
    }
    return map_column_values(
        "category", values_by_category, to_hundredths(DEFAULT_POLICY)
    )
