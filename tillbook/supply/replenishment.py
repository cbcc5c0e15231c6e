"""Plan purchase orders from weekly demand."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, greatest

from tillbook.functions.expressions import (
    map_column_values,
    ceil_divide,
    alias_expressions,
)
from tillbook.operators.joins import join_aggregate, lookup


class OrderPolicy(NamedTuple):
    every_weeks: int
    cover_weeks: Decimal
    pack_units: int


ORDER_POLICIES_BY_CATEGORY = {
    "Food & Beverage": OrderPolicy(1, Decimal("1.7"), 12),
    "Household Essentials": OrderPolicy(2, Decimal("2.25"), 12),
    "Beauty": OrderPolicy(3, Decimal("3"), 6),
    "Apparel & Accessories": OrderPolicy(4, Decimal("3.75"), 4),
    "Hardlines": OrderPolicy(4, Decimal("3.75"), 4),
    "Home Furnishings & Decor": OrderPolicy(5, Decimal("4.5"), 4),
}
DEFAULT_POLICY = OrderPolicy(4, Decimal("4.5"), 4)

MIN_WEEKLY_UNITS = 2
ORDER_LEAD_DAYS = 3

WEEKLY_DEMAND_KEYS = ["store_id", "product_id", "year", "week_of_year"]


def aggregate_weekly_demand(
    sales: DataFrame, calendar: DataFrame, products: DataFrame, iso_years: bool = False
) -> DataFrame:
    """Aggregate units sold per store, product and ISO week, with the first non-null unit cost.

    By default `year` is the calendar year, so late December days in ISO week 1 are grouped with the
    previous January. With `iso_years` they are grouped with the next January, in the same ISO week.
    """
    year_expr = "extract(YEAROFWEEK FROM calendar_date)" if iso_years else "year"
    calendar_days = calendar.selectExpr(
        "date_id",
        "calendar_date",
        f"{year_expr} AS year",
        "week_of_year",
        "is_holiday_season",
    )
    weekly_sales = (
        sales.dropna(subset=["store_id", "product_id"])
        .join(calendar_days, "date_id")
        .groupBy(*WEEKLY_DEMAND_KEYS)
        .agg(
            *alias_expressions(
                week_start_date="min(calendar_date)",
                weekly_units_sold="coalesce(sum(quantity_sold), 0)",
                unit_cost="min_by(unit_cost, if(unit_cost IS NULL, NULL, sales_id))",
                is_holiday_week="bool_or(is_holiday_season)",
            )
        )
    )
    value_columns = [
        "week_start_date",
        "weekly_units_sold",
        "category",
        "unit_cost",
        "is_holiday_week",
    ]
    return lookup(weekly_sales, products, "product_id", "category").select(
        *WEEKLY_DEMAND_KEYS, *value_columns
    )


def plan_orders(
    demand: DataFrame, primary_suppliers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Plan whole-pack orders for weeks that meet minimum demand and match the category's cadence."""
    policy_columns = {
        field_name: map_column_values(
            "category",
            {
                category: getattr(policy, field_name)
                for category, policy in ORDER_POLICIES_BY_CATEGORY.items()
            },
            getattr(DEFAULT_POLICY, field_name),
        )
        for field_name in OrderPolicy._fields
    }
    eligible_demand = demand.withColumns(policy_columns).filter(
        f"weekly_units_sold >= {MIN_WEEKLY_UNITS} AND week_of_year % every_weeks = 0"
    )
    product_suppliers = primary_suppliers.select(
        "product_id", "supplier_id", "average_lead_time_days"
    )

    calendar_start = calendar.selectExpr("min(calendar_date)").scalar()
    calendar_end = calendar.selectExpr("max(calendar_date)").scalar()
    order_date = greatest(date_sub("week_start_date", ORDER_LEAD_DAYS), calendar_start)
    expected_delivery_date = date_add(order_date, "average_lead_time_days")
    pack_count = ceil_divide(
        "bigint(ceil(weekly_units_sold * cover_weeks))", "pack_units"
    )
    return join_aggregate(eligible_demand, product_suppliers, ["product_id"]).select(
        *WEEKLY_DEMAND_KEYS,
        "supplier_id",
        *alias_expressions(
            order_date=order_date,
            expected_delivery_date=expected_delivery_date,
            ordered_units=pack_count * col("pack_units"),
        ),
        "unit_cost",
        *alias_expressions(is_open=expected_delivery_date > calendar_end),
    )
