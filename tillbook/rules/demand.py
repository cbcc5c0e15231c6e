"""Relative index of expected demand, based on seasonality, store and category factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillbook.functions.expressions import (
    map_column_values,
    literal,
    literals,
    alias_expressions,
)
from tillbook.sources.scratch import materialize
from tillbook.warehouse.marts import QUARTER_KEYS
from tillbook.warehouse.staging import FISCAL_YEARS

# Daily demand multipliers. Unlisted values default to 1, except for store formats.
MONTH_FACTORS = {1: 0.92, 2: 0.92, 7: 1.18, 8: 1.18, 11: 1.45, 12: 1.45}
WEEKEND_FACTOR = 1.22
YEAR_FACTORS = {2023: 1.03, 2025: 0.96}
FORMAT_FACTORS = {"Large Format": 1.45, "Standard": 1.0}
OTHER_FORMAT_FACTOR = 0.55
FULFILLMENT_FACTOR = 1.12

# (category, calendar months, factor)
CATEGORY_SEASONS = (
    ("Apparel & Accessories", (8, 11, 12), 1.35),
    ("Beauty", (5, 11, 12), 1.2),
    ("Household Essentials", range(1, 13), 1.1),
    ("Food & Beverage", range(1, 11), 1.05),
    ("Food & Beverage", (11, 12), 1.25),
    ("Home Furnishings & Decor", (3, 4, 5, 11, 12), 1.2),
    ("Hardlines", (7, 8), 1.15),
    ("Hardlines", (11, 12), 1.4),
)


def compute_quarterly_index(
    stores: DataFrame, products: DataFrame, calendar: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the demand index and actual sales line count per store, category and fiscal quarter.

    A store's factor is constant across days, so daily demand is pre-aggregated by category and
    quarter, which avoids joining to stores at the daily grain.
    """
    store_factor = map_column_values(
        "store_format", FORMAT_FACTORS, OTHER_FORMAT_FACTOR
    ) * map_column_values("fulfillment_enabled", {True: FULFILLMENT_FACTOR}, 1)
    store_quarters = stores.select(
        "store_id",
        *alias_expressions(
            store_factor=store_factor,
            fiscal_year=f"explode(array({literals(FISCAL_YEARS)}))",
        ),
    ).withColumn("fiscal_quarter", expr("explode(sequence(1, 4))"))
    grain = ["store_id", "category", *QUARTER_KEYS]
    sales_counts = sales.groupBy(*grain).agg(*alias_expressions(lines="count(*)"))
    # Materialize so the optimizer knows this side is small and does not broadcast the store side.
    category_quarters = materialize(
        _aggregate_by_category_quarter(products, calendar), "category-demand"
    )
    return (
        store_quarters.join(category_quarters, QUARTER_KEYS)
        .join(sales_counts, grain, "left")
        .select(
            *grain,
            *alias_expressions(
                demand_index="store_factor * category_demand",
                sales_lines="coalesce(lines, 0)",
            ),
        )
    )


def _aggregate_by_category_quarter(
    products: DataFrame, calendar: DataFrame
) -> DataFrame:
    day_factor = (
        map_column_values("calendar_month", MONTH_FACTORS, 1)
        * map_column_values("is_weekend", {True: WEEKEND_FACTOR}, 1)
        * map_column_values("fiscal_year", YEAR_FACTORS, 1)
    )
    monthly_demand = calendar.groupBy(*QUARTER_KEYS, "calendar_month").agg(
        F.sum(day_factor).alias("demand")
    )
    seasonality_clauses = " ".join(
        f"WHEN category = {literal(category)} AND calendar_month IN ({literals(months)}) "
        f"THEN {literal(factor)}"
        for category, months, factor in CATEGORY_SEASONS
    )
    return (
        products.select("category")
        .dropna()
        .distinct()
        .withColumn("calendar_month", expr("explode(sequence(1, 12))"))
        .join(monthly_demand, "calendar_month")
        .groupBy("category", *QUARTER_KEYS)
        .agg(
            *alias_expressions(
                category_demand=f"sum(demand * CASE {seasonality_clauses} ELSE 1 END)"
            )
        )
    )
