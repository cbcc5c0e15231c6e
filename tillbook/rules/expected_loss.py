"""Rule-based probabilities of a return, a shrink event and a late delivery.

String matching is exact, and a null or unmapped value falls back to the rule's default. Rates are
decimals so that probabilities are exact and round consistently.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from tillbook.functions.dates import HOLIDAY_MONTHS
from tillbook.functions.expressions import (
    map_column_values,
    case_when,
    literal,
    literals,
    cast_money,
    alias_expressions,
)
from tillbook.operators.joins import lookup

# Returns: a base rate by category, multiplied by each applicable factor.
RETURN_RATES = {
    "Apparel & Accessories": 0.12,
    "Home Furnishings & Decor": 0.07,
    "Hardlines": 0.055,
    "Household Essentials": 0.018,
    "Food & Beverage": 0.006,
}
DEFAULT_RETURN_RATE = 0.035
RETURN_CHANNEL_FACTORS = {
    "Store": 0.8,
    "Online": 1.65,
    "Drive Up": 1.2,
    "Same-Day Delivery": 1.35,
}
RETURN_LEVEL_FACTORS = {"Low": 0.8, "High": 1.25}
RETURN_DISCOUNT_FACTORS = {"discount_pct >= 0.30": 0.85, "discount_pct >= 0.15": 0.92}
RETURN_HOLIDAY_FACTOR = 1.15
MAX_RETURN_PROBABILITY = 0.22

# Shrink: a base rate by the product's risk level, multiplied by each applicable factor.
SHRINK_RATES = {"Low": 0.006, "Medium": 0.014, "High": 0.03}
DEFAULT_SHRINK_RATE = 0.01
SHRINK_STORE_FACTORS = {"Low": 0.85, "Medium": 1.35, "High": 2}
SHRINK_CATEGORY_FACTORS = {
    "Apparel & Accessories": 1.1,
    "Beauty": 1.45,
    "Household Essentials": 1.05,
    "Food & Beverage": 0.75,
    "Home Furnishings & Decor": 0.7,
    "Hardlines": 1.4,
}
SHRINK_ACTIVITY_FACTORS = {"sold_units >= 8": 1.3, "sold_units >= 4": 1.15}
SHRINK_HOLIDAY_FACTOR = 1.18
MAX_SHRINK_PROBABILITY = 0.12

# Delays: a base rate by the supplier's risk level, plus each applicable adjustment.
DELAY_RATES = {"High": 0.28, "Medium": 0.16}
DEFAULT_DELAY_RATE = 0.07
SLOW_CATEGORIES = ("Hardlines", "Apparel & Accessories", "Home Furnishings & Decor")
DELAY_ADJUSTMENTS = {
    "supplier_region = 'Asia-Pacific'": 0.07,
    f"category IN ({literals(SLOW_CATEGORIES)})": 0.03,
    f"month(order_date) IN {HOLIDAY_MONTHS}": 0.06,
    "reliability_score >= 92": -0.04,
    "reliability_score < 78": 0.05,
}
DELAY_PROBABILITY_RANGE = (0.02, 0.45)

# Rules that flag a shrink event for investigation, in order of precedence.
INVESTIGATION_RULES = {
    "organized_crime": "shrink_reason = 'Organized Retail Crime'",
    "high_value": "estimated_shrink_value >= 250",
    "many_units": "shrink_units >= 5",
    "high_risk_store": "risk_profile = 'High' AND estimated_shrink_value >= 100",
}


def score_returns(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each sale line's `return_probability` and `expected_refund` as exact decimals."""
    enriched = lookup(sales, products, "product_id", "category", "return_risk_level")
    probability = _capped_product(
        MAX_RETURN_PROBABILITY,
        _lookup_rate("category", RETURN_RATES, DEFAULT_RETURN_RATE),
        _lookup_rate("channel", RETURN_CHANNEL_FACTORS),
        _lookup_rate("return_risk_level", RETURN_LEVEL_FACTORS),
        _first_matching_rate(RETURN_DISCOUNT_FACTORS),
        _first_matching_rate({f"month IN {HOLIDAY_MONTHS}": RETURN_HOLIDAY_FACTOR}),
    )
    return (
        lookup(enriched, calendar, "date_id", "month")
        .withColumn("return_probability", probability)
        .selectExpr(
            "sales_id",
            "return_probability",
            "return_probability * net_sales_revenue AS expected_refund",
        )
    )


def with_return_outcome(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Add a `returned` flag that is true if any return references the sale line."""
    returned_sales = returns.selectExpr("sales_id", "true AS returned").distinct()
    return sales.join(returned_sales, "sales_id", "left").fillna(False, ["returned"])


def score_shrink(
    sales: DataFrame,
    shrink: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Compute the shrink probability and event count for each store, product and day with sales."""
    group_keys = ["date_id", "store_id", "product_id"]
    daily_activity = (
        sales.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            *alias_expressions(
                sold_units="coalesce(sum(quantity_sold), 0)",
                net_sales_revenue=cast_money("coalesce(sum(net_sales_revenue), 0)"),
            )
        )
        .join(
            shrink.groupBy(*group_keys).agg(*alias_expressions(losses="count(*)")),
            group_keys,
            "left",
        )
    )
    enriched = lookup(
        daily_activity, products, "product_id", "category", "shrink_risk_level"
    )
    enriched = lookup(enriched, stores, "store_id", "risk_profile")
    probability = _capped_product(
        MAX_SHRINK_PROBABILITY,
        _lookup_rate("shrink_risk_level", SHRINK_RATES, DEFAULT_SHRINK_RATE),
        _lookup_rate("risk_profile", SHRINK_STORE_FACTORS),
        _lookup_rate("category", SHRINK_CATEGORY_FACTORS),
        _first_matching_rate({"is_holiday_season": SHRINK_HOLIDAY_FACTOR}),
        _first_matching_rate(SHRINK_ACTIVITY_FACTORS),
    )
    return lookup(enriched, calendar, "date_id", "is_holiday_season").select(
        *group_keys,
        "sold_units",
        "net_sales_revenue",
        *alias_expressions(
            shrink_probability=probability.cast("double"),
            shrink_events="coalesce(losses, 0)",
        ),
    )


def score_delays(
    order_lines: DataFrame, suppliers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each order line's `delay_probability` and probability-weighted `exposed_cost`."""
    enriched = lookup(order_lines, products, "product_id", "category")
    supplier_columns = ("delay_risk_level", "supplier_region", "reliability_score")
    enriched = lookup(enriched, suppliers, "supplier_id", *supplier_columns)
    adjustments = (
        _first_matching_rate({condition: delta}, 0)
        for condition, delta in DELAY_ADJUSTMENTS.items()
    )
    adjusted_rate = sum(
        adjustments, _lookup_rate("delay_risk_level", DELAY_RATES, DEFAULT_DELAY_RATE)
    )
    lower_bound, upper_bound = map(lit, DELAY_PROBABILITY_RANGE)
    probability = greatest(
        lower_bound, least(upper_bound, adjusted_rate.cast("double"))
    )
    return enriched.withColumn("delay_probability", probability).selectExpr(
        "po_line_id",
        "delay_probability",
        "delay_probability * ordered_units * unit_cost AS exposed_cost",
    )


def find_investigation_alerts(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Return shrink events that match an investigation rule, marking those staff did not flag."""
    enriched = lookup(events, stores, "store_id", "risk_profile")
    return enriched.select(
        "shrink_event_id",
        "date_id",
        "store_id",
        "product_id",
        "estimated_shrink_value",
        *alias_expressions(
            rule=case_when(INVESTIGATION_RULES),
            missed_by_staff="investigation_flag IS NOT TRUE",
        ),
    ).filter("rule IS NOT NULL")


def _to_decimal(rate: float) -> Decimal:
    return Decimal(str(rate))


def _lookup_rate(column: str, rates: Mapping[str, float], default: float = 1) -> Column:
    return map_column_values(
        column,
        {key: _to_decimal(rate) for key, rate in rates.items()},
        _to_decimal(default),
    )


def _first_matching_rate(rates: Mapping[str, float], default: float = 1) -> Column:
    """Return the rate for the first matching condition, or `default` if none match."""
    branches = (
        f"WHEN {condition} THEN {literal(_to_decimal(rate))}"
        for condition, rate in rates.items()
    )
    return expr(f"CASE {' '.join(branches)} ELSE {literal(_to_decimal(default))} END")


def _capped_product(cap: float, *factors: Column) -> Column:
    return least(reduce(mul, factors), lit(_to_decimal(cap)))
