"""Promotion eligibility per sale line and performance metrics per promotion.

A promotion covers a date range, one or all categories, and one or all channels. To avoid a cross
join between sale lines and promotions, promotions are exploded to one row per day, and each line is
equi-joined to the four (category, channel) scopes that can match it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tillbook.functions.expressions import (
    case_when,
    literal,
    cast_money,
    alias_expressions,
    safe_divide,
)
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

ALL_CATEGORIES = literal("All Categories")
ALL_CHANNELS = literal("All Channels")

_OFFER_KEYS = ["offer_date", "offer_category", "offer_channel"]

# `nullif` prevents a line whose own value equals the wildcard from matching the same scope twice.
_SCOPES = [
    (category, channel)
    for category in (f"nullif(category, {ALL_CATEGORIES})", ALL_CATEGORIES)
    for channel in (f"nullif(channel, {ALL_CHANNELS})", ALL_CHANNELS)
]


def compute_eligibility(
    sales: DataFrame, promotions: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each sale line's eligible promotion count, best promotion and promotion status."""
    # This struct sorts the best offer first: highest discount, nulls last, then lowest id.
    offer_sort_key = (
        "struct(discount_pct IS NULL, -discount_pct, promotion_id, discount_pct)"
    )
    offers_by_scope = (
        _expand_promotions_by_day(promotions, calendar)
        .groupBy(*_OFFER_KEYS)
        .agg(*alias_expressions(offers="count(*)", best=f"min({offer_sort_key})"))
    )
    # Materialize so Spark knows the size and can broadcast the offers instead of shuffling sales.
    offers = materialize(offers_by_scope, "offers")

    lines = _with_promotion_coverage(sales, promotions, calendar, products)
    scope_aliases = [f"scope_{i}" for i in range(len(_SCOPES))]
    for scope, (category, channel) in zip(scope_aliases, _SCOPES):
        join_condition = (
            f"{scope}.offer_date = calendar_date AND {scope}.offer_category = {category} "
            f"AND {scope}.offer_channel = {channel}"
        )
        lines = lines.join(offers.alias(scope), expr(join_condition), "left")

    eligibility_columns = alias_expressions(
        eligible_promotions=" + ".join(
            f"coalesce({scope}.offers, 0)" for scope in scope_aliases
        ),
        best=f"least({', '.join(f'{scope}.best' for scope in scope_aliases)})",
    )
    status_conditions = {
        "applied": "recorded_applies",
        "not_eligible": "promotion_id IS NOT NULL",
        "missed": "eligible_promotions > 0",
    }
    return lines.select(
        "sales_id", "promotion_id", "recorded_applies", *eligibility_columns
    ).select(
        "sales_id",
        "eligible_promotions",
        *alias_expressions(
            best_promotion_id="best.promotion_id",
            best_discount_pct="best.discount_pct",
            status=case_when(status_conditions, "none"),
        ),
    )


def summarize_performance(
    sales: DataFrame,
    returns: DataFrame,
    promotions: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return the eligible line count, uptake and attributed sales totals per staged promotion."""
    lines = _with_promotion_coverage(sales, promotions, calendar, products)
    refunds = returns.groupBy("sales_id").agg(
        *alias_expressions(refund_amount="sum(refund_amount)")
    )
    amount_columns = (
        "net_sales_revenue",
        "gross_margin",
        "markdown_loss",
        "refund_amount",
    )
    sales_totals = (
        lines.filter("promotion_id IS NOT NULL")
        .join(refunds, "sales_id", "left")
        .groupBy("promotion_id")
        .agg(
            *alias_expressions(
                taken="count_if(recorded_applies)",
                sales_lines="count(*)",
                units_sold="sum(quantity_sold)",
                **{column: f"sum({column})" for column in amount_columns},
            )
        )
    )
    eligible_counts = _count_eligible_lines(sales, promotions, calendar, products)
    joined = promotions.join(eligible_counts, "promotion_id", "left").join(
        sales_totals, "promotion_id", "left"
    )
    return joined.select(
        "promotion_id",
        "promotion_duration_days",
        "discount_band",
        *alias_expressions(
            eligible_lines="coalesce(eligible_lines, 0)",
            uptake_rate=safe_divide("coalesce(taken, 0)", "eligible_lines"),
            sales_lines="coalesce(sales_lines, 0)",
            units_sold="coalesce(units_sold, 0)",
            **{
                column: cast_money(f"coalesce({column}, 0)")
                for column in amount_columns
            },
        ),
    )


def _expand_promotions_by_day(promotions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode promotions to one row per day, clipping open-ended ones to the calendar's range."""
    min_date = calendar.selectExpr("min(calendar_date)").scalar()
    max_date = calendar.selectExpr("max(calendar_date)").scalar()
    date_ranges = promotions.dropna(
        subset=["start_date", "end_date", "category", "channel"]
    ).select(
        "promotion_id",
        "discount_pct",
        *alias_expressions(
            offer_category="category",
            offer_channel="channel",
            opens=greatest("start_date", min_date),
            closes=least("end_date", max_date),
        ),
    )
    offer_date = expr("explode(if(opens <= closes, sequence(opens, closes), NULL))")
    return date_ranges.withColumn("offer_date", offer_date).drop("opens", "closes")


def _with_promotion_coverage(
    sales: DataFrame, promotions: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each sale line's category and date, and flag whether its recorded promotion applies."""
    enriched = lookup(
        _with_category_and_date(sales, calendar, products),
        promotions,
        "promotion_id",
        "start_date",
        "end_date",
        recorded_category="category",
        recorded_channel="channel",
    )
    is_eligible = (
        "calendar_date BETWEEN start_date AND end_date "
        f"AND recorded_category IN (category, {ALL_CATEGORIES}) "
        f"AND recorded_channel IN (channel, {ALL_CHANNELS})"
    )
    return enriched.withColumn("recorded_applies", expr(is_eligible))


def _with_category_and_date(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    sales_with_category = lookup(sales, products, "product_id", "category")
    return lookup(sales_with_category, calendar, "date_id", "calendar_date")


def _count_eligible_lines(
    sales: DataFrame, promotions: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Count eligible lines per promotion, pre-aggregating sales by day, category and channel."""
    grouped_sales = _with_category_and_date(sales, calendar, products).groupBy(
        "calendar_date", "category", "channel"
    )
    scope_structs = ", ".join(
        f"struct({category} AS offer_category, {channel} AS offer_channel)"
        for category, channel in _SCOPES
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimate and might broadcast this.
    promotion_days = _expand_promotions_by_day(promotions, calendar).hint("merge")
    return (
        grouped_sales.agg(*alias_expressions(lines="count(*)"))
        .selectExpr(
            "calendar_date AS offer_date", "lines", f"inline(array({scope_structs}))"
        )
        .join(promotion_days, _OFFER_KEYS)
        .groupBy("promotion_id")
        .agg(*alias_expressions(eligible_lines="sum(lines)"))
    )
