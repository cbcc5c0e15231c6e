"""Risk flags, priority rankings and exposure summaries for cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from tillbook.functions.expressions import (
    literal,
    cast_money,
    sum_money_columns,
    alias_expressions,
    explode_structs,
    struct_sql,
)
from tillbook.operators.ordered import with_row_numbers
from tillbook.operators.quantiles import exact_quantiles
from tillbook.risk.features import CASE
from tillbook.sources.scratch import materialize

# Ranking basis -> risk rate times exposed value. For margin, this equals the margin at risk.
PRIORITY_SCORES = {
    "margin": "double(margin_at_risk)",
    "stockout": "inventory_stockout_rate * net_sales_revenue",
    "overstock": "inventory_overstock_rate * avg_inventory_value",
}


def margin_risk_flags(cases: DataFrame) -> DataFrame:
    """Flag cases at or above the 75th (high) and 90th (critical) margin risk rate percentiles."""
    rates = materialize(cases.select(*CASE, "margin_risk_rate"), "risk-rates")
    quantiles = exact_quantiles(rates, ["margin_risk_rate"], [0.5, 0.75, 0.9])[
        "margin_risk_rate"
    ]
    p50, p75, p90 = (f"double({literal(quantile)})" for quantile in quantiles)
    return rates.select(
        "*",
        *alias_expressions(
            p50=p50,
            p75=p75,
            p90=p90,
            high_margin_risk_flag=f"int(margin_risk_rate >= {p75})",
            critical_margin_risk_flag=f"int(margin_risk_rate >= {p90})",
        ),
    )


def rank_by_priority(cases: DataFrame) -> DataFrame:
    """Rank cases by priority score within each fiscal year and ranking basis."""
    basis_scores = explode_structs(
        struct_sql(basis=literal(basis), priority_score=score)
        for basis, score in PRIORITY_SCORES.items()
    )
    scored = materialize(cases.select(*CASE, basis_scores), "priorities")
    sort_order = [desc_nulls_last("priority_score"), "store_id", "category"]
    return with_row_numbers(
        scored, ["fiscal_year", "basis"], sort_order, "priority_rank"
    )


def summarize_risk_exposure(predictions: DataFrame) -> DataFrame:
    """Aggregate predicted high-risk case counts and revenue by year, region and category."""
    is_high_risk = "predicted_high_margin_risk = 1"
    return predictions.groupBy("fiscal_year", "region", "category").agg(
        *alias_expressions(cases="count(*)"),
        *sum_money_columns("net_sales_revenue"),
        *alias_expressions(
            high_risk_count=f"count_if({is_high_risk})",
            critical_count="count_if(predicted_risk_band = 'Critical')",
            revenue_exposed=cast_money(
                f"sum(if({is_high_risk}, net_sales_revenue, 0))"
            ),
            avg_risk_probability="avg(risk_probability)",
        ),
    )
