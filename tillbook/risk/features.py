"""Build cases: one row per fiscal year, store and category, with features and a next-year label."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, when

from tillbook.functions.expressions import literal, alias_expressions, safe_divide
from tillbook.operators.joins import join_null_safe
from tillbook.operators.quantiles import exact_quantiles
from tillbook.sources.files import PARQUET_CODEC
from tillbook.sources.schemas import require_columns
from tillbook.sources.scratch import materialize
from tillbook.warehouse import columns

CASE = ["fiscal_year", "store_id", "category"]
NEXT_YEAR_RATE = "next_year_margin_risk_rate"
LABEL_THRESHOLD = "target_threshold_p75_margin_risk_rate"
LABEL = "high_margin_risk_next_year"
LABEL_QUANTILE = 0.75

# Identifiers and columns that would leak the target are excluded from the model's features.
EXCLUDED = [
    LABEL,
    NEXT_YEAR_RATE,
    LABEL_THRESHOLD,
    "store_id",
    "store_name",
    "fiscal_year",
]

# Out-of-time split: train on one year and evaluate on the next, to match production use.
TRAINING_YEAR = 2023
TEST_YEAR = 2024

SOURCE_MARTS = {
    "mart_store_category_profitability": columns.STORE_CATEGORY_PROFITABILITY,
    "mart_inventory_health": columns.INVENTORY_HEALTH,
    "mart_fulfillment_reliability": columns.FULFILLMENT_RELIABILITY,
    "mart_supplier_performance": columns.SUPPLIER_PERFORMANCE,
}

_STOCK_JOIN_KEYS = ["fiscal_year", "region", "store_format", "category"]
_SUPPLY_JOIN_KEYS = ["fiscal_year", "category"]
_PASSTHROUGH_COLUMNS = """
    store_name region store_format net_sales_revenue gross_margin gross_margin_rate margin_at_risk
    markdown_loss refund_amount shrink_value transactions units_sold
""".split()

# Feature -> (numerator, denominator). Amounts are scaled to cents, which doubles represent exactly,
# so that equal rates produce identical doubles and fall on the same side of a percentile.
_RATES = {
    "margin_risk_rate": ("100 * margin_at_risk", "100 * net_sales_revenue"),
    "markdown_loss_rate": ("100 * markdown_loss", "100 * net_sales_revenue"),
    "refund_rate_value": ("100 * refund_amount", "100 * net_sales_revenue"),
    "shrink_rate_value": ("100 * shrink_value", "100 * net_sales_revenue"),
    "gross_margin_dollars_per_unit": ("gross_margin", "units_sold"),
    "revenue_per_transaction": ("net_sales_revenue", "transactions"),
    "units_per_transaction": ("units_sold", "transactions"),
}


def build_cases(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Build all cases with features and labels, materialized once in the shared directory."""
    for mart, required_cols in SOURCE_MARTS.items():
        require_columns(marts[mart], required_cols, mart)
    profitability, inventory, fulfillment, suppliers = (
        marts[mart] for mart in SOURCE_MARTS
    )
    cases = with_next_year_rate(build_margin_cases(profitability))
    enriched_cases = with_stock_features(cases, inventory).join(
        supply_features(fulfillment, suppliers), _SUPPLY_JOIN_KEYS, "left"
    )
    added_cols = [name for name in enriched_cases.columns if name not in cases.columns]
    return with_label(
        enriched_cases.select(
            *CASE, *_PASSTHROUGH_COLUMNS, *added_cols, *_RATES, NEXT_YEAR_RATE
        )
    )


def build_margin_cases(profitability: DataFrame) -> DataFrame:
    """Select mart rows with non-null keys and positive revenue, and compute their rate features."""
    rates = {
        name: safe_divide(*operands, undefined=0) for name, operands in _RATES.items()
    }
    valid_df = profitability.dropna(subset=CASE).filter("net_sales_revenue > 0")
    return valid_df.select(*CASE, *_PASSTHROUGH_COLUMNS, *alias_expressions(**rates))


def with_next_year_rate(cases: DataFrame) -> DataFrame:
    """Add the next fiscal year's margin risk rate, or null if that year is missing.

    Each store and category partition has one row per year.
    """
    year_window = Window.partitionBy("store_id", "category").orderBy("fiscal_year")
    has_next_year = lead("fiscal_year").over(year_window) == F.expr("fiscal_year + 1")
    return cases.withColumn(
        NEXT_YEAR_RATE, when(has_next_year, lead("margin_risk_rate").over(year_window))
    )


def with_label(cases: DataFrame) -> DataFrame:
    """Label a case 1 if next year's rate is in the top quartile of rates across all years."""
    materialized = materialize(cases, "cases", PARQUET_CODEC)
    (threshold,) = exact_quantiles(
        materialized, ["margin_risk_rate"], [LABEL_QUANTILE]
    )["margin_risk_rate"]
    label_exprs = {
        LABEL_THRESHOLD: f"double({literal(threshold)})",
        LABEL: f"int({NEXT_YEAR_RATE} >= {literal(threshold)})",
    }
    return materialized.select("*", *alias_expressions(**label_exprs))


def labelled(cases: DataFrame, fiscal_year: int) -> DataFrame:
    """Return the cases in `fiscal_year` that have a non-null label."""
    return cases.filter(f"fiscal_year = {fiscal_year} AND {LABEL} IS NOT NULL")


def with_stock_features(cases: DataFrame, inventory_health: DataFrame) -> DataFrame:
    return cases.join(build_stock_features(inventory_health), _STOCK_JOIN_KEYS, "left")


def build_stock_features(inventory_health: DataFrame) -> DataFrame:
    """Average the weekly mart by year, weighting weeks equally regardless of snapshot count."""
    return inventory_health.groupBy(*_STOCK_JOIN_KEYS).agg(
        *alias_expressions(
            inventory_stockout_rate="avg(stockout_rate)",
            inventory_overstock_rate="avg(overstock_rate)",
            inventory_sell_through_rate="avg(sell_through_rate)",
            avg_weeks_of_supply="avg(avg_weeks_of_supply_proxy)",
            avg_inventory_value="avg(avg_inventory_value)",
        )
    )


def supply_features(fulfillment: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Build yearly delivery features per category from the fulfillment and supplier marts."""
    fulfillment_features = fulfillment.groupBy(*_SUPPLY_JOIN_KEYS).agg(
        *_delivery_features("fulfillment")
    )
    supplier_features = suppliers.groupBy(*_SUPPLY_JOIN_KEYS).agg(
        *alias_expressions(supplier_count="count(DISTINCT supplier_id)"),
        *_delivery_features("supplier"),
        *alias_expressions(
            supplier_reliability_score=safe_divide(
                "sum(reliability_score)", "count(reliability_score)"
            )
        ),
    )
    return join_null_safe(
        fulfillment_features, supplier_features, _SUPPLY_JOIN_KEYS, "inner"
    )


def _delivery_features(prefix: str) -> list[Column]:
    features = {
        "shipment_count": "sum(shipment_count)",
        "delay_rate": safe_divide("sum(delayed_shipments)", "sum(shipment_count)"),
        "short_shipment_rate": safe_divide(
            "sum(short_shipments)", "sum(shipment_count)"
        ),
        "avg_delay_days": "avg(avg_delay_days)",
        "avg_lead_time_days": "avg(avg_actual_lead_time_days)",
    }
    return alias_expressions(
        **{f"{prefix}_{name}": expr for name, expr in features.items()}
    )
