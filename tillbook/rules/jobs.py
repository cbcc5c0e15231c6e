"""Jobs that apply the business rules to whole tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.classification import (
    count_outcomes_by_score,
    compute_threshold_curve,
)
from tillbook.rules import demand, expected_loss, promotions, store_risk
from tillbook.sources.raw import RawLayer
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import Store
from tillbook.warehouse.models import Warehouse


def expected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based return probability and expected refund for each sale line."""
    return _score_sale_lines(RawLayer(spark, data_dir)).selectExpr(
        "sales_id",
        "double(return_probability) AS return_probability",
        "double(expected_refund) AS expected_refund",
    )


def return_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per expected refund threshold, to size a return watch list."""
    raw = RawLayer(spark, data_dir)
    labeled_lines = expected_loss.with_return_outcome(
        _score_sale_lines(raw), raw["fact_return"]
    )
    outcome_counts = count_outcomes_by_score(
        labeled_lines, "cast(expected_refund AS decimal(18, 4))", "returned"
    )
    curve = compute_threshold_curve(
        materialize(outcome_counts, "refund-scores").filter("threshold IS NOT NULL")
    )
    return curve.selectExpr(
        "threshold",
        "tp + fp AS flagged",
        "tp AS true_positives",
        "precision",
        "recall",
        "false_positive_rate",
        "f1",
    )


def expected_shrink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based shrink probability and event count per store, product and day."""
    raw = RawLayer(spark, data_dir)
    sources = (
        "fact_sales",
        "fact_shrink_event",
        "dim_product",
        "dim_store",
        "dim_calendar",
    )
    return expected_loss.score_shrink(*(raw[table] for table in sources))


def expected_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based delay probability and cost exposure for each order line."""
    raw = RawLayer(spark, data_dir)
    order_lines = raw["fact_purchase_order"]
    return expected_loss.score_delays(
        order_lines, raw["dim_supplier"], raw["dim_product"]
    )


def promotion_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion eligibility for each sale line and validate its recorded promotion."""
    raw = RawLayer(spark, data_dir)
    sources = ("fact_sales", "dim_promotion", "dim_calendar", "dim_product")
    return promotions.compute_eligibility(*(raw[table] for table in sources))


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each promotion's uptake, revenue, markdown cost and subsequent refunds."""
    warehouse = Warehouse(spark, data_dir)
    sources = (
        "fact_sales",
        "fact_return",
        "dim_promotion",
        "dim_calendar",
        "dim_product",
    )
    return promotions.summarize_performance(*map(warehouse.staged, sources))


def demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal demand index and actual lines sold per store, category and quarter."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.classified(warehouse.sales)
    return demand.compute_quarterly_index(
        warehouse.stores, warehouse.products, warehouse.calendar, sales
    )


def store_risk_quota(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign store risk profiles (10% High, 30% Medium, 60% Low) and write the result."""
    reassigned = store_risk.reassign_profiles(RawLayer(spark, data_dir)["dim_store"])
    saved_stores = (
        Store(spark, output_dir).table("planning/dim_store").replace(reassigned)
    )
    return saved_stores.select("store_id", "previous_risk_profile", "risk_profile")


def _score_sale_lines(raw: RawLayer) -> DataFrame:
    return expected_loss.score_returns(
        raw["fact_sales"], raw["dim_product"], raw["dim_calendar"]
    )
