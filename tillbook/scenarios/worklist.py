"""Ranked lists of cases to review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc

from tillbook.functions.expressions import (
    literal,
    alias_expressions,
    explode_structs,
    struct_sql,
)
from tillbook.functions.text import percent
from tillbook.operators.ordered import with_running_sums
from tillbook.risk.features import CASE

# Review mode -> filter condition. The first matches all cases and is the fallback for the others.
CASE_MODES = {
    "All cases": "true",
    "Best demo cases": "risk_probability BETWEEN 0.3 AND 0.8",
    "Near-threshold cases": "abs(risk_probability - decision_threshold) <= 0.1",
    "High-risk improvement cases": (
        "predicted_risk_band = 'High Risk' AND risk_probability BETWEEN 0.45 AND 0.8"
    ),
    "Watch deterioration cases": (
        "predicted_risk_band = 'Watch' AND risk_probability BETWEEN 0.25 AND 0.4"
    ),
    "Critical stress cases": "predicted_risk_band = 'Critical' AND risk_probability >= 0.9",
}

_PREDICTION_COLUMNS = ["risk_probability", "decision_threshold", "predicted_risk_band"]


def build_review_lists(predictions: DataFrame) -> DataFrame:
    """Rank cases by descending risk per fiscal year and mode. An empty mode lists all cases.

    All modes share a sort order, so each year is sorted once and a mode's rank is a running count.
    """
    running_counts = with_running_sums(
        predictions.select(
            *CASE, *_PREDICTION_COLUMNS, "store_name", "net_sales_revenue"
        ),
        ["fiscal_year"],
        [desc("risk_probability"), "store_id", "category"],
        **{
            f"mode_{i}": f"int({condition})"
            for i, condition in enumerate(CASE_MODES.values())
        },
    )
    exploded_modes = explode_structs(
        struct_sql(
            case_mode=literal(mode),
            list_rank=f"if(total_mode_{i} = 0, mode_0, mode_{i})",
            fallback=f"total_mode_{i} = 0",
            matches=condition,
        )
        for i, (mode, condition) in enumerate(CASE_MODES.items())
    )
    store_label = coalesce("store_name", "store_id")
    label_parts = (
        percent("risk_probability"),
        "predicted_risk_band",
        store_label,
        "category",
    )
    return (
        running_counts.select("*", exploded_modes)
        .filter("matches OR fallback")
        .select(
            *CASE,
            "case_mode",
            "list_rank",
            *_PREDICTION_COLUMNS,
            *alias_expressions(priority_score="risk_probability * net_sales_revenue"),
            "fallback",
            *alias_expressions(selection_label=concat_ws(" | ", *label_parts)),
        )
    )


def choices(review_lists: DataFrame) -> DataFrame:
    """Return the non-empty filter combinations with their case counts, sorted for display."""
    filter_columns = ["fiscal_year", "case_mode", "category", "predicted_risk_band"]
    return (
        review_lists.groupBy(*filter_columns)
        .agg(*alias_expressions(cases="count(*)"))
        .sort(*filter_columns)
    )


def filter_by_values(rows: DataFrame, **filters: str | int | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping those whose value is None."""
    for column, value in filters.items():
        if value is not None:
            rows = rows.filter(col(column) == value)
    return rows
