"""Explain the logistic model's predictions with SHAP values and recommend actions.

For a linear model, SHAP values have a closed form: a feature's log-odds contribution minus its
mean contribution over all cases. Features are ranked within each row, which avoids a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.errors import InvalidDataError
from tillbook.functions.expressions import (
    map_column_values,
    case_when,
    literal,
    alias_expressions,
)
from tillbook.operators.joins import union_all
from tillbook.risk.encoding import compute_mean_and_stddev, feature_arrays_sql
from tillbook.risk.features import CASE
from tillbook.risk.logistic import LogisticModel

INCREASES_RISK = "Increases predicted risk"
REDUCES_RISK = "Reduces predicted risk"

DRIVERS = ["top_driver_1", "top_driver_2", "top_driver_3"]
DRIVER_DETAILS = [
    f"{name}{suffix}" for name in DRIVERS for suffix in ("", "_effect", "_shap_value")
]

# Keywords in a top driver's name -> recommended action. The first matching entry is used.
ACTIONS = {
    ("overstock", "weeks_of_supply"): (
        "Review demand planning, replenishment assumptions, and markdown exposure."
    ),
    (
        "stockout",
    ): "Review availability risk, replenishment timing, and lost-sales exposure.",
    ("refund", "return"): (
        "Investigate return reasons, product quality, sizing, and customer experience."
    ),
    (
        "shrink",
    ): "Review shrink controls, theft exposure, damage handling, and inventory accuracy.",
    (
        "markdown",
    ): "Review promotion strategy, pricing pressure, and slow-moving inventory.",
    ("supplier", "fulfillment", "lead_time", "delay"): (
        "Review supplier reliability, lead-time planning, and replenishment risk."
    ),
    (
        "gross_margin",
    ): "Review category margin structure, product cost, and pricing quality.",
    ("revenue", "transactions", "units_sold"): (
        "Evaluate revenue scale together with margin quality and risk exposure."
    ),
}
DEFAULT_ACTION = (
    "Review store-category performance drivers and compare against peer segments."
)


def shap_values_sql(model: LogisticModel, cases: DataFrame) -> dict[str, str]:
    """Return SQL for each feature's SHAP value, using all of `cases` as the background dataset."""
    feature_exprs = model.encoding.inputs()
    means = {
        name: stats.mean
        for name, stats in compute_mean_and_stddev(cases, feature_exprs).items()
    }
    return {
        name: f"({literal(model.coefficients[name])} * ({sql} - {literal(means.get(name, 0.0))}))"
        for name, sql in feature_exprs.items()
    }


def sort_by_magnitude_sql(exprs: Mapping[str, str]) -> str:
    """Return SQL for a `feature`/`value` struct array sorted by descending magnitude, then name."""
    entry_sql = "(name, value) -> named_struct('order', -abs(value), 'feature', name, 'value', value)"
    return f"sort_array(zip_with({feature_arrays_sql(exprs)}, {entry_sql}))"


def with_drivers(cases: DataFrame, shap_values: Mapping[str, str]) -> DataFrame:
    """Add the `DRIVER_DETAILS` columns and a `recommended_action` based on the top drivers."""
    driver_exprs = {}
    for index, driver in enumerate(DRIVERS):
        entry_sql = f"get(ranked, {index})"
        effects = {
            INCREASES_RISK: f"{entry_sql}.value > 0",
            REDUCES_RISK: f"{entry_sql}.value < 0",
        }
        driver_exprs[driver] = f"{entry_sql}.feature"
        driver_exprs[f"{driver}_effect"] = case_when(effects, "Neutral")
        driver_exprs[f"{driver}_shap_value"] = f"{entry_sql}.value"

    names_sql = f"lower(concat_ws(' ', {', '.join(DRIVERS)}))"
    action_conditions = {
        action: f"{names_sql} RLIKE '{'|'.join(keywords)}'"
        for keywords, action in ACTIONS.items()
    }
    return (
        cases.select("*", *alias_expressions(ranked=sort_by_magnitude_sql(shap_values)))
        .select(*cases.columns, *alias_expressions(**driver_exprs))
        .withColumn("recommended_action", case_when(action_conditions, DEFAULT_ACTION))
    )


def feature_importance(cases: DataFrame, shap_values: Mapping[str, str]) -> DataFrame:
    """Rank features by mean absolute SHAP value."""
    shap_df = cases.selectExpr(f"array({', '.join(shap_values.values())}) AS shap")
    mean_abs_exprs = {
        name: f"avg(abs(shap[{index}]))" for index, name in enumerate(shap_values)
    }
    ranked = shap_df.select(
        *alias_expressions(ranked=sort_by_magnitude_sql(mean_abs_exprs))
    )
    return ranked.selectExpr("posexplode(ranked) AS (place, entry)").select(
        "entry.feature",
        *alias_expressions(
            feature_label=map_column_values(
                "entry.feature", {name: label(name) for name in shap_values}
            ),
            mean_abs_shap_value="entry.value",
            importance_rank="place + 1",
        ),
    )


def label(feature: str) -> str:
    """An input's name for people: `Average weeks of supply`, `Store format = Standard`."""
    column, is_encoded, value = feature.partition("=")
    words = ["average" if word == "avg" else word for word in column.split("_")]
    display_name = " ".join(words).replace("rate value", "value rate").capitalize()
    return f"{display_name} = {value}" if is_encoded else display_name


def require_same_cases(features: DataFrame, predictions: DataFrame) -> None:
    """Raise `InvalidDataError` unless both DataFrames have the same cases, without duplicates."""
    combined = union_all(
        [
            features.selectExpr(*CASE, "1 AS featured"),
            predictions.selectExpr(*CASE, "1 AS scored"),
        ]
    )
    row_counts = combined.groupBy(*CASE).agg(
        *alias_expressions(
            feature_rows="count(featured)", prediction_rows="count(scored)"
        )
    )
    mismatch = row_counts.filter("feature_rows <> 1 OR prediction_rows <> 1").first()
    if mismatch:
        raise InvalidDataError(
            f"features and predictions hold different cases: {mismatch.asDict()}"
        )
