"""Scoring and evaluation: decision thresholds, risk flags, risk bands and model ranking."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, when

from tillbook.errors import InvalidDataError
from tillbook.functions.expressions import case_when, literal, alias_expressions
from tillbook.functions.text import percent
from tillbook.operators.classification import (
    METRICS,
    MIN_PRECISION,
    evaluate,
    count_outcomes_by_score,
)
from tillbook.risk.features import LABEL, TEST_YEAR, labelled
from tillbook.risk.logistic import LogisticModel
from tillbook.risk.trees import TreeModel

RiskModel = LogisticModel | TreeModel

PREDICTION_COLUMNS = [
    "risk_probability",
    "decision_threshold",
    "predicted_high_margin_risk",
    "predicted_risk_band",
    "model_version",
]

# Minimum probability for each risk band.
BAND_FLOORS = {
    "Critical": "greatest(decision_threshold + 0.25, 0.75)",
    "High Risk": "decision_threshold",
    "Watch": "greatest(0.6 * decision_threshold, 0.25)",
}


def risk_band(probability: str) -> Column:
    """The band of a probability, in a row that has a `decision_threshold`."""
    conditions = {
        band: f"{probability} >= {floor}" for band, floor in BAND_FLOORS.items()
    }
    return case_when(conditions, "Low")


def evaluate_score(
    cases: DataFrame, score_col: str, fiscal_year: int = TEST_YEAR
) -> DataFrame:
    """Compute a score's decision threshold and metrics on one year's labelled cases.

    Returns an empty DataFrame if there are none. The threshold is tuned on the same cases used for
    evaluation, so the metrics are optimistic.
    """
    return evaluate(
        count_outcomes_by_score(labelled(cases, fiscal_year), score_col, f"{LABEL} = 1")
    )


def evaluate_model(
    model: RiskModel, cases: DataFrame, fiscal_year: int = TEST_YEAR
) -> dict:
    metrics = evaluate_score(
        model.predict(cases), "risk_probability", fiscal_year
    ).collect()
    if not metrics:
        raise InvalidDataError(
            f"fiscal year {fiscal_year} has no labelled cases to test on"
        )
    return metrics[0].asDict()


def predictions(
    model: RiskModel, cases: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Add `PREDICTION_COLUMNS` to the cases, tuning the threshold on the test year if omitted."""
    if threshold is None:
        threshold = evaluate_model(model, cases)["decision_threshold"]
    decision_columns = alias_expressions(
        predicted_high_margin_risk="int(risk_probability >= decision_threshold)",
        predicted_risk_band=risk_band("risk_probability"),
        model_version=literal(model.name),
    )
    scored_df = model.predict(cases).select(
        "*", *alias_expressions(decision_threshold=literal(threshold))
    )
    return scored_df.select("*", *decision_columns)


def build_model_card(predictions_df: DataFrame) -> DataFrame:
    """Return the test year's threshold and metrics, one per row, with formatted display values."""
    metric_names = [name for name in METRICS if name not in ("tn", "fp", "fn", "tp")]
    metrics = evaluate_score(predictions_df, "risk_probability").unpivot(
        "test_rows", metric_names, "metric", "value"
    )
    is_score = col("metric").isin("f1", "roc_auc")
    display_value = when(is_score, format_string("%.3f", "value")).otherwise(
        percent("value")
    )
    return metrics.select(
        "metric", "value", display_value.alias("display"), "test_rows"
    )


def best_model(results: Mapping[str, Mapping[str, float]]) -> str:
    """Return the name of the model with the highest recall among those meeting `MIN_PRECISION`.

    Falls back to the highest F1 if none qualifies. If the secondary metrics also tie, the first
    model is returned.
    """
    eligible = [
        name
        for name, metrics in results.items()
        if metrics["precision"] >= MIN_PRECISION
    ]
    criteria = ("recall", "roc_auc", "f1") if eligible else ("f1", "recall", "roc_auc")
    return max(
        eligible or results, key=lambda name: [results[name][c] for c in criteria]
    )
