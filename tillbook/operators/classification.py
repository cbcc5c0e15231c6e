"""Exact evaluation metrics for binary classification scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tillbook.functions.expressions import alias_expressions, safe_divide
from tillbook.operators.ordered import with_running_sums

MIN_PRECISION = 0.55
METRICS = (
    "decision_threshold",
    "tn",
    "fp",
    "fn",
    "tp",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
)


def count_outcomes_by_score(
    rows: DataFrame, score: Column | str, outcome: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the `positives` and `negatives` at each distinct score, returned as `threshold`."""
    scored = rows.select(
        *group_by, *alias_expressions(threshold=score, outcome=outcome)
    )
    return scored.groupBy(*group_by, "threshold").agg(
        *alias_expressions(
            positives="count_if(outcome)", negatives="count_if(NOT outcome)"
        )
    )


def compute_threshold_curve(
    outcome_counts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and derived metrics at each threshold.

    Scores at or above the threshold are predicted positive. Undefined ratios are 0.
    """
    cumulative_counts = with_running_sums(
        outcome_counts, group_by, [desc("threshold")], tp="positives", fp="negatives"
    )
    return cumulative_counts.select(
        "*",
        *alias_expressions(
            fn="total_tp - tp",
            tn="total_fp - fp",
            accuracy=safe_divide("tp + total_fp - fp", "total_tp + total_fp", 0),
            precision=safe_divide("tp", "tp + fp", 0),
            recall=safe_divide("tp", "total_tp", 0),
            false_positive_rate=safe_divide("fp", "total_fp", 0),
            f1=safe_divide("2 * tp", "tp + fp + total_tp", 0),
        ),
    )


def evaluate(
    outcome_counts: DataFrame,
    group_by: Sequence[str] = (),
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Select each group's decision threshold and return `test_rows` and the resulting `METRICS`.

    False negatives cost more than false positives, so this maximises recall among the thresholds
    that meet `min_precision`. If none does, it maximises F1. Remaining ties resolve to the lowest
    threshold. In `roc_auc`, pairs with tied scores count as 0.5.
    """
    meets_precision = f"precision >= {min_precision}"
    ranking_key = (
        f"struct({meets_precision}, if({meets_precision}, recall, f1), if({meets_precision}, f1, recall), "
        "precision, -threshold)"
    )
    metric_fields = "threshold AS decision_threshold, tn, fp, fn, tp, accuracy, precision, recall, f1"
    concordant_pairs = "sum(negatives * (tp - positives / 2))"
    summary = (
        compute_threshold_curve(outcome_counts, group_by)
        .groupBy(*group_by)
        .agg(
            *alias_expressions(
                test_rows="sum(positives + negatives)",
                best=f"max_by(struct({metric_fields}), {ranking_key})",
                roc_auc=safe_divide(
                    concordant_pairs, "double(sum(positives)) * sum(negatives)", 0
                ),
            )
        )
    )
    return summary.filter("test_rows > 0").select(
        *group_by, "test_rows", "best.*", "roc_auc"
    )
