"""Backtest the models on a holdout year whose outcomes are excluded from training and tuning."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillbook.errors import InvalidDataError
from tillbook.functions.expressions import literal, alias_expressions, safe_divide
from tillbook.operators.classification import evaluate, count_outcomes_by_score
from tillbook.operators.joins import union_all
from tillbook.risk.features import CASE, LABEL, LABEL_THRESHOLD, TEST_YEAR, labelled
from tillbook.risk.scoring import RiskModel
from tillbook.risk.selection import MODEL_TRAINERS
from tillbook.risk.training import TrainingSet
from tillbook.risk.workspace import RiskWorkspace
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.warehouse import staging
from tillbook.warehouse.models import Warehouse

BASELINE = "baseline"

# The backtest uses the usual test year only for tuning and holds out the following year.
TUNING_YEAR = TEST_YEAR
UNSEEN_YEAR = TEST_YEAR + 1
# First and last `date_id` of the fiscal year that provides the holdout year's outcomes.
OUTCOME_DATE_RANGE = (20260201, 20270130)

_SERIES_KEYS = ["store_id", "category"]
_EVALUATION_KEYS = ["model", "fiscal_year"]
# Confusion matrix cell -> (label, prediction)
_CONFUSION_MATRIX_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def compute_outcome_rates(warehouse: Warehouse) -> DataFrame:
    """Compute margin risk rates over `OUTCOME_DATE_RANGE` per store and category.

    Store-categories without positive revenue in that range are excluded.
    """
    keys = ["date_id", "store_id", "product_id"]
    raw = warehouse.raw
    sales = warehouse.sales.unionByName(staging.sales(raw["fact_sales_2026"]))
    events = union_all(
        [
            sales.selectExpr(*keys, "markdown_loss AS at_risk", "net_sales_revenue"),
            warehouse.returns.selectExpr(*keys, "refund_amount AS at_risk"),
            warehouse.shrink_events.selectExpr(
                *keys, "estimated_shrink_value AS at_risk"
            ),
            raw["fact_leakage_2026"].selectExpr(*keys, "amount AS at_risk"),
        ]
    )
    outcome_events = warehouse.with_category(
        events.filter(col("date_id").between(*OUTCOME_DATE_RANGE))
    )
    # Use cents, as the label threshold's rates do, so that equal rates produce identical doubles.
    totals = outcome_events.groupBy(*_SERIES_KEYS).agg(
        *alias_expressions(
            at_risk="100 * coalesce(sum(at_risk), 0)",
            revenue="100 * sum(net_sales_revenue)",
        )
    )
    rate = alias_expressions(outcome_rate=safe_divide("at_risk", "revenue"))
    return totals.filter("revenue > 0").select(*_SERIES_KEYS, *rate)


def with_holdout_labels(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Label the holdout year using the existing threshold, leaving all other values unchanged."""
    label_sql = f"if(fiscal_year = {UNSEEN_YEAR}, int(outcome_rate >= {LABEL_THRESHOLD}), {LABEL})"
    relabelled = cases.join(outcomes, _SERIES_KEYS, "left").withColumn(
        LABEL, expr(label_sql)
    )
    return materialize(relabelled.select(*cases.columns), "backtest-cases")


def run(
    workspace: RiskWorkspace,
    cases: DataFrame,
    trainers: Sequence[Callable[[TrainingSet], RiskModel]] = MODEL_TRAINERS,
) -> DataFrame:
    """Write each model's tuning and holdout scores and metrics, and return the metrics."""
    training_set = TrainingSet.of(cases)
    if labelled(cases, TUNING_YEAR).isEmpty():
        raise InvalidDataError(
            f"fiscal year {TUNING_YEAR} has no labelled cases to tune on"
        )
    models = run_concurrently(
        workspace.store.spark, *(partial(trainer, training_set) for trainer in trainers)
    )

    eval_cases = cases.filter(col("fiscal_year").isin(TUNING_YEAR, UNSEEN_YEAR))
    scores_by_model = {
        BASELINE: eval_cases.withColumn("score", col("margin_risk_rate"))
    }
    scores_by_model |= {
        model.name: model.predict(eval_cases, "score") for model in models
    }
    scores = union_all(
        df.select(*alias_expressions(model=literal(name)), *CASE, LABEL, "score")
        for name, df in scores_by_model.items()
    )
    scores = materialize(scores, "backtest-scores")

    outcome_counts = count_outcomes_by_score(
        scores.dropna(subset=LABEL), "score", f"{LABEL} = 1", _EVALUATION_KEYS
    )
    evaluations = materialize(
        evaluate(outcome_counts, _EVALUATION_KEYS), "backtest-trials"
    )
    thresholds = evaluations.filter(f"fiscal_year = {TUNING_YEAR}").select(
        "model", "decision_threshold"
    )
    flag = alias_expressions(flagged="int(score >= decision_threshold)")
    predictions = workspace.store.table("backtest/scores").replace(
        scores.join(thresholds, "model").select("*", *flag)
    )
    metrics = _compute_metrics(
        predictions, thresholds, evaluations.select(*_EVALUATION_KEYS, "roc_auc")
    )
    return workspace.store.table("backtest/metrics").replace(metrics)


def _compute_metrics(
    predictions: DataFrame, thresholds: DataFrame, auc_scores: DataFrame
) -> DataFrame:
    """Compute each model's tuning and holdout metrics; a year without labels gets zeros."""
    cell_counts = {
        c: f"count_if({LABEL} = {y} AND flagged = {flag})"
        for c, (y, flag) in _CONFUSION_MATRIX_CELLS.items()
    }
    years_sql = f"explode(array({TUNING_YEAR}, {UNSEEN_YEAR})) AS fiscal_year"
    evaluations = (
        thresholds.selectExpr("*", years_sql)
        .join(
            predictions.groupBy(*_EVALUATION_KEYS).agg(
                *alias_expressions(**cell_counts)
            ),
            _EVALUATION_KEYS,
            "left",
        )
        .join(auc_scores, _EVALUATION_KEYS, "left")
        .fillna(0, [*_CONFUSION_MATRIX_CELLS, "roc_auc"])
    )
    return evaluations.select(
        *_EVALUATION_KEYS,
        *alias_expressions(cases="tn + fp + fn + tp", positives="fn + tp"),
        "decision_threshold",
        *_CONFUSION_MATRIX_CELLS,
        *alias_expressions(
            accuracy=safe_divide("tn + tp", "tn + fp + fn + tp", 0),
            precision=safe_divide("tp", "tp + fp", 0),
            recall=safe_divide("tp", "tp + fn", 0),
            f1=safe_divide("2 * tp", "2 * tp + fp + fn", 0),
        ),
        "roc_auc",
    )
