"""Model selection: fit three candidate models on the stored features and save the best."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillbook.errors import InvalidDataError
from tillbook.functions.expressions import alias_expressions
from tillbook.operators.classification import MIN_PRECISION
from tillbook.risk import scoring, trees
from tillbook.risk.features import CASE, LABEL, TEST_YEAR, TRAINING_YEAR, labelled
from tillbook.risk.scoring import RiskModel
from tillbook.risk.training import TrainingSet, fit_logistic
from tillbook.risk.workspace import RiskWorkspace
from tillbook.session import run_concurrently
from tillbook.sources.schemas import require_columns

MODEL_TRAINERS = (
    fit_logistic,
    *(partial(trees.TreeModel.fit, name) for name in trees.PARAMETERS),
)

_METRICS_PATH = "model/metrics"
_RATIOS = ("accuracy", "precision", "recall", "f1", "roc_auc")
_METRICS_SCHEMA = """
    best_model string, train_rows bigint, test_rows bigint,
    model_results map<string, struct<
        decision_threshold double, confusion_matrix array<array<bigint>>,
        accuracy double, precision double, recall double, f1 double, roc_auc double
    >>
"""


def select_model(workspace: RiskWorkspace) -> None:
    """Save the best model and its predictions, and record every model's parameters and metrics."""
    labelled_cases = workspace.read("features/training_set")
    cases = workspace.read("features/scoring_set")
    training = TrainingSet.of(labelled_cases)
    require_columns(cases, [*CASE, *training.encoding.columns], "the scoring set")
    if labelled(labelled_cases, TEST_YEAR).isEmpty():
        raise InvalidDataError(
            f"fiscal year {TEST_YEAR} has no labelled cases to test on"
        )

    def fit_and_evaluate(
        fit: Callable[[TrainingSet], RiskModel],
    ) -> tuple[RiskModel, dict]:
        model = fit(training)
        return model, scoring.evaluate_model(model, labelled_cases)

    candidates = run_concurrently(
        workspace.store.spark,
        *(partial(fit_and_evaluate, fit) for fit in MODEL_TRAINERS),
    )
    models = {model.name: model for model, _ in candidates}
    results = {model.name: metrics for model, metrics in candidates}
    best_name = scoring.best_model(results)

    workspace.save_model(models[best_name])
    workspace.save_threshold(results[best_name]["decision_threshold"])
    workspace.write_predictions(cases)
    workspace.store.document(_METRICS_PATH).write(
        {
            "best_model": best_name,
            "target_column": LABEL,
            "min_acceptable_precision": MIN_PRECISION,
            "training_year": TRAINING_YEAR,
            "test_year": TEST_YEAR,
            "train_rows": training.size,
            "test_rows": results[best_name]["test_rows"],
            "model_results": {
                name: _record(models[name], results[name]) for name in models
            },
        }
    )


def load_model_comparison(workspace: RiskWorkspace) -> DataFrame:
    """Load the metrics from the latest model selection run, one row per model."""
    path = workspace.store.document(_METRICS_PATH).current_file()
    metrics_df = workspace.store.spark.read.json(
        path, schema=_METRICS_SCHEMA, multiLine=True
    )
    confusion_counts = {
        name: f"result.confusion_matrix[{actual}][{predicted}]"
        for actual, names in enumerate((("tn", "fp"), ("fn", "tp")))
        for predicted, name in enumerate(names)
    }
    return metrics_df.selectExpr(
        "*", "explode(model_results) AS (model, result)"
    ).select(
        "model",
        "train_rows",
        "test_rows",
        *alias_expressions(
            test_positives=f"{confusion_counts['fn']} + {confusion_counts['tp']}"
        ),
        "result.decision_threshold",
        *alias_expressions(**confusion_counts),
        *(f"result.{name}" for name in _RATIOS),
        *alias_expressions(selected="model = best_model"),
    )


def _record(model: RiskModel, metrics: dict) -> dict:
    return {
        "parameters": model.parameters,
        **{name: metrics[name] for name in ("decision_threshold", *_RATIOS)},
        "confusion_matrix": [
            [metrics["tn"], metrics["fp"]],
            [metrics["fn"], metrics["tp"]],
        ],
    }
