"""Score new and restated cases with an approved model, without refitting or retuning it."""

from pyspark.sql import DataFrame

from tillbook.errors import MissingInputError
from tillbook.risk import explain, publishing, scoring
from tillbook.risk.features import CASE
from tillbook.risk.workspace import RiskWorkspace
from tillbook.sources.schemas import require_columns


def require_model_artifacts(model_workspace: RiskWorkspace) -> None:
    """Raise unless a logistic model is saved together with its column lists and threshold."""
    model_workspace.load_logistic_model()
    model_workspace.feature_columns()
    if model_workspace.saved_threshold() is None:
        raise MissingInputError(
            f"the model in {model_workspace.store.path} has no decision threshold"
        )


def rescore(
    model_workspace: RiskWorkspace,
    workspace: RiskWorkspace,
    original_cases: DataFrame,
    corrected_cases: DataFrame,
) -> DataFrame:
    """Publish explained predictions for `corrected_cases` and compare them with the originals."""
    model = model_workspace.load_logistic_model()
    require_columns(
        corrected_cases, model_workspace.feature_columns(), "the cases to score"
    )
    workspace.write_features(corrected_cases)
    workspace.write_explanations(
        model, workspace.write_predictions(corrected_cases, model_workspace)
    )
    publishing.publish(workspace)

    previous_df = scoring.predictions(
        model, original_cases, model_workspace.saved_threshold()
    ).selectExpr(
        *CASE,
        "risk_probability AS previous_probability",
        "predicted_risk_band AS previous_band",
    )
    comparison_df = workspace.read("published/predictions").join(
        previous_df, CASE, "left"
    )
    return comparison_df.selectExpr(
        *CASE,
        "net_sales_revenue",
        "margin_risk_rate",
        "previous_band IS NULL AS is_new",
        "previous_probability",
        "previous_band",
        *scoring.PREDICTION_COLUMNS,
        *explain.DRIVERS,
        "recommended_action",
    ).drop("model_version")
