"""Risk pipeline stages. Each reads persisted upstream outputs, so it can run independently.

Artifacts are stored in the `risk` subdirectory of the output:

    features/   scoring_set, training_set
    model/      current, columns, metrics
    backtest/   scores, metrics
    outputs/    predictions, explained_predictions, top_drivers, feature_importance
    published/  predictions, top_drivers, feature_importance
"""

from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame

from tillbook.errors import InvalidDataError
from tillbook.quality.profiles import compute_value_frequencies
from tillbook.risk import explain, scoring
from tillbook.risk.encoding import Encoding
from tillbook.risk.features import CASE, EXCLUDED, LABEL
from tillbook.risk.logistic import LogisticModel
from tillbook.risk.scoring import RiskModel
from tillbook.risk.training import TrainingSet, fit_logistic
from tillbook.risk.trees import TreeModel
from tillbook.session import run_concurrently
from tillbook.sources.schemas import require_columns
from tillbook.sources.stored import Store


class RiskWorkspace:
    def __init__(self, output: Store):
        self.output = output
        self.store = Store(output.spark, output.join("risk"))

    def read(self, table: str) -> DataFrame:
        return self.store.table(table).read()

    def write_features(self, cases: DataFrame) -> DataFrame:
        """Write all cases for scoring and labelled cases for training; return the scoring set."""
        labelled_cases = cases.filter(f"{LABEL} IS NOT NULL")
        (scoring_set, _), _ = run_concurrently(
            self.store.spark,
            lambda: self.store.replace_all(
                "features", scoring_set=cases, training_set=labelled_cases
            ),
            lambda: self.output.report(
                risk_label_shares=compute_value_frequencies(
                    labelled_cases, LABEL, "cases", "share"
                )
            ),
        )
        return scoring_set

    def save_model(self, model: RiskModel) -> None:
        encoding = model.encoding
        document = {"name": model.name, "encoding": encoding.to_json()}
        if isinstance(model, TreeModel):
            document["ensemble"] = f"model/ensemble-{uuid4().hex}"
            model.ensemble.save(self.store.join(document["ensemble"]))
        else:
            document |= {
                "intercept": model.intercept,
                "coefficients": model.coefficients,
            }
        self.store.document("model/columns").write(
            {
                "feature_columns": encoding.columns,
                "numeric_columns": [column.name for column in encoding.numeric],
                "categorical_columns": [column.name for column in encoding.categorical],
                "excluded_columns": EXCLUDED,
            }
        )
        self.store.document("model/current").write(document)

    def load_model(self) -> RiskModel:
        document = self.store.document("model/current").read()
        encoding = Encoding.from_json(document["encoding"])
        if document["name"] == LogisticModel.name:
            return LogisticModel(
                encoding, document["intercept"], document["coefficients"]
            )
        return TreeModel.load(
            document["name"], encoding, self.store.join(document["ensemble"])
        )

    def load_logistic_model(self) -> LogisticModel:
        """Load the saved model for stages that need coefficients; raise if it is not logistic."""
        model = self.load_model()
        if not isinstance(model, LogisticModel):
            raise InvalidDataError(
                f"this step needs a logistic model, but {model.name} is saved"
            )
        return model

    def has_results(self) -> bool:
        """Return whether this workspace contains a saved model or any model outputs."""
        return self.store.document("model/current").exists() or bool(
            self.store.tables("outputs")
        )

    def saved_threshold(self) -> float | None:
        """Return the saved model's decision threshold, if any. Saving a new model clears it."""
        return self.store.document("model/current").read().get("decision_threshold")

    def save_threshold(self, threshold: float) -> None:
        document = self.store.document("model/current")
        document.write(document.read() | {"decision_threshold": threshold})

    def feature_columns(self) -> list[str]:
        return self.store.document("model/columns").read()["feature_columns"]

    def fit(self, cases: DataFrame) -> None:
        """Fit the logistic model on the training year, tune its threshold, and save both."""
        self.save_model(fit_logistic(TrainingSet.of(cases)))
        self.save_threshold(
            scoring.evaluate_model(self.load_model(), cases)["decision_threshold"]
        )

    def write_predictions(
        self, cases: DataFrame, source: Self | None = None
    ) -> DataFrame:
        """Score cases with the model saved here or in `source`; store them with their features."""
        source = source or self
        predictions_df = scoring.predictions(
            source.load_model(), cases, source.saved_threshold()
        )
        return self.store.table("outputs/predictions").replace(predictions_df)

    def train(self) -> DataFrame:
        """Fit and save the logistic model on the stored features; return its predictions."""
        self.fit(self.read("features/training_set"))
        return self.write_predictions(self.read("features/scoring_set"))

    def explain(self, source: Self | None = None) -> DataFrame:
        """Explain the predictions stored here or in `source`, and return the top drivers."""
        source = source or self
        model = source.load_logistic_model()
        feature_columns = source.feature_columns()
        cases = source.read("features/scoring_set")
        predictions_df = source.read("outputs/predictions")
        require_columns(cases, feature_columns, "the scoring set")
        require_columns(
            predictions_df,
            [*feature_columns, *scoring.PREDICTION_COLUMNS],
            "the predictions",
        )
        explain.require_same_cases(cases, predictions_df)
        return self.write_explanations(model, predictions_df)

    def write_explanations(
        self, model: LogisticModel, predictions_df: DataFrame
    ) -> DataFrame:
        """Write SHAP explanations for the given predictions, and return the top drivers."""
        shap_values = explain.shap_values_sql(model, predictions_df)
        explained_df, _ = self.store.replace_all(
            "outputs",
            explained_predictions=explain.with_drivers(predictions_df, shap_values),
            feature_importance=explain.feature_importance(predictions_df, shap_values),
        )
        drivers_df = explained_df.select(
            *CASE, LABEL, "risk_probability", *explain.DRIVER_DETAILS
        )
        return self.store.table("outputs/top_drivers").replace(drivers_df)
