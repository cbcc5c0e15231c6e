"""Tree ensembles used as benchmarks for the logistic model."""

import math
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillbook.functions.expressions import alias_expressions
from tillbook.risk.encoding import Encoding
from tillbook.risk.features import CASE, LABEL
from tillbook.risk.training import TrainingSet
from tillbook.sources.schemas import require_columns
from tillbook.sources.scratch import ensure_checkpoint_dir

FOREST = "random_forest"
BOOSTING = "gradient_boosting"

PARAMETERS = {
    FOREST: {
        "numTrees": 300,
        "maxDepth": 8,
        "minInstancesPerNode": 5,
        "weightCol": "class_weight",
        "seed": 42,
    },
    BOOSTING: {"maxIter": 200, "maxDepth": 3, "stepSize": 0.05, "seed": 42},
}

_ESTIMATORS = {FOREST: RandomForestClassifier, BOOSTING: GBTClassifier}
_MODEL_CLASSES = {
    FOREST: RandomForestClassificationModel,
    BOOSTING: GBTClassificationModel,
}

_CASES_PER_TASK = 50_000


@dataclass(frozen=True)
class TreeModel:
    name: str
    encoding: Encoding
    ensemble: Model

    @classmethod
    def fit(cls, name: str, training: TrainingSet) -> "TreeModel":
        """Fit the named ensemble on the training set.

        MLlib samples per partition, so the cases are repartitioned and sorted for reproducibility.
        """
        ensure_checkpoint_dir(training.rows.sparkSession)
        encoding = training.encoding.unscaled()
        train_df = (
            encoding.with_vector(training.rows)
            .repartition(math.ceil(training.size / _CASES_PER_TASK), *CASE)
            .sortWithinPartitions(*CASE)
            .select(
                LABEL,
                "features",
                *alias_expressions(class_weight=training.balanced_weight),
            )
            .checkpoint()
        )
        estimator = _ESTIMATORS[name](labelCol=LABEL, **PARAMETERS[name])
        return cls(name, encoding, estimator.fit(train_df))

    @classmethod
    def load(cls, name: str, encoding: Encoding, path: str) -> "TreeModel":
        return cls(name, encoding, _MODEL_CLASSES[name].load(path))

    @property
    def parameters(self) -> dict:
        return PARAMETERS[self.name]

    def predict(
        self, rows: DataFrame, output_col: str = "risk_probability"
    ) -> DataFrame:
        require_columns(rows, self.encoding.columns, "the data to score")
        scored_df = self.ensemble.transform(self.encoding.with_vector(rows))
        return scored_df.select(
            *rows.columns, vector_to_array("probability")[1].alias(output_col)
        )
