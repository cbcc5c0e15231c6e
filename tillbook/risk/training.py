"""Training set preparation for the risk models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.errors import InvalidDataError
from tillbook.functions.expressions import literal
from tillbook.risk.encoding import Encoding
from tillbook.risk.features import CASE, EXCLUDED, LABEL, TRAINING_YEAR, labelled
from tillbook.risk.logistic import LogisticModel
from tillbook.session import run_concurrently
from tillbook.sources.schemas import require_columns


@dataclass(frozen=True)
class TrainingSet:
    rows: DataFrame
    encoding: Encoding
    size: int
    positives: int

    @classmethod
    def of(cls, cases: DataFrame, fiscal_year: int = TRAINING_YEAR) -> "TrainingSet":
        """Build a training set from one year's labelled cases, which must include both classes."""
        require_columns(cases, [*CASE, LABEL], "the training data")
        train_df = labelled(cases, fiscal_year)
        encoding, (size, positives) = run_concurrently(
            cases.sparkSession,
            lambda: Encoding.fit(train_df, EXCLUDED),
            train_df.selectExpr("count(*)", f"count_if({LABEL} = 1)").first,
        )
        if not 0 < positives < size:
            raise InvalidDataError(
                f"training needs both classes, but fiscal year {fiscal_year} has {positives} "
                f"high-risk cases among {size} labelled ones"
            )
        return cls(train_df, encoding, size, positives)

    @property
    def balanced_weight(self) -> str:
        """SQL expression for sample weights that give each class half of the total weight."""
        positive_weight, negative_weight = (
            literal(self.size / (2 * class_count))
            for class_count in (self.positives, self.size - self.positives)
        )
        return f"if({LABEL} = 1, {positive_weight}, {negative_weight})"


def fit_logistic(training: TrainingSet) -> LogisticModel:
    return LogisticModel.fit(
        training.rows, training.encoding, LABEL, training.balanced_weight
    )
