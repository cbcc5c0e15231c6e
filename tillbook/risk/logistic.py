"""L2-regularised logistic regression, fitted with MLlib and scored as a SQL expression."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.functions.expressions import literal, alias_expressions
from tillbook.risk.encoding import Encoding
from tillbook.sources.schemas import require_columns

# A Newton step is cubic in the number of features. Above this limit, fall back to L-BFGS, which
# finds the same minimum.
_NEWTON_WIDTH = 500
_NEWTON_STEPS = 40
_NEWTON_TOLERANCE = 1e-7

# Small enough that a prior pseudo-observation's loss is quadratic to nine digits.
_PRIOR_INPUT = 2.0**-13

# The solver initialises from the sample weights and overshoots if they are large.
# Scaling them down uniformly leaves the solution unchanged and makes it start from zero.
_WEIGHT_SCALE = 2.0**-30

# Round off floating-point noise from nondeterministic summation order, so that runs are
# reproducible and identical features get equal coefficients.
_COEFFICIENT_DIGITS = 8


@dataclass(frozen=True)
class LogisticModel:
    name: ClassVar[str] = "logistic_regression"
    parameters: ClassVar[dict] = {"l2_penalty": 1.0, "class_weights": "balanced"}

    encoding: Encoding
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, rows: DataFrame, encoding: Encoding, label: str, weight: str
    ) -> "LogisticModel":
        """Minimise the weighted log loss plus half the sum of squared coefficients.

        The intercept is not penalised. Both classes, 0 and 1, must be present.
        """
        train_df = rows.select(
            "*",
            *alias_expressions(_label=f"double({label})", _weight=f"double({weight})"),
        )
        solution = _solve_by_newton(train_df, encoding) or _solve_by_lbfgs(
            train_df, encoding
        )
        *coefficients, intercept = (
            round(float(value), _COEFFICIENT_DIGITS) + 0.0 for value in solution
        )
        return cls(
            encoding, intercept, dict(zip(encoding.inputs(), coefficients, strict=True))
        )

    def impacts(self, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
        """Return SQL for each feature's log-odds contribution, with optional column overrides."""
        inputs = self.encoding.inputs(overrides).items()
        return {
            name: f"({literal(self.coefficients[name])} * {sql})"
            for name, sql in inputs
        }

    def terms(self, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
        """Return the `impacts` summed per source column, which is sufficient for scoring."""
        return self.encoding.weighted(self.coefficients, overrides)

    def probability(self, terms: Iterable[str]) -> str:
        """Return SQL that applies the sigmoid to the sum of the intercept and `terms`."""
        return (
            f"(1 / (1 + exp(-{balanced_sum_sql([literal(self.intercept), *terms])})))"
        )

    def predict(
        self, rows: DataFrame, output_col: str = "risk_probability"
    ) -> DataFrame:
        require_columns(rows, self.encoding.columns, "the data to score")
        return rows.withColumn(
            output_col, expr(self.probability(self.terms().values()))
        )


def balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree to limit expression depth when there are many terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({balanced_sum_sql(terms[:middle])} + {balanced_sum_sql(terms[middle:])})"


def _solve_by_newton(train_df: DataFrame, encoding: Encoding) -> list[float] | None:
    """Fit the coefficients and intercept by iteratively reweighted least squares (IRLS).

    Returns None if there are too many features or the solver does not converge.

    Several features are nearly collinear, so L-BFGS needs hundreds of passes over the data where
    IRLS needs about ten. The solver rescales `regParam` in every iteration, so the L2 penalty is
    applied through data augmentation instead (Greenland and Christensen, 2001): each coefficient b
    gets a pseudo-observation with feature value s, label 1/2 and weight 4/s^2, whose loss
    approaches b^2/2 plus a constant for small s.
    """
    num_features = len(encoding.inputs())
    if num_features > _NEWTON_WIDTH:
        return None
    prior_features_sql = f"transform(sequence(0, {num_features}), n -> if(n = id, {literal(_PRIOR_INPUT)}, 0))"
    prior_df = train_df.sparkSession.range(num_features, numPartitions=1).select(
        *alias_expressions(
            features=array_to_vector(expr(prior_features_sql)),
            _label=literal(0.5),
            _weight=literal(_WEIGHT_SCALE * 4 / _PRIOR_INPUT**2),
        )
    )
    scaled_weight_sql = f"_weight * {literal(_WEIGHT_SCALE)}"
    observed_df = encoding.with_vector(train_df, "1D").selectExpr(
        "features", "_label", scaled_weight_sql
    )
    solver = GeneralizedLinearRegression(
        family="binomial",
        labelCol="_label",
        weightCol="_weight",
        fitIntercept=False,
        maxIter=_NEWTON_STEPS,
        tol=_NEWTON_TOLERANCE,
    )
    augmented_df = observed_df.toDF(*prior_df.columns).union(prior_df).persist()
    try:
        model = solver.fit(augmented_df)
    finally:
        augmented_df.unpersist()
    return (
        list(model.coefficients)
        if model.summary.numIterations < _NEWTON_STEPS
        else None
    )


def _solve_by_lbfgs(train_df: DataFrame, encoding: Encoding) -> list[float]:
    """Fit the coefficients and intercept with L-BFGS.

    Needs more passes than IRLS, but supports any number of features and its line search prevents
    overshooting.
    """
    total_weight = train_df.selectExpr("sum(_weight)").first()[0]
    model = LogisticRegression(
        labelCol="_label",
        weightCol="_weight",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    ).fit(encoding.with_vector(train_df).select("features", "_label", "_weight"))
    return [*model.coefficients.toArray(), model.intercept]
