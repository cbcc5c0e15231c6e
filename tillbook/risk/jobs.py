"""Jobs for feature engineering, model training, scoring and explainability.

A case is one store and category in one fiscal year. Each job starts from the raw tables, or from
the marts, cases, model and predictions that a previous run has stored in `refresh_dir`.

The scoring, explanation and publishing jobs fit a model only if neither `refresh_dir` nor
`output_dir` contains a model or its outputs. Otherwise they reuse the stored artifacts, and fail
if a required one is missing.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import (
    literal,
    alias_expressions,
    explode_structs,
    struct_sql,
)
from tillbook.ingest.upserts import merge_all
from tillbook.operators.joins import union_all
from tillbook.risk import (
    backtest,
    explain,
    features,
    propensity,
    publishing,
    restated,
    scoring,
    selection,
    trees,
)
from tillbook.risk.encoding import Encoding
from tillbook.risk.features import CASE, EXCLUDED, LABEL, TRAINING_YEAR
from tillbook.risk.study import RiskArtifactLoader
from tillbook.risk.training import TrainingSet, fit_logistic
from tillbook.risk.workspace import RiskWorkspace
from tillbook.session import run_concurrently
from tillbook.sources.raw import RawLayer
from tillbook.sources.stored import Store
from tillbook.warehouse.models import Warehouse
from tillbook.warehouse.storage import open_warehouse


def inventory_features(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Build yearly inventory features per region, store format and category."""
    weekly_inventory = open_warehouse(spark, data_dir, refresh_dir).model(
        "mart_inventory_health"
    )
    return features.build_stock_features(weekly_inventory)


def supply_features(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Build yearly delivery features per category."""
    warehouse = open_warehouse(spark, data_dir, refresh_dir)
    return features.supply_features(
        warehouse.model("mart_fulfillment_reliability"),
        warehouse.model("mart_supplier_performance"),
    )


def risk_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_dir: str | None = None,
) -> DataFrame:
    """Build and store all cases with their features and next year's high-risk label."""
    marts = open_warehouse(spark, data_dir, refresh_dir).models(features.SOURCE_MARTS)
    return RiskWorkspace(Store(spark, output_dir)).write_features(
        features.build_cases(marts)
    )


def risk_feature_matrix(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Return the imputed, scaled and encoded features, with one row per case and feature."""
    cases = RiskArtifactLoader(spark, data_dir, refresh_dir).cases
    encoding = Encoding.fit(features.labelled(cases, TRAINING_YEAR), EXCLUDED)
    return cases.select(*CASE, encoding.one_row_per_input())


def risk_baseline_evaluation(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Evaluate a baseline that predicts next year's risk from this year's margin risk rate."""
    warehouse = open_warehouse(spark, data_dir, refresh_dir)
    cases = features.build_margin_cases(
        warehouse.model("mart_store_category_profitability")
    )
    rates = features.with_next_year_rate(cases.select(*CASE, "margin_risk_rate"))
    return scoring.evaluate_score(features.with_label(rates), "margin_risk_rate")


def risk_logistic_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_dir: str | None = None,
) -> DataFrame:
    """Fit and save the logistic model, and return its coefficients."""
    training = TrainingSet.of(RiskArtifactLoader(spark, data_dir, refresh_dir).cases)
    model = fit_logistic(training)
    RiskWorkspace(Store(spark, output_dir)).save_model(model)
    coefficients = {**model.coefficients, "intercept": model.intercept}.items()
    return spark.range(1, numPartitions=1).select(
        explode_structs(
            struct_sql(feature=literal(name), coefficient=literal(c))
            for name, c in coefficients
        ),
        *alias_expressions(
            training_cases=f"{training.size}L", positive_cases=f"{training.positives}L"
        ),
    )


def risk_tree_scores(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Score every case with the random forest and gradient boosting benchmark models."""
    cases = RiskArtifactLoader(spark, data_dir, refresh_dir).cases
    training = TrainingSet.of(cases)
    fit_tasks = (
        partial(trees.TreeModel.fit, name, training) for name in trees.PARAMETERS
    )
    return union_all(
        model.predict(cases).select(
            *CASE,
            *alias_expressions(model=literal(model.name)),
            LABEL,
            "risk_probability",
        )
        for model in run_concurrently(spark, *fit_tasks)
    )


def risk_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_dir: str | None = None,
) -> DataFrame:
    """Compare the three models at their tuned thresholds; save the best and its predictions."""
    workspace = _with_features(spark, data_dir, output_dir, refresh_dir)
    selection.select_model(workspace)
    return selection.load_model_comparison(workspace)


def risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_dir: str | None = None,
) -> DataFrame:
    """Score all cases with the saved logistic model, and store their flags and risk bands."""
    cases = RiskArtifactLoader(spark, data_dir, refresh_dir).cases
    workspace = RiskWorkspace(Store(spark, output_dir))
    if previous_run := _earlier_run(spark, refresh_dir, output_dir):
        previous_run.load_logistic_model()
    else:
        workspace.fit(cases)
    return workspace.write_predictions(cases, previous_run).select(
        *CASE, LABEL, *scoring.PREDICTION_COLUMNS
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score, explain and publish the corrected cases with a saved model.

    Returns the predictions before and after the corrections.

    `model_dir` is the output of a previous run and is treated as read-only. If it is omitted, the
    default logistic model is first fitted on the uncorrected tables.
    """
    output = Store(spark, output_dir)
    model_workspace = RiskWorkspace(Store(spark, model_dir))

    def prepare_original_cases() -> DataFrame:
        cases = RiskArtifactLoader(spark, data_dir).cases
        if not model_dir:
            model_workspace.fit(cases)
        return cases

    def prepare_corrected_cases() -> DataFrame:
        merged = merge_all(output, RawLayer(spark, data_dir))
        warehouse = Warehouse(
            spark, data_dir, **{name: merged[name].rows() for name in merged}
        )
        return features.build_cases(warehouse.models(features.SOURCE_MARTS))

    if model_dir:
        restated.require_model_artifacts(model_workspace)
    original_cases, corrected_cases = run_concurrently(
        spark, prepare_original_cases, prepare_corrected_cases
    )
    return restated.rescore(
        model_workspace, RiskWorkspace(output), original_cases, corrected_cases
    )


def risk_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_dir: str | None = None,
) -> DataFrame:
    """Train every model on one year, tune on the next, and evaluate on a third, holdout year."""
    outcomes = backtest.compute_outcome_rates(Warehouse(spark, data_dir))
    cases = backtest.with_holdout_labels(
        RiskArtifactLoader(spark, data_dir, refresh_dir).cases, outcomes
    )
    return backtest.run(RiskWorkspace(Store(spark, output_dir)), cases)


def risk_model_card(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Build a table of the scoring model's threshold and test metrics for model approval."""
    return scoring.build_model_card(
        RiskArtifactLoader(spark, data_dir, refresh_dir).predictions
    )


def risk_top_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_dir: str | None = None,
) -> DataFrame:
    """Compute and store the top three contributing features for each prediction."""
    if previous_run := _earlier_run(spark, refresh_dir, output_dir):
        return RiskWorkspace(Store(spark, output_dir)).explain(previous_run)
    workspace = _with_features(spark, data_dir, output_dir, refresh_dir)
    workspace.train()
    return workspace.explain()


def risk_feature_importance(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Rank the model's features by mean absolute SHAP value."""
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    return explain.feature_importance(
        artifacts.cases, explain.shap_values_sql(artifacts.model, artifacts.cases)
    )


def risk_recommended_actions(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Recommend a business action for each case based on its top three drivers."""
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    explained_df = explain.with_drivers(
        artifacts.cases, explain.shap_values_sql(artifacts.model, artifacts.cases)
    )
    return explained_df.select(*CASE, *explain.DRIVERS, "recommended_action")


def publish_risk_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_dir: str | None = None,
) -> DataFrame:
    """Publish explained predictions, top drivers and feature importance, and return a summary."""
    if previous_run := _earlier_run(spark, refresh_dir, output_dir):
        return publishing.publish(RiskWorkspace(Store(spark, output_dir)), previous_run)
    workspace = _with_features(spark, data_dir, output_dir, refresh_dir)
    workspace.train()
    workspace.explain()
    return publishing.publish(workspace)


def return_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sales line's return probability with a model trained on the first year."""
    warehouse = Warehouse(spark, data_dir)
    return propensity.score_lines(
        warehouse.sales, warehouse.returns, warehouse.products, warehouse.calendar
    )


def _earlier_run(spark: SparkSession, *directories: str | None) -> RiskWorkspace | None:
    workspaces = (
        RiskWorkspace(Store(spark, directory)) for directory in directories if directory
    )
    return next(filter(RiskWorkspace.has_results, workspaces), None)


def _with_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, refresh_dir: str | None
) -> RiskWorkspace:
    workspace = RiskWorkspace(Store(spark, output_dir))
    workspace.write_features(RiskArtifactLoader(spark, data_dir, refresh_dir).cases)
    return workspace
