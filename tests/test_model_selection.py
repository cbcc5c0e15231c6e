"""Tests for the tree-based benchmark models and selection among the three candidate models."""

import numpy as np
import pytest

from tests.brute_force import roc_auc
from tests.support import run_sql_definition, index_by_key
from tillbook.errors import InvalidDataError, MissingInputError
from tillbook.risk import jobs, scoring, trees
from tillbook.risk.features import CASE, LABEL
from tillbook.risk.training import TrainingSet
from tillbook.risk.workspace import RiskWorkspace
from tillbook.session import run_concurrently
from tillbook.sources.stored import Store


@pytest.fixture(scope="module")
def trained(spark, small_data, medium_data):
    """Run benchmark scoring and model selection concurrently, since both are slow."""
    store = Store(spark)
    scores, comparison = run_concurrently(
        spark,
        lambda: jobs.risk_tree_scores(spark, medium_data).toArrow().to_pandas(),
        lambda: index_by_key(
            jobs.risk_model_selection(spark, small_data, store.path), "model"
        ),
    )
    return scores, comparison, store


@pytest.mark.parametrize("model", trees.PARAMETERS)
def test_tree_models_generalize_to_holdout_year(trained, medium_data, model):
    scores = trained[0].query("model == @model")
    (baseline,) = run_sql_definition("risk_baseline_evaluation", medium_data)
    labelled_df = scores.dropna(subset=LABEL)
    train_df, holdout_df = (
        labelled_df[labelled_df.fiscal_year == year] for year in (2023, 2024)
    )

    assert len(scores) == len(run_sql_definition("risk_features", medium_data))
    assert scores.risk_probability.between(0, 1).all()
    assert len(train_df) >= 1000
    assert np.diff(train_df.groupby(LABEL).risk_probability.mean()) > 0
    assert (
        roc_auc(holdout_df.risk_probability, holdout_df[LABEL])
        >= baseline["roc_auc"] - 0.1
    )


def test_selection_reports_all_models_and_saves_best_model(trained, expected_model):
    _, comparison, store = trained
    assert list(comparison) == [
        "logistic_regression",
        "random_forest",
        "gradient_boosting",
    ]
    logistic_metrics = comparison["logistic_regression"]
    assert {
        name: logistic_metrics[name] for name in expected_model.metrics
    } == pytest.approx(expected_model.metrics, abs=1e-6)
    for row in comparison.values():
        assert row["train_rows"] == len(expected_model.training)
        assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["test_rows"]
        assert row["tp"] + row["fn"] == row["test_positives"]

    (selected,) = [row for row in comparison.values() if row["selected"]]
    assert selected["model"] == scoring.best_model(comparison)
    workspace = RiskWorkspace(store)
    assert workspace.load_model().name == selected["model"]
    predictions = index_by_key(workspace.read("outputs/predictions"), *CASE)
    assert predictions.keys() == expected_model.cases.keys()
    predicted_positives = sum(
        predictions[key]["predicted_high_margin_risk"] for key in expected_model.test
    )
    assert predicted_positives == selected["tp"] + selected["fp"]
    saved_results = store.document("risk/model/metrics").read()["model_results"]
    assert saved_results["random_forest"]["parameters"]["numTrees"] == 300


@pytest.mark.parametrize(
    ("a", "b", "winner"),
    [
        ((0.55, 0.6, 0.5, 0.5), (0.54, 0.9, 0.9, 0.9), "a"),
        ((0.9, 0.6, 0.9, 0.9), (0.6, 0.7, 0.5, 0.5), "b"),
        ((0.9, 0.7, 0.5, 0.9), (0.6, 0.7, 0.6, 0.5), "b"),
        ((0.3, 0.9, 0.9, 0.4), (0.4, 0.6, 0.5, 0.5), "b"),
        ((0.6, 0.7, 0.5, 0.5), (0.7, 0.7, 0.5, 0.5), "a"),
    ],
)
def test_best_model_ranks_by_recall_if_min_precision_is_met_else_by_f1(a, b, winner):
    metrics = ("precision", "recall", "roc_auc", "f1")
    assert (
        scoring.best_model({"a": dict(zip(metrics, a)), "b": dict(zip(metrics, b))})
        == winner
    )


def test_saved_forest_reproduces_scores_but_does_not_support_explanations(
    spark, refresh_dir
):
    features_df = RiskWorkspace(Store(spark, refresh_dir)).read("features/scoring_set")
    forest = trees.TreeModel.fit(trees.FOREST, TrainingSet.of(features_df))
    workspace = RiskWorkspace(Store(spark))
    workspace.write_features(features_df)
    workspace.save_model(forest)
    workspace.save_threshold(0.5)

    reloaded_predictions = index_by_key(workspace.write_predictions(features_df), *CASE)

    for key, row in index_by_key(forest.predict(features_df), *CASE).items():
        assert reloaded_predictions[key]["risk_probability"] == row["risk_probability"]
    with pytest.raises(InvalidDataError, match="needs a logistic model"):
        workspace.explain()
    for job in (jobs.risk_scoring, jobs.risk_top_drivers):
        with pytest.raises(InvalidDataError, match="needs a logistic model"):
            job(spark, "unused", refresh_dir=workspace.output.path)
    with pytest.raises(InvalidDataError, match="needs a logistic model"):
        jobs.risk_top_drivers(spark, "unused", output_dir=workspace.output.path)
    with pytest.raises(InvalidDataError, match="needs a logistic model"):
        jobs.saved_model_scoring(spark, "unused", model_dir=workspace.output.path)
    with pytest.raises(MissingInputError, match="explained_predictions"):
        jobs.publish_risk_outputs(spark, "unused", output_dir=workspace.output.path)
    assert workspace.load_model().name == trees.FOREST
