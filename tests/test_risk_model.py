"""Test model fitting, scoring, explanations and publishing against a NumPy reference."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.brute_force import (
    ExpectedModel,
    get_risk_band,
    minimise_logistic_loss,
    roc_auc,
)
from tests.support import (
    run_sql_definition,
    create_df,
    index_by_key,
    collect_records,
    write_raw,
)
from tillbook.errors import InvalidDataError, MissingInputError
from tillbook.reports.jobs import revenue_exposed
from tillbook.risk import explain, jobs, logistic, scoring
from tillbook.risk.encoding import Encoding
from tillbook.risk.features import CASE, LABEL, SOURCE_MARTS, build_cases
from tillbook.risk.publishing import publish
from tillbook.risk.training import TrainingSet, fit_logistic
from tillbook.risk.workspace import RiskWorkspace
from tillbook.sources.stored import Store
from tillbook.warehouse.models import Warehouse

TOLERANCE = {"abs": 1e-6}


@pytest.fixture(scope="module")
def workspace(spark, refresh_dir):
    return RiskWorkspace(Store(spark, refresh_dir))


@pytest.fixture(scope="module")
def cases(workspace):
    return workspace.read("features/scoring_set")


def test_encoding_uses_training_statistics_only(spark):
    schema = "x double, flat double, never double, colour string, unknown string"
    rows = [
        (1.0, 0.1, None, "b", None),
        (3.0, 0.1, None, "a", None),
        (None, 0.1, None, None, None),
    ]
    encoding = Encoding.fit(create_df(spark, schema, rows))
    restored = Encoding.from_json(json.loads(json.dumps(encoding.to_json())))

    def encode_row(*row) -> dict:
        return dict(
            create_df(spark, schema, [row])
            .select(restored.one_row_per_input())
            .collect()
        )

    assert encode_row(None, 0.1, 5.0, None, "u") == {
        "x": 0,
        "flat": 0,
        "colour=a": 1,
        "colour=b": 0,
    }
    assert encode_row(4.0, 1.1, 5.0, "new", "u") == pytest.approx(
        {"x": 2 / np.std([1, 3, 2]), "flat": 1, "colour=a": 0, "colour=b": 0}
    )


def test_feature_matrix_is_empty_without_training_cases(spark, tmp_path):
    sale = {
        "date_id": 20250301,
        "store_id": "S1",
        "product_id": "P1",
        "net_sales_revenue": 5,
    }
    products = [{"product_id": "P1", "category": "Beauty"}]
    data_dir = write_raw(tmp_path, fact_sales=[sale], dim_product=products)
    assert jobs.risk_feature_matrix(spark, data_dir).count() == 0


@pytest.mark.parametrize("data", ["tiny_data", "messy_data"])
def test_coefficients_minimise_the_objective(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = ExpectedModel(data_dir)
    actual = index_by_key(jobs.risk_logistic_fit(spark, data_dir), "feature")
    assert {name: row["coefficient"] for name, row in actual.items()} == pytest.approx(
        {
            **dict(zip(expected.features, expected.coefficients)),
            "intercept": expected.intercept,
        },
        **TOLERANCE,
    )
    positive_count = sum(expected.cases[case][LABEL] for case in expected.training)
    assert actual["intercept"]["training_cases"] == len(expected.training)
    assert actual["intercept"]["positive_cases"] == positive_count


@pytest.mark.parametrize("difficulty", ["separable", "one positive", "outliers"])
def test_fit_converges_on_ill_conditioned_data(spark, difficulty):
    rng = np.random.default_rng(6)
    features = rng.standard_cauchy((2000, 6))
    features[:, 1] = features[:, 0]
    labels = {
        "separable": features[:, 0] > 3,
        "one positive": np.arange(2000) == 0,
        "outliers": (features[:, 2] > 0) ^ (np.abs(features[:, 2]) > 200),
    }[difficulty].astype(int)
    feature_names = [f"x{n}" for n in range(6)]
    df = spark.createDataFrame(pa.table([*features.T, labels], [*feature_names, LABEL]))

    model = fit_logistic(
        TrainingSet(df, Encoding.fit(df, [LABEL]), 2000, int(labels.sum()))
    )

    expected = minimise_logistic_loss(
        (features - features.mean(0)) / features.std(0), labels
    )
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        expected, abs=1e-5
    )
    assert model.coefficients["x0"] == model.coefficients["x1"]


def test_fallback_solver_matches_newton_solver(workspace, cases, monkeypatch):
    monkeypatch.setattr(logistic, "_NEWTON_STEPS", 1)
    fallback_model = fit_logistic(TrainingSet.of(cases))
    newton_model = workspace.load_model()
    assert fallback_model.coefficients == pytest.approx(
        newton_model.coefficients, abs=1e-3
    )


def test_high_cardinality_category_is_fully_encoded_and_fitted(spark):
    """With one case per category, each optimal weight's magnitude w satisfies w (1 + e^w) = 1."""
    store, count = Store(spark), 5000
    cases_df = spark.range(count, numPartitions=2).selectExpr(
        "2023 AS fiscal_year",
        "string(id) AS store_id",
        "concat('é', id) AS category",
        f"int(id % 2) AS {LABEL}",
    )
    RiskWorkspace(store).write_features(cases_df)

    matrix_df = jobs.risk_feature_matrix(spark, "unused", store.path).where(
        "store_id = '4321'"
    )
    features = {row["feature"]: row["value"] for row in collect_records(matrix_df)}
    assert features == {f"category=é{n}": float(n == 4321) for n in range(count)}

    fitted = index_by_key(
        jobs.risk_logistic_fit(spark, "unused", store.path, store.path), "feature"
    )
    weights = {f"category=é{n}": 0.401058 if n % 2 else -0.401058 for n in range(count)}
    assert {name: row["coefficient"] for name, row in fitted.items()} == pytest.approx(
        {**weights, "intercept": 0}, abs=1e-4
    )
    scored_df = RiskWorkspace(store).load_model().predict(cases_df)
    assert scored_df.where(f"(risk_probability > 0.5) = ({LABEL} = 1)").count() == count


def test_scoring_uses_the_saved_model_and_threshold(spark, workspace, cases):
    modified = RiskWorkspace(Store(spark))
    model = workspace.load_model()
    modified.write_features(cases)
    modified.save_model(replace(model, intercept=model.intercept + 2))
    modified.save_threshold(0.9)

    actual = index_by_key(
        jobs.risk_scoring(spark, "unused", refresh_dir=modified.output.path), *CASE
    )

    for case, row in index_by_key(workspace.read("outputs/predictions"), *CASE).items():
        numerator = np.exp(2) * row["risk_probability"]
        expected = numerator / (numerator + 1 - row["risk_probability"])
        assert actual[case]["risk_probability"] == pytest.approx(expected)
        assert actual[case]["decision_threshold"] == 0.9
    with pytest.raises(MissingInputError, match="outputs/predictions"):
        jobs.risk_top_drivers(spark, "unused", refresh_dir=modified.output.path)


def test_predictions(workspace, expected_model):
    actual = index_by_key(workspace.read("outputs/predictions"), *CASE)
    assert actual.keys() == expected_model.cases.keys()
    for case, row in actual.items():
        probability = row["risk_probability"]
        threshold = row["decision_threshold"]
        assert probability == pytest.approx(
            expected_model.probability(case), **TOLERANCE
        )
        assert threshold == pytest.approx(expected_model.threshold, **TOLERANCE)
        assert row["predicted_high_margin_risk"] == (probability >= threshold)
        assert row["predicted_risk_band"] == get_risk_band(probability, threshold)
    flagged_count = sum(
        actual[case]["predicted_high_margin_risk"] for case in expected_model.test
    )
    assert flagged_count == expected_model.metrics["tp"] + expected_model.metrics["fp"]


def test_scoring_from_raw_tables_matches_refresh(spark, small_data, workspace):
    stored = index_by_key(workspace.read("outputs/predictions"), *CASE)
    for case, row in index_by_key(jobs.risk_scoring(spark, small_data), *CASE).items():
        assert row == pytest.approx(
            {name: stored[case][name] for name in row}, **TOLERANCE
        )


def test_model_card(spark, small_data, refresh_dir, expected_model):
    card = index_by_key(jobs.risk_model_card(spark, small_data, refresh_dir), "metric")
    assert len(card) == 6
    for metric, row in card.items():
        assert row["value"] == pytest.approx(
            expected_model.metrics[metric], **TOLERANCE
        )
    assert card["precision"]["display"] == f"{expected_model.metrics['precision']:.1%}"
    assert card["roc_auc"]["display"] == f"{expected_model.metrics['roc_auc']:.3f}"


def test_top_drivers(workspace, expected_model):
    for case, row in index_by_key(workspace.read("outputs/top_drivers"), *CASE).items():
        expected = expected_model.shap_values(case)
        magnitudes = sorted(map(abs, expected.values()), reverse=True)
        assert len({row[driver] for driver in explain.DRIVERS}) == 3
        for driver, magnitude in zip(explain.DRIVERS, magnitudes):
            value = row[f"{driver}_shap_value"]
            assert (value, abs(value)) == pytest.approx(
                (expected[row[driver]], magnitude), **TOLERANCE
            )
            assert row[f"{driver}_effect"] == (
                explain.INCREASES_RISK if value > 0 else explain.REDUCES_RISK
            )


def test_driver_ties_break_by_name_and_first_matching_action_is_used(spark):
    def get_explanation(**shap_values: str):
        return explain.with_drivers(spark.range(1), shap_values).first()

    tied = get_explanation(
        units_sold="2D", shrink_value="-2D", avg_weeks_of_supply="0D", zeta="0D"
    )
    assert [tied[name] for name in explain.DRIVERS] == [
        "shrink_value",
        "units_sold",
        "avg_weeks_of_supply",
    ]
    assert tied.top_driver_3_effect == "Neutral"
    assert tied.recommended_action.startswith("Review demand planning")
    assert get_explanation(**{"region=RETURNS": "1D"}).recommended_action.startswith(
        "Investigate return"
    )
    assert (
        get_explanation(margin_at_risk="1D").recommended_action
        == explain.DEFAULT_ACTION
    )


def test_recommended_actions_match_stored_drivers(
    spark, small_data, refresh_dir, workspace
):
    stored = index_by_key(workspace.read("published/predictions"), *CASE)
    actual = index_by_key(
        jobs.risk_recommended_actions(spark, small_data, refresh_dir), *CASE
    )
    assert actual.keys() == stored.keys()
    for case, row in actual.items():
        drivers = " ".join(row[driver] for driver in explain.DRIVERS).lower()
        matching_actions = (
            text
            for keywords, text in explain.ACTIONS.items()
            if any(kw in drivers for kw in keywords)
        )
        assert row["recommended_action"] == next(
            matching_actions, explain.DEFAULT_ACTION
        )
        assert row == {name: stored[case][name] for name in row}


def test_feature_importance(spark, small_data, refresh_dir, expected_model):
    actual = collect_records(
        jobs.risk_feature_importance(spark, small_data, refresh_dir)
    )
    shap_values = [expected_model.shap_values(case) for case in expected_model.cases]
    assert {
        row["feature"]: row["mean_abs_shap_value"] for row in actual
    } == pytest.approx(
        {
            name: np.mean([abs(case[name]) for case in shap_values])
            for name in expected_model.features
        },
        **TOLERANCE,
    )
    ranked = sorted(
        actual, key=lambda row: (-row["mean_abs_shap_value"], row["feature"])
    )
    assert [row["importance_rank"] for row in ranked] == list(range(1, len(actual) + 1))
    labels = index_by_key(actual, "feature_label")
    assert labels["Store format = Standard"]["feature"] == "store_format=Standard"
    assert not any("_" in label for label in labels)


def test_revenue_exposed(spark, small_data, refresh_dir, workspace):
    predictions = collect_records(workspace.read("outputs/predictions"))
    groups = collect_records(revenue_exposed(spark, small_data, refresh_dir))
    assert sum(group["cases"] for group in groups) == len(predictions)
    for group in groups:
        keys = ("fiscal_year", "region", "category")
        group_rows = [
            row for row in predictions if all(row[key] == group[key] for key in keys)
        ]
        flagged = [row for row in group_rows if row["predicted_high_margin_risk"]]
        assert group["high_risk_count"] == len(flagged)
        assert group["revenue_exposed"] == sum(
            row["net_sales_revenue"] for row in flagged
        )
        bands = [row["predicted_risk_band"] for row in group_rows]
        assert group["critical_count"] == bands.count("Critical")


def test_republishing_adds_no_duplicates_and_nulls_non_finite_values(
    spark, workspace, tmp_path
):
    store = Store(spark, tmp_path)
    target = RiskWorkspace(store)
    with pytest.raises(MissingInputError, match="explained_predictions"):
        publish(target)
    outputs = {
        name: workspace.read(f"outputs/{name}")
        for name in ("explained_predictions", "top_drivers", "feature_importance")
    }
    outputs["explained_predictions"] = outputs["explained_predictions"].withColumns(
        {
            "gross_margin_rate": lit(float("-inf")),
            "avg_weeks_of_supply": lit(float("nan")),
        }
    )
    store.replace_all("risk/outputs", **outputs)

    publish(target)
    yearly_summaries = collect_records(publish(target))

    published = index_by_key(target.read("published/predictions"), *CASE)
    assert sum(summary["row_count"] for summary in yearly_summaries) == len(published)
    for summary in yearly_summaries:
        assert summary["row_count"] == summary["driver_rows"]
        assert (
            summary["row_count"]
            == summary["rows_with_outcome"] + summary["rows_without_outcome"]
        )
    for row in published.values():
        assert row["gross_margin_rate"] is None and row["avg_weeks_of_supply"] is None
    tables = ("predictions", "top_drivers", "feature_importance")
    timestamps = {
        row["loaded_at"]
        for t in tables
        for row in collect_records(target.read(f"published/{t}"))
    }
    assert len(timestamps) == 1


def test_explain_and_publish_jobs_match_refresh(
    spark, small_data, refresh_dir, workspace
):
    drivers = index_by_key(
        jobs.risk_top_drivers(spark, small_data, refresh_dir=refresh_dir), *CASE
    )
    stored = index_by_key(workspace.read("published/predictions"), *CASE)
    assert drivers.keys() == stored.keys()
    for case, row in drivers.items():
        assert row == pytest.approx(
            {name: stored[case][name] for name in row}, **TOLERANCE
        )

    for summary in collect_records(
        jobs.publish_risk_outputs(spark, small_data, refresh_dir=refresh_dir)
    ):
        year_rows = [
            row for case, row in stored.items() if case[0] == summary["fiscal_year"]
        ]
        flags = [row["predicted_high_margin_risk"] for row in year_rows]
        mean_risk = np.mean([row["risk_probability"] for row in year_rows])
        assert (summary["row_count"], summary["predicted_high_risk_count"]) == (
            len(flags),
            sum(flags),
        )
        assert summary["distinct_stores"] == len({row["store_id"] for row in year_rows})
        assert summary["avg_risk_probability"] == pytest.approx(mean_risk, **TOLERANCE)


def test_invalid_inputs_raise_descriptive_errors(spark, tiny_data, workspace, cases):
    model = workspace.load_model()
    marts = Warehouse(spark, tiny_data).models(SOURCE_MARTS)
    marts["mart_inventory_health"] = marts["mart_inventory_health"].drop(
        "stockout_rate"
    )
    with pytest.raises(
        MissingInputError, match="mart_inventory_health .* stockout_rate"
    ):
        build_cases(marts)
    with pytest.raises(InvalidDataError, match="both classes"):
        TrainingSet.of(cases.where(f"{LABEL} = 0"))
    with pytest.raises(InvalidDataError, match="both classes"):
        TrainingSet.of(cases.where("fiscal_year > 2023"))
    with pytest.raises(InvalidDataError, match="2024 has no labelled cases"):
        scoring.predictions(model, cases.where("fiscal_year <> 2024"))
    with pytest.raises(MissingInputError, match="refund_amount"):
        scoring.predictions(model, cases.drop("refund_amount"))
    with pytest.raises(InvalidDataError, match="different cases"):
        explain.require_same_cases(cases, cases.union(cases.limit(1)))


def test_return_propensity_is_calibrated_with_auc_comparable_to_baseline(
    spark, medium_data
):
    scored = jobs.return_propensity_model(spark, medium_data).toArrow().to_pandas()
    baseline = {
        r["sales_id"]: r["return_probability"]
        for r in run_sql_definition("expected_returns", medium_data)
    }
    training, holdout = (scored[scored.fiscal_year == year] for year in (2023, 2024))

    assert scored.sales_id.is_unique and scored.return_probability.between(0, 1).all()
    assert training.returned.sum() >= 1000
    assert training.return_probability.mean() == pytest.approx(
        training.returned.mean(), rel=1e-4
    )
    baseline_auc = roc_auc(holdout.sales_id.map(baseline), holdout.returned)
    assert roc_auc(holdout.return_probability, holdout.returned) >= baseline_auc - 0.03


def test_return_propensity_handles_messy_data_and_no_returns(
    spark, messy_data, tmp_path
):
    scored = collect_records(jobs.return_propensity_model(spark, messy_data))
    dated_sales = [
        row
        for row in run_sql_definition("sales_enriched", messy_data)
        if row["fiscal_year"]
    ]
    assert len(scored) == len(dated_sales)
    assert all(0 <= row["return_probability"] <= 1 for row in scored)
    no_returns_dir = write_raw(tmp_path, fact_sales=[{"date_id": 20230301}])
    assert (
        jobs.return_propensity_model(spark, no_returns_dir).first().return_probability
        == 0
    )
