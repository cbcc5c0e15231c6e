"""Tests for the backtest, fitting only the logistic model instead of the usual three."""

import pytest

from tests.brute_force import roc_auc
from tests.support import run_sql_definition, index_by_key, collect_records, write_raw
from tillbook.errors import InvalidDataError
from tillbook.risk import backtest
from tillbook.risk.features import LABEL, LABEL_THRESHOLD
from tillbook.risk.training import fit_logistic
from tillbook.risk.workspace import RiskWorkspace
from tillbook.sources.stored import Store
from tillbook.warehouse.models import Warehouse


@pytest.fixture(scope="module")
def cases(spark, refresh_dir):
    return RiskWorkspace(Store(spark, refresh_dir)).read("features/scoring_set")


def test_outcome_rates_combine_old_and_new_tables_within_fiscal_year(spark, tmp_path):
    def make_row(date_id: int, store_id: str = "S1", **values) -> dict:
        return {"date_id": date_id, "store_id": store_id, "product_id": "P1", **values}

    markdown_fields = {"quantity_sold": 2, "unit_price": 10, "final_sale_price": 9}
    data_dir = write_raw(
        tmp_path,
        dim_product=[{"product_id": "P1", "category": "Beauty"}],
        fact_sales=[
            make_row(20260131, net_sales_revenue=999),
            make_row(20260201, net_sales_revenue=40),
        ],
        fact_sales_2026=[
            make_row(20270130, net_sales_revenue=60, **markdown_fields),
            make_row(20270131, net_sales_revenue=999),
            make_row(20260601, "S2", net_sales_revenue=0),
        ],
        fact_return=[make_row(20260205, refund_amount=4)],
        fact_shrink_event=[make_row(20260202, estimated_shrink_value=8)],
        fact_leakage_2026=[
            make_row(20260601, amount=16),
            make_row(20260601),
            make_row(20260601, "S3", amount=1),
        ],
    )
    rates = backtest.compute_outcome_rates(Warehouse(spark, data_dir)).collect()
    assert list(map(tuple, rates)) == [("S1", "Beauty", 0.3)]


def test_thresholds_tuned_on_one_year_are_evaluated_on_the_next(
    spark, small_data, cases, expected_model
):
    outcomes_df = backtest.compute_outcome_rates(Warehouse(spark, small_data))
    labelled_df = backtest.with_holdout_labels(cases, outcomes_df)
    metrics_df = backtest.run(RiskWorkspace(Store(spark)), labelled_df, [fit_logistic])
    actual = index_by_key(metrics_df, "model", "fiscal_year")

    (baseline,) = run_sql_definition("risk_baseline_evaluation", small_data)
    rates = index_by_key(outcomes_df, "store_id", "category")
    holdout_labels = {
        case: rates[case[1:]]["outcome_rate"] >= row[LABEL_THRESHOLD]
        for case, row in expected_model.cases.items()
        if case[0] == 2025 and case[1:] in rates
    }
    reference_models = {
        "baseline": (
            baseline,
            lambda case: expected_model.cases[case]["margin_risk_rate"],
        ),
        "logistic_regression": (expected_model.metrics, expected_model.probability),
    }
    for model, (expected, score) in reference_models.items():
        tuning_metrics = actual[model, 2024]
        holdout_metrics = actual[model, 2025]
        for name in expected.keys() & tuning_metrics.keys():
            assert tuning_metrics[name] == pytest.approx(expected[name], abs=1e-6)
        assert (
            holdout_metrics["decision_threshold"]
            == tuning_metrics["decision_threshold"]
        )
        flagged_labels = [
            holdout_labels[case]
            for case in holdout_labels
            if score(case) >= expected["decision_threshold"]
        ]
        assert (holdout_metrics["cases"], holdout_metrics["positives"]) == (
            len(holdout_labels),
            sum(holdout_labels.values()),
        )
        assert (holdout_metrics["tp"], holdout_metrics["fp"]) == (
            flagged_labels.count(True),
            flagged_labels.count(False),
        )
        assert holdout_metrics["roc_auc"] == pytest.approx(
            roc_auc([*map(score, holdout_labels)], [*holdout_labels.values()])
        )


def test_years_without_labels(spark, cases):
    workspace = RiskWorkspace(Store(spark))
    (row,) = collect_records(
        backtest.run(workspace, cases, []).filter("fiscal_year = 2025")
    )
    assert {name for name, value in row.items() if value != 0} == {
        *("model", "fiscal_year", "decision_threshold")
    }
    with pytest.raises(InvalidDataError, match="2024 has no labelled cases"):
        backtest.run(workspace, cases.filter(f"fiscal_year <> 2024 OR {LABEL} IS NULL"))
