"""What-if jobs. Each reads the raw tables, or the output of a previous refresh in `refresh_dir`."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.expressions import alias_expressions
from tillbook.risk import explain
from tillbook.risk.features import CASE
from tillbook.risk.study import RiskArtifactLoader
from tillbook.scenarios import intervention, levers, narrative, outcomes, worklist
from tillbook.sources.raw import RawLayer


def scenario_levers(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Compute how each preset changes the nine levers of every case."""
    return levers.compute_lever_changes(
        levers.with_presets(RiskArtifactLoader(spark, data_dir, refresh_dir).cases)
    )


def scenario_lever_ranges(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Compute the plausible range of each lever for every case and preset."""
    cases = RiskArtifactLoader(spark, data_dir, refresh_dir).cases
    return levers.compute_lever_ranges(levers.with_presets(cases), cases)


def scenario_scoring(
    spark: SparkSession,
    data_dir: str,
    refresh_dir: str | None = None,
    lever_values: str | None = None,
) -> DataFrame:
    """Rescore every case under every preset, and classify the change in risk.

    Pass `lever_values` as JSON, e.g. {"refund_rate_value": 0.02}, to use instead of the presets.
    """
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    if lever_values:
        scenarios = levers.with_uniform_overrides(
            artifacts.predictions, json.loads(lever_values)
        )
    else:
        scenarios = levers.with_presets(artifacts.predictions)
    return outcomes.with_outcome(scenarios, artifacts.model).select(
        *CASE, *outcomes.OUTCOME_COLUMNS
    )


def custom_scenario_scoring(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Rescore cases with analyst-requested lever values, clamped to their plausible ranges."""
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    requests = RawLayer(spark, data_dir)["scenario_request"]
    return outcomes.score_requests(requests, artifacts.predictions, artifacts.model)


def peer_scenario_scoring(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Rescore every case with its levers set to the category average for the fiscal year."""
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    peer_keys = ["fiscal_year", "category"]
    averages = artifacts.cases.groupBy(*peer_keys).agg(
        *alias_expressions(
            preset="'Category average'",
            **{lever: f"avg({lever})" for lever in levers.LEVERS},
        )
    )
    scenarios = levers.with_overrides(artifacts.predictions, averages, peer_keys)
    return outcomes.with_outcome(scenarios, artifacts.model).select(
        *CASE, *outcomes.OUTCOME_COLUMNS
    )


def scenario_driver_comparison(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Compare each case's top five risk drivers before and after applying each preset."""
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    return outcomes.compare_drivers(artifacts.cases, artifacts.model)


def scenario_reports(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Generate a text report with a recommended action for every case and preset."""
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    shap_values = explain.shap_values_sql(artifacts.model, artifacts.cases)
    scenarios = levers.with_presets(
        explain.with_drivers(artifacts.predictions, shap_values)
    )
    return narrative.reports(outcomes.with_outcome(scenarios, artifacts.model))


def risk_worklist(
    spark: SparkSession,
    data_dir: str,
    refresh_dir: str | None = None,
    fiscal_year: int | None = None,
    store_id: str | None = None,
    category: str | None = None,
    band: str | None = None,
) -> DataFrame:
    """Build ranked review lists per fiscal year and review mode. Filters apply after ranking."""
    review_lists = worklist.build_review_lists(
        RiskArtifactLoader(spark, data_dir, refresh_dir).predictions
    )
    case_filters = {
        "fiscal_year": fiscal_year,
        "store_id": store_id,
        "category": category,
    }
    return worklist.filter_by_values(
        review_lists, **case_filters, predicted_risk_band=band
    )


def risk_worklist_choices(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Return the review list filter options (year, mode, category and band) with case counts."""
    predictions = RiskArtifactLoader(spark, data_dir, refresh_dir).predictions
    return worklist.choices(worklist.build_review_lists(predictions))


def intervention_plan(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> DataFrame:
    """Find the presets, if any, that bring each case in the latest year below the threshold."""
    artifacts = RiskArtifactLoader(spark, data_dir, refresh_dir)
    latest_year = artifacts.cases.selectExpr("max(fiscal_year)").scalar()
    latest_predictions = artifacts.predictions.filter(col("fiscal_year") == latest_year)
    return intervention.plan_interventions(latest_predictions, artifacts.model)
