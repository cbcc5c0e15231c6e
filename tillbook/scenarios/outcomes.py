"""Scenario scoring. The model is never refitted, and non-lever features are held constant."""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import (
    case_when,
    literal,
    literals,
    alias_expressions,
)
from tillbook.risk.explain import INCREASES_RISK, REDUCES_RISK, sort_by_magnitude_sql
from tillbook.risk.features import CASE
from tillbook.risk.logistic import LogisticModel
from tillbook.risk.scoring import risk_band
from tillbook.scenarios import levers
from tillbook.scenarios.levers import LEVERS, PRESETS, SIMULATED_COLUMNS, Presets

STRESS = "Stress scenario"
REDUCTION = "Risk reduction scenario"
ESCALATION = "Risk escalation scenario"

# The first matching condition determines the scenario type.
SCENARIO_TYPES = {
    STRESS: f"preset = {literal(levers.STRESS_TEST)} "
    "OR (simulated_probability >= 0.9 AND risk_probability_change >= 0.2)",
    REDUCTION: "risk_probability_change <= -0.05",
    ESCALATION: "risk_probability_change >= 0.05",
    "Band movement scenario": "simulated_band <> original_band",
}

OUTCOME_COLUMNS = [
    "preset",
    "changed_levers",
    "decision_threshold",
    "original_probability",
    "simulated_probability",
    "risk_probability_change",
    "original_band",
    "simulated_band",
    "scenario_type",
]

MAX_COMPARED_DRIVERS = 5


def with_outcome(scenarios: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the `OUTCOME_COLUMNS` to scenarios built from predictions."""
    score_columns = alias_expressions(
        changed_levers=" + ".join(
            f"int({levers.is_changed_sql(lever)})" for lever in LEVERS
        ),
        original_probability="risk_probability",
        original_band="predicted_risk_band",
        simulated_probability=model.probability(
            model.terms(SIMULATED_COLUMNS).values()
        ),
    )
    comparison_columns = alias_expressions(
        risk_probability_change="simulated_probability - original_probability",
        simulated_band=risk_band("simulated_probability"),
    )
    return (
        scenarios.select("*", *score_columns)
        .select("*", *comparison_columns)
        .withColumn("scenario_type", case_when(SCENARIO_TYPES, "Stable scenario"))
    )


def score_requests(
    requests: DataFrame, predictions: DataFrame, model: LogisticModel
) -> DataFrame:
    """Return each analyst request with its `status` and, if scored, lever values and outcome."""
    scenarios = with_outcome(
        levers.with_overrides(predictions, requests, CASE, "right"), model
    )
    rejection_conditions = {
        "no_case": "risk_probability IS NULL",
        "unknown_preset": f"preset NOT IN ({literals([*PRESETS, levers.CUSTOM])})",
    }
    result_exprs = {
        **SIMULATED_COLUMNS,
        **{name: name for name in ("clipped_levers", *OUTCOME_COLUMNS[1:])},
    }
    return scenarios.withColumn(
        "status", case_when(rejection_conditions, "scored")
    ).select(
        "request_id",
        "scenario_name",
        *CASE,
        "status",
        *alias_expressions(
            **{
                name: f"if(status = 'scored', {sql}, NULL)"
                for name, sql in result_exprs.items()
            }
        ),
    )


def compare_drivers(
    cases: DataFrame, model: LogisticModel, presets: Presets = PRESETS
) -> DataFrame:
    """Compare each case's top drivers by uncentred impact before and after applying each preset.

    Non-lever features are the same under every preset, so they are ranked once per case and only
    the top `MAX_COMPARED_DRIVERS` are merged with the levers for the final ranking.
    """
    impacts = model.impacts()
    fixed_impacts = {name: sql for name, sql in impacts.items() if name not in LEVERS}

    def top_drivers_sql(impact_exprs: dict[str, str]) -> str:
        lever_impacts = sort_by_magnitude_sql(
            {name: sql for name, sql in impact_exprs.items() if name in LEVERS}
        )
        return f"slice(sort_array(concat(unmoved, {lever_impacts})), 1, {MAX_COMPARED_DRIVERS})"

    baseline_drivers = cases.select(
        *CASE,
        *LEVERS,
        *alias_expressions(
            unmoved=f"slice({sort_by_magnitude_sql(fixed_impacts)}, 1, {MAX_COMPARED_DRIVERS})"
        ),
    ).select("*", *alias_expressions(original=top_drivers_sql(impacts)))
    exploded_drivers = levers.with_presets(baseline_drivers, presets).selectExpr(
        *CASE,
        "preset",
        "original",
        f"posexplode({top_drivers_sql(model.impacts(SIMULATED_COLUMNS))}) AS (place, simulated)",
    )
    driver_exprs = {"driver_rank": "place + 1"}
    for prefix, driver in (("original", "original[place]"), ("simulated", "simulated")):
        driver_exprs[f"{prefix}_driver"] = f"{driver}.feature"
        driver_exprs[f"{prefix}_effect"] = case_when(
            {INCREASES_RISK: f"{driver}.value >= 0"}, REDUCES_RISK
        )
        driver_exprs[f"{prefix}_impact"] = f"round({driver}.value, 3)"
    return exploded_drivers.select(*CASE, "preset", *alias_expressions(**driver_exprs))
