"""Greedy search for a sequence of presets that brings a flagged case below the threshold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions.expressions import (
    case_when,
    literal,
    alias_expressions,
    struct_sql,
)
from tillbook.risk.features import CASE
from tillbook.risk.logistic import LogisticModel, balanced_sum_sql
from tillbook.scenarios import levers
from tillbook.scenarios.levers import LEVERS, PRESETS, STRESS_TEST, Presets

INTERVENTIONS = {
    name: factors for name, factors in PRESETS.items() if name != STRESS_TEST
}
MAX_STEPS = 10
MIN_GAIN = 0.001


def plan_interventions(
    predictions: DataFrame, model: LogisticModel, interventions: Presets = INTERVENTIONS
) -> DataFrame:
    """Greedily apply the best intervention to each case while it is flagged and its risk improves.

    Cases are independent, so the steps run as a per-row `aggregate` expression in a single pass
    without a shuffle.
    """
    # Initial accumulator. `unmoved` is the part of the log-odds that does not depend on any lever.
    initial_state = struct_sql(
        probability="risk_probability",
        kept="cast(array() AS array<string>)",
        levers=f"array({', '.join(map(levers.current, LEVERS))})",
        unmoved=balanced_sum_sql(
            [sql for name, sql in model.terms().items() if name not in LEVERS]
        ),
    )
    candidate_states = ", ".join(
        _next_state_sql(model, name, factors) for name, factors in interventions.items()
    )
    search_sql = f"""aggregate(
        sequence(0, {MAX_STEPS - 1}),
        {initial_state},
        (now, steps_tried) -> if(
            now.probability >= decision_threshold AND size(now.kept) = steps_tried,
            coalesce(
                array_min(filter(
                    array({candidate_states}), trial -> now.probability - trial.probability >= {MIN_GAIN}
                )),
                now
            ),
            now
        )
    )"""
    outcome_conditions = {
        "not_flagged": "risk_probability < decision_threshold",
        "cleared": "result.probability < decision_threshold",
        "limit": f"size(result.kept) = {MAX_STEPS}",
    }
    return predictions.select("*", *alias_expressions(result=search_sql)).select(
        *CASE,
        "decision_threshold",
        *alias_expressions(
            original_probability="risk_probability",
            final_probability="result.probability",
            rounds="size(result.kept)",
            presets="array_join(result.kept, ' > ')",
            outcome=case_when(outcome_conditions, "stuck"),
        ),
    )


def _next_state_sql(
    model: LogisticModel, preset: str, factors: Mapping[str, float]
) -> str:
    """Build SQL applying a preset to state `now`. States sort by probability, then preset name."""
    updated_levers = {
        lever: levers.clamp_lever_sql(
            lever, f"now.levers[{i}] * {literal(factors.get(lever, 1.0))}"
        )
        for i, lever in enumerate(LEVERS)
    }
    lever_terms = [
        sql for column, sql in model.terms(updated_levers).items() if column in LEVERS
    ]
    return struct_sql(
        probability=model.probability(["now.unmoved", *lever_terms]),
        kept=f"array_append(now.kept, {literal(preset)})",
        levers=f"array({', '.join(updated_levers.values())})",
        unmoved="now.unmoved",
    )
