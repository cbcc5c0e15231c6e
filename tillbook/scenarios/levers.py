"""Business levers (adjustable model features), their presets, and their plausible ranges.

A scenario is a case with a `preset` name and two columns per lever: `proposed_<lever>`, the value
under the preset, and `simulated_<lever>`, the value used for scoring.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillbook.functions.expressions import (
    literal,
    alias_expressions,
    explode_structs,
    struct_sql,
)
from tillbook.operators.quantiles import exact_quantiles
from tillbook.risk.features import CASE

RATE_LEVERS = (
    "gross_margin_rate",
    "markdown_loss_rate",
    "refund_rate_value",
    "shrink_rate_value",
    "inventory_stockout_rate",
    "inventory_overstock_rate",
)
LEVERS = (
    *RATE_LEVERS,
    "avg_weeks_of_supply",
    "supplier_avg_lead_time_days",
    "fulfillment_avg_lead_time_days",
)

STRESS_TEST = "Operational stress test"
CUSTOM = "Custom"

# Preset name -> multiplier for each lever it adjusts.
PRESETS = {
    "Inventory recovery": {
        "inventory_stockout_rate": 0.7,
        "inventory_overstock_rate": 0.7,
        "avg_weeks_of_supply": 0.7,
    },
    "Return reduction": {"refund_rate_value": 0.55, "markdown_loss_rate": 0.75},
    "Leakage reduction": {
        "markdown_loss_rate": 0.6,
        "refund_rate_value": 0.6,
        "shrink_rate_value": 0.6,
    },
    "Supply chain improvement": {
        "supplier_avg_lead_time_days": 0.8,
        "fulfillment_avg_lead_time_days": 0.85,
    },
    STRESS_TEST: {
        "inventory_stockout_rate": 1.6,
        "inventory_overstock_rate": 1.5,
        "refund_rate_value": 1.75,
        "shrink_rate_value": 2.0,
        "markdown_loss_rate": 1.5,
        "avg_weeks_of_supply": 1.5,
        "supplier_avg_lead_time_days": 1.2,
        "fulfillment_avg_lead_time_days": 1.2,
    },
}

# A lever counts as changed when the absolute difference exceeds its tolerance.
RATE_TOLERANCE = 0.0005
OTHER_TOLERANCE = 0.05

SIMULATED_COLUMNS = {lever: f"simulated_{lever}" for lever in LEVERS}

Presets = Mapping[str, Mapping[str, float]]

_IS_STRESS_TEST = f"preset <=> {literal(STRESS_TEST)}"


def current(lever: str) -> str:
    return f"coalesce({lever}, 0)"


def clamp_lever_sql(lever: str, value: str) -> str:
    """Build SQL that clamps a value to [0, 1] for rate levers, or to a minimum of 0 otherwise."""
    return (
        f"least(greatest({value}, 0), 1)"
        if lever in RATE_LEVERS
        else f"greatest({value}, 0)"
    )


def is_changed_sql(lever: str) -> str:
    tolerance = RATE_TOLERANCE if lever in RATE_LEVERS else OTHER_TOLERANCE
    return f"abs({SIMULATED_COLUMNS[lever]} - {current(lever)}) > {tolerance}"


def with_presets(cases: DataFrame, presets: Presets = PRESETS) -> DataFrame:
    """Expand each case into one scenario per preset."""
    _require_known_levers(lever for factors in presets.values() for lever in factors)
    preset_factors = explode_structs(
        struct_sql(
            preset=literal(preset),
            **{
                f"factor_{lever}": f"double({literal(factors.get(lever))})"
                for lever in LEVERS
            },
        )
        for preset, factors in presets.items()
    )
    lever_exprs = {}
    for lever in LEVERS:
        adjusted_value = clamp_lever_sql(
            lever, f"{current(lever)} * coalesce(factor_{lever}, 1)"
        )
        lever_exprs[f"proposed_{lever}"] = (
            f"if(factor_{lever} IS NULL, {current(lever)}, {adjusted_value})"
        )
        lever_exprs[SIMULATED_COLUMNS[lever]] = adjusted_value
    return cases.select("*", preset_factors).select(
        *cases.columns, "preset", *alias_expressions(**lever_exprs)
    )


def with_overrides(
    cases: DataFrame, overrides: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Build scenarios from lever overrides, clamped to their plausible ranges.

    `overrides` contains the `join_keys`, a `preset` name and any subset of the levers. A missing or
    null lever falls back to its value under the preset; a preset not in `PRESETS` has no effect.
    An optional `stress_ranges` column enables or disables the wider stress test ranges. An override
    never widens its range; `clipped_levers` counts the out-of-range values.
    """
    override_exprs = {
        f"wanted_{lever}": f"double({lever if lever in overrides.columns else 'NULL'})"
        for lever in LEVERS
    }
    normalized_overrides = overrides.select(
        *overrides.drop(*LEVERS).columns, *alias_expressions(**override_exprs)
    )
    return _clamp_overrides(cases.join(normalized_overrides, join_keys, how), cases)


def with_uniform_overrides(
    cases: DataFrame, lever_values: Mapping[str, float]
) -> DataFrame:
    """Build one scenario per case, applying the same lever overrides to every case."""
    _require_known_levers(lever_values)
    override_exprs = {
        f"wanted_{lever}": f"double({literal(lever_values.get(lever))})"
        for lever in LEVERS
    }
    return _clamp_overrides(
        cases.select("*", *alias_expressions(preset=literal(CUSTOM), **override_exprs)),
        cases,
    )


def compute_lever_changes(scenarios: DataFrame) -> DataFrame:
    """Return one row per scenario and lever, with its current and simulated values."""
    changes = explode_structs(
        struct_sql(
            lever=literal(lever),
            current_value=current(lever),
            simulated_value=SIMULATED_COLUMNS[lever],
            changed=is_changed_sql(lever),
        )
        for lever in LEVERS
    )
    return scenarios.select(*CASE, "preset", changes)


def compute_lever_ranges(scenarios: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the plausible range per scenario and lever, based on quantiles over `cases`."""
    range_inputs = explode_structs(
        struct_sql(lever=literal(lever), **_range_inputs_sql(lever, quantiles))
        for lever, quantiles in _compute_lever_quantiles(cases).items()
    )
    lower, upper = _bounds_sql("is_rate", "p05", "p95", "present", "proposed")
    return scenarios.select(*CASE, "preset", range_inputs).select(
        *CASE,
        "preset",
        "lever",
        "p05",
        "p95",
        *alias_expressions(lower_bound=lower, upper_bound=upper),
    )


def _require_known_levers(names: Iterable[str]) -> None:
    if unknown := set(names) - set(LEVERS):
        raise ValueError(f"unknown levers: {sorted(unknown)}")


def _clamp_overrides(scenarios: DataFrame, cases: DataFrame) -> DataFrame:
    """Add proposed and clamped simulated values from `preset` and the nullable `wanted_<lever>`."""
    stressed = _IS_STRESS_TEST
    if "stress_ranges" in scenarios.columns:
        stressed = f"coalesce(stress_ranges, {stressed})"
    proposed_exprs = {}
    simulated_exprs = {}
    clipped_flags = []
    for lever, quantiles in _compute_lever_quantiles(cases).items():
        proposed_exprs[f"proposed_{lever}"] = _preset_value_sql(lever)
        lower, upper = _bounds_sql(
            **_range_inputs_sql(lever, quantiles), stressed=stressed
        )
        requested_value = f"coalesce(wanted_{lever}, proposed_{lever})"
        simulated_exprs[SIMULATED_COLUMNS[lever]] = (
            f"least(greatest({requested_value}, {lower}), {upper})"
        )
        clipped_flags.append(
            f"int((wanted_{lever} < {lower} OR wanted_{lever} > {upper}) IS TRUE)"
        )
    proposed_scenarios = scenarios.select("*", *alias_expressions(**proposed_exprs))
    return proposed_scenarios.select(
        "*",
        *alias_expressions(**simulated_exprs, clipped_levers=" + ".join(clipped_flags)),
    )


def _preset_value_sql(lever: str) -> str:
    """Build SQL for a lever's value under the row's `preset`."""
    current_value = current(lever)
    branches = " ".join(
        f"WHEN {literal(preset)} THEN {clamp_lever_sql(lever, f'{current_value} * {literal(factors[lever])}')}"
        for preset, factors in PRESETS.items()
        if lever in factors
    )
    return (
        f"CASE preset {branches} ELSE {current_value} END"
        if branches
        else current_value
    )


def _compute_lever_quantiles(cases: DataFrame) -> dict[str, list[float | None]]:
    return exact_quantiles(cases, LEVERS, [0.05, 0.95])


def _range_inputs_sql(lever: str, quantiles: list[float | None]) -> dict[str, str]:
    """Build the SQL expressions needed to compute a lever's bounds."""
    p05, p95 = (f"double({literal(value)})" for value in quantiles)
    return {
        "is_rate": literal(lever in RATE_LEVERS),
        "p05": p05,
        "p95": p95,
        "present": current(lever),
        "proposed": f"proposed_{lever}",
    }


def _bounds_sql(
    is_rate: str,
    p05: str,
    p95: str,
    present: str,
    proposed: str,
    stressed: str = _IS_STRESS_TEST,
) -> tuple[str, str]:
    """Build SQL for a lever's bounds from its quantiles and its current and proposed values.

    A wider range applies when `stressed` is true or the lever is null for every case.
    """
    case_values = f"{present}, {proposed}"
    use_wide_range = f"({p05} IS NULL OR {stressed})"
    lower = f"if({use_wide_range}, 0, greatest(if({is_rate}, 0.8D, 0.75D) * least({p05}, {case_values}), 0))"
    rate_upper = f"least(1.25 * greatest({p95}, {case_values}), 1)"
    upper = f"""CASE
        WHEN {is_rate} AND {use_wide_range} THEN 1
        WHEN {is_rate} AND {rate_upper} > {lower} THEN {rate_upper}
        WHEN {is_rate} THEN least({lower} + 0.05, 1)
        WHEN {p05} IS NULL THEN 1.5 * greatest({case_values}, 1)
        WHEN {use_wide_range} THEN greatest(1.5 * greatest({p95}, {case_values}), 5)
        ELSE greatest(1.25 * {p95}, {case_values}, 1)
    END"""
    return lower, upper
