"""Human-readable reports for scored scenarios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    format_string,
    lit,
    struct,
    when,
)

from tillbook.functions.expressions import alias_expressions
from tillbook.functions.text import currency, format_template, one_decimal, percent
from tillbook.risk.explain import label
from tillbook.risk.features import CASE
from tillbook.scenarios import levers, outcomes

MODEL_NOTE = (
    "These figures show how the model responds when some of its inputs change. They suggest where "
    "to look; they neither prove a cause nor replace a decision."
)

# Smaller changes would be displayed as 0.0 percentage points.
MIN_DISPLAYED_CHANGE = 0.0005

_MAX_LISTED_LEVERS = 3

_REPORT_TEMPLATE = """\
{store}, {category}, fiscal year {fiscal_year}
Preset: {preset} ({scenario_type})

Net sales {revenue}, of which {at_risk} is margin at risk.
Risk now: {original_risk} ({original_band})
Risk in the scenario: {simulated_risk} ({simulated_band})

Levers:
{changed_levers}

{narrative}

Note: {model_note}"""


def reports(scenarios: DataFrame) -> DataFrame:
    """Build a text report per scenario. Requires the outcome columns and `recommended_action`."""
    lever_changes = array_compact(array(*map(_describe_lever_change, levers.LEVERS)))
    formatted = scenarios.withColumn("moves", lever_changes).withColumns(
        {
            "store": coalesce("store_name", "store_id"),
            "revenue": currency("net_sales_revenue"),
            "at_risk": currency("margin_at_risk"),
            "original_risk": percent("original_probability"),
            "simulated_risk": percent("simulated_probability"),
            "changed_levers": expr(
                "if(size(moves) = 0, 'none', array_join(moves.text, '\n'))"
            ),
            "narrative": _build_narrative(),
            "model_note": lit(MODEL_NOTE),
        }
    )
    return formatted.select(
        *CASE,
        "preset",
        "scenario_type",
        "original_risk",
        "simulated_risk",
        "original_band",
        "simulated_band",
        "changed_levers",
        "narrative",
        "recommended_action",
        "model_note",
        *alias_expressions(report=format_template(_REPORT_TEMPLATE)),
    )


def _describe_lever_change(lever: str) -> Column:
    """Return a (`name`, `text`) struct describing a lever's change, or null if it is unchanged."""
    formatter = percent if lever in levers.RATE_LEVERS else one_decimal
    name = lit(label(lever))
    before = formatter(levers.current(lever))
    after = formatter(levers.SIMULATED_COLUMNS[lever])
    text = format_string("%s: %s -> %s", name, before, after)
    return when(
        expr(levers.is_changed_sql(lever)),
        struct(*alias_expressions(name=name, text=text)),
    )


def _build_narrative() -> Column:
    """Build the narrative text for a scenario.

    The direction comes from the sign of the risk change, since even a stress test can lower risk.
    """
    is_notable = (
        f"scenario_type IN {(outcomes.STRESS, outcomes.REDUCTION, outcomes.ESCALATION)}"
    )
    risk_sentence = f"""if(
        abs(risk_probability_change) < {MIN_DISPLAYED_CHANGE},
        'Under this preset, predicted risk is unchanged.',
        format_string(
            'Under this preset, predicted risk %s by %s%.1f percentage points.',
            if(risk_probability_change < 0, 'falls', 'rises'),
            if({is_notable}, '', 'only '),
            abs(risk_probability_change) * 100
        )
    )"""
    band_sentence = """if(
        simulated_band = original_band,
        format_string('The case stays in the %s band.', original_band),
        format_string('The case moves from the %s to the %s band.', original_band, simulated_band)
    )"""
    lever_sentence = f"""if(
        size(moves) = 0,
        'No lever moves noticeably.',
        format_string(
            'Levers that move: %s%s.',
            lower(array_join(slice(moves.name, 1, {_MAX_LISTED_LEVERS}), ', ')),
            if(size(moves) > {_MAX_LISTED_LEVERS}, ' and others', '')
        )
    )"""
    return expr(
        f"concat_ws(' ', {risk_sentence}, {band_sentence}, {lever_sentence}, 'Next step:', recommended_action)"
    )
