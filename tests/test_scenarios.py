"""Test what-if scenarios against a NumPy reference that rescores each case individually."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import get_risk_band
from tests.support import (
    run_sql_definition,
    create_df,
    index_by_key,
    read_raw,
    collect_records,
)
from tillbook.risk.encoding import Encoding, NumericColumn
from tillbook.risk.features import CASE
from tillbook.risk.logistic import LogisticModel
from tillbook.scenarios import intervention, jobs, levers, narrative, worklist
from tillbook.scenarios.levers import LEVERS, PRESETS, RATE_LEVERS

TOLERANCE = {"abs": 1e-6}


@pytest.fixture(scope="module")
def run(spark, small_data, refresh_dir):
    return lambda job, **options: job(spark, small_data, refresh_dir, **options)


@pytest.fixture(scope="module")
def moves(small_data):
    """Index the scenario_levers SQL results by (year, store, category, preset), then by lever."""
    grouped = defaultdict(dict)
    for row in run_sql_definition("scenario_levers", small_data):
        grouped[*(row[key] for key in CASE), row["preset"]][row["lever"]] = row
    return grouped


def simulated(scenario: dict) -> dict:
    return {lever: row["simulated_value"] for lever, row in scenario.items()}


def test_scenario_scoring(run, moves, expected_model):
    actual = index_by_key(run(jobs.scenario_scoring), *CASE, "preset")
    assert actual.keys() == moves.keys()
    for key, row in actual.items():
        before, after = row["original_probability"], row["simulated_probability"]
        assert before == pytest.approx(expected_model.probability(key[:3]), **TOLERANCE)
        assert after == pytest.approx(
            expected_model.probability(key[:3], simulated(moves[key])), **TOLERANCE
        )
        assert row["risk_probability_change"] == after - before
        assert row["changed_levers"] == sum(
            lever["changed"] for lever in moves[key].values()
        )
        bands = [
            get_risk_band(probability, row["decision_threshold"])
            for probability in (before, after)
        ]
        assert [row["original_band"], row["simulated_band"]] == bands
        conditions = {
            "Stress": "stress" in row["preset"]
            or (after >= 0.9 and after - before >= 0.2),
            "Risk reduction": after - before <= -0.05,
            "Risk escalation": after - before >= 0.05,
            "Band movement": bands[0] != bands[1],
            "Stable": True,
        }
        assert row["scenario_type"] == next(
            f"{name} scenario" for name in conditions if conditions[name]
        )
    assert len({row["scenario_type"] for row in actual.values()}) == 5


def test_driver_comparison(run, moves, expected_model):
    actual = index_by_key(
        run(jobs.scenario_driver_comparison), *CASE, "preset", "driver_rank"
    )
    assert len(actual) == 5 * len(moves)
    for key, scenario in moves.items():
        for prefix, overrides in (
            ("original", None),
            ("simulated", simulated(scenario)),
        ):
            impacts = (
                expected_model.values(key[:3], overrides) * expected_model.coefficients
            )
            impact_by_feature = dict(zip(expected_model.features, impacts))
            for rank, magnitude in enumerate(sorted(abs(impacts), reverse=True)[:5], 1):
                row = actual[*key, rank]
                impact = impact_by_feature[row[f"{prefix}_driver"]]
                assert abs(abs(impact) - magnitude) < 1e-6
                assert abs(row[f"{prefix}_impact"] - impact) < 0.000501
                assert row[f"{prefix}_effect"].startswith(
                    "Increases" if impact >= 0 else "Reduces"
                )


def test_intervention_plan_matches_greedy_search(run, expected_model):
    actual = index_by_key(run(jobs.intervention_plan), *CASE)
    assert set(actual) == {case for case in expected_model.cases if case[0] == 2025}
    for case, row in actual.items():
        state = {lever: expected_model.cases[case][lever] or 0 for lever in LEVERS}
        probability = expected_model.probability(case)
        applied = []
        while probability >= expected_model.threshold and len(applied) < 10:
            candidates = []
            for name, factors in intervention.INTERVENTIONS.items():
                adjusted = {
                    lever: max(state[lever] * factors.get(lever, 1), 0)
                    for lever in LEVERS
                }
                adjusted |= {lever: min(adjusted[lever], 1) for lever in RATE_LEVERS}
                candidates.append(
                    (expected_model.probability(case, adjusted), name, adjusted)
                )
            if probability - min(candidates)[0] < 0.001:
                break
            probability, name, state = min(candidates)
            applied.append(name)
        assert (row["presets"], row["rounds"]) == (" > ".join(applied), len(applied))
        assert row["final_probability"] == pytest.approx(probability, **TOLERANCE)
    assert any(row["rounds"] > 1 for row in actual.values())


def make_lever_cases(spark, lever: str, values: dict):
    """Create one case per store, with every lever except `lever` set to null."""
    df = create_df(spark, f"store_id string, {lever} double", list(values.items()))
    null_levers = [f"double(NULL) AS {name}" for name in LEVERS if name != lever]
    return df.selectExpr(
        "2025 AS fiscal_year", "'Beauty' AS category", "*", *null_levers
    )


def test_all_intervention_outcomes(spark):
    lever = "avg_weeks_of_supply"
    model = LogisticModel(Encoding([NumericColumn(lever, 0.0)], []), -1.0, {lever: 1.0})
    cases = make_lever_cases(
        spark, lever, {"not_flagged": 0.5, "cleared": 1.2, "limit": 4.0, "stuck": 50.0}
    )
    predictions = model.predict(cases).selectExpr("*", "0.5D AS decision_threshold")
    presets = {"Trim": {lever: 0.9}, "Also trim": {lever: 0.9}, "Grow": {lever: 2.0}}

    actual = index_by_key(
        intervention.plan_interventions(predictions, model, presets), "store_id"
    )

    assert all(row["outcome"] == store for store, row in actual.items())
    assert actual["cleared"]["presets"] == "Also trim > Also trim"
    assert [actual[store]["rounds"] for store in ("not_flagged", "limit", "stuck")] == [
        0,
        10,
        0,
    ]


def test_overrides_are_clipped_to_lever_ranges(spark):
    cases = make_lever_cases(spark, "refund_rate_value", dict.fromkeys("ABCDE", 0.2))
    rows = [
        ("A", "Mine", 0.18),
        ("B", "Mine", 7.0),
        ("C", "Mine", -1.0),
        ("D", "Mine", None),
    ]
    overrides = create_df(
        spark, "store_id string, preset string, refund_rate_value double", rows
    )
    changes = levers.compute_lever_changes(
        levers.with_overrides(cases, overrides, ["store_id"])
    )
    refunds = index_by_key(changes.filter("lever = 'refund_rate_value'"), "store_id")
    assert {s: row["simulated_value"] for s, row in refunds.items()} == pytest.approx(
        {"A": 0.18, "B": 0.25, "C": 0.16, "D": 0.2}
    )
    assert changes.filter("changed").count() == 3
    with pytest.raises(ValueError, match="mood"):
        levers.with_presets(cases, {"Mine": {"mood": 2.0}})


def test_ranges_for_constant_or_all_null_levers(spark):
    cases = make_lever_cases(spark, "shrink_rate_value", {"A": 0.0})
    actual = index_by_key(
        levers.compute_lever_ranges(levers.with_presets(cases), cases),
        "preset",
        "lever",
    )

    def get_bounds(preset: str, lever: str) -> tuple:
        return tuple(
            actual[preset, lever][name]
            for name in ("p95", "lower_bound", "upper_bound")
        )

    assert get_bounds("Return reduction", "shrink_rate_value") == (0, 0, 0.05)
    assert get_bounds(levers.STRESS_TEST, "shrink_rate_value") == (0, 0, 1)
    assert get_bounds("Return reduction", "refund_rate_value") == (None, 0, 1)
    assert get_bounds(levers.STRESS_TEST, "avg_weeks_of_supply") == (None, 0, 1.5)


@pytest.fixture(scope="module")
def within_ranges(expected_model):
    """Provide a function returning a case's nine clipped levers and out-of-range override count."""
    cases = expected_model.cases.values()
    percentiles = {
        lever: np.nanpercentile(
            np.array([case[lever] for case in cases], float), [5, 95]
        )
        for lever in LEVERS
    }

    def clip_levers(
        case: tuple, overrides: dict, preset: str | None = None, stressed: bool = False
    ):
        lever_values, clipped_count = {}, 0
        for lever, (p05, p95) in percentiles.items():
            base = scaled = expected_model.cases[case][lever] or 0
            is_rate = lever in RATE_LEVERS
            if lever in PRESETS.get(preset, {}):
                scaled = np.clip(
                    base * PRESETS[preset][lever], 0, 1 if is_rate else None
                )
            if stressed:
                low = 0
                high = 1 if is_rate else max(1.5 * max(p95, base, scaled), 5)
            elif is_rate:
                low = max(0, 0.8 * min(p05, base, scaled))
                high = min(1, 1.25 * max(p95, base, scaled))
                high = high if high > low else min(1, low + 0.05)
            else:
                low = max(0, 0.75 * min(p05, base, scaled))
                high = max(1.25 * p95, base, scaled, 1)
            lever_values[lever] = min(max(overrides.get(lever, scaled), low), high)
            clipped_count += not low <= overrides.get(lever, low) <= high
        return lever_values, clipped_count

    return clip_levers


def test_custom_scenario_scoring(run, small_data, expected_model, within_ranges):
    actual = index_by_key(run(jobs.custom_scenario_scoring), "request_id")
    requests = index_by_key(
        read_raw(small_data, "scenario_request").to_pylist(), "request_id"
    )
    assert actual.keys() == requests.keys()
    for request_id, request in requests.items():
        row, case, preset = (
            actual[request_id],
            tuple(request[key] for key in CASE),
            request["preset"],
        )
        assert tuple(row[key] for key in CASE) == case
        if case not in expected_model.cases or preset not in (*PRESETS, "Custom", None):
            case_exists = case in expected_model.cases
            assert row["status"] == ("unknown_preset" if case_exists else "no_case")
            assert set(list(row.values())[6:]) == {None}
            continue
        overrides = {
            lever: float(request[lever])
            for lever in LEVERS
            if request[lever] is not None
        }
        stressed = request["stress_ranges"]
        stressed = preset == levers.STRESS_TEST if stressed is None else stressed
        lever_values, clipped_count = within_ranges(case, overrides, preset, stressed)
        assert (row["status"], row["clipped_levers"]) == ("scored", clipped_count)
        assert {lever: row[lever] for lever in LEVERS} == pytest.approx(lever_values)
        expected = expected_model.probability(case, lever_values)
        assert row["simulated_probability"] == pytest.approx(expected, **TOLERANCE)
    assert len({row["status"] for row in actual.values()}) == 3


def test_scenario_scoring_accepts_lever_values(run, expected_model, within_ranges):
    actual = index_by_key(
        run(jobs.scenario_scoring, lever_values='{"avg_weeks_of_supply": 1e6}'), *CASE
    )
    assert actual.keys() == expected_model.cases.keys()
    for case, row in actual.items():
        lever_values, _ = within_ranges(case, {"avg_weeks_of_supply": 1e6})
        expected = expected_model.probability(case, lever_values)
        assert row["simulated_probability"] == pytest.approx(expected, **TOLERANCE)


def test_peer_scenario(run, expected_model, within_ranges):
    actual = index_by_key(run(jobs.peer_scenario_scoring), *CASE)
    assert actual.keys() == expected_model.cases.keys()
    for (year, store, category), row in actual.items():
        peers = [
            r
            for (y, _, c), r in expected_model.cases.items()
            if (y, c) == (year, category)
        ]
        non_null = {
            lever: [r[lever] for r in peers if r[lever] is not None] for lever in LEVERS
        }
        averages = {
            lever: np.mean(values) for lever, values in non_null.items() if values
        }
        lever_values, _ = within_ranges((year, store, category), averages)
        expected = expected_model.probability((year, store, category), lever_values)
        assert row["simulated_probability"] == pytest.approx(expected, **TOLERANCE)


def test_scenario_reports_match_scores(run, moves):
    scores = index_by_key(run(jobs.scenario_scoring), *CASE, "preset")
    reports = index_by_key(run(jobs.scenario_reports), *CASE, "preset")
    assert reports.keys() == scores.keys() and {key[3] for key in reports} == set(
        PRESETS
    )
    for key, row in reports.items():
        score = scores[key]
        assert row["simulated_risk"] == f"{score['simulated_probability']:.1%}"
        assert row["changed_levers"].count("->") == score["changed_levers"]
        change_pp = round(100 * score["risk_probability_change"], 1)
        direction = (
            "falls" if change_pp < 0 else "rises" if change_pp > 0 else "is unchanged"
        )
        assert f"predicted risk {direction}" in row["narrative"]
        assert ("stays" in row["narrative"]) == (
            score["original_band"] == score["simulated_band"]
        )
        fields = (
            "category",
            "preset",
            "original_risk",
            "changed_levers",
            "recommended_action",
        )
        assert all(row[field] in row["report"] for field in fields)
        assert row["report"].endswith(narrative.MODEL_NOTE)


def test_worklist(run, slice_hot_groups):
    actual = collect_records(run(jobs.risk_worklist))
    modes = {
        "All cases": lambda p, t, band: True,
        "Best demo cases": lambda p, t, band: 0.3 <= p <= 0.8,
        "Near-threshold cases": lambda p, t, band: abs(p - t) <= 0.1,
        "High-risk improvement cases": lambda p, t, band: band == "High Risk"
        and 0.45 <= p <= 0.8,
        "Watch deterioration cases": lambda p, t, band: band == "Watch"
        and 0.25 <= p <= 0.4,
        "Critical stress cases": lambda p, t, band: band == "Critical" and p >= 0.9,
    }
    worklists = defaultdict(list)
    for row in sorted(
        actual, key=lambda r: (-r["risk_probability"], r["store_id"], r["category"])
    ):
        worklists[row["fiscal_year"], row["case_mode"]].append(row)
    assert len(worklists) == 3 * len(modes)
    for (year, mode), rows in worklists.items():
        all_cases = worklists[year, "All cases"]
        risk_cols = ("risk_probability", "decision_threshold", "predicted_risk_band")
        matching = [
            row for row in all_cases if modes[mode](*(row[name] for name in risk_cols))
        ]
        assert [r["selection_label"] for r in rows] == [
            r["selection_label"] for r in matching or all_cases
        ]
        assert [row["list_rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert {row["fallback"] for row in rows} == {not matching}

    choices = [tuple(row) for row in run(jobs.risk_worklist_choices).collect()]
    filter_cols = ("fiscal_year", "case_mode", "category", "predicted_risk_band")
    case_counts = Counter(tuple(row[name] for name in filter_cols) for row in actual)
    assert choices == sorted((*choice, count) for choice, count in case_counts.items())

    filtered = collect_records(
        run(jobs.risk_worklist, fiscal_year=2025, category="Beauty", band="Low")
    )
    filters = {"fiscal_year": 2025, "category": "Beauty", "predicted_risk_band": "Low"}
    assert 0 < len(filtered) == sum(filters.items() <= row.items() for row in actual)


def test_mode_without_matches_falls_back_to_all_cases_in_year(spark):
    stores = create_df(
        spark, "store_id string, store_name string", [("B", None), ("A", "Mall")]
    )
    predictions = stores.selectExpr(
        "*",
        "2025 AS fiscal_year",
        "'Beauty' AS category",
        "100 AS net_sales_revenue",
        "0.4129D AS risk_probability",
        "0.9D AS decision_threshold",
        "'Low' AS predicted_risk_band",
    )
    actual = index_by_key(
        worklist.build_review_lists(predictions), "case_mode", "list_rank"
    )
    assert len(actual) == 12
    assert not actual["Best demo cases", 1]["fallback"]
    assert actual["Critical stress cases", 1]["fallback"]
    assert (
        actual["Critical stress cases", 1]["selection_label"]
        == "41.3% | Low | Mall | Beauty"
    )
    assert (
        actual["Critical stress cases", 2]["selection_label"]
        == "41.3% | Low | B | Beauty"
    )
