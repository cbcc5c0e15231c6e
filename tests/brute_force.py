"""NumPy reference implementation of the risk model, using the SQL definitions of its inputs."""

import itertools

import numpy as np

from tests.support import run_sql_definition, index_by_key
from tillbook.risk.features import CASE, LABEL


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def roc_auc(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels, dtype=bool)
    negatives = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


def brute_force_evaluation(cases: list[tuple[float, bool]]) -> dict:
    candidates = []
    for threshold in sorted({score for score, _ in cases}):
        tp, fp, fn, tn = (
            sum(
                (score >= threshold) == predicted and label == actual
                for score, label in cases
            )
            for predicted, actual in itertools.product((True, False), repeat=2)
        )
        candidates.append(
            {
                "decision_threshold": threshold,
                **{"tn": tn, "fp": fp, "fn": fn, "tp": tp},
                "accuracy": (tp + tn) / len(cases),
                "precision": tp / (tp + fp),
                "recall": tp / (tp + fn) if tp else 0.0,
                "f1": 2 * tp / (2 * tp + fp + fn),
            }
        )
    eligible = [candidate for candidate in candidates if candidate["precision"] >= 0.55]
    sort_keys = (
        ("recall", "f1", "precision") if eligible else ("f1", "recall", "precision")
    )
    best = max(
        eligible or candidates,
        key=lambda candidate: [candidate[key] for key in sort_keys],
    )
    wins = [
        (a > b) + (a == b) / 2 for a, y_a in cases if y_a for b, y_b in cases if not y_b
    ]
    return {
        "test_rows": len(cases),
        **best,
        "roc_auc": sum(wins) / len(wins) if wins else 0.0,
    }


class ExpectedModel:
    def __init__(self, data_dir: str):
        self.cases = index_by_key(run_sql_definition("risk_features", data_dir), *CASE)
        matrix = index_by_key(
            run_sql_definition("risk_feature_matrix", data_dir), *CASE, "feature"
        )
        self.features = sorted({key[-1] for key in matrix})
        self.inputs = {
            case: np.array([matrix[*case, name]["value"] for name in self.features])
            for case in self.cases
        }
        self.mean_inputs = np.mean(list(self.inputs.values()), axis=0)
        self.training, self.test = (
            [
                case
                for case, row in self.cases.items()
                if case[0] == year and row[LABEL] is not None
            ]
            for year in (2023, 2024)
        )
        *coefficients, self.intercept = minimise_logistic_loss(
            [self.inputs[case] for case in self.training],
            [self.cases[case][LABEL] for case in self.training],
        )
        self.coefficients = np.array(coefficients)
        self.metrics = brute_force_evaluation(
            [
                (self.probability(case), self.cases[case][LABEL] == 1)
                for case in self.test
            ]
        )
        self.threshold = self.metrics["decision_threshold"]
        self._scales = {}

    def values(self, case: tuple, overrides: dict | None = None) -> np.ndarray:
        values = self.inputs[case].copy()
        for feature, value in (overrides or {}).items():
            mean, std = self._scale(feature)
            values[self.features.index(feature)] = (value - mean) / std
        return values

    def probability(self, case: tuple, overrides: dict | None = None) -> float:
        return float(
            sigmoid(self.intercept + self.values(case, overrides) @ self.coefficients)
        )

    def shap_values(self, case: tuple) -> dict[str, float]:
        return dict(
            zip(
                self.features,
                self.coefficients * (self.inputs[case] - self.mean_inputs),
            )
        )

    def _scale(self, column: str) -> tuple[float, float]:
        if column not in self._scales:
            raw_values = np.array(
                [self.cases[case][column] for case in self.training], dtype=float
            )
            imputed = np.nan_to_num(raw_values, nan=np.nanmedian(raw_values))
            self._scales[column] = imputed.mean(), (
                imputed.std() if np.ptp(imputed) else 1.0
            )
        return self._scales[column]


def minimise_logistic_loss(features, labels) -> np.ndarray:
    """Fit coefficients and an intercept with balanced class weights, using damped Newton steps."""
    design = np.column_stack([features, np.ones(len(labels))])
    labels = np.asarray(labels)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    params = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = sigmoid(design @ params)
        gradient = design.T @ (weights * (probabilities - labels)) + penalty @ params
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(np.abs(step).max(), 1)
    assert np.abs(gradient).max() < 1e-9
    return params


def get_risk_band(probability: float, threshold: float) -> str:
    lower_bounds = (
        max(threshold + 0.25, 0.75),
        threshold,
        max(0.6 * threshold, 0.25),
        0,
    )
    bands = ("Critical", "High Risk", "Watch", "Low")
    return next(
        band for band, bound in zip(bands, lower_bounds) if probability >= bound
    )
