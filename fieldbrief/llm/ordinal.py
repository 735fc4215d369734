"""Cumulative-link (proportional odds) regression on sparse binary features.

A row's score is the sum of its features' weights, and it reaches grade ``g`` or higher with
probability ``sigmoid(score - thresholds[g - 1])``. All grades share the weights.
"""

from collections.abc import Callable

import numpy as np

_NEWTON_STEPS = 40
_CONJUGATE_GRADIENT_STEPS = 12
_MAX_STEP = 1.0
_MIN_CURVATURE = 0.01
_MIN_THRESHOLD_GAP = 1e-3


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return, for each score and grade, the probability of that grade or higher."""
    return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds]))


def fit_cumulative_link(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    row_weights: np.ndarray,
    feature_count: int,
    min_log_likelihood_ratio: float = 5.0,
    prior_scale: float = 0.7,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to ``(row, feature)`` pairs and grades 0, 1, ...

    Only features that individually raise the log likelihood by ``min_log_likelihood_ratio`` get a
    weight. The standard deviation of its Gaussian prior is ``prior_scale`` times the feature's own
    log odds ratio (Wang and Manning, 2012), so that a few predictive words can outweigh the
    thousands of uninformative ones in a long text. The negative log posterior is convex and is
    minimized by Newton's method.
    """
    log_likelihood_ratios, log_odds = _marginal_effects(
        rows, features, grades, feature_count
    )
    is_selected = log_likelihood_ratios >= min_log_likelihood_ratio
    selected = np.flatnonzero(is_selected)
    rows, columns = rows[is_selected[features]], selected.searchsorted(
        features[is_selected[features]]
    )
    precision = (prior_scale * log_odds[selected]) ** -2

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values[columns], len(grades))

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values[rows], len(selected))

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        gradients, curvatures = (
            _loss_derivatives(sum_by_row(weights), grades, cutpoints) * row_weights
        )
        step = _solve_conjugate_gradient(
            lambda direction: sum_by_feature(curvatures * sum_by_row(direction))
            + precision * direction,
            diagonal=sum_by_feature(curvatures) + precision,
            target=-sum_by_feature(gradients) - precision * weights,
        )
        return step / max(np.abs(step).max(initial=0) / _MAX_STEP, 1)

    cumulative_probs = (
        np.cumsum(np.bincount(grades, row_weights))[:-1] / row_weights.sum()
    )
    cutpoints = np.concatenate([[-np.inf], _logit(cumulative_probs), [np.inf]])
    weights = np.zeros(feature_count)
    for _ in range(_NEWTON_STEPS):
        weights[selected] += compute_newton_step(weights[selected])
        _update_thresholds(
            cutpoints, sum_by_row(weights[selected]), grades, row_weights
        )
    return weights, cutpoints[1:-1]


def _marginal_effects(
    rows: np.ndarray, features: np.ndarray, grades: np.ndarray, feature_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's log likelihood ratio and absolute log odds ratio at its best split."""
    doc_freqs = np.maximum(np.bincount(features, minlength=feature_count), 1)
    best_llr, log_odds = np.zeros((2, feature_count))
    for grade in range(1, grades.max() + 1):
        is_below = grades < grade
        base_rate, below_counts = is_below.mean(), np.bincount(
            features, is_below[rows], feature_count
        )
        llr = sum(
            count * np.log(np.maximum(count, 1) / (doc_freqs * rate))
            for count, rate in (
                (below_counts, base_rate),
                (doc_freqs - below_counts, 1 - base_rate),
            )
        )
        smoothed_rate = (below_counts + base_rate) / (doc_freqs + 1)
        log_odds = np.where(
            llr > best_llr, np.abs(_logit(smoothed_rate) - _logit(base_rate)), log_odds
        )
        best_llr = np.maximum(best_llr, llr)
    return best_llr, log_odds


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = target`` by preconditioned conjugate gradients."""
    solution, residual = np.zeros_like(target), target
    direction, rho = np.zeros_like(target), 1.0
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        preconditioned = residual / diagonal
        prev_rho, rho = rho, residual @ preconditioned
        if rho < 1e-12:
            break
        direction = preconditioned + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    return solution


def _loss_derivatives(
    scores: np.ndarray, grades: np.ndarray, cutpoints: np.ndarray
) -> np.ndarray:
    """Return the first and second derivatives of each row's loss with respect to its score."""
    p_at_least = _sigmoid(scores - cutpoints[grades])
    p_above = _sigmoid(scores - cutpoints[grades + 1])
    return np.array(
        [
            p_at_least + p_above - 1,
            p_at_least * (1 - p_at_least) + p_above * (1 - p_above),
        ]
    )


def _update_thresholds(
    cutpoints: np.ndarray,
    scores: np.ndarray,
    grades: np.ndarray,
    row_weights: np.ndarray,
) -> None:
    """Apply a Newton step to each threshold in place, clipped to stay between its neighbours."""
    for grade in range(1, len(cutpoints) - 1):
        weights_above = row_weights * (grades == grade)
        weights_below = row_weights * (grades == grade - 1)
        tail_probs = _sigmoid(scores - cutpoints[grade])
        lower_gap_term, upper_gap_term = 1 / np.expm1(
            np.diff(cutpoints[grade - 1 : grade + 2])
        )
        gradient = weights_above @ (1 - tail_probs + upper_gap_term) - weights_below @ (
            tail_probs + lower_gap_term
        )
        curvature = (
            (weights_above + weights_below) @ (tail_probs * (1 - tail_probs))
            + weights_above.sum() * upper_gap_term * (1 + upper_gap_term)
            + weights_below.sum() * lower_gap_term * (1 + lower_gap_term)
        )
        updated = cutpoints[grade] - np.clip(
            gradient / (curvature + _MIN_CURVATURE), -_MAX_STEP, _MAX_STEP
        )
        bounds = (
            cutpoints[grade - 1] + _MIN_THRESHOLD_GAP,
            cutpoints[grade + 1] - _MIN_THRESHOLD_GAP,
        )
        cutpoints[grade] = np.clip(updated, *bounds)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
