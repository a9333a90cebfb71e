"""Gradient-boosted trees that are fitted to a small table of counts and applied as one SQL expression."""

from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.4
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that routes rows with `feature` <= `limit` to `low`. Each child is another split or a leaf score."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    count: int,
    depth: int,
) -> list[Tree]:
    """Fit `count` trees whose sum estimates the label's log-odds. Each takes a Newton step on the logistic loss."""
    trees, scores = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(scores)
        trees.append(
            _grow_tree(
                features,
                weights * (labels - probs),
                weights * probs * (1 - probs),
                depth,
            )
        )
        scores += score(trees[-1:], features)
    return trees


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    total_residual = residuals.sum()
    total_hessian = hessians.sum() + _L2_REGULARIZATION
    best_gain, best_split = _MIN_SPLIT_GAIN, None
    for feature, values in enumerate(features.T if depth else ()):
        low_residual = np.bincount(values, residuals).cumsum()
        low_hessian = np.bincount(values, hessians).cumsum()
        high_residual = total_residual - low_residual
        high_hessian = total_hessian - low_hessian
        gains = (
            low_residual**2 / (low_hessian + _L2_REGULARIZATION)
            + high_residual**2 / high_hessian
        )
        if (gain := gains.max() - total_residual**2 / total_hessian) > best_gain:
            best_gain = gain
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(_LEARNING_RATE * total_residual / total_hessian)
    is_low = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (is_low, ~is_low)
        ),
    )


def score(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    def score_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            score_tree(tree.low),
            score_tree(tree.high),
        )

    return sum(map(score_tree, trees), np.zeros(len(features)))


def score_sql(trees: list[Tree], features: str) -> str:
    """Return the SQL equivalent of `score` over the array named by `features`."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({features}[{tree.feature}] <= {tree.limit}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return " + ".join(map(tree_to_sql, trees))


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to calibrated log-odds, using Platt scaling with smoothed labels."""
    positives = weights[labels].sum()
    negatives = weights[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            weights * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (weights * (targets - probs))
        )
    return float(coefficients[0]), float(coefficients[1])


def find_best_threshold(
    probs: np.ndarray, labels: np.ndarray, weights: np.ndarray, beta: float
) -> float:
    """Return the threshold that maximises the F-beta score. Ties go to the threshold closest to 0.5."""

    def scaled_f_beta(threshold: float) -> float:
        predicted_positive = probs >= threshold
        denominator = (
            beta**2 * weights[labels].sum() + weights[predicted_positive].sum()
        )
        return weights[predicted_positive & labels].sum() / max(denominator, 1)

    thresholds = [step / 20 for step in range(1, 20)]
    return max(
        thresholds,
        key=lambda threshold: (scaled_f_beta(threshold), -abs(threshold - 0.5)),
    )
