"""Brute-force reference implementations of the algorithms, written from their definitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(np.sign(margins) / 2 + 0.5)) if margins.size else None


def reference_tree_predictions(
    x: np.ndarray,
    train_mask: np.ndarray,
    max_depth: int,
    strength: Callable[[np.ndarray], float],
    allowed: Callable[[np.ndarray, np.ndarray], bool],
    leaf: Callable[[np.ndarray], float],
) -> np.ndarray:
    """Return each row's leaf value by exhaustive split search. The callables take training row masks."""
    predictions = np.zeros(len(x))

    def grow_subtree(node_mask: np.ndarray, remaining_depth: int) -> None:
        node_train = node_mask & train_mask
        candidates = []
        for column in x.T if remaining_depth else ():
            for threshold in np.unique(column[node_train]):
                left = column <= threshold
                gain = (
                    strength(node_train & left)
                    + strength(node_train & ~left)
                    - strength(node_train)
                )
                if allowed(node_train & left, node_train & ~left) and gain > 1e-6:
                    candidates.append((gain, left))
        if not candidates:
            predictions[node_mask] = leaf(node_train)
            return
        best_gain = max(gain for gain, _ in candidates)
        left = next(left for gain, left in candidates if gain >= best_gain * (1 - 1e-9))
        grow_subtree(node_mask & left, remaining_depth - 1)
        grow_subtree(node_mask & ~left, remaining_depth - 1)

    grow_subtree(np.ones(len(x), bool), max_depth)
    return predictions


def reference_boosting_probabilities(
    x: np.ndarray, y: np.ndarray, train_mask: np.ndarray, settings
) -> list:
    """Return the probabilities of all rows after each boosting round. Assumes no subsampling."""
    base_rate = y[train_mask].mean()
    log_odds = np.full(
        len(y), 0.0 if settings.second_order else math.log(base_rate / (1 - base_rate))
    )
    history = []
    for _ in range(settings.trees):
        p = 1 / (1 + np.exp(-log_odds))
        log_odds = log_odds + _boosting_step(
            x, train_mask, p - y, p * (1 - p), settings
        )
        history.append(1 / (1 + np.exp(-log_odds)))
    return history


def reference_exact_tree(
    x, y, x_holdout, max_depth: int, min_leaf_rows: int, node: int = 1
) -> list[tuple]:
    """Recursively build ``(node, depth, feature, threshold, users, positives, prob, others)`` rows."""

    def impurity(labels):
        return labels.sum() * (len(labels) - labels.sum()) / len(labels)

    depth, candidates = node.bit_length() - 1, []
    for feature, column in enumerate(x.T if depth < max_depth else ()):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            child_labels = y[column <= threshold], y[column > threshold]
            if min(map(len, child_labels)) >= min_leaf_rows:
                candidates.append(
                    (impurity(y) - sum(map(impurity, child_labels)), feature, threshold)
                )
    stats = len(y), int(y.sum()), y.mean(), len(x_holdout)
    best_gain = max((gain for gain, *_ in candidates), default=0)
    if best_gain <= 1e-6:
        return [(node, depth, None, None, *stats)]
    feature, threshold = min(
        split for gain, *split in candidates if gain >= best_gain * (1 - 1e-9)
    )
    nodes = [(node, depth, feature, threshold, *stats)]
    for side in (0, 1):
        mask, holdout_mask = (
            (rows[:, feature] > threshold) == side for rows in (x, x_holdout)
        )
        limits = max_depth, min_leaf_rows
        nodes += reference_exact_tree(
            x[mask], y[mask], x_holdout[holdout_mask], *limits, 2 * node + side
        )
    return nodes


def isotonic_regression(
    scores: np.ndarray, labels: np.ndarray, query_scores: np.ndarray
) -> np.ndarray:
    """Fit least-squares isotonic regression by the max-min formula and interpolate at ``query_scores``."""
    knots = np.unique(scores)

    def mean_label(low, high):
        return labels[(low <= scores) & (scores <= high)].mean()

    fitted = [
        max(min(mean_label(low, high) for high in knots[i:]) for low in knots[: i + 1])
        for i in range(len(knots))
    ]
    return np.interp(query_scores, knots, fitted)


def log_loss(y: np.ndarray, p: np.ndarray) -> float:
    return float(-np.mean(np.log(np.where(y == 1, p, 1 - p))))


def split_line(line: str) -> list[str] | None:
    """Parse a TSV line into unquoted fields, character by character. Return ``None`` for bad quoting."""
    fields, state = [""], "start"
    for character in line:
        if character == "\t" and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = "bare" if state in ("start", "bare") else "quoted"
    return None if state == "quoted" else fields


def _boosting_step(x, train_mask, gradient, hessian, settings) -> np.ndarray:
    def score_node(mask):
        weight = (
            hessian[mask].sum() + settings.l2 if settings.second_order else mask.sum()
        )
        return gradient[mask].sum() ** 2 / weight if weight else 0.0

    def is_valid_split(*child_masks):
        return sum(
            mask.sum() for mask in child_masks
        ) >= settings.min_split_rows and all(
            mask.sum() >= settings.min_leaf_rows
            and hessian[mask].sum() >= settings.min_leaf_hessian
            for mask in child_masks
        )

    def compute_leaf_value(mask):
        return (
            -settings.learning_rate
            * gradient[mask].sum()
            / (hessian[mask].sum() + settings.l2)
        )

    return reference_tree_predictions(
        x,
        train_mask,
        settings.max_depth,
        score_node,
        is_valid_split,
        compute_leaf_value,
    )
