"""A small classification tree (CART) that tasks can apply to a page's blocks without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``label``, or a split node that routes rows with ``feature <= threshold`` to ``low``."""

    label: bool
    feature: int = 0
    threshold: float = 0.0
    low: Self | None = None
    high: Self | None = None

    def predict(self, row: list[float]) -> bool:
        node = self
        while node.low:
            node = node.low if row[node.feature] <= node.threshold else node.high
        return node.label


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    least_leaf: int,
    priority_features: Sequence[int] = (),
) -> DecisionTree:
    """Fit a tree of maximum depth ``depth`` by minimizing Gini impurity. Empty input gives a leaf that predicts False.

    Each split leaves at least ``least_leaf`` samples on both sides. ``priority_features`` are tried in
    order, and other features are used only when none of them has a valid split.
    """
    leaf = DecisionTree(bool(2 * labels.sum() > len(labels)))
    if not depth or len(labels) < 2 * least_leaf or labels.all() or not labels.any():
        return leaf

    order = features.argsort(axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    n_low = np.arange(1, len(labels))[:, None]
    positives_low = labels[order].cumsum(axis=0)[:-1]
    n_high = len(labels) - n_low
    positives_high = labels.sum() - positives_low
    impurity = positives_low * (1 - positives_low / n_low) + positives_high * (
        1 - positives_high / n_high
    )
    impurity[
        (sorted_values[:-1] == sorted_values[1:])
        | (np.minimum(n_low, n_high) < least_leaf)
    ] = np.inf
    min_impurity = impurity.min(axis=0)
    feature = next(
        (
            candidate
            for candidate in priority_features
            if np.isfinite(min_impurity[candidate])
        ),
        int(min_impurity.argmin()),
    )
    if np.isinf(min_impurity[feature]):
        return leaf

    split_index = impurity[:, feature].argmin()
    threshold = float(sorted_values[split_index : split_index + 2, feature].mean())
    masks = features[:, feature] <= threshold, features[:, feature] > threshold
    low, high = (
        fit_tree(features[mask], labels[mask], depth - 1, least_leaf, priority_features)
        for mask in masks
    )
    return (
        low if low == high else DecisionTree(leaf.label, feature, threshold, low, high)
    )
