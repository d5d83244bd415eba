"""Gradient-boosted trees for binary classification, fitted on a sample and scored in Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that splits on one feature. Each child is a split or a leaf's log-odds delta."""

    feature: str
    threshold: float
    up_to: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble whose leaf values sum to the log-odds. The first tree is the constant prior."""

    trees: list[Split | float]

    def probability(self) -> Column:
        """Return the predicted probability as one expression. Columns must match feature names."""
        return 1 / (1 + exp(-expr(" + ".join(map(_tree_to_sql, self.trees)))))


def fit_trees(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 30,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    thresholds = [_split_thresholds(values) for values in features.T]
    bins = [
        np.searchsorted(edges, values) for edges, values in zip(thresholds, features.T)
    ]
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), prior)

    def grow_tree(rows: np.ndarray, max_depth: int) -> Split | float:
        """Fit a subtree to the residuals of ``rows`` and update their log-odds in place."""
        predicted = 1 / (1 + np.exp(-log_odds[rows]))
        residual = labels[rows] - predicted
        hessian = predicted * (1 - predicted)
        if max_depth:
            gains = np.array(
                [_split_gains(binned[rows], residual, hessian) for binned in bins]
            )
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] >= _MIN_GAIN:
                is_left = bins[feature][rows] <= split_bin
                children = grow_tree(rows[is_left], max_depth - 1), grow_tree(
                    rows[~is_left], max_depth - 1
                )
                return Split(
                    feature_names[feature],
                    float(thresholds[feature][split_bin]),
                    *children,
                )
        leaf_value = float(
            learning_rate * residual.sum() / (hessian.sum() + _L2_REGULARIZATION)
        )
        log_odds[rows] += leaf_value
        return leaf_value

    return BoostedTrees(
        [prior, *(grow_tree(np.arange(len(labels)), depth) for _ in range(num_trees))]
    )


def _split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, or between quantiles at high cardinality."""
    unique_values = np.unique(values)
    if len(unique_values) > _BINS:
        unique_values = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS), method="nearest")
        )
    return (unique_values[1:] + unique_values[:-1]) / 2


def _split_gains(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the loss reduction from splitting after each bin."""
    cum_residual, cum_hessian = (
        np.bincount(bins, values, _BINS).cumsum() for values in (residual, hessian)
    )
    left_score = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
    right_score = (cum_residual[-1] - cum_residual) ** 2 / (
        cum_hessian[-1] - cum_hessian + _L2_REGULARIZATION
    )
    return left_score + right_score - left_score[-1]


def _tree_to_sql(tree: Split | float) -> str:
    if isinstance(tree, Split):
        return f"if({tree.feature} <= {tree.threshold!r}D, {_tree_to_sql(tree.up_to)}, {_tree_to_sql(tree.above)})"
    return f"{tree!r}D"
