"""RuleFit training of a sparse rule ensemble on a bounded sample (Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate one candidate rule per root-to-node path. L1-regularized
(lasso) logistic regression then fits the rule weights, shrinking most of them to zero.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_MAX_BINS = 64
_ROW_SUBSAMPLE_RATE = 0.5
_FEATURE_SUBSAMPLE_RATE = 0.6
_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.2
_LEAF_L2_PENALTY = 1.0
_LASSO_ITERATIONS = 1500


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above`, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(_MAX_BINS) / _MAX_BINS)
    )
    split_idx = np.union1d(quantile_idx, np.argsort(np.diff(distinct))[-_MAX_BINS:])
    split_idx = split_idx[split_idx < len(distinct) - 1]
    return (distinct[split_idx] + distinct[split_idx + 1]) / 2


class _GradientBoostedTrees:
    """Grows gradient-boosted trees on binned features."""

    def __init__(self, names: Sequence[str], values: np.ndarray, labels: np.ndarray):
        self.names, self.labels = names, labels
        self.thresholds = [_candidate_thresholds(column) for column in values.T]
        self.bins = [np.searchsorted(*pair) for pair in zip(self.thresholds, values.T)]
        self.margins = np.full(len(labels), prior_log_odds(labels))
        self.random = np.random.default_rng(0)

    def _best_split(
        self, row_idx, residuals, hessians, features
    ) -> tuple[int, int] | None:
        """Return the feature index and last left bin of the highest-gain split, if any."""
        best_split, best_gain = None, 1e-6
        for feature in features:
            bins = self.bins[feature][row_idx]
            weights = None, residuals[row_idx], hessians[row_idx]
            counts, grad, hess = (
                np.cumsum(np.bincount(bins, weight)) for weight in weights
            )
            left = grad**2 / (hess + _LEAF_L2_PENALTY)
            gains = (
                left
                + (grad[-1] - grad) ** 2 / (hess[-1] - hess + _LEAF_L2_PENALTY)
                - left[-1]
            )
            gains[np.minimum(counts, counts[-1] - counts) < _MIN_LEAF_ROWS] = 0
            if gains.max() > best_gain:
                # Break ties with the most central threshold to maximize the margin on both sides.
                tied_bins = np.flatnonzero(gains == gains.max())
                edges = self.thresholds[feature][tied_bins]
                middle_bin = tied_bins[
                    np.argmin(np.abs(edges - (edges[0] + edges[-1]) / 2))
                ]
                best_split = (feature, middle_bin)
                best_gain = gains.max()
        return best_split

    def grow_tree(self, depth: int) -> Iterator[tuple[Rule, np.ndarray]]:
        """Add one tree, yielding the rule and row mask of each non-root node."""
        probs = _logistic(self.margins)
        residuals = self.labels - probs
        hessians = probs * (1 - probs)
        sample_mask = self.random.random(len(residuals)) < _ROW_SUBSAMPLE_RATE
        features = self.random.permutation(len(self.names))
        features = features[: int(np.ceil(len(features) * _FEATURE_SUBSAMPLE_RATE))]
        stack = [((), np.ones(len(residuals), bool))]
        while stack:
            path, node_mask = stack.pop()
            row_idx = np.flatnonzero(node_mask & sample_mask)
            can_split = len(path) < depth and len(row_idx)
            split = (
                self._best_split(row_idx, residuals, hessians, features)
                if can_split
                else None
            )
            if split is None:
                leaf_value = residuals[row_idx].sum() / (
                    hessians[row_idx].sum() + _LEAF_L2_PENALTY
                )
                self.margins[node_mask] += _LEARNING_RATE * leaf_value
                continue
            feature, split_bin = split
            threshold = float(self.thresholds[feature][split_bin])
            for above in (False, True):
                rule = (*path, Condition(self.names[feature], above, threshold))
                stack.append(
                    (rule, node_mask & ((self.bins[feature] > split_bin) == above))
                )
                yield stack[-1]


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit lasso logistic regression on boolean features and return the intercept and weights.

    Uses accelerated proximal gradient descent over the distinct rows of `features`.
    """
    _, idx, inverse, counts = np.unique(
        np.packbits(features, axis=1), True, True, return_counts=True, axis=0
    )
    row_weights = (counts / len(labels)).astype(np.float32)
    targets = (np.bincount(inverse.ravel(), labels) / counts).astype(np.float32)
    means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(idx)), features[idx] - means]).astype(
        np.float32
    )
    step = 4 / float(np.linalg.eigvalsh(design.T @ (design * row_weights[:, None]))[-1])
    shrinkage = (step * np.append(0, penalties)).astype(np.float32)

    weights = lookahead = np.zeros(design.shape[1], np.float32)
    for i in range(_LASSO_ITERATIONS):
        updated = (
            lookahead
            - step * (row_weights * (_logistic(design @ lookahead) - targets)) @ design
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = thresholded, thresholded + i / (i + 3) * (
            thresholded - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def learn_rules(
    names: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
) -> tuple[float, dict[Rule, float]]:
    """Return the intercept and a mapping of the rules selected by the lasso to their weights.

    `values` has one row per example and one column per feature in `names`. Labels are in [0, 1].
    """
    if len(np.unique(labels)) < 2:
        return prior_log_odds(labels), {}
    booster = _GradientBoostedTrees(names, values, labels)
    candidates = [node for _ in range(trees) for node in booster.grow_tree(depth)]
    # Deduplicate rules that partition the sample identically, keeping the shortest.
    unique_rules = {}
    for rule, mask in sorted(
        candidates, key=lambda node: (len(node[0]), node[1].sum())
    ):
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    if not unique_rules:
        return prior_log_odds(labels), {}
    rules, masks = zip(*unique_rules.values())
    # Penalize longer rules slightly more, to prefer shorter ones that fit equally well.
    penalties = penalty * np.sqrt([len(rule) for rule in rules])
    intercept, weights = fit_lasso_logistic(np.column_stack(masks), labels, penalties)
    return intercept, {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
