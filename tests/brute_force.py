"""Brute-force reference implementations used to verify the distributed algorithms."""

import itertools
import math

import numpy as np

from evenkeel.models.boosting.growth import TreeLimits
from evenkeel.models.trees import Node


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def expected_tree_value(node: Node, row, known_features) -> float:
    """Return the tree's expected output for ``row``, conditioned on ``known_features`` only."""
    if node.feature is None:
        return node.value
    if node.feature not in known_features:
        return (
            sum(
                child.cover * expected_tree_value(child, row, known_features)
                for child in (node.left, node.right)
            )
            / node.cover
        )
    value = row[node.feature]
    if math.isnan(value):
        goes_left = node.missing_left
    else:
        goes_left = (
            value <= node.threshold
            if node.left_codes is None
            else value in node.left_codes
        )
    return expected_tree_value(
        node.left if goes_left else node.right, row, known_features
    )


def shapley_values(trees, row) -> np.ndarray:
    """Compute exact Shapley values by summing each feature's weighted marginal contribution over all subsets."""
    values = np.zeros(len(row))
    for tree in trees:
        split_features = {node.feature for node in tree.splits()}
        for feature, size in itertools.product(
            split_features, range(len(split_features))
        ):
            for subset in itertools.combinations(split_features - {feature}, size):
                contribution = expected_tree_value(
                    tree, row, {*subset, feature}
                ) - expected_tree_value(tree, row, subset)
                values[feature] += contribution / (
                    len(split_features) * math.comb(len(split_features) - 1, size)
                )
    return values


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimize weighted log loss plus half the squared L2 norm of the slopes by Newton's method. Row 0 holds the intercepts."""
    design = np.column_stack([np.ones(len(features)), features])
    n_classes = labels.max() + 1
    penalty = np.diag([1e-9] + [1.0] * features.shape[1])
    coefficients = np.zeros((design.shape[1], n_classes))
    for _ in range(25):
        probs = softmax(design @ coefficients)
        gradient = (
            design.T @ (weights[:, None] * (probs - np.eye(n_classes)[labels]))
            + penalty @ coefficients
        )
        hessian_blocks = [
            [
                (design.T * weights * class_probs * ((a == b) - probs[:, b])) @ design
                for b in range(n_classes)
            ]
            for a, class_probs in enumerate(probs.T)
        ]
        step = np.linalg.solve(
            np.block(hessian_blocks) + np.kron(np.eye(n_classes), penalty),
            gradient.T.ravel(),
        )
        coefficients -= step.reshape(n_classes, -1).T
    return coefficients


def compute_boosted_margins(
    features,
    labels,
    weights,
    limits: TreeLimits,
    learning_rate,
    hessian_scale,
    n_iterations,
) -> np.ndarray:
    """Return the training margins from gradient boosting with leaf-wise growth and exhaustive split search."""
    one_hot = np.eye(labels.max() + 1)[labels]
    margins = np.tile(np.log(weights @ one_hot / weights.sum()), (len(labels), 1))
    for _ in range(n_iterations):
        for class_index, probs in enumerate(softmax(margins).T):
            gradients = weights * (probs - one_hot[:, class_index])
            hessians = hessian_scale * weights * probs * (1 - probs)
            for rows in _grow_best_first_leaves(features, gradients, hessians, limits):
                margins[rows, class_index] -= (
                    learning_rate
                    * gradients[rows].sum()
                    / (hessians[rows].sum() + limits.l2_penalty)
                )
    return margins


def _grow_best_first_leaves(
    features, gradients, hessians, limits: TreeLimits
) -> list[np.ndarray]:
    def score_leaf(rows):
        return gradients[rows].sum() ** 2 / (hessians[rows].sum() + limits.l2_penalty)

    def is_valid_leaf(rows):
        return (
            len(rows) >= limits.min_leaf_rows
            and hessians[rows].sum() >= limits.min_leaf_curvature
        )

    def find_best_split(rows, depth):
        candidates = [(0.0, None)]
        for values in features[rows].T if depth < limits.max_depth else ():
            for threshold, missing_left in itertools.product(
                np.unique(values[~np.isnan(values)]), (False, True)
            ):
                left = (values <= threshold) | (np.isnan(values) & missing_left)
                if is_valid_leaf(rows[left]) and is_valid_leaf(rows[~left]):
                    candidates.append(
                        (
                            score_leaf(rows[left])
                            + score_leaf(rows[~left])
                            - score_leaf(rows),
                            left,
                        )
                    )
        return (*max(candidates, key=lambda candidate: candidate[0]), rows, depth)

    leaves = [find_best_split(np.arange(len(features)), 0)]
    while len(leaves) < limits.max_leaves and leaves[-1][0] > 1e-10:
        _, left, rows, depth = leaves.pop()
        leaves = sorted(
            [
                *leaves,
                find_best_split(rows[left], depth + 1),
                find_best_split(rows[~left], depth + 1),
            ],
            key=lambda leaf: leaf[0],
        )
    return [rows for _, _, rows, _ in leaves]


def assign_gini_leaves(
    features, labels, weights, max_depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Return each row's leaf ID in a Gini tree grown by exhaustive split search. Missing values go left."""
    values = np.nan_to_num(features, nan=-np.inf)
    leaf_ids = np.ones(len(labels), int)

    def compute_purity(rows):
        class_totals = np.bincount(labels[rows], weights[rows])
        return class_totals @ class_totals / class_totals.sum()

    def grow(node_id, rows):
        leaf_ids[rows], best_score, best_left = node_id, compute_purity(rows), None
        for column in values[rows].T if node_id < 2 ** max_depth else ():
            for left in (column <= threshold for threshold in np.unique(column)):
                if min(left.sum(), (~left).sum()) >= min_leaf_rows:
                    if (
                        score := compute_purity(rows[left])
                        + compute_purity(rows[~left])
                    ) > best_score + 1e-9:
                        best_score, best_left = score, left
        if best_left is not None:
            grow(2 * node_id, rows[best_left])
            grow(2 * node_id + 1, rows[~best_left])

    grow(1, np.arange(len(labels)))
    return leaf_ids


def predict_leafwise_labels(features, labels, weights, test_features) -> np.ndarray:
    """Classify ``test_features`` with 100 boosting iterations of 31-leaf best-first trees, using independently computed bins."""
    all_features = np.vstack([features, test_features])
    n_train = len(features)
    one_hot = np.eye(labels.max() + 1)[labels]
    bin_edges = [
        np.unique(np.nanquantile(column, np.linspace(0, 1, 254)))
        for column in features.T
    ]
    bins = np.array(
        [
            np.where(np.isnan(x), 255, edges.searchsorted(x))
            for x, edges in zip(all_features.T, bin_edges)
        ]
    ).T
    flat_bins = bins + 256 * np.arange(bins.shape[1])
    margins = np.zeros((len(all_features), one_hot.shape[1]))

    def find_best_split(rows, row_stats):
        train_rows = rows[rows < n_train]
        repeated_stats = (
            np.repeat(stat[train_rows], bins.shape[1]) for stat in row_stats
        )
        histograms = np.array(
            [
                np.bincount(flat_bins[train_rows].ravel(), stat, 256 * bins.shape[1])
                for stat in repeated_stats
            ]
        )
        histograms, total = histograms.reshape(3, -1, 256), row_stats[
            :, train_rows
        ].sum(axis=1)
        left = np.stack(
            [
                histograms[..., :255].cumsum(axis=2)
                + include_missing * histograms[..., 255:]
                for include_missing in (0, 1)
            ],
            axis=1,
        )
        right = total[:, None, None, None] - left
        is_valid = (np.minimum(left[2], right[2]) >= 20) & (
            np.minimum(left[1], right[1]) >= 1e-3
        )
        scores = is_valid * sum(
            side[0] ** 2 / np.maximum(side[1], 1e-3) for side in (left, right)
        )
        missing_left, feature, split_bin = np.unravel_index(
            scores.argmax(), scores.shape
        )
        goes_left = (bins[rows, feature] <= split_bin) | (
            bins[rows, feature] == 255
        ) & bool(missing_left)
        return (
            scores.max() - total[0] ** 2 / total[1],
            -0.1 * total[0] / total[1],
            rows,
            goes_left,
        )

    for _ in range(100):
        for class_index, probs in enumerate(softmax(margins[:n_train]).T):
            hessians = (
                weights
                * probs
                * (1 - probs)
                * one_hot.shape[1]
                / (one_hot.shape[1] - 1)
            )
            row_stats = np.array(
                [
                    weights * (probs - one_hot[:, class_index]),
                    hessians,
                    np.ones(n_train),
                ]
            )
            leaves = [find_best_split(np.arange(len(all_features)), row_stats)]
            while len(leaves) < 31 and leaves[-1][0] > 1e-10:
                _, _, rows, goes_left = leaves.pop()
                leaves += [
                    find_best_split(rows[goes_left], row_stats),
                    find_best_split(rows[~goes_left], row_stats),
                ]
                leaves.sort(key=lambda leaf: leaf[0])
            for _, value, rows, _ in leaves:
                margins[rows, class_index] += value
    return margins[n_train:].argmax(axis=1)
