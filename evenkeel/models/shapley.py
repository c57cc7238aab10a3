"""Exact path-dependent TreeSHAP values (Lundberg et al., 2020) for a batch of rows.

Let each feature be observed with probability t. A leaf's weight is then a product with one factor per
feature on its path: ``t * matches + (1 - t) * cover_ratio``, where ``matches`` indicates whether the row
satisfies the path's conditions on that feature and ``cover_ratio`` is the fraction of the cover that does.
A Shapley value is the integral over t of the partial derivative for that feature (Owen, 1972). The integrand
is a polynomial, so Gauss-Legendre quadrature with a few points is exact. It depends only on which features
a row matches, so it is computed once per match pattern and then looked up for each row.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np

from evenkeel.models.trees import Node


def shapley_values(trees: Iterable[Node], inputs: np.ndarray) -> np.ndarray:
    """Compute Shapley values for an additive tree ensemble. Input and output have shape (n_features, n_rows)."""
    attributions = np.zeros(inputs.shape)
    n_rows = inputs.shape[1]
    quadratures = {}
    for tree in trees:
        for leaf_value, ratios, mismatch_bits in _iter_leaf_paths(
            tree, inputs, {}, np.zeros(n_rows, dtype=np.uint8)
        ):
            if 2 ** len(ratios) <= n_rows:
                patterns = np.arange(2 ** len(ratios))
                pattern_indices = mismatch_bits.astype(np.intp)
            else:
                patterns, pattern_indices = np.unique(
                    mismatch_bits.astype(np.int64), return_inverse=True
                )
            if len(ratios) not in quadratures:
                quadratures[len(ratios)] = np.polynomial.legendre.leggauss(
                    len(ratios) // 2 + 1
                )
            lookups = leaf_value * _unit_attributions(
                list(ratios.values()), patterns, *quadratures[len(ratios)]
            )
            for feature, lookup in zip(ratios, lookups):
                attributions[feature] += lookup.take(pattern_indices)
    return attributions


def _iter_leaf_paths(
    node: Node,
    inputs: np.ndarray,
    cover_ratios: Mapping[int, float],
    mismatch_bits: np.ndarray,
) -> Iterator[tuple[float, Mapping[int, float], np.ndarray]]:
    """Yield each leaf's value, its cover ratio per path feature, and a per-row bitmask of mismatched features."""
    if node.is_leaf:
        yield node.value, cover_ratios, mismatch_bits
        return
    goes_left = node.goes_left(inputs[node.feature])
    bit = 1 << [*cover_ratios, node.feature].index(node.feature)
    for child, is_mismatch in ((node.left, ~goes_left), (node.right, goes_left)):
        ratio = cover_ratios.get(node.feature, 1.0) * child.cover / node.cover
        new_bits = is_mismatch * np.min_scalar_type(bit).type(bit)
        yield from _iter_leaf_paths(
            child,
            inputs,
            {**cover_ratios, node.feature: ratio},
            mismatch_bits | new_bits,
        )


def _unit_attributions(
    cover_ratios: list[float],
    patterns: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the attribution per path feature and pattern for a leaf with value 1."""
    cover_ratio = np.array(cover_ratios)[:, None]
    matches = 1 - (patterns >> np.arange(len(cover_ratios))[:, None] & 1)
    t = (points[:, None, None] + 1) / 2
    factors = t * matches + (1 - t) * cover_ratio
    other_factors = factors.prod(axis=1, keepdims=True) / factors
    return (matches - cover_ratio) * (weights[:, None, None] / 2 * other_factors).sum(
        axis=0
    )
