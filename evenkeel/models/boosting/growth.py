"""Split selection for one tree, run in the task that merges the tree's partial results.

Naive best-first growth would take one pass over the data per leaf. Instead, each pass evaluates the children of every
split that best-first growth would make given the statistics so far. Deeper splits can only displace those splits, so
once all of them are evaluated the result is exactly the best-first tree. Splits whose gain is far below the previous
iteration's minimum are almost always displaced, so their children are deferred until no other open nodes remain.

Small nodes do not justify further passes. Their rows are sent instead of their histograms, and their subtrees are
grown locally, as in PLANET (Panda et al., 2009). Histogram sums are exact, so the size cutoff never changes the tree.

Trees in late iterations often repeatedly split a few rows (a "tail") off one large node, which would cost one pass per
split. Such a node closely resembles its parent, so the parent's histogram predicts which tails are likely to be split
off next. Their rows are prefetched with the node's histogram, and growth continues locally for as long as the row
counts confirm that all rows of the smaller child are available.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from evenkeel.models.boosting.blocks import ROOT, Leaves, Question, Tail
from evenkeel.models.boosting.histograms import COUNT, CURVATURE, GRADIENT, Slots, Test

# Maps each node to (gradient, hessian, row count, split gain, split condition). An open (not yet evaluated) node has
# no gain, and may hold its likely tails in place of a split condition. A leaf has no split condition.
Tree = dict[int, tuple[float, float, float, float | None, Test | Sequence[Tail] | None]]
GAIN, TEST, TAILS = 3, 4, 4

# Gains at or below this value are floating-point noise.
MIN_GAIN = 1e-10
# The minimum gain in a full tree rarely falls below this fraction of the previous tree's minimum.
BAR_SHARE = 0.7
# Maximum fraction of a fit's rows that one request may fetch, however small the fit is.
BRANCH_SHARE = 0.9
# A tail is likely to be split off if its gain exceeds this fraction of the best gain among more balanced splits.
TAIL_GAIN_SHARE = 0.2


@dataclass(frozen=True)
class TreeLimits:
    """Stopping criteria for tree growth, and L2 regularization of leaf values."""

    max_leaves: float = math.inf
    max_depth: float = math.inf
    min_leaf_rows: int = 1
    min_leaf_curvature: float = 1e-3
    l2_penalty: float = 0.0

    def __post_init__(self):
        if self.max_leaves == self.max_depth == math.inf:
            raise ValueError(
                "Limit the leaves or the depth, or trees would grow with the table."
            )
        if self.min_leaf_rows < 1 or self.min_leaf_curvature + self.l2_penalty <= 0:
            raise ValueError(
                "A leaf needs at least one row, and some curvature or penalty to divide by."
            )


class TreeGrower:
    """Selects the splits of one fit's trees from the candidates in ``slots``."""

    def __init__(
        self, slots: "Slots", limits: "TreeLimits", rate: float, curvature_scale: float
    ):
        self.slots = slots
        self._limits = limits
        # Dividing these parameters by the scale is equivalent to multiplying every hessian by it.
        self._step = rate / curvature_scale
        self._penalty = limits.l2_penalty / curvature_scale
        self._min_curvature = limits.min_leaf_curvature / curvature_scale

    def grow(
        self,
        tree: "Tree",
        hists: Mapping[int, np.ndarray],
        rows: Mapping[int, tuple],
        bar: float = 0.0,
    ) -> "Tree":
        """Grow a possibly empty tree best-first, given the histograms or rows of its open nodes.

        For a node with a histogram, ``rows`` may be incomplete. Children of splits with gain below ``bar`` stay open.
        """
        stats, rows = dict(
            tree or {ROOT: (*hists[ROOT][:, -1].tolist(), None, None)}
        ), dict(rows)
        hists = hists | {
            node: self.slots.sums(*node_rows)
            for node, node_rows in rows.items()
            if node not in hists
        }
        grown = {}
        heap = []
        n_leaves = 1
        new_nodes = [ROOT]
        while True:
            for node in new_nodes:
                *totals, gain, _ = stats[node]
                if n_leaves == self._limits.max_leaves or not self._may_split(
                    node, *totals
                ):
                    gain = 0.0
                elif gain is None and self._measure(node, stats, hists, rows, bar):
                    gain = self._find_split(node, stats, hists[node])
                grown[node] = (
                    self._left_open(node, stats, hists)
                    if gain is None
                    else (*totals, 0.0, None)
                )
                if gain:
                    heapq.heappush(heap, (-gain, len(grown), node))
            if not heap or n_leaves == self._limits.max_leaves:
                return grown
            _, _, best = heapq.heappop(heap)
            grown[best], n_leaves, new_nodes = (
                stats[best],
                n_leaves + 1,
                [2 * best, 2 * best + 1],
            )

    def united(self, one: "Tree", other: "Tree") -> "Tree":
        """Merge two versions of a tree in which separate tasks expanded different open nodes."""
        merged = (
            one
            | other
            | {node: entry for node, entry in one.items() if entry[GAIN] is not None}
        )
        return (
            merged if self._limits.max_leaves == math.inf else self.grow(merged, {}, {})
        )

    def bar_after(self, tree: "Tree") -> float:
        """Estimate the next iteration's gain threshold from a finished tree."""
        gains = [entry[GAIN] for entry in tree.values() if entry[TEST]]
        return (
            BAR_SHARE * min(gains, default=0.0)
            if len(gains) + 1 == self._limits.max_leaves
            else 0.0
        )

    def leaves(self, tree: "Tree") -> "Leaves":
        leaf_values = {
            node: self.leaf_value(*entry[:2])
            for node, entry in tree.items()
            if not entry[TEST]
        }
        return {
            node: entry[TEST] for node, entry in tree.items() if entry[TEST]
        }, leaf_values

    def leaf_value(self, gradient: float, hessian: float) -> float:
        if hessian < self._min_curvature:
            return 0.0
        return -self._step * gradient / (hessian + self._penalty)

    def _may_split(
        self, node: int, gradient: float, hessian: float, n_rows: float
    ) -> bool:
        return (
            node.bit_length() <= self._limits.max_depth
            and n_rows >= 2 * self._limits.min_leaf_rows
            and hessian >= 2 * self._min_curvature
        )

    def _measure(
        self, node: int, stats: "Tree", hists: dict, rows: dict, bar: float
    ) -> bool:
        """Return whether a node's histogram is available, computing it from the parent's rows if possible.

        Only the smaller child is aggregated; its sibling's histogram is derived by subtraction.
        """
        if (parent := node // 2) in rows and stats[parent][GAIN] >= bar:
            bins, grad_hess = rows.pop(parent)
            go_left = self.slots.go_left(bins, stats[parent][TEST])
            indices = {
                2 * parent: go_left.nonzero()[0],
                2 * parent + 1: (~go_left).nonzero()[0],
            }
            smaller = 2 * parent + (
                stats[2 * parent][COUNT] > stats[2 * parent + 1][COUNT]
            )
            if len(indices[smaller]) == stats[smaller][COUNT]:
                rows |= {
                    child: (bins.take(idx, axis=0), grad_hess.take(idx))
                    for child, idx in indices.items()
                }
                hists[smaller] = self.slots.sums(*rows[smaller])
                hists[smaller ^ 1] = hists.pop(parent) - hists[smaller]
        return node in hists

    def _left_open(
        self, node: int, stats: "Tree", hists: Mapping[int, np.ndarray]
    ) -> tuple:
        """Return the tree entry for an open node.

        If the node holds nearly all rows, include the largest likely tail at each end of each feature.
        """
        parent = node // 2
        size_cutoff = BRANCH_SHARE * stats[ROOT][COUNT]
        if stats[node][COUNT] <= size_cutoff or parent not in hists:
            return stats[node]
        n_rows, (candidates, features, _, left_sums) = stats[parent][
            COUNT
        ], self._candidates(hists[parent])
        gains = self._gains(left_sums, *stats[parent][:3])
        sizes = np.minimum(left_sums[COUNT], n_rows - left_sums[COUNT])
        is_skewed = n_rows - sizes > size_cutoff
        tails = {}
        likely = np.flatnonzero(
            is_skewed
            & (gains > TAIL_GAIN_SHARE * gains[~is_skewed].max(initial=MIN_GAIN))
        )
        for split_idx in likely[sizes[likely].argsort()].tolist():
            default_left, idx = divmod(split_idx, len(candidates))
            feature = features.item(idx)
            is_left = 2 * left_sums.item(COUNT, split_idx) < n_rows
            split = (
                feature,
                candidates.item(idx) - self.slots.first[feature],
                bool(default_left),
            )
            tails[feature, default_left, is_left] = (
                split,
                is_left,
                sizes.item(split_idx),
            )
        return (*stats[node][:TAILS], list(tails.values()))

    def _candidates(self, hist: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the candidate slots, their features, the missing-value sums per feature, and the left-child sums.

        The left-child sums list every candidate twice: first without the missing values, then with them.
        """
        # Skip empty bins: splitting after one is equivalent to splitting before it.
        is_distinct = np.empty(hist.shape[1], bool)
        is_distinct[0] = True
        np.not_equal(hist[COUNT, 1:], hist[COUNT, :-1], out=is_distinct[1:])
        candidates = is_distinct.nonzero()[0]
        missing = hist[:, -1:] - hist.take(self.slots.last_present, axis=1)
        features = self.slots.features.take(candidates)
        present = hist.take(candidates, axis=1, mode="wrap")
        left_sums = np.concatenate(
            [present, present + missing.take(features, axis=1, mode="wrap")], axis=1
        )
        return candidates, features, missing, left_sums

    def _find_split(self, node: int, stats: "Tree", hist: np.ndarray) -> float:
        """Record the best split and its children in ``stats`` and return its gain.

        Every candidate is evaluated with missing values on either side.
        """
        candidates, features, missing, left_sums = self._candidates(hist)
        gains = self._gains(left_sums, *(totals := stats[node][:3]))
        if (gain := gains.item(best := gains.argmax())) <= MIN_GAIN:
            return 0.0
        left, (default_left, idx) = left_sums[:, best].tolist(), divmod(
            int(best), len(candidates)
        )
        right = [total - left_sum for total, left_sum in zip(totals, left)]
        feature = features.item(idx)
        if missing[COUNT, feature] == 0:
            # No missing values reached this node in training, so default to the larger child.
            default_left = left[COUNT] > right[COUNT]
        stats[node] = (
            *totals,
            gain,
            (
                feature,
                candidates.item(idx) - self.slots.first[feature],
                bool(default_left),
            ),
        )
        stats[2 * node], stats[2 * node + 1] = (*left, None, None), (*right, None, None)
        return gain

    def _gains(
        self, left_sums: np.ndarray, gradient: float, hessian: float, n_rows: float
    ) -> np.ndarray:
        """Return each candidate's gain: G^2 / (H + penalty) summed over both children, minus the parent's.

        The gain is at most 0 if either child is too small.
        """
        too_small = _violates_min_child_size(
            left_sums[COUNT], n_rows, self._limits.min_leaf_rows
        )
        too_small |= _violates_min_child_size(
            left_sums[CURVATURE], hessian, self._min_curvature
        )
        left_weights = left_sums[CURVATURE] + self._penalty
        total_weight = hessian + 2 * self._penalty
        # The formula is rearranged to need only one division and to avoid catastrophic cancellation.
        gains = left_sums[GRADIENT] - left_weights * (gradient / total_weight)
        divisors = total_weight - left_weights
        divisors *= left_weights
        divisors[too_small] = math.inf
        gains *= gains
        gains *= total_weight
        gains /= divisors
        if self._penalty:
            gains -= (
                gradient
                * gradient
                * self._penalty
                / (total_weight * (total_weight - self._penalty))
            )
        return gains


def open_nodes(tree: Tree) -> list[int]:
    """Return the nodes that have not been evaluated yet. A finished tree has none."""
    return (
        [node for node, entry in tree.items() if entry[GAIN] is None]
        if tree
        else [ROOT]
    )


def get_gain_threshold(tree: Tree, estimate: float) -> float:
    """Return the estimated gain threshold if the parent of any open node meets it, otherwise 0."""
    return (
        estimate
        if tree and any(tree[node // 2][GAIN] >= estimate for node in open_nodes(tree))
        else 0.0
    )


def questions_about(tree: Tree, bar: float, branch_rows: int) -> list[Question]:
    """Build the requests needed to keep growing a tree: rows for small open nodes and histograms for the rest.

    Each request fetches at most ``branch_rows`` rows, including tails. Large nodes come first and are grouped together,
    because a block can only apply histogram subtraction to siblings in the same request.
    """
    if not tree:
        return [({}, [ROOT], [], {})]
    budget = limit = min(branch_rows, BRANCH_SHARE * tree[ROOT][COUNT])
    requests = [({}, [], [], {})]
    eligible_nodes = [node for node in open_nodes(tree) if tree[node // 2][GAIN] >= bar]
    for node in sorted(eligible_nodes, key=lambda node: tree[node][COUNT] <= limit):
        is_small, likely_tails = tree[node][COUNT] <= limit, _tails_within_budget(
            tree[node][TAILS] or [], limit
        )
        if budget < (
            n_rows := (
                tree[node][COUNT]
                if is_small
                else sum(size for *_, size in likely_tails)
            )
        ):
            requests.append(({}, [], [], {}))
            budget = limit
        splits, hist_nodes, row_nodes, tails = requests[-1]
        splits |= {
            node >> shift: tree[node >> shift][TEST]
            for shift in range(1, node.bit_length())
        }
        (row_nodes if is_small else hist_nodes).append(node)
        if likely_tails:
            tails[node] = likely_tails
        budget -= n_rows
    return requests


def max_rows_for_request(tree: Tree, request: Question) -> float:
    """Return an upper bound on the number of rows that a request fetches."""
    _, _, row_nodes, tails = request
    return sum(tree[node][COUNT] for node in row_nodes) + sum(
        size for group in tails.values() for *_, size in group
    )


def _tails_within_budget(tails: Sequence[Tail], n_rows: float) -> list[Tail]:
    return [
        tail
        for tail, total in zip(tails, accumulate(size for *_, size in tails))
        if total <= n_rows
    ]


def _violates_min_child_size(
    left: np.ndarray, total: float, minimum: float
) -> np.ndarray:
    return (left < minimum) | (left > total - minimum)
