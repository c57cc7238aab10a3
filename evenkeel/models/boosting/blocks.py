"""Executor-side operations on one block of rows: compute statistics for open nodes and apply finished trees.

A block is written once. Values that change during training live in separate state objects, which are replaced rather
than mutated, so any of them can be recomputed on another executor.

The root of a tree is node 1, and the children of node n are 2n and 2n + 1. Plain tuples and dictionaries are used
throughout because they are pickled for each of many short jobs.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched
from operator import or_, xor
from typing import TypedDict

import numpy as np

from evenkeel.functions.probabilities import PROBABILITY_FLOOR
from evenkeel.models.boosting.histograms import COUNT, RUN_ROWS, Slots, Test
from evenkeel.models.boosting.row_sets import (
    to_bitset,
    set_index_per_row,
    bitset_to_indices,
    bitset_cardinality,
)

# Identifies a fit: (training set index, learner index).
Fit = tuple[int, int]
# A finished tree: its split conditions and leaf values, keyed by node.
Leaves = tuple[Mapping[int, Test], Mapping[int, float]]
# The small side of a skewed split: (split condition, whether it is the left side, upper bound on its row count).
Tail = tuple[Test, bool, float]
# A request for one growing tree: the splits so far, the nodes to build histograms for, the nodes to fetch rows for,
# and the tails to fetch rows for, keyed by histogram node.
Question = tuple[
    Mapping[int, Test], Sequence[int], Sequence[int], Mapping[int, Sequence[Tail]]
]
# The response, keyed by node: histograms, and rows as chunks of (bins, gradients and hessians).
Report = tuple[dict[int, np.ndarray], dict[int, list[tuple[np.ndarray, np.ndarray]]]]

# The role of a row in one fit.
TRAINING, STOPPING, WATCHED, UNUSED = USES = range(4)
# A report on a root stores the fit's losses alongside its histograms, under a key that is not a valid node ID.
LOSSES, ROOT = 0, 1
# Number of classes whose root histograms are built in one scan of the bins.
_CLASSES_AT_ONCE = 4


class Block(TypedDict):
    """A chunk of one training set: its labels, packed ``bins``, and row roles (``uses``) per learner.

    The bins are stored in column-major order, which makes evaluating splits faster.
    """

    subset: int
    labels: np.ndarray
    bins: np.ndarray
    uses: np.ndarray


class FitState(TypedDict):
    """One learner's predictions for a block in the current iteration. ``weights`` is indexed by row role and class.

    The ``losses`` and per-class root histograms (``root_sums``) are computed once and reused by every pass of the
    iteration. Histograms that would be larger than the rows are not cached. Neither are gradients, which would triple
    the data read by every pass.
    """

    weights: np.ndarray
    resolution: float
    log_probabilities: np.ndarray
    root_sums: Sequence[np.ndarray]
    losses: np.ndarray


def begin_iteration(
    block: "Block",
    learner: int,
    slots: "Slots",
    weights: np.ndarray,
    resolution: float,
    log_probabilities: np.ndarray,
    root_counts: np.ndarray | None = None,
) -> "FitState":
    state = dict(
        weights=weights, resolution=resolution, log_probabilities=log_probabilities
    )
    rows = np.flatnonzero(block["uses"][learner] == TRAINING)
    root_hists = []
    if len(rows) > 3 * len(slots.features):
        bins = _select_bins(block, slots, rows)
        codes = range(len(log_probabilities))
        for batch in batched(codes, _CLASSES_AT_ONCE):
            root_hists += slots.sums_of_each(
                bins,
                [_gradients_and_hessians(block, state, code, rows) for code in batch],
                root_counts,
            )
    return state | dict(
        root_sums=root_hists, losses=_compute_losses(block, state, learner)
    )


def apply_trees(
    block: "Block",
    state: "FitState",
    learner: int,
    slots: "Slots",
    trees: Sequence["Leaves"],
) -> "FitState":
    """Return the learner's new state after adding one tree per class."""
    margins = state["log_probabilities"].copy()
    bins = block["bins"]
    sides = {}
    all_rows = to_bitset(np.ones(len(bins), bool))
    for class_margins, (splits, leaf_values) in zip(margins, trees):
        masks = {ROOT: all_rows}
        leaf_masks = [
            _get_node_mask(leaf, masks, splits, bins, slots, sides)
            for leaf in leaf_values
        ]
        class_margins += np.array(list(leaf_values.values())).take(
            set_index_per_row(leaf_masks, len(bins))
        )
    margins -= margins.max(axis=0)
    margins -= np.log(np.exp(margins).sum(axis=0))
    root_counts = state["root_sums"][0][COUNT] if state["root_sums"] else None
    return begin_iteration(
        block,
        learner,
        slots,
        state["weights"],
        state["resolution"],
        margins,
        root_counts,
    )


def report(
    block: "Block",
    state: "FitState",
    learner: int,
    code: int,
    slots: "Slots",
    request: "Question",
    cache: dict[int, tuple[np.ndarray, np.ndarray]] | None = None,
    sides: "dict[Test, np.ndarray] | None" = None,
) -> "Report":
    """Return the histograms and rows requested for the tree of class ``code``.

    If an ancestor's histogram is available, that of its largest requested descendant is derived by subtraction, unless
    at least as many of the ancestor's rows lie outside the requested nodes. Histograms are available for the root and
    for nodes in ``cache`` from earlier requests for the same tree. ``cache`` is updated in place: the histograms and
    row masks of large nodes replace those of their ancestors.

    Requests for the same block may share ``sides``, which memoizes the mask of rows that go left at each split.
    """
    splits, hist_nodes, row_nodes, tails = request
    masks, sides = {ROOT: to_bitset(block["uses"][learner] == TRAINING)}, (
        {} if sides is None else sides
    )
    bins = block["bins"]

    def get_rows(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = bitset_to_indices(mask)
        return _select_bins(block, slots, rows), _gradients_and_hessians(
            block, state, code, rows
        )

    hists, cache, by_ancestor = {}, {} if cache is None else cache, {}
    masks |= {node: mask for node, (_, mask) in cache.items()}
    sizes = {
        node: bitset_cardinality(
            _get_node_mask(node, masks, splits, bins, slots, sides)
        )
        for node in hist_nodes
    }
    for node in hist_nodes:
        nearest = next(
            (
                node >> shift
                for shift in range(node.bit_length())
                if node >> shift in cache
            ),
            ROOT,
        )
        by_ancestor.setdefault(nearest, []).append(node)
    for ancestor, nodes in by_ancestor.items():
        ancestor_hist, _ = cache.pop(
            ancestor, (state["root_sums"][code] if state["root_sums"] else None, None)
        )
        rest, largest = reduce(
            xor, (masks[node] for node in nodes), masks[ancestor]
        ), max(nodes, key=sizes.get)
        if ancestor_hist is None or sizes[largest] <= bitset_cardinality(rest):
            largest = None
        hists |= (
            others := {
                node: slots.sums(*get_rows(masks[node]))
                for node in nodes
                if node != largest
            }
        )
        if largest:
            hists[largest] = ancestor_hist - sum(
                others.values(), slots.sums(*get_rows(rest)) if rest.any() else 0
            )
    cache |= {
        node: (hist, masks[node])
        for node, hist in hists.items()
        if node != ROOT and sizes[node] > hist.size
    }
    if ROOT in hists:
        hists[LOSSES] = state["losses"]
    fetch_masks = {
        node: _get_node_mask(node, masks, splits, bins, slots, sides)
        for node in row_nodes
    }
    for node, node_tails in tails.items():
        in_tails = reduce(
            or_,
            (slots.go_left(bins, split) == is_left for split, is_left, _ in node_tails),
        )
        fetch_masks[node] = masks[node] & to_bitset(in_tails)
    return hists, {
        node: [tuple(map(np.ascontiguousarray, get_rows(mask)))]
        for node, mask in fetch_masks.items()
    }


def _compute_losses(block: "Block", state: "FitState", learner: int) -> np.ndarray:
    """Return the total weighted log loss and total weight for each row role."""
    labels = block["labels"].astype(np.intp)
    roles = block["uses"][learner].astype(np.intp)
    weights = state["weights"].take(roles * len(state["log_probabilities"]) + labels)
    label_log_probs = state["log_probabilities"].take(
        labels * len(labels) + np.arange(len(labels))
    )
    log_loss = -np.maximum(label_log_probs, np.log(PROBABILITY_FLOOR))
    # The per-row log loss is below 64, so quantizing to a 64x coarser grid keeps these sums exact too.
    step = 64 * state["resolution"]
    quantized = np.rint(np.array([weights * log_loss, weights]) / step) * step
    return np.array([np.bincount(roles, column, len(USES)) for column in quantized])


def _select_bins(block: "Block", slots: "Slots", rows: np.ndarray) -> np.ndarray:
    return _take_rows(block["bins"][:, : slots.n_bytes].T, rows).T


def _take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select ascending indices along the last axis. A contiguous range returns a view, so never mutate the result."""
    if len(rows) and rows[-1] - rows[0] == len(rows) - 1:
        return values[..., rows[0] : rows[-1] + 1]
    # All indices are in bounds; "wrap" is used only because it is the fastest mode.
    return values.take(rows, axis=-1, mode="wrap")


def _gradients_and_hessians(
    block: "Block", state: "FitState", code: int, rows: np.ndarray
) -> np.ndarray:
    """Return each row's gradient and hessian as the real and imaginary parts of a complex number.

    Values are quantized to a fine grid on which floating-point addition is exact. This makes the histograms,
    and therefore the model, independent of partitioning and merge order.
    """
    grad_hess = np.empty(len(rows), complex)
    class_scales = state["weights"][TRAINING] / state["resolution"]
    for start in range(0, len(rows), RUN_ROWS):
        chunk = rows[start : start + RUN_ROWS]
        out = grad_hess[start : start + RUN_ROWS].view(float)
        labels = _take_rows(block["labels"], chunk)
        probs = np.exp(_take_rows(state["log_probabilities"][code], chunk))
        scales = class_scales.take(labels, mode="wrap")
        np.multiply(scales, probs - (labels == code), out=out[0::2])
        scales *= probs
        np.multiply(scales, np.subtract(1, probs, out=probs), out=out[1::2])
        np.rint(out, out=out)
        out *= state["resolution"]
    return grad_hess


def _get_node_mask(
    node: int,
    masks: dict,
    splits: Mapping[int, "Test"],
    bins: np.ndarray,
    slots: "Slots",
    sides: dict,
) -> np.ndarray:
    """Return the bitset of rows that reach a node.

    Node masks are memoized in ``masks``, which must contain the root's, and per-split left masks in ``sides``.
    """
    if node not in masks:
        parent_mask = _get_node_mask(
            parent := node // 2, masks, splits, bins, slots, sides
        )
        if (split := splits[parent]) not in sides:
            sides[split] = to_bitset(slots.go_left(bins, split))
        masks[2 * parent] = left_mask = parent_mask & sides[split]
        masks[2 * parent + 1] = parent_mask ^ left_mask
    return masks[node]
