"""Regression trees and a bitmask lookup structure for batch scoring of tree ensembles."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

# Rows are scored in chunks whose masks total about this many words, so they fit in the CPU cache.
_RUN_WORDS = 200_000
_MIN_RUN_ROWS = 256
# Maximum number of bin combinations for features that share a lookup table.
_JOINT_CELLS = 256


class Node(NamedTuple):
    """A leaf with a ``value``, or a split on the input at index ``feature``.

    A non-missing input goes left if it is in ``left_codes`` or, for numeric splits, at most ``threshold``.
    ``cover`` is the number of training rows that reached the node.
    """

    cover: float
    value: float = 0.0
    feature: int | None = None
    threshold: float | None = None
    left_codes: Sequence[int] | None = None
    missing_left: bool = False
    left: "Node | None" = None
    right: "Node | None" = None

    @classmethod
    def from_fields(cls, fields: Sequence) -> "Node":
        """Deserialize a tree from its nested-list JSON representation."""
        *node_fields, left, right = fields
        return (
            cls(*node_fields)
            if left is None
            else cls(*node_fields, cls.from_fields(left), cls.from_fields(right))
        )

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    def goes_left(self, inputs: np.ndarray) -> np.ndarray:
        matches = (
            inputs <= self.threshold
            if self.left_codes is None
            else np.isin(inputs, self.left_codes)
        )
        return matches | np.isnan(inputs) if self.missing_left else matches

    def splits(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            if (node := stack.pop()).feature is not None:
                yield node
                stack += node.right, node.left

    def expected_value(self) -> float:
        """Return the cover-weighted mean of the leaf values."""
        if self.is_leaf:
            return self.value
        return sum(
            child.cover / self.cover * child.expected_value()
            for child in (self.left, self.right)
        )


class LeafMasks:
    """Finds a row's leaf in every tree by AND-ing bitmasks instead of traversing the trees.

    Each leaf is one bit in a word. A feature's split thresholds divide its values into bins, and each
    bin's mask marks the leaves reachable from that bin. Intersecting the masks of all features leaves
    exactly one leaf per tree. Based on QuickScorer (Lucchese et al., SIGIR 2015).
    """

    def __init__(self, trees_by_class: Sequence[Sequence[Node]]):
        trees = [tree for class_trees in trees_by_class for tree in class_trees]
        max_leaves = max(
            (1 + sum(1 for _ in tree.splits()) for tree in trees), default=1
        )
        self._word = np.uint32 if max_leaves <= 32 else np.uint64
        self._bits = np.iinfo(self._word).bits
        self._cuts = _collect_split_thresholds(trees)

        words, self._class_words = [], []
        for class_trees in trees_by_class:
            first_word = len(words)
            for tree in class_trees:
                words += self._words_of(tree)
            self._class_words.append(slice(first_word, len(words)))
        self._all_leaves = np.array(
            [(1 << len(values)) - 1 for values, _ in words], dtype=self._word
        )
        self._leaf_values = np.zeros((len(words), self._bits + 1))
        self._run_rows = max(_RUN_WORDS // max(len(words), 1), _MIN_RUN_ROWS)
        splits_by_feature = defaultdict(list)
        for index, (values, splits) in enumerate(words):
            self._leaf_values[index, : len(values)] = values
            for split in splits:
                splits_by_feature[split[0].feature].append((index, *split))
        self._masks = {
            feature: self._masks_of(edges, splits_by_feature[feature])
            for feature, edges in self._cuts.items()
        }

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the raw margin (sum of leaf values) for each input row and class."""
        margins = np.empty((len(inputs), len(self._class_words)))
        joint_bins = self._joint_cells(self._cells(inputs))
        for start in range(0, len(inputs), self._run_rows):
            chunk = slice(start, start + self._run_rows)
            reachable = np.tile(self._all_leaves, (len(margins[chunk]), 1))
            for masks, bins in zip(self._joint_masks.values(), joint_bins):
                reachable &= masks.take(bins[chunk], axis=0)
            margins[chunk] = self._sums_at(reachable)
        return margins

    def leaders(self, inputs: np.ndarray, replacements: np.ndarray) -> np.ndarray:
        """Predict each row's class, first unchanged and then with each feature in turn taken from ``replacements``.

        The prediction is the first class with the highest margin. After one feature is replaced, a row can only
        reach leaves that no other feature excludes, so the other features' masks need not be looked up again.
        """
        input_bins = self._cells(inputs)
        replacement_bins = self._cells(replacements)
        predictions = np.empty((len(inputs), 1 + inputs.shape[1]), np.int32)
        for start in range(0, len(inputs), self._run_rows):
            chunk = slice(start, start + self._run_rows)
            # Candidate leaves are excluded by at most one feature.
            reachable, candidates = np.tile(
                self._all_leaves, (2, len(predictions[chunk]), 1)
            )
            for feature, masks in self._masks.items():
                allowed = masks.take(input_bins[feature][chunk], axis=0)
                candidates &= allowed
                candidates |= reachable
                reachable &= allowed
            predictions[chunk] = self._sums_at(reachable).argmax(axis=1, keepdims=True)
            for feature, masks in self._masks.items():
                old_bins = input_bins[feature][chunk]
                new_bins = replacement_bins[feature][chunk]
                if len(changed_rows := np.flatnonzero(old_bins != new_bins)):
                    new_reachable = ~masks.take(old_bins[changed_rows], axis=0)
                    new_reachable &= candidates.take(changed_rows, axis=0)
                    new_reachable |= reachable.take(changed_rows, axis=0)
                    new_reachable &= masks.take(new_bins[changed_rows], axis=0)
                    predictions[start + changed_rows, 1 + feature] = self._sums_at(
                        new_reachable
                    ).argmax(axis=1)
        return predictions

    def _cells(self, inputs: np.ndarray) -> dict[int, np.ndarray]:
        """Return each row's bin index for every feature used in a split."""
        return {
            feature: edges.searchsorted(inputs[:, feature])
            for feature, edges in self._cuts.items()
        }

    def _joint_cells(self, bins: Mapping[int, np.ndarray]) -> list[np.ndarray]:
        def combine_bins(features: Sequence[int]) -> np.ndarray:
            return reduce(
                lambda acc, feature: acc * len(self._masks[feature]) + bins[feature],
                features,
                0,
            )

        return list(map(combine_bins, self._joint_masks))

    @cached_property
    def _joint_masks(self) -> dict[tuple[int, ...], np.ndarray]:
        """Masks by feature group. Features with few bins, such as one-hot flags, share one mask per bin combination."""
        groups = []
        for feature, masks in sorted(
            self._masks.items(), key=lambda item: len(item[1])
        ):
            if groups and len(groups[-1][1]) * len(masks) <= _JOINT_CELLS:
                features, group_masks = groups.pop()
                groups.append(
                    (
                        (*features, feature),
                        (group_masks[:, None] & masks).reshape(-1, masks.shape[1]),
                    )
                )
            else:
                groups.append(((feature,), masks))
        return dict(groups)

    def _sums_at(self, leaf_bits: np.ndarray) -> np.ndarray:
        """Sum the values of the leaves set in ``leaf_bits``, per row and class."""
        leaf_indices = np.bitwise_count(leaf_bits - self._word(1)).astype(np.intp)
        leaf_indices += np.arange(0, self._leaf_values.size, self._bits + 1)
        values = self._leaf_values.take(leaf_indices)
        sums = np.empty((len(leaf_bits), len(self._class_words)))
        for code, word_slice in enumerate(self._class_words):
            sums[:, code] = values[:, word_slice].sum(axis=1)
        return sums

    def _masks_of(
        self, bin_edges: np.ndarray, splits: Sequence[tuple[int, Node, int, int]]
    ) -> np.ndarray:
        """Build one feature's masks of reachable leaves, per bin and word. The last bin is for missing values."""
        word_indices, nodes, *child_masks = zip(*splits)
        bin_values, (left_masks, right_masks) = np.append(bin_edges, np.nan), np.array(
            child_masks, self._word
        )
        goes_left = bin_values[:, None] <= np.array(
            [node.threshold for node in nodes], float
        )
        goes_left[-1] = [node.missing_left for node in nodes]
        for index, node in enumerate(nodes):
            if node.left_codes is not None:
                goes_left[:, index] = node.goes_left(bin_values)
        used_words, starts = np.unique(word_indices, return_index=True)
        masks = np.tile(self._all_leaves, (len(bin_values), 1))
        masks[:, used_words] &= ~np.bitwise_or.reduceat(
            np.where(goes_left, right_masks, left_masks), starts, axis=1
        )
        return masks

    def _words_of(self, tree: Node) -> list[tuple[list[float], list[tuple]]]:
        """Encode a tree as words, each with its leaf values and the left and right leaf masks of every split.

        A large tree spans several words. Words that don't contain the row's leaf end up with no bits set,
        which selects the zero padding after their leaf values.
        """
        values, splits = [], []

        def collect_leaves(node: Node) -> int:
            if node.is_leaf:
                values.append(node.value)
                return 1 << (len(values) - 1)
            child_masks = collect_leaves(node.left), collect_leaves(node.right)
            splits.append((node, *child_masks))
            return child_masks[0] | child_masks[1]

        def build_word(start: int) -> tuple[list[float], list[tuple]]:
            word_mask = (1 << self._bits) - 1
            masks = [
                (node, left >> start & word_mask, right >> start & word_mask)
                for node, left, right in splits
            ]
            return values[start : start + self._bits], masks

        collect_leaves(tree)
        return [build_word(start) for start in range(0, len(values), self._bits)]


def _collect_split_thresholds(trees: Sequence[Node]) -> dict[int, np.ndarray]:
    """Return each feature's sorted upper bin edges. Values in the same bin go the same way at every split."""
    thresholds = defaultdict(lambda: {np.inf})
    for tree in trees:
        for node in tree.splits():
            if node.left_codes is None:
                thresholds[node.feature].add(node.threshold)
            else:
                thresholds[node.feature].update(
                    node.left_codes, [code - 1 for code in node.left_codes]
                )
    return {
        feature: np.array(sorted(edges), dtype=float)
        for feature, edges in thresholds.items()
    }
