"""Test growing a single tree from one block's statistics, using synthetic data with signal in the feature tails."""

from dataclasses import dataclass
from unittest.mock import Mock

import numpy as np
import pytest

from evenkeel.models.binning import Binning
from evenkeel.models.boosting import blocks, growth, histograms, row_sets
from evenkeel.models.boosting.blocks import USES, Block, begin_iteration, report
from evenkeel.models.boosting.growth import (
    TreeGrower,
    Tree,
    TreeLimits,
    open_nodes,
    questions_about,
    max_rows_for_request,
)
from evenkeel.models.boosting.histograms import Slots

N_ROWS, N_FEATURES, N_BINS = 6000, 5, 200
SLOTS = Slots(Binning([range(N_BINS)] * N_FEATURES).digits, N_FEATURES)
LIMITS = [
    TreeLimits(max_depth=6, l2_penalty=1.0),
    TreeLimits(max_leaves=12, min_leaf_rows=5),
]


@dataclass
class GrowthResult:
    tree: Tree
    n_passes: int


def make_block_and_state(seed: int, n_tails: int = N_FEATURES):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, N_BINS + 1, (N_ROWS, N_FEATURES)).astype(np.uint8)
    labels = ((bins[:, :n_tails] < 3).any(axis=1) ^ (rng.random(N_ROWS) < 0.02)).astype(
        np.int16
    )
    block = Block(
        subset=0, labels=labels, bins=bins, uses=np.zeros((1, N_ROWS), np.int8)
    )
    uniform_log_probs = np.full((2, N_ROWS), np.log(0.5))
    return block, begin_iteration(
        block, 0, SLOTS, np.ones((len(USES), 2)), 2.0**-30, uniform_log_probs
    )


def grow(
    limits: TreeLimits, max_branch_rows: int, seed: int = 0, n_tails: int = N_FEATURES
) -> GrowthResult:
    (block, state), grower, tree, n_passes = (
        make_block_and_state(seed, n_tails),
        TreeGrower(SLOTS, limits, 0.1, 1.0),
        {},
        0,
    )
    while open_nodes(tree):
        prev_tree = tree
        tree = None
        n_passes = n_passes + 1
        for request in questions_about(prev_tree, 0.0, max_branch_rows):
            node_histograms, row_chunks = report(block, state, 0, 1, SLOTS, request)
            rows_by_node = {node: chunk for node, (chunk,) in row_chunks.items()}
            assert (
                sum(len(grad_hess) for _, grad_hess in rows_by_node.values())
                <= max_rows_for_request(prev_tree, request)
                <= max_branch_rows
            )
            partial_tree = grower.grow(prev_tree, node_histograms, rows_by_node)
            tree = grower.united(tree, partial_tree) if tree else partial_tree
    return GrowthResult(tree, n_passes)


@pytest.mark.parametrize("limits", LIMITS)
@pytest.mark.parametrize("n_tails", [0, 1, N_FEATURES])
def test_tail_requests_do_not_change_tree_for_any_row_limit(limits, n_tails):
    for seed in range(4):
        histogram_only_tree = grow(limits, 0, seed, n_tails).tree
        assert all(
            grow(limits, max_branch_rows, seed, n_tails).tree == histogram_only_tree
            for max_branch_rows in (100, 700, N_ROWS)
        )


@pytest.mark.parametrize("limits", LIMITS)
def test_consecutive_unbalanced_splits_take_one_pass(limits, monkeypatch):
    with_tails = grow(limits, N_ROWS)
    monkeypatch.setattr(growth, "TAIL_GAIN_SHARE", np.inf)
    without_tails = grow(limits, N_ROWS)
    assert (
        with_tails.tree == without_tails.tree
        and with_tails.n_passes + 3 <= without_tails.n_passes
    )


def test_histogram_subtraction_skips_largest_node_and_aggregates_rows_once(monkeypatch):
    (block, state), original_sums, row_counts = make_block_and_state(0), Slots.sums, []
    request = {1: (0, 149, False), 2: (1, 159, False)}, [3, 4, 5], [], {}
    expected, _ = report(block, state | {"root_sums": []}, 0, 1, SLOTS, request)

    def sums_spy(self, bins, grad_hess):
        row_counts.append(len(grad_hess))
        return original_sums(self, bins, grad_hess)

    monkeypatch.setattr(Slots, "sums", sums_spy)
    actual, _ = report(block, state, 0, 1, SLOTS, request)
    assert actual.keys() == expected.keys() and all(
        (actual[node] == expected[node]).all() for node in actual
    )
    assert sum(row_counts) == np.count_nonzero(
        (block["bins"][:, 0] > 149) | (block["bins"][:, 1] > 159)
    )


@pytest.mark.parametrize("limits", LIMITS)
def test_tree_is_independent_of_batch_size(limits, monkeypatch):
    expected = grow(limits, 0).tree
    for module in blocks, histograms:
        monkeypatch.setattr(module, "RUN_ROWS", 701)
    assert grow(limits, 0).tree == expected


def test_bytewise_histogram_matches_sum_of_small_batches():
    bins = make_block_and_state(0)[0]["bins"]
    grad_hess = np.arange(N_ROWS) * (1 + 2j)
    expected = sum(
        SLOTS.sums(bins[rows], grad_hess[rows])
        for rows in np.split(np.arange(N_ROWS), 60)
    )
    assert np.array_equal(SLOTS.sums(bins, grad_hess), expected)


def test_adjacent_rows_with_equal_bins_are_preaggregated_without_changing_histogram(
    monkeypatch,
):
    slots = Slots(Binning([range(2)] * 10 + [range(N_BINS)]).digits, 11)
    rng = np.random.default_rng(0)
    bins = np.column_stack(
        [rng.integers(0, 243, (60, 2)).repeat(100, axis=0), np.arange(N_ROWS) % N_BINS]
    )
    bins, grad_hess = bins.astype(np.uint8), np.arange(N_ROWS) * (1 + 2j)
    expected = sum(
        slots.sums(bins[rows], grad_hess[rows])
        for rows in np.split(np.arange(N_ROWS), 40)
    )
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    assert np.array_equal(slots.sums(bins, grad_hess), expected)
    assert (
        sum(len(call.args[0]) for call in bincount_spy.call_args_list)
        <= N_ROWS + 2 * 60
    )


def test_root_row_counts_are_reused_across_iterations(monkeypatch):
    (block, state), stump = make_block_and_state(0), (
        {1: (0, 99, False)},
        {2: 0.5, 3: -0.5},
    )
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    next_state = blocks.apply_trees(block, state, 0, SLOTS, [stump, ({}, {1: 0.0})])
    assert bincount_spy.call_count == len(next_state["losses"])
    for class_index, cached_histogram in enumerate(next_state["root_sums"]):
        recomputed, _ = report(
            block,
            next_state | {"root_sums": []},
            0,
            class_index,
            SLOTS,
            ({}, [1], [], {}),
        )
        assert np.array_equal(cached_histogram, recomputed[1])


@pytest.mark.parametrize("sibling", [[5], []])
def test_only_smaller_child_is_aggregated_when_parent_histogram_is_cached(
    monkeypatch, sibling
):
    (block, state), cache, splits = (
        make_block_and_state(0),
        {},
        {1: (0, 129, False), 2: (1, 189, False)},
    )
    report(block, state, 0, 1, SLOTS, (splits, [2, 3], [], {}), cache)
    request = splits, [4, *sibling], [], {}
    expected, _ = report(block, state | {"root_sums": []}, 0, 1, SLOTS, request)
    monkeypatch.setattr(Slots, "sums", sums_spy := Mock(wraps=SLOTS.sums))
    actual, _ = report(block, state, 0, 1, SLOTS, request, cache)
    assert actual.keys() == expected.keys() and all(
        (actual[node] == expected[node]).all() for node in actual
    )
    smaller_child_size = np.count_nonzero(
        (block["bins"][:, 0] <= 129) & (block["bins"][:, 1] > 189)
    )
    assert sum(
        len(call.args[1]) for call in sums_spy.call_args_list
    ) == smaller_child_size and list(cache) == [4]


@pytest.mark.parametrize("n_rows", [1, 63, 64, 1001])
@pytest.mark.parametrize("n_sets", [1, 2, 31, 300])
def test_row_bitset_round_trip(n_rows, n_sets):
    set_indices = np.random.default_rng(0).integers(0, n_sets, n_rows)
    bitsets = [
        row_sets.to_bitset(set_indices == set_index) for set_index in range(n_sets)
    ]
    assert np.array_equal(row_sets.set_index_per_row(bitsets, n_rows), set_indices)
    for set_index, bitset in enumerate(bitsets):
        assert (
            row_sets.bitset_to_indices(bitset).tolist()
            == np.flatnonzero(set_indices == set_index).tolist()
        )
        assert row_sets.bitset_cardinality(bitset) == np.count_nonzero(
            set_indices == set_index
        )


@pytest.mark.parametrize("n_bins", [[255], [127, 1], [2] * 5, [4, 6, 3]])
def test_go_left_on_packed_values_matches_unpacked_bins(n_bins):
    slots = Slots(Binning(list(map(range, n_bins))).digits, len(n_bins))
    packed_values = np.arange(np.prod(np.add(n_bins, 1)))
    for feature, (_, stride, radix) in enumerate(slots.digits):
        digits = packed_values // stride % radix
        bins = packed_values.astype(np.uint8)[:, None]
        for threshold_bin, missing_left in np.ndindex(radix, 2):
            expected = (digits <= threshold_bin) | (digits == radix - 1) & bool(
                missing_left
            )
            assert np.array_equal(
                slots.go_left(bins, (feature, threshold_bin, bool(missing_left))),
                expected,
            )


def test_split_shared_by_multiple_trees_is_evaluated_once(monkeypatch):
    (block, state), stump, split_cache = (
        make_block_and_state(0),
        ({1: (0, 99, False)}, {2: 0.5, 3: -0.5}),
        {},
    )
    monkeypatch.setattr(Slots, "go_left", go_left_spy := Mock(wraps=SLOTS.go_left))
    blocks.apply_trees(block, state, 0, SLOTS, [stump, stump])
    assert go_left_spy.call_count == 1
    for class_index in 0, 1:
        report(
            block,
            state,
            0,
            class_index,
            SLOTS,
            (stump[0], [2, 3], [], {}),
            sides=split_cache,
        )
    assert go_left_spy.call_count == 2


def test_large_nodes_share_one_request_when_interleaved_with_small_nodes():
    split_nodes = {
        node: (0.0, 1.0, n_rows, 1.0, (0, node, False))
        for node, n_rows in {1: 2000, 2: 1000, 3: 1000}.items()
    }
    frontier_nodes = {
        node: (0.0, 1.0, n_rows, None, None)
        for node, n_rows in {4: 920, 5: 80, 6: 80, 7: 920}.items()
    }
    assert [
        request[1:3]
        for request in questions_about(split_nodes | frontier_nodes, 0.0, 100)
    ] == [([4, 7], [5]), ([], [6])]


def test_contiguous_row_selection_is_zero_copy_and_does_not_mutate_state():
    block, state = make_block_and_state(0)
    original_log_probs = state["log_probabilities"].copy()
    all_grad_hess = blocks._gradients_and_hessians(block, state, 1, np.arange(N_ROWS))
    for rows, is_contiguous in (
        (np.arange(10, 90), True),
        (np.arange(10, 90, 2), False),
        (np.arange(0), False),
    ):
        assert np.array_equal(
            bins := blocks._select_bins(block, SLOTS, rows), block["bins"][rows]
        )
        assert np.shares_memory(bins, block["bins"]) == is_contiguous
        assert np.array_equal(
            blocks._gradients_and_hessians(block, state, 1, rows), all_grad_hess[rows]
        )
    assert np.array_equal(state["log_probabilities"], original_log_probs)


@pytest.mark.parametrize(
    ("resolution", "n_counted_anew"), [(1.0, 0), (2.0**-28, 1), (2.0**-36, N_FEATURES)]
)
def test_rows_are_counted_separately_only_when_bin_hessian_is_too_large(
    monkeypatch, resolution, n_counted_anew
):
    bins = make_block_and_state(0)[0]["bins"]
    grad_hess = np.arange(N_ROWS) % 3 * (-1 + 2j)
    bins[:, 2] = 7
    expected = SLOTS.sums(bins, grad_hess)
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    assert np.array_equal(
        Slots(SLOTS.digits, N_FEATURES, resolution).sums(bins, grad_hess), expected
    )
    assert bincount_spy.call_count == n_counted_anew


def test_ancestor_splits_of_cached_node_are_not_reevaluated(monkeypatch):
    (block, state), cache, splits = (
        make_block_and_state(0),
        {},
        {1: (0, 129, False), 2: (1, 189, False)},
    )
    report(block, state, 0, 1, SLOTS, (splits, [2, 3], [], {}), cache)
    monkeypatch.setattr(Slots, "go_left", go_left_spy := Mock(wraps=SLOTS.go_left))
    report(block, state, 0, 1, SLOTS, (splits, [4, 5], [], {}), cache)
    assert [call.args[1] for call in go_left_spy.call_args_list] == [splits[2]]
