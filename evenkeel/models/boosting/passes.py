"""Spark jobs that grow the trees of any number of fits over a block table.

Each pass computes per-block reports for the open nodes of all trees, shuffles the reports by tree, and grows each tree
on the reduce side. The driver only sends and receives trees, so all of the work scales with the number of executors.

This is the library's only use of RDDs. Training makes hundreds of passes over the same opaque blocks, which Catalyst
could not optimise but would have to plan every time.
"""

import gc
import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import itemgetter

import numpy as np
from pyspark import RDD, cloudpickle

from evenkeel.models.arrays import keep_freed_memory
from evenkeel.models.boosting.blocks import (
    LOSSES,
    Block,
    Fit,
    FitState,
    Leaves,
    Question,
    Report,
    apply_trees,
    begin_iteration,
    report,
)
from evenkeel.models.boosting.growth import (
    TreeGrower,
    Tree,
    get_gain_threshold,
    questions_about,
    max_rows_for_request,
)
from evenkeel.models.boosting.histograms import COUNT
from evenkeel.models.boosting.table import STORAGE, BlockTable, disable_batching
from evenkeel.storage import delete_checkpoint

# A fit and a class index.
TreeKey = tuple[Fit, int]
# The state of each learner still training on a block, keyed by learner index.
States = Mapping[int, FitState]
# A block's cached histograms and row sets for reuse in later passes, keyed by unfinished tree and node.
Kept = Mapping[TreeKey, Mapping[int, tuple[np.ndarray, np.ndarray]]]
# A shuffle record: a report keyed by (target partition, request index, sender group).
Message = tuple[tuple[int, int, int], Report]

# Truncate the lineage after this many updates, to bound recomputation when an executor is lost.
CHECKPOINT_INTERVAL = 10
# Maximum number of upstream tasks from which one task receives reports for a single request.
MERGE_FAN_IN = 32
# Maximum size in bytes of the rows returned for a single request.
BRANCH_BYTES = 4 * 2**20
# A split search on one node takes about as long as growing a subtree from this many rows.
ROWS_PER_SEARCH = 150
# Minimum estimated cost, in rows, that justifies another tree-growing task.
MIN_TASK_EFFORT = 8000
# Rows per core, counted once per fit, at which the work of a pass outweighs its scheduling overhead.
BUSY_CORE_ROWS = 250_000


class Passes:
    """Run training passes, caching each fit's class probabilities alongside the blocks. Use as a context manager.

    When ``is_large`` is true, fits should apply their trees together. Each update rewrites the states of all fits,
    so the tasks of fits without new trees would sit idle during it.
    """

    def __init__(self, table: BlockTable, growers: Mapping[Fit, TreeGrower]):
        self._spark = table.spark
        self._blocks = table.blocks
        self._growers = growers
        self._n_senders = table.blocks.getNumPartitions()
        self._n_cores = table.spark.sparkContext.defaultParallelism
        self.is_large = (
            sum(subset.work for subset in table.subsets)
            >= BUSY_CORE_ROWS * self._n_cores
        )
        row_specs = {
            (subset, learner): table.subsets[subset].fits[learner]
            for subset, learner in growers
        }
        init_params = {
            fit: (spec.weights, spec.resolution, spec.initial_margins)
            for fit, spec in row_specs.items()
        }
        needs_compensation = any(
            spec.class_totals.sum() / spec.resolution > 2**51
            for spec in row_specs.values()
        )
        self._steps = steps = table.spark.sparkContext.broadcast(
            _PickleByValue(_TaskSteps(growers, init_params, needs_compensation))
        )
        self._advance_to(
            table.blocks.map(lambda block: steps.value.first_states(block))
        )
        self._checkpointed = self._states
        self._superseded: RDD | None = None
        self._answers: RDD | None = None
        self._n_updates = 0
        self._bars: dict[TreeKey, float] = {}

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_) -> None:
        self._release_superseded()
        self._keep_answers(None)
        self._states.unpersist()
        self._steps.destroy()
        delete_checkpoint(self._spark, self._checkpointed)

    def grow(
        self, trees: Mapping[TreeKey, Tree]
    ) -> tuple[dict[TreeKey, Tree], dict[Fit, list]]:
        """Evaluate the open nodes in one job. Return the grown trees and the total losses of fits with empty trees."""
        requests, grow_args = [], []
        for key, tree in trees.items():
            gain_threshold = get_gain_threshold(tree, self._bars.get(key, 0.0))
            for request in questions_about(
                tree, gain_threshold, self._branch_rows(key)
            ):
                requests.append((key, request))
                grow_args.append((key, tree, gain_threshold))
        costs = [
            _estimate_cost(trees[key], request, min(self._n_senders, MERGE_FAN_IN))
            for key, request in requests
        ]
        n_tasks = min(
            math.ceil(sum(costs) / MIN_TASK_EFFORT), len(requests), self._n_cores
        )
        task_ids = _assign_tasks(costs, [key for key, _ in requests], n_tasks)
        steps = self._steps
        stages = [
            *_plan_merge_stages(self._n_senders, len(requests), self._n_cores),
            (max(task_ids) + 1, task_ids),
        ]

        if self._answers is None:
            responses = self._pairs.map(
                lambda pair: steps.value.answer(requests, *pair, {})
            )
        else:
            responses = self._pairs.zip(self._answers).map(
                lambda zipped: steps.value.answer(requests, *zipped[0], zipped[1][1])
            )
        # Caching a large node's histogram alongside the blocks lets the next pass aggregate only its smaller child.
        n_aggregated_rows = sum(
            trees[key][node][COUNT]
            for key, (_, histogram_nodes, *_) in requests
            if trees[key]
            for node in histogram_nodes
        )
        if should_cache := n_aggregated_rows >= BUSY_CORE_ROWS * self._n_cores:
            responses = disable_batching(responses).persist(STORAGE)
        reports = responses.mapPartitionsWithIndex(
            lambda partition_id, records: steps.value.send(partition_id, records)
        )
        for n_partitions, partition_offsets in stages:
            routed = reports.mapPartitions(
                lambda records, partition_offsets=partition_offsets: steps.value.forward(
                    partition_offsets, records
                )
            )
            reports = routed.partitionBy(n_partitions, itemgetter(0))
        results = reports.mapPartitions(
            lambda records: steps.value.grow(grow_args, records)
        ).collect()
        reports.cleanShuffleDependencies()
        self._release_superseded()
        if should_cache:
            self._keep_answers(responses)

        grown_trees = {}
        for key, tree, _ in results:
            grown_trees[key] = (
                self._growers[key[0]].united(grown_trees[key], tree)
                if key in grown_trees
                else tree
            )
        return grown_trees, {fit: losses for (fit, _), _, losses in results if losses}

    def apply_trees(
        self,
        finished_trees: Mapping[Fit, Sequence[Tree]],
        unchanged_fits: Iterable[Fit],
    ) -> None:
        """Add one tree per class to each fit in ``finished_trees``, keep ``unchanged_fits``, and drop all other fits.

        The update is lazy and is materialised by the next pass.
        """
        self._superseded, steps, updates = (
            self._states,
            self._steps,
            dict.fromkeys(unchanged_fits),
        )
        for fit, trees in finished_trees.items():
            updates[fit] = list(map(self._growers[fit].leaves, trees))
            self._bars |= {
                (fit, class_index): self._growers[fit].bar_after(tree)
                for class_index, tree in enumerate(trees)
            }
        self._advance_to(
            self._pairs.map(lambda pair: steps.value.next_states(updates, *pair))
        )
        self._keep_answers(None)
        self._n_updates += 1
        if self._n_updates % CHECKPOINT_INTERVAL == 0:
            self._states.checkpoint()

    def _branch_rows(self, key: TreeKey) -> int:
        return BRANCH_BYTES // (
            self._growers[key[0]].slots.n_bytes + np.dtype(complex).itemsize
        )

    def _advance_to(self, states: RDD) -> None:
        self._states = disable_batching(states).persist(STORAGE)
        self._pairs = self._blocks.zip(self._states)

    def _keep_answers(self, responses: RDD | None) -> None:
        if self._answers is not None:
            self._answers.unpersist()
        self._answers = responses

    def _release_superseded(self) -> None:
        if self._superseded is None:
            return
        self._superseded.unpersist()
        self._superseded = None
        if self._states.isCheckpointed():
            delete_checkpoint(self._spark, self._checkpointed)
            self._checkpointed = self._states


class _TaskSteps:
    """Executor-side logic, broadcast so that each worker unpickles it once for all passes.

    Compensated sums are complex: the real part is the double-precision sum and the imaginary part its rounding error.
    """

    def __init__(
        self,
        growers: "Mapping[Fit, Grower]",
        init_params: Mapping[Fit, tuple],
        needs_compensation: bool,
    ):
        self._growers = growers
        self._starts = init_params
        self._is_wide = needs_compensation

    def __setstate__(self, state: dict) -> None:
        """Restore state and freeze the GC, whose scan of all modules after every task would outlast the task itself."""
        self.__dict__ = state
        keep_freed_memory()
        if not gc.get_freeze_count():
            gc.freeze()

    def first_states(self, block: "Block") -> "States":
        states = {}
        for (subset, learner), (
            *weights_and_resolution,
            margins,
        ) in self._starts.items():
            if subset == block["subset"]:
                row_margins = np.repeat(margins[:, None], len(block["labels"]), axis=1)
                states[learner] = begin_iteration(
                    block,
                    learner,
                    self._growers[subset, learner].slots,
                    *weights_and_resolution,
                    row_margins,
                )
        return states

    def next_states(
        self,
        updates: Mapping[Fit, Sequence[Leaves] | None],
        block: "Block",
        states: "States",
    ) -> "States":
        new_states = {}
        for learner, state in states.items():
            if (fit := (block["subset"], learner)) in updates:
                slots = self._growers[fit].slots
                trees = updates[fit]
                new_states[learner] = (
                    apply_trees(block, state, learner, slots, trees) if trees else state
                )
        return new_states

    def answer(
        self,
        requests: Sequence[tuple[TreeKey, Question]],
        block: "Block",
        states: "States",
        previous_cache: "Kept",
    ) -> "tuple[dict[int, Report], Kept]":
        """Return a block's reports keyed by request index, and the updated node cache of the unfinished trees."""
        reports, cache, split_cache = {}, {}, {}
        for request_id, (key, request) in enumerate(requests):
            (subset, learner), class_index = key
            if subset == block["subset"]:
                slots = self._growers[subset, learner].slots
                node_cache = cache.setdefault(key, dict(previous_cache.get(key, {})))
                sums, rows = report(
                    block,
                    states[learner],
                    learner,
                    class_index,
                    slots,
                    request,
                    node_cache,
                    split_cache,
                )
                reports[request_id] = (
                    {node: node_sums + 0j for node, node_sums in sums.items()}
                    if self._is_wide
                    else sums
                ), rows
        return reports, cache

    def send(self, partition_id: int, responses: Iterable[tuple]) -> Iterator[Message]:
        for reports, _ in responses:
            for request_id, block_report in reports.items():
                yield (0, request_id, partition_id), block_report

    def forward(
        self, partition_offsets: Sequence[int], messages: Iterable[Message]
    ) -> Iterator[Message]:
        """Merge the reports of each sender group and re-key them for the next level of the tree aggregation."""
        for (request_id, group), merged in _merged(messages).items():
            yield (
                partition_offsets[request_id] + group // MERGE_FAN_IN,
                request_id,
                group // MERGE_FAN_IN,
            ), merged

    def grow(
        self,
        grow_args: Sequence[tuple[TreeKey, Tree, float]],
        messages: Iterable[Message],
    ) -> Iterator[tuple]:
        for (request_id, _), (sums, row_chunks) in _merged(messages).items():
            key, tree, gain_threshold = grow_args[request_id]
            sums = (
                {
                    node: node_sums.real + node_sums.imag
                    for node, node_sums in sums.items()
                }
                if self._is_wide
                else sums
            )
            rows = {
                node: tuple(map(np.concatenate, zip(*chunks)))
                for node, chunks in row_chunks.items()
                if chunks
            }
            yield key, self._growers[key[0]].grow(tree, sums, rows, gain_threshold), (
                None if tree else sums[LOSSES].tolist()
            )


class _PickleByValue:
    """Wrapper that serialises an object with cloudpickle, so its code ships with it, and unpickles as that object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _estimate_cost(tree: Tree, request: Question, n_reports: int) -> float:
    """Estimate the cost, in rows, of growing a tree from a request's reports. Each report costs half a split search."""
    _, histogram_nodes, row_nodes, _ = request
    n_searches = len(histogram_nodes) * (1 + n_reports / 2) + len(row_nodes)
    return ROWS_PER_SEARCH * n_searches + max_rows_for_request(tree, request)


def _assign_tasks(
    costs: Sequence[float], trees: Sequence[TreeKey], n_tasks: int
) -> list[int]:
    """Assign each request, costliest first, to the least loaded task that has no request for the same tree."""
    loads = [0.0] * max(n_tasks, *Counter(trees).values())
    task_ids = [0] * len(costs)
    assigned = set()
    for request_id in sorted(range(len(costs)), key=costs.__getitem__, reverse=True):
        candidates = (
            task
            for task in range(len(loads))
            if (trees[request_id], task) not in assigned
        )
        task_ids[request_id] = task = min(candidates, key=loads.__getitem__)
        loads[task] += costs[request_id]
        assigned.add((trees[request_id], task))
    return task_ids


def _plan_merge_stages(
    n_senders: int, n_requests: int, n_cores: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the partition count and each request's partition offset for every intermediate merge stage."""
    while n_senders > MERGE_FAN_IN:
        n_senders = math.ceil(n_senders / MERGE_FAN_IN)
        yield max(n_senders, min(n_cores, n_senders * n_requests)), list(
            range(n_requests)
        )


def _merged(messages: Iterable[Message]) -> dict[tuple[int, int], Report]:
    """Merge reports by request index and sender group."""
    merged = {}
    for (_, request_id, group), (sums, rows) in messages:
        merged_sums, merged_rows = merged.setdefault((request_id, group), ({}, {}))
        for node, node_sums in sums.items():
            merged_sums[node] = (
                _compensated_sum(merged_sums[node], node_sums)
                if node in merged_sums
                else node_sums
            )
        for node, chunks in rows.items():
            merged_rows.setdefault(node, []).extend(
                chunk for chunk in chunks if len(chunk[0])
            )
    return merged


def _compensated_sum(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add two arrays. Complex inputs track the rounding error with Knuth's TwoSum; these small errors add exactly."""
    total = one + other
    if np.iscomplexobj(total):
        rounded_other = total.real - one.real
        total.imag += (one.real - (total.real - rounded_other)) + (
            other.real - rounded_other
        )
    return total
