import pickle
from dataclasses import replace
from functools import reduce
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD, TaskContext
from pyspark.sql import functions as F

from evenkeel.encoding.recipes import build_tree_recipe
from evenkeel.models.binning import Binning
from evenkeel.models.boosting import passes, table
from evenkeel.models.boosting.booster import Booster, EarlyStopping
from evenkeel.models.boosting.growth import TreeLimits, open_nodes, max_rows_for_request
from evenkeel.models.classifier import Classifier, train_classifier, train_classifiers
from evenkeel.operators.weights import balanced, uniform
from tests import brute_force
from tests.made_up import MACHINE_ROLES
from tests.support import compute_codes_and_weights, to_matrix

RECIPE = build_tree_recipe(MACHINE_ROLES)
FAST_BOOSTER = Booster(
    TreeLimits(max_leaves=5, min_leaf_rows=10), rate=0.3, n_iterations=4
)


def train(df, booster=FAST_BOOSTER, rule=balanced):
    return train_classifier(df, MACHINE_ROLES, RECIPE, booster, rule)


@pytest.fixture(scope="module")
def classifier(machines):
    return train(machines)


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    ("limits", "curvature_scale", "rule"),
    [
        (TreeLimits(max_leaves=7, min_leaf_rows=15), 1.5, balanced),
        (TreeLimits(max_depth=3, min_leaf_curvature=4.0, l2_penalty=1.0), 2.0, uniform),
    ],
)
def test_training_matches_brute_force(machines, limits, curvature_scale, rule):
    trained = train(
        machines,
        Booster(limits, 0.3, n_iterations=4, curvature_scale=curvature_scale),
        rule,
    )
    pdf = trained.classify(trained.encoding.transform(machines)).toPandas()
    codes, weights = compute_codes_and_weights(pdf.state)
    weights = weights if rule is balanced else np.ones(len(pdf))
    margins = brute_force.compute_boosted_margins(
        to_matrix(pdf.features), codes, weights, limits, 0.3, curvature_scale, 4
    )
    assert np.allclose(
        to_matrix(pdf.probabilities), brute_force.softmax(margins), rtol=0, atol=1e-9
    )


def test_model_is_independent_of_partitioning_and_merge_order(
    machines, classifier, tiny_batches, monkeypatch
):
    monkeypatch.setattr(table, "BLOCK_BYTES", 500)
    monkeypatch.setattr(table, "MAX_PARTITION_BYTES", 1500)
    monkeypatch.setattr(passes, "MERGE_FAN_IN", 3)
    assert train(machines.orderBy(F.desc("serial")).repartition(11)) == classifier


def test_training_recovers_from_cache_eviction(
    spark, machines, classifier, monkeypatch
):
    original_grow = passes.Passes.grow

    def evict_cache_and_grow(self, trees):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_grow(self, trees)

    monkeypatch.setattr(passes, "CHECKPOINT_INTERVAL", 2)
    monkeypatch.setattr(passes.Passes, "grow", evict_cache_and_grow)
    assert train(machines) == classifier


def test_training_recovers_from_task_failures(machines, classifier, monkeypatch):
    def fail_first_attempt(func):
        def wrapper(*args):
            result = func(*args)
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                raise OSError("This executor is gone.")
            return result

        return wrapper

    for func_name in ("report", "apply_trees", "_merged"):
        monkeypatch.setattr(
            passes, func_name, fail_first_attempt(getattr(passes, func_name))
        )
    assert train(machines) == classifier


def test_training_cleans_up_checkpoints_and_cached_rdds(spark, machines, monkeypatch):
    monkeypatch.setattr(passes, "CHECKPOINT_INTERVAL", 2)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*")), set(
        spark.sparkContext._jsc.getPersistentRDDs()
    )
    train(machines)
    assert (
        set(checkpoint_dir.glob("*/rdd-*")),
        set(spark.sparkContext._jsc.getPersistentRDDs()),
    ) == before


def test_joint_training_shares_blocks_and_matches_separate_training(
    machines, classifier, monkeypatch
):
    stopping_booster = Booster(
        TreeLimits(max_depth=2),
        n_iterations=2,
        early_stopping=EarlyStopping(min_rows=10),
    )
    expected = {"stopping": train(machines, stopping_booster), "quick": classifier}
    as_blocks_spy = Mock(wraps=table._as_blocks)
    monkeypatch.setattr(table, "_as_blocks", as_blocks_spy)
    assert (
        train_classifiers(
            machines,
            MACHINE_ROLES,
            RECIPE,
            {"stopping": stopping_booster, "quick": FAST_BOOSTER},
            balanced,
        )
        == expected
    )
    assert as_blocks_spy.call_count == 1


@pytest.mark.parametrize("branch_bytes", [0, 1000])
def test_model_is_independent_of_branch_size_limit(
    machines, classifier, monkeypatch, branch_bytes
):
    monkeypatch.setattr(passes, "BRANCH_BYTES", branch_bytes)
    assert train(machines) == classifier


def test_driver_collects_only_trees_and_no_request_fetches_all_rows(
    machines, monkeypatch
):
    original_collect = RDD.collect
    original_questions_about = passes.questions_about
    collected = []
    requested_row_counts = []

    def collect_spy(rdd):
        collected.append(results := original_collect(rdd))
        return results

    def record_requests(tree, *limits):
        requests = original_questions_about(tree, *limits)
        requested_row_counts.extend(
            max_rows_for_request(tree, request) for request in requests
        )
        return requests

    monkeypatch.setattr(RDD, "collect", collect_spy)
    monkeypatch.setattr(passes, "questions_about", record_requests)
    train(machines)
    assert (
        collected
        and b"numpy" not in pickle.dumps(collected)
        and max(map(len, map(pickle.dumps, collected))) < 3000
    )
    assert 0 < max(requested_row_counts) <= 540


def test_identical_boosters_need_no_extra_passes(machines, monkeypatch):
    original_grow = passes.Passes.grow
    open_node_counts = []

    def grow_spy(self, trees):
        open_node_counts.append(sum(len(open_nodes(tree)) for tree in trees.values()))
        return original_grow(self, trees)

    monkeypatch.setattr(passes.Passes, "grow", grow_spy)
    train(machines)
    baseline_counts = open_node_counts.copy()
    train_classifiers(
        machines,
        MACHINE_ROLES,
        RECIPE,
        {"one": FAST_BOOSTER, "other": FAST_BOOSTER},
        balanced,
    )
    assert open_node_counts[len(baseline_counts) :] == [2 * n for n in baseline_counts]


def test_node_cover_equals_training_row_count(classifier):
    for trees in classifier.model.ensemble.trees_by_class:
        for tree in trees[1:]:
            assert tree.cover == 600 and len(list(tree.splits())) <= 4
            assert all(
                node.cover == node.left.cover + node.right.cover
                for node in tree.splits()
            )
            assert all(
                min(node.left.cover, node.right.cover) >= 10 for node in tree.splits()
            )


def test_save_load_round_trip(spark, classifier, tmp_path):
    classifier.save(spark, f"{tmp_path}/model")
    assert Classifier.load(spark, f"{tmp_path}/model") == classifier


def test_early_stopping_holds_out_ten_percent_and_respects_patience(machines):
    booster = replace(
        FAST_BOOSTER,
        rate=0.9,
        n_iterations=40,
        early_stopping=EarlyStopping(min_rows=599, patience=2),
    )
    model = train(machines, booster).model
    losses = [entry.stopping for entry in model.history]
    assert len(losses) < 40 and np.argmin(losses) == len(losses) - 3
    assert model.ensemble.trees_by_class[0][1].cover == 540

    no_holdout_model = train(
        machines,
        replace(
            FAST_BOOSTER, n_iterations=2, early_stopping=EarlyStopping(min_rows=600)
        ),
    ).model
    assert [entry.stopping for entry in no_holdout_model.history] == [None, None]


@pytest.mark.parametrize("rows", ["serial = 3", "state = 'sound'"])
def test_single_row_or_class_predicts_probability_one(machines, rows):
    predictions_df = train(
        machines.where(rows), replace(FAST_BOOSTER, n_iterations=2)
    ).predict(machines)
    assert [
        row.probabilities
        for row in predictions_df.select("probabilities").distinct().collect()
    ] == [[1.0]]


def test_binning_is_equal_frequency_and_preserves_rare_flag(spark):
    rare_flag = (F.col("id") == 7).cast("double")
    null_col = F.lit(None).cast("double")
    df = spark.range(5000).select(
        F.array(F.pow("id", 2), rare_flag, null_col).alias("features")
    )
    (binning,) = Binning.fit_subsets(df, [F.lit(True)], 255)
    assert [len(edges) for edges in binning.upper_ends] == [255, 2, 1]
    assert set(np.diff(np.sqrt(binning.upper_ends[0][:-1]))) == {19, 20}
    assert binning.n_bytes == 2


def test_compensated_sum_is_exact_in_any_order():
    values = np.random.default_rng(0).integers(-(2**52), 2**53, 5000)
    for permutation in (values, values[::-1], np.sort(values)):
        total = reduce(
            passes._compensated_sum, permutation[:, None].astype(complex)
        ).item()
        assert int(total.real) + int(total.imag) == sum(values.tolist())


def test_model_is_independent_of_partitioning_when_sums_exceed_double_precision(
    machines, tiny_batches, monkeypatch
):
    monkeypatch.setattr(table, "STEPS_PER_ROW", 2**47)
    monkeypatch.setattr(table, "BLOCK_BYTES", 200)
    expected = train(machines)
    monkeypatch.setattr(table, "MAX_PARTITION_BYTES", 1500)
    assert train(machines.orderBy(F.desc("serial")).repartition(11)) == expected


def test_candidate_tail_already_split_off_does_not_change_model(
    machines, classifier, monkeypatch
):
    original_questions_about = passes.questions_about

    def request_sibling_as_tail(tree, *limits):
        for splits, histogram_nodes, row_nodes, _ in original_questions_about(
            tree, *limits
        ):
            yield splits, histogram_nodes, row_nodes, {
                node: [(splits[node // 2], node % 2 == 1, 0)]
                for node in histogram_nodes
                if node > 1
            }

    monkeypatch.setattr(passes, "BRANCH_BYTES", 0)
    monkeypatch.setattr(passes, "questions_about", request_sibling_as_tail)
    assert train(machines) == classifier


def test_large_table_fits_update_state_once_per_iteration(
    machines, classifier, monkeypatch
):
    stump_booster = replace(FAST_BOOSTER, limits=TreeLimits(max_depth=1))
    original_apply_trees = passes.Passes.apply_trees
    finished_counts = []

    def apply_trees_spy(self, finished, others):
        finished_counts.append(len(finished))
        original_apply_trees(self, finished, others)

    monkeypatch.setattr(passes, "BUSY_CORE_ROWS", 1)
    monkeypatch.setattr(passes.Passes, "apply_trees", apply_trees_spy)
    learners = {"stumps": replace(stump_booster, n_iterations=2), "quick": FAST_BOOSTER}
    assert (
        train_classifiers(machines, MACHINE_ROLES, RECIPE, learners, balanced)["quick"]
        == classifier
    )
    assert finished_counts == [2, 2, 1, 1]


@pytest.mark.parametrize("loses_cache", [False, True])
def test_cached_histograms_do_not_change_model_and_are_unpersisted(
    spark, machines, monkeypatch, loses_cache
):
    coarse_booster = replace(FAST_BOOSTER, n_iterations=2, max_bins=4)
    original_grow = passes.Passes.grow
    cached_counts = []
    expected = train(machines, coarse_booster)
    rdd_ids_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def grow_spy(self, trees):
        if self._answers is not None:
            cached_counts.extend(
                len(entries)
                for _, cache in self._answers.collect()
                for entries in cache.values()
            )
            if loses_cache:
                self._answers.unpersist(True)
        return original_grow(self, trees)

    monkeypatch.setattr(passes, "BUSY_CORE_ROWS", 1)
    monkeypatch.setattr(passes, "BRANCH_BYTES", 0)
    monkeypatch.setattr(passes.Passes, "grow", grow_spy)
    assert train(machines, coarse_booster) == expected
    assert (
        sum(cached_counts) > 0
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= rdd_ids_before
    )


def test_unpickling_task_steps_makes_worker_retain_freed_memory(monkeypatch):
    monkeypatch.setattr(passes, "gc", Mock())
    monkeypatch.setattr(
        passes,
        "keep_freed_memory",
        keep_memory_spy := Mock(wraps=passes.keep_freed_memory),
    )
    payload = pickle.dumps(passes._TaskSteps({}, {}, False))
    assert keep_memory_spy.call_count == 0
    pickle.loads(payload)
    assert keep_memory_spy.call_count == 1
