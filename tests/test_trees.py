import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.health import read_table
from evenkeel.models import ensemble
from evenkeel.models.shapley import shapley_values
from evenkeel.models.trees import LeafMasks, Node
from tests import brute_force
from tests.support import to_matrix

N_FEATURES = 5


def make_random_tree(rng, depth, cover=1.0):
    if depth == 0:
        return Node(cover, rng.uniform(-1, 1))
    left_fraction = rng.uniform(0.01, 0.99)
    split_rule = rng.choice(
        [(rng.randrange(6), None), (np.inf, None), (None, rng.sample(range(6), 2))]
    )
    children = make_random_tree(
        rng, depth - 1, cover * left_fraction
    ), make_random_tree(rng, depth - 1, cover * (1 - left_fraction))
    return Node(
        cover,
        0.0,
        rng.randrange(N_FEATURES - 1),
        *split_rule,
        rng.random() < 0.5,
        *children,
    )


def make_random_rows(n_rows):
    return np.random.default_rng(0).choice(
        [*range(-1, 7), np.nan], size=(n_rows, N_FEATURES)
    )


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 8])
def test_leaf_mask_margins_match_tree_traversal(depth):
    rng = random.Random(depth)
    rows = make_random_rows(300)
    trees_by_class = [
        [make_random_tree(rng, tree_depth) for tree_depth in depths]
        for depths in ([depth, min(depth, 2)], [], [depth])
    ]
    expected = [
        [
            sum(brute_force.expected_tree_value(tree, row, range(9)) for tree in trees)
            for trees in trees_by_class
        ]
        for row in rows
    ]
    assert np.allclose(
        LeafMasks(trees_by_class).margins(rows), expected, rtol=0, atol=1e-14
    )


@pytest.mark.parametrize("n_rows", [1, 5, 40])
def test_shapley_values_match_brute_force(n_rows):
    trees = [make_random_tree(random.Random(depth), depth) for depth in (0, 1, 3, 6)]
    rows = make_random_rows(n_rows)
    attributions = shapley_values(trees, rows.T).T
    assert np.allclose(
        attributions,
        [brute_force.shapley_values(trees, row) for row in rows],
        rtol=0,
        atol=1e-13,
    )
    assert not attributions[:, -1].any()


def test_shapley_values_on_a_path_with_many_features():
    tree = Node(1.0, 1.0)
    for feature in range(10):
        tree = Node(
            tree.cover + 1, 0.0, feature, 0.8, None, False, tree, Node(1.0, -feature)
        )
    rows = np.random.default_rng(0).random((600, 10))
    expected = [brute_force.shapley_values([tree], row) for row in rows[:3]]
    assert np.allclose(
        shapley_values([tree], rows.T).T[:3], expected, rtol=0, atol=1e-12
    )


def test_explain_buffers_rows_across_arrow_batches(spark, monkeypatch):
    examples_df = spark.range(0, 25_000, 1, 1).select(
        "id", F.array(F.col("id").cast("double")).alias("features")
    )
    monkeypatch.setattr(ensemble, "POOL_ATTRIBUTIONS", 20_000)
    monkeypatch.setattr(
        ensemble, "shapley_values", lambda trees, inputs: inputs + inputs.shape[1]
    )
    explained_df = ensemble.TreeEnsemble([[]], 1).explain(examples_df)
    buffer_sizes_df = explained_df.groupBy(
        F.col("attributions")[0][0] - F.col("id")
    ).count()
    assert sorted(map(tuple, buffer_sizes_df.collect())) == [
        (5_000, 5_000),
        (20_000, 20_000),
    ]


@pytest.mark.parametrize("depth", [0, 3, 8])
def test_single_feature_swap_predictions_match_rescoring_modified_rows(depth):
    masks = LeafMasks(
        [
            [
                make_random_tree(random.Random(3 * class_idx + tree_idx), depth)
                for tree_idx in range(3)
            ]
            for class_idx in range(3)
        ]
    )
    rows = make_random_rows(300)
    permuted_rows = rows[::-1]
    variants = [
        rows,
        *(
            np.where(is_swapped, permuted_rows, rows)
            for is_swapped in np.eye(N_FEATURES)
        ),
    ]
    assert np.array_equal(
        masks.leaders(rows, permuted_rows).T,
        [masks.margins(variant).argmax(axis=1) for variant in variants],
    )


def test_small_ensemble_scores_in_one_chunk_and_matches_smaller_chunks(monkeypatch):
    trees = [[make_random_tree(random.Random(class_idx), 4)] for class_idx in range(3)]
    rows = make_random_rows(700)
    masks = LeafMasks(trees)
    monkeypatch.setattr(masks, "_sums_at", sums_at_spy := Mock(wraps=masks._sums_at))
    monkeypatch.setattr("evenkeel.models.trees._RUN_WORDS", 0)
    assert (
        np.array_equal(masks.margins(rows), LeafMasks(trees).margins(rows))
        and sums_at_spy.call_count == 1
    )
    assert np.array_equal(
        masks.leaders(rows, rows[::-1]), LeafMasks(trees).leaders(rows, rows[::-1])
    )


def test_score_computes_margins_and_probabilities_in_one_udf_without_overflow(
    spark, capsys
):
    stump = Node(2, feature=0, threshold=0.5, left=Node(1, 0.25), right=Node(1, 900.0))
    features_df = spark.range(2).selectExpr("array(double(id)) AS features")
    (
        scored_df := ensemble.TreeEnsemble([[stump], [Node(2, -1.0)]], 1).score(
            features_df
        )
    ).explain()
    plan = capsys.readouterr().out
    scored_pdf = scored_df.toPandas()
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan
    assert list(scored_pdf) == ["features", "margins", "probabilities"]
    assert to_matrix(scored_pdf.margins).tolist() == [[0.25, -1.0], [900.0, -1.0]]
    assert np.allclose(
        to_matrix(scored_pdf.probabilities),
        [1 / (1 + np.exp([-1.25, 1.25])), [1, 0]],
        rtol=1e-14,
        atol=0,
    )
