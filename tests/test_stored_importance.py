"""Test that batch-scoring a saved model's feature permutations matches scoring each permutation separately."""

import numpy as np
from evenkeel.execution import create_local_dataframe
from evenkeel.health import read_train
from evenkeel.models.ensemble import TreeEnsemble
from evenkeel.models.trees import LeafMasks, Node
from tests.support import collect_rows


def test_feature_swaps_return_predicted_class_for_each_changed_row(spark):
    trees = [
        [Node(2, 0.0, feature, 1.0, None, feature == 0, Node(1, 1.0), Node(1, -1.0))]
        for feature in range(2)
    ]
    feature_pairs = (
        np.random.default_rng(0).choice([None, 0.0, 1.0, 2.0], (200, 2, 3)).tolist()
    )
    df = create_local_dataframe(
        spark, feature_pairs, "features array<double>, donor array<double>"
    )
    for features, donor, actual_codes in df.select(
        "*", TreeEnsemble(trees, 3).leaders_after_swaps(*df.columns)
    ).collect():
        swapped = np.where(np.eye(3), np.array(donor, float), np.array(features, float))
        expected_codes = LeafMasks(trees).margins(swapped).argmax(axis=1)
        assert actual_codes == [
            -1 if value == donor_value else code
            for value, donor_value, code in zip(features, donor, expected_codes)
        ]
