"""Test averaging, voting and stacking against reference implementations using plain loops and Newton's method."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from evenkeel.evaluation.combination import combine_predictions
from evenkeel.execution import create_local_dataframe
from evenkeel.health import KEY, TABLE_SCHEMAS, TARGET, read_table, read_train
from evenkeel.queries.scoring import ensemble_predictions
from evenkeel.roles import ColumnRoles
from tests.brute_force import softmax
from tests.support import assert_same_rows, compute_codes_and_weights, collect_rows


def reference_logistic_probabilities(
    features: np.ndarray, labels: list[str], test_features: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression and return the class probabilities for `test_features`.

    The objective is the class-balanced log loss plus an L2 penalty of half the squared non-intercept coefficients.
    """
    codes, weights = compute_codes_and_weights(labels)
    inputs = np.insert(features, 0, 1, axis=1)
    targets = np.eye(codes.max() + 1)[codes]
    coefs = np.zeros((inputs.shape[1], targets.shape[1]))
    penalties = np.repeat([1e-9, *[1] * features.shape[1]], targets.shape[1])
    for _ in range(25):
        probs = softmax(inputs @ coefs)
        gradient = (
            inputs.T @ (weights[:, None] * (probs - targets))
        ).ravel() + penalties * coefs.ravel()
        row_hessians = (
            weights[:, None, None]
            * probs[:, :, None]
            * (np.eye(targets.shape[1]) - probs[:, None, :])
        )
        hessian = np.einsum(
            "ni,nab,nj->iajb", inputs, row_hessians, inputs, optimize=True
        ).reshape(coefs.size, -1)
        coefs -= np.linalg.solve(hessian + np.diag(penalties), gradient).reshape(
            coefs.shape
        )
    return softmax(np.insert(test_features, 0, 1, axis=1) @ coefs)


def is_valid_probability_vector(probs: list | None, n_classes: int) -> bool:
    in_range = probs is not None and all(
        prob is not None and 0 <= prob <= 1 for prob in probs
    )
    return in_range and len(probs) == n_classes and any(probs)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_averaging_voting_and_stacking_match_reference(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    labels_by_id = dict(collect_rows(read_train(spark, tables_dir).select(KEY, TARGET)))
    predictions_by_key = defaultdict(dict)
    for row in read_table(spark, tables_dir, "outside_predictions").collect():
        predictions_by_key[row.experiment, row.id][row.model] = row
    classes = sorted(set(labels_by_id.values()))
    expected = []
    features = {}
    runs = sorted(
        {
            (experiment, model)
            for (experiment, _), models in predictions_by_key.items()
            for model in models
        }
    )
    for key, models in predictions_by_key.items():
        valid_probs = {
            model: row.probabilities
            for model, row in models.items()
            if is_valid_probability_vector(row.probabilities, len(classes))
        }
        mean_probs = (
            np.mean(list(valid_probs.values()), axis=0).tolist()
            if valid_probs
            else None
        )
        averaged_label = mean_probs and next(
            name
            for name, mean in zip(classes, mean_probs)
            if mean >= max(mean_probs) - 1e-9
        )
        votes = Counter(
            row.predicted for row in models.values() if row.predicted in classes
        )
        voted_label = max(sorted(votes), key=votes.get, default=None)
        expected.append(
            (
                *key,
                min(row.fold for row in models.values()),
                mean_probs,
                averaged_label,
                voted_label,
            )
        )
        uniform_probs = [1 / len(classes)] * len(classes)
        features[key] = np.ravel(
            [
                valid_probs.get(model, uniform_probs)
                for experiment, model in runs
                if experiment == key[0]
            ]
        )

    actual_df = ensemble_predictions(spark, tables_dir)
    assert_same_rows(
        collect_rows(actual_df.drop("stacked_probabilities", "stacked")), expected
    )
    for (experiment, fold), fold_pdf in actual_df.toPandas().groupby(
        ["experiment", "fold"]
    ):
        train_ids = [
            row[1]
            for row in expected
            if row[0] == experiment and row[2] != fold and row[1] in labels_by_id
        ]
        if len({labels_by_id[key] for key in train_ids}) < len(classes):
            assert (
                fold_pdf.stacked.isna().all()
                and fold_pdf.stacked_probabilities.isna().all()
            )
            continue
        train_features, test_features = (
            np.array([features[experiment, key] for key in keys])
            for keys in (train_ids, fold_pdf.id)
        )
        stacked_probs = np.array(list(fold_pdf.stacked_probabilities))
        assert (
            np.abs(
                stacked_probs
                - reference_logistic_probabilities(
                    train_features,
                    [labels_by_id[key] for key in train_ids],
                    test_features,
                )
            ).mean()
            < 0.001
        )
        assert fold_pdf.stacked.tolist() == [
            classes[code] for code in stacked_probs.argmax(axis=1)
        ]


@pytest.mark.parametrize(
    ("labels", "stacked"), [("ab", [None, None, "a"]), ("", [None] * 3)]
)
def test_stacking_requires_all_classes_in_training_folds(
    spark, tmp_path, labels, stacked
):
    rows = [
        (0, "x", "m", 0, "a", [0.9, 0.1]),
        (1, "x", "m", 1, "b", [0.1, 0.9]),
        (2, "x", "m", 2, "A", [0.8, 0.2]),
    ]
    predictions_df = create_local_dataframe(
        spark, rows, TABLE_SCHEMAS["outside_predictions"]
    )
    labels_df = create_local_dataframe(
        spark, enumerate(labels), "id bigint, label string"
    )
    actual_df = combine_predictions(
        predictions_df, labels_df, ColumnRoles(("id",), "label"), f"{tmp_path}/combined"
    )
    assert sorted(collect_rows(actual_df.select("id", "stacked"))) == list(
        enumerate(stacked)
    )
