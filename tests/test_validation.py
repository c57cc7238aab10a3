from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pytest

from evenkeel.encoding.recipes import build_baseline_recipe
from evenkeel.models.classifier import train_classifier
from evenkeel.models.mllib import LogisticRegression
from evenkeel.operators.metrics import ACCURACY, BALANCED_ACCURACY, MACRO_F1, log_loss
from evenkeel.operators.weights import balanced
from evenkeel.plans.holdout import side
from evenkeel.storage import read_json
from tests import brute_force
from tests.made_up import MACHINE_ROLES
from tests.support import to_matrix, collect_rows

RECIPE = build_baseline_recipe(MACHINE_ROLES)


@dataclass(frozen=True)
class RecordingLearner:
    """Test double that acts as both learner and fitted model, recording the key and weight of each training row."""

    seen: dict | None = None

    def fit(self, examples_df, splits):
        weight_dfs = [
            examples_df.where(split.training.condition).select(
                "key", split.training.weight()
            )
            for split in splits
        ]
        return [RecordingLearner(dict(df.collect())) for df in weight_dfs]

    def transform(self, examples_df):
        raise ValueError("This model cannot predict.")


def test_logistic_regression_saves_named_coefficients_and_adjusts_for_priors(
    spark, machines, tmp_path
):
    classifier = train_classifier(
        machines, MACHINE_ROLES, RECIPE, LogisticRegression(max_iterations=10)
    )
    classifier.save(spark, f"{tmp_path}/model")
    saved_params = read_json(spark, f"{tmp_path}/model/model/coefficients.json")
    assert [
        name for name, _ in saved_params[0]["coefficients"]
    ] == classifier.encoding.names()
    coefficients = np.array(
        [[coef for _, coef in entry["coefficients"]] for entry in saved_params]
    )
    predictions_pdf = classifier.classify(
        classifier.encoding.transform(machines), adjust_priors=True
    ).toPandas()
    margins = to_matrix(predictions_pdf.features) @ coefficients.T + [
        entry["intercept"] for entry in saved_params
    ]
    priors = predictions_pdf.state.value_counts(normalize=True).sort_index().to_numpy()
    assert np.allclose(
        to_matrix(predictions_pdf.probabilities),
        brute_force.softmax(margins - np.log(priors)),
    )
