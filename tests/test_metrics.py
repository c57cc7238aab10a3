import math
import os

import pytest
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from evenkeel.operators import metrics, weights

TRUTH = [0, 0, 0, 0, 0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize(
    ("truth", "predicted", "expected"),
    [
        (
            TRUTH,
            [0, 0, 0, 0, 1, 2, 1, 1, 2, 0],
            (10, 0.7, 13 / 18, (8 / 11 + 4 / 5 + 1 / 2) / 3),
        ),
        (TRUTH, [0] * 10, (10, 0.6, 1 / 3, 0.25)),
        ([0, 0, 1, 1], [0, 2, 1, 1], (4, 0.75, 0.75, 5 / 9)),
        ([0, 0, 1, 1], [0, None, None, None], (4, 0.25, 0.25, 1 / 3)),
    ],
)
def test_scores_match_hand_computed_values(spark, truth, predicted, expected):
    df = create_local_dataframe(
        spark, zip(truth, predicted), "label int, predicted int"
    )
    assert tuple(metrics.scores(df, "label").first()) == pytest.approx(expected)


def test_failing_metric_is_logged_and_does_not_affect_other_metrics(spark, caplog):
    def raise_value_error(_):
        raise ValueError("needs two classes")

    rows = [
        ("good", "a", "a", [0.5, 0.5]),
        ("good", "b", "a", [1.0, 0.0]),
        ("bad", "a", "a", [0.5]),
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "run string, label string, predicted string, probabilities array<double>",
    )
    selected_metrics = [
        metrics.ACCURACY,
        metrics.log_loss(["a", "b"]),
        metrics.ClassMetric("refusing", raise_value_error),
        metrics.RowMetric("crashing", lambda label: F.raise_error("no such luck")),
    ]
    results = {
        row[:2]: row[2:]
        for row in metrics.evaluate(df, "label", ["run"], selected_metrics).collect()
    }
    assert results["good", "accuracy"] == (0.5, 0) and results["bad", "accuracy"] == (
        1.0,
        0,
    )
    assert results["good", "log_loss"] == pytest.approx(
        (-(math.log(0.5) + math.log(1e-15)) / 2, 0)
    )
    assert results["bad", "log_loss"] == (None, 1)
    assert results["good", "refusing"] == results["good", "crashing"] == (None, 2)
    assert all(
        f"Metric '{name}'" in caplog.text
        for name in ("log_loss", "refusing", "crashing")
    )


def test_worker_crash_fails_job_instead_of_metric(spark):
    df = create_local_dataframe(spark, [("a", "a")], "label string, predicted string")
    crashing_metric = metrics.RowMetric(
        "dying", F.arrow_udf(lambda labels: os._exit(1), "double")
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        metrics.evaluate(df, "label", [], [metrics.ACCURACY, crashing_metric])


def test_prior_adjustment_favours_minority_classes(spark):
    df = create_local_dataframe(
        spark, [([0.5, 0.3, 0.2],)], "probabilities array<double>"
    )
    row = weights.adjust_for_priors(df, {"a": 6, "b": 2, "c": 2}).first()
    assert row.adjusted_probabilities == pytest.approx([0.25, 0.45, 0.30])
    assert (row.adjusted_code, row.adjusted_label) == (1, "b")


def test_add_weight_columns_supports_custom_rules(machines):
    rules = {
        "even": weights.balanced,
        "own": lambda counts: {label: len(label) for label in counts},
    }
    summary_df = (
        weights.add_weight_columns(machines, "state", rules)
        .groupBy("state")
        .agg(F.sum("even"), F.avg("own"))
    )
    assert {
        state: pytest.approx(aggregates) for state, *aggregates in summary_df.collect()
    } == {
        "broken": [200, 6],
        "hot": [200, 3],
        "sound": [200, 5],
    }
