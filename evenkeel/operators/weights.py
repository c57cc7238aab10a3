"""Class priors and training weights.

A weight rule is any function that maps class counts to a weight per class. It receives only the
observed classes and is re-evaluated on the training rows of every fit.
"""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from evenkeel.functions.coding import element_at_index, map_lookup
from evenkeel.functions.columns import column
from evenkeel.functions.probabilities import (
    PRIOR_FLOOR,
    divide_by_priors,
    first_argmax,
    is_valid_probability_array,
    normalize,
)
from evenkeel.operators.labels import ClassCounts, FoldCounts, count_classes

WeightRule = Callable[[ClassCounts], Mapping[str, float]]


def uniform(counts: ClassCounts) -> dict[str, float]:
    """Return a weight of 1 for every class."""
    return dict.fromkeys(counts, 1.0)


def balanced(counts: ClassCounts) -> dict[str, float]:
    """Return inverse-frequency weights: all classes have equal total weight, and the mean row weight is 1."""
    n_rows = sum(counts.values())
    return {label: n_rows / (len(counts) * n) for label, n in counts.items()}


def square_root_balanced(counts: ClassCounts) -> dict[str, float]:
    """Return inverse square root frequency weights, between ``uniform`` and ``balanced``. The mean row weight is 1."""
    scale = sum(counts.values()) / (sum(map(math.sqrt, counts.values())) or 1.0)
    return {label: scale / math.sqrt(n) for label, n in counts.items()}


def priors(counts: ClassCounts, classes: Iterable[str]) -> list[float]:
    """Return each class's relative frequency, or ``PRIOR_FLOOR`` for a class with no rows."""
    n_rows = sum(counts.values())
    return [
        counts[label] / n_rows if label in counts else PRIOR_FLOOR for label in classes
    ]


def compute_class_weights(
    table: DataFrame, target: str, rule: WeightRule = balanced
) -> DataFrame:
    """Return the row count, prior and weight of each class."""
    counts = count_classes(table, target)
    weights = rule(counts)
    rows = zip(
        counts, counts.values(), priors(counts, counts), map(weights.get, counts)
    )
    schema = f"label {dict(table.dtypes)[target]}, n_rows bigint, prior double, weight double"
    return create_local_dataframe(table.sparkSession, rows, schema).withColumnRenamed(
        "label", target
    )


def add_weight_columns(
    table: DataFrame, target: str, rules: Mapping[str, WeightRule]
) -> DataFrame:
    """Append one weight column per named rule. The rows are not shuffled."""
    counts = count_classes(table, target)
    weights = {
        name: map_lookup(column(target), rule(counts)).cast("double")
        for name, rule in rules.items()
    }
    return table.withColumns(weights)


def compute_fold_weights(
    folds_df: DataFrame, target: str, rule: WeightRule = balanced
) -> DataFrame:
    """Return the training prior, training weight and evaluation weight for each fold and class."""
    counts = FoldCounts.of(folds_df, target)
    rows = []
    for fold, held_out_counts in counts.held_out.items():
        train_counts = counts.training(fold)
        train_weights = rule(train_counts)
        eval_weights = rule(held_out_counts)
        for label, prior in zip(counts.total, priors(train_counts, counts.total)):
            sizes = train_counts.get(label, 0), held_out_counts.get(label, 0)
            rows.append(
                (
                    fold,
                    label,
                    *sizes,
                    prior,
                    train_weights.get(label),
                    eval_weights.get(label),
                )
            )
    schema = (
        f"fold int, label {dict(folds_df.dtypes)[target]}, n_train bigint, n_held bigint, "
        "prior double, train_weight double, eval_weight double"
    )
    return create_local_dataframe(
        folds_df.sparkSession, rows, schema
    ).withColumnRenamed("label", target)


def adjust_for_priors(
    predictions: DataFrame, training_counts: ClassCounts
) -> DataFrame:
    """Apply prior correction to ``probabilities`` and relabel, as if the training classes had been balanced.

    Appends ``adjusted_probabilities``, ``adjusted_code`` and ``adjusted_label``, which are null where
    the probability array is invalid. Raises an error if ``training_counts`` is empty.
    """
    classes = sorted(training_counts)
    probs = F.col("probabilities")
    ratios = F.when(
        is_valid_probability_array(probs, len(classes)),
        divide_by_priors(probs, priors(training_counts, classes)),
    )
    return (
        predictions.withColumn("_ratios", ratios)
        .withColumn("adjusted_probabilities", normalize(F.col("_ratios")))
        .withColumn("adjusted_code", first_argmax(F.col("_ratios")))
        .withColumn("adjusted_label", element_at_index(classes, F.col("adjusted_code")))
        .drop("_ratios")
    )
