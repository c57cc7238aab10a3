"""Ensemble the out-of-fold predictions of several models by averaging, voting and stacking."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import (
    collect_bounded,
    map_concurrently,
    run_concurrently,
    union_all,
)
from evenkeel.functions.coding import encode_ordinal, element_at_index
from evenkeel.functions.columns import column
from evenkeel.functions.probabilities import first_argmax, is_valid_probability_array
from evenkeel.models.base import Learner, TrainingSet, WeightedRows
from evenkeel.models.mllib import LogisticRegression
from evenkeel.operators.labels import MAX_FOLD_CLASS_PAIRS, ClassList
from evenkeel.operators.splits import is_in_fold
from evenkeel.operators.weights import WeightRule, balanced
from evenkeel.roles import ColumnRoles
from evenkeel.storage import scratch_table, write_table

MAX_RUNS = 10_000
# Mean probabilities within this tolerance of the maximum are treated as ties.
TIE_TOLERANCE = 1e-9


def combine_predictions(
    predictions_df: DataFrame,
    labeled_df: DataFrame,
    roles: ColumnRoles,
    path: str,
    learner: Learner = LogisticRegression(),
    weight_rule: WeightRule = balanced,
) -> DataFrame:
    """Write and return ensemble predictions, one row per ``experiment`` and key, including keys not in ``labeled_df``.

    ``predictions_df`` also has ``model``, ``fold``, ``predicted`` and ``probabilities``; duplicate rows count once.
    A record's ``fold`` is the minimum across its models. Each record gets three predictions:

    * ``averaged`` is the first argmax of ``mean_probabilities``, the mean of its valid probability arrays.
      It is null if there are no valid arrays.
    * ``voted`` is the class predicted by the most models, with ties going to the first class.
      It is null if no model predicts a known class.
    * ``stacked`` is the argmax of ``stacked_probabilities``, from a ``learner`` fitted on the experiment's other folds.
      Its features are the probability arrays of all the experiment's models, with a uniform distribution in place of
      a missing or invalid array. It is null if a class is missing from the other folds.
    """
    spark = predictions_df.sparkSession
    target = roles.require_target(labeled_df)
    classes, runs = run_concurrently(
        spark,
        lambda: ClassList.fit(labeled_df, target),
        lambda: collect_bounded(
            predictions_df.select("experiment", "model").distinct(), MAX_RUNS, "runs"
        ),
    )
    labels_df = labeled_df.select(
        column(roles.key).alias("key"),
        encode_ordinal(column(target), classes.names).alias("label"),
    )
    grouped_df = _group_predictions_by_record(
        predictions_df, roles.key, len(classes.names)
    ).join(labels_df, "key", "left")
    with scratch_table(grouped_df, "fold") as records_df:
        counts = defaultdict(dict)
        counts_df = records_df.groupBy("experiment", "fold", "label").count()
        for experiment, fold, label, n in collect_bounded(
            counts_df, MAX_FOLD_CLASS_PAIRS, "pairs of fold and class"
        ):
            counts[experiment][fold, label] = n

        def predict_stacked(experiment: str) -> DataFrame:
            models = sorted(run.model for run in runs if run.experiment == experiment)
            experiment_df = records_df.filter(F.col("experiment") == experiment)
            features_df = experiment_df.withColumn(
                "features", _concat_model_probabilities(models, len(classes.names))
            )
            return _predict_out_of_fold(
                features_df, counts[experiment], classes, learner, weight_rule
            )

        empty_df = records_df.limit(0).withColumn(
            "probabilities", F.lit(None).cast("array<double>")
        )
        scored_df = union_all(
            [empty_df, *map_concurrently(spark, predict_stacked, counts)]
        )
        return write_table(
            _compute_ensemble_predictions(scored_df, classes).withColumnRenamed(
                "key", roles.key
            ),
            path,
        )


def _group_predictions_by_record(
    predictions_df: DataFrame, key_col: str, n_classes: int
) -> DataFrame:
    """Collect each record's predictions into ``opinions``, sorted by model. Invalid probability arrays become null."""
    valid_probs = F.when(
        is_valid_probability_array(F.col("probabilities"), n_classes),
        F.col("probabilities"),
    ).alias("chances")
    df = predictions_df.select(
        "experiment",
        column(key_col).alias("key"),
        "fold",
        "model",
        "predicted",
        valid_probs,
    )
    predictions = F.sort_array(
        F.collect_list(F.struct("model", "predicted", "chances"))
    )
    return (
        df.distinct()
        .groupBy("experiment", "key")
        .agg(F.min("fold").alias("fold"), predictions.alias("opinions"))
    )


def _concat_model_probabilities(models: Sequence[str], n_classes: int) -> Column:
    def get_probabilities(model: Column) -> Column:
        model_probs = F.get(
            F.filter("opinions", lambda prediction: prediction["model"] == model), 0
        )["chances"]
        return F.coalesce(
            model_probs, F.array_repeat(F.lit(1 / max(n_classes, 1)), n_classes)
        )

    return F.flatten(F.transform(F.lit(list(models)), get_probabilities))


def _predict_out_of_fold(
    features_df: DataFrame,
    counts: Mapping[tuple, int],
    classes: ClassList,
    learner: Learner,
    weight_rule: WeightRule,
) -> DataFrame:
    """Add ``probabilities`` to each fold whose training folds have every class. ``counts`` is keyed by (fold, label)."""
    training_sets = {}
    for fold in {fold for fold, _ in counts}:
        train_counts = dict.fromkeys(classes.names, 0)
        for (other_fold, label), n in counts.items():
            if other_fold != fold and label is not None:
                train_counts[classes.names[label]] += n
        if train_counts and all(train_counts.values()):
            training_sets[fold] = TrainingSet(
                WeightedRows.of(~is_in_fold(fold), train_counts, classes, weight_rule)
            )
    models = (
        learner.fit(
            features_df.filter(F.col("label").isNotNull()), list(training_sets.values())
        )
        if training_sets
        else []
    )
    scored_dfs, unscored_df = [], features_df
    for fold, model in zip(training_sets, models):
        scored_dfs.append(model.transform(features_df.filter(is_in_fold(fold))))
        unscored_df = unscored_df.filter(~is_in_fold(fold))
    return union_all([*scored_dfs, unscored_df])


def _compute_ensemble_predictions(
    records_df: DataFrame, classes: ClassList
) -> DataFrame:
    class_names = F.lit(list(classes.names)).cast("array<string>")
    prob_arrays = F.array_compact("opinions.chances")
    zeros = F.array_repeat(F.lit(0.0), len(classes.names))
    totals = F.aggregate(
        prob_arrays,
        zeros,
        lambda acc, probs: F.zip_with(acc, probs, lambda a, b: a + b),
    )
    means = F.when(
        F.size(prob_arrays) > 0,
        F.transform(totals, lambda total: total / F.size(prob_arrays)),
    )
    votes = F.transform(
        class_names,
        lambda name: F.size(
            F.filter("opinions.predicted", lambda predicted: predicted == name)
        ),
    )
    is_max = F.transform(
        "mean_probabilities",
        lambda mean: mean >= F.array_max("mean_probabilities") - TIE_TOLERANCE,
    )

    def get_top_class(scores: Column) -> Column:
        return element_at_index(classes.names, first_argmax(scores)).cast("string")

    return records_df.withColumns({"mean_probabilities": means, "votes": votes}).select(
        *["experiment", "key", "fold", "mean_probabilities"],
        get_top_class(is_max).alias("averaged"),
        F.when(F.array_max("votes") > 0, get_top_class(F.col("votes"))).alias("voted"),
        F.col("probabilities").alias("stacked_probabilities"),
        get_top_class(F.col("probabilities")).alias("stacked"),
    )
