"""Evaluation queries for externally generated predictions. A run is an (experiment, model) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.evaluation.combination import combine_predictions
from evenkeel.functions.coding import swap_rare_classes
from evenkeel.health import CAMPUS, KEY, ROLES, RUN_KEYS, TARGET, read_table, read_train
from evenkeel.operators import comparison, metrics
from evenkeel.operators.labels import ClassList, count_classes
from evenkeel.operators.weights import adjust_for_priors
from evenkeel.storage import make_unique_path

FOLD_METRICS = {
    metric.name: metric for metric in (metrics.BALANCED_ACCURACY, metrics.MACRO_F1)
}


def prediction_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, balanced accuracy and macro F1 per run, pooled across folds."""
    return metrics.scores(_read_labelled_predictions(spark, folder), TARGET, RUN_KEYS)


def class_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class recall for each run."""
    classes = ClassList.fit(read_train(spark, folder), TARGET)
    return metrics.compute_class_recall(
        _read_labelled_predictions(spark, folder), TARGET, RUN_KEYS, classes.names
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each run, normalised by true class."""
    return metrics.compute_confusion_matrix(
        _read_labelled_predictions(spark, folder), TARGET, RUN_KEYS
    )


def missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's misclassified records with their missing value counts."""
    errors_df = comparison.get_misclassified_rows(
        _read_external_predictions(spark, folder, "predicted"),
        read_train(spark, folder),
        ROLES,
    )
    return errors_df.select(*RUN_KEYS, KEY, TARGET, "predicted", "n_missing")


def scores_by_campus(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, balanced accuracy and macro F1 per run and campus."""
    labels_df = (
        read_train(spark, folder)
        .select(KEY, CAMPUS, TARGET)
        .filter(F.col(CAMPUS).isNotNull())
    )
    joined_df = comparison.join_ground_truth(
        _read_external_predictions(spark, folder, "predicted"), labels_df, KEY
    )
    return metrics.scores(joined_df, TARGET, [*RUN_KEYS, CAMPUS])


def swapped_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Score a predictor that swaps the two minority classes. Accuracy stays misleadingly high, unlike the other metrics."""
    train_df = read_train(spark, folder)
    encoded_df = train_df.select(
        ClassList.fit(train_df, TARGET).encode(F.col(TARGET)).alias("code")
    )
    return metrics.scores(
        encoded_df.withColumn("predicted", swap_rare_classes(F.col("code"))), "code"
    ).fillna(0.0)


def cv_metric_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation and variance of each run's fold scores."""
    return comparison.summarize_scores(
        _compute_fold_scores(spark, folder), RUN_KEYS, list(FOLD_METRICS)
    )


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the models within each experiment by cross-validated balanced accuracy."""
    return comparison.rank_by_score(
        _compute_mean_scores(spark, folder),
        "balanced_accuracy",
        ["experiment"],
        ties_by="model",
    )


def compare_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's cross-validated scores with and without the ratio features."""
    mean_scores_df = comparison.unpivot_metrics(
        _compute_mean_scores(spark, folder), list(FOLD_METRICS)
    )
    score_columns = {"raw": "raw_score", "ratios": "ratio_score"}
    return comparison.compare_variants(
        mean_scores_df, ["model", "metric"], "experiment", score_columns
    )


def custom_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute worst-class recall and log loss per run. Invalid probabilities make only the log loss null."""
    classes = ClassList.fit(read_train(spark, folder), TARGET)
    custom_metrics = [metrics.WORST_RECALL, metrics.log_loss(classes.names)]
    return metrics.evaluate(
        _read_labelled_predictions(spark, folder, "probabilities"),
        TARGET,
        RUN_KEYS,
        custom_metrics,
    )


def prior_adjusted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Divide the external probabilities by the training priors and return them with the resulting labels."""
    class_counts = count_classes(read_train(spark, folder), TARGET)
    return adjust_for_priors(
        _read_external_predictions(spark, folder, "probabilities").distinct(),
        class_counts,
    ).drop("probabilities")


def ensemble_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble each experiment's models into one prediction per record, using averaging, voting and stacking."""
    predictions_df = _read_external_predictions(
        spark, folder, "fold", "predicted", "probabilities"
    )
    return combine_predictions(
        predictions_df,
        read_train(spark, folder),
        ROLES,
        make_unique_path(spark, "combined"),
    )


def _read_external_predictions(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return read_table(spark, folder, "outside_predictions").select(
        *RUN_KEYS, KEY, *columns
    )


def _read_labelled_predictions(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    labels_df = read_train(spark, folder).select(KEY, TARGET)
    return comparison.join_ground_truth(
        _read_external_predictions(spark, folder, "predicted", *columns), labels_df, KEY
    )


def _compute_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scores(
        _read_labelled_predictions(spark, folder, "fold"),
        TARGET,
        [*RUN_KEYS, "fold"],
        list(FOLD_METRICS.values()),
    )


def _compute_mean_scores(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.average_fold_scores(
        _compute_fold_scores(spark, folder), RUN_KEYS, list(FOLD_METRICS)
    ).drop("n_rows")
