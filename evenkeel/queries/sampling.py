"""Holdout split, cross-validation fold and weighting queries for the training set, with class balance checks."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.health import CAMPUS, KEY, TARGET, read_table, read_train
from evenkeel.operators import class_shares, weights
from evenkeel.operators.splits import GroupFolds, Holdout, KFold, mark_held_out_fold
from evenkeel.plans.holdout import STABILITY_SEEDS

STRATIFIED_FOLDS = KFold(KEY, stratify_by=TARGET)


def load_study_wave_folds(spark: SparkSession, folder: str) -> GroupFolds:
    """Return a group splitter that holds out the campuses of one study wave per fold."""
    return GroupFolds(read_table(spark, folder, "campuses"), CAMPUS, "study_wave")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Create a deterministic, unstratified 80/20 split with exact sizes."""
    return Holdout(KEY)(_read_labels(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Create a deterministic, stratified 80/20 split that preserves class proportions."""
    return Holdout(KEY, stratify_by=TARGET)(_read_labels(spark, folder))


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign records to five shuffled, equal-sized folds without stratification."""
    return KFold(KEY)(_read_labels(spark, folder))


def stratified_kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign records to five shuffled, stratified folds that preserve class proportions."""
    return STRATIFIED_FOLDS(_read_labels(spark, folder))


def class_share_by_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare class proportions between the two sides of an unstratified split for each of four seeds."""
    return class_shares.shares_by_seed(
        _read_labels(spark, folder), TARGET, Holdout(KEY), STABILITY_SEEDS
    )


def class_share_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-fold class proportions and their stability for unstratified and stratified k-fold."""
    return class_shares.shares_by_fold_method(_read_labels(spark, folder), KEY, TARGET)


def fold_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise how each class's proportion varies across the study-wave folds."""
    return class_shares.fold_stability(
        load_study_wave_folds(spark, folder)(read_train(spark, folder)), TARGET
    )


def select_fold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the records of the first study wave as held out and all others as training records."""
    split_df = mark_held_out_fold(
        read_train(spark, folder), load_study_wave_folds(spark, folder), fold=0
    )
    return split_df.select(KEY, CAMPUS, TARGET, "fold", "side")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each class's prior and inverse-frequency weight."""
    return weights.compute_class_weights(read_train(spark, folder), TARGET)


def sample_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each record's sample weight under balanced and milder square-root-balanced weighting."""
    weight_fns = {
        "balanced_weight": weights.balanced,
        "custom_weight": weights.square_root_balanced,
    }
    return weights.add_weight_columns(_read_labels(spark, folder), TARGET, weight_fns)


def fold_weights(spark: SparkSession, folder: str) -> DataFrame:
    """For each study wave, compute priors and training weights from the other waves and evaluation weights from its own labels."""
    return weights.compute_fold_weights(
        load_study_wave_folds(spark, folder)(read_train(spark, folder)), TARGET
    )


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_train(spark, folder).select(KEY, TARGET)
