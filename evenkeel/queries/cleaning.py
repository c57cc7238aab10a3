"""Data cleaning queries that drop incomplete and duplicate health records."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.health import KEY, ROLES, TARGET, read_datasets, read_table, read_train
from evenkeel.operators import cleaning
from evenkeel.plans.report import apply_per_dataset


def drop_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training records that have no missing values."""
    return cleaning.drop_incomplete(read_train(spark, folder))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate feed rows that were delivered more than once."""
    return cleaning.drop_repeated(read_table(spark, folder, "health_feed"))


def drop_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate training records that were re-entered under a new id, matching on features and target."""
    return cleaning.merge_copies(
        read_train(spark, folder), KEY, [*ROLES.features, TARGET]
    )


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows each cleaning step removes from the train, test and feed datasets."""
    datasets = {
        **read_datasets(spark, folder),
        "feed": read_table(spark, folder, "health_feed"),
    }
    return apply_per_dataset(datasets, cleaning.cleaning_report)
