"""Pipelines built on a single holdout split: feature matrices, model training and seed stability analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.encoding.recipes import Recipe
from evenkeel.execution import (
    map_concurrently,
    run_concurrently,
    repartition_if_small,
    union_with_source,
)
from evenkeel.functions.columns import column
from evenkeel.models.base import Learner
from evenkeel.models.classifier import Classifier, train_classifier
from evenkeel.operators import cleaning
from evenkeel.operators.labels import ClassList
from evenkeel.operators.metrics import BALANCED_ACCURACY, Metric, scores
from evenkeel.operators.splits import SEED, TRAIN, VALID, VALIDATION_FRACTION, Holdout
from evenkeel.operators.weights import WeightRule, balanced
from evenkeel.roles import ColumnRoles
from evenkeel.storage import write_table

# Seeds for repeating the holdout split to measure score variance.
STABILITY_SEEDS = (42, 123, 456, 1337)


def split_records(
    records: DataFrame,
    roles: ColumnRoles,
    seed: int = SEED,
    valid_share: float = VALIDATION_FRACTION,
    stratify: bool = True,
) -> DataFrame:
    """Apply the train/validation split shared by all pipelines. Raises an error if the target column is missing."""
    target = roles.require_target(records)
    return Holdout(roles.key, target if stratify else None, valid_share, seed)(records)


def side(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the 'train' or 'valid' split, without the ``split`` column."""
    return split_df.filter(F.col("split") == split_name).drop("split")


def prepare_matrices(
    records: DataFrame,
    roles: ColumnRoles,
    recipes: Mapping[str, Recipe],
    output_dir: str,
    drop_incomplete: bool = False,
    drop_repeated: bool = False,
    seed: int = SEED,
    valid_share: float = VALIDATION_FRACTION,
    stratify: bool = True,
) -> DataFrame:
    """Clean, split and encode labelled records, fitting all encoders on the 'train' split only.

    Writes ``classes.json`` and, per recipe, ``encoding.json`` and a ``matrix`` with named columns that
    is partitioned by ``split``. Returns the key, ``split``, ``label_code`` and ``<recipe>_features``.
    """
    spark = records.sparkSession
    target = roles.require_target(records)
    if drop_incomplete:
        records = cleaning.drop_incomplete(records)
    if drop_repeated:
        records = write_table(cleaning.drop_repeated(records), f"{output_dir}/cleaned")
    split_df = split_records(records, roles, seed, valid_share, stratify)
    train_df = side(split_df, TRAIN)
    classes, *encodings = run_concurrently(
        spark,
        lambda: ClassList.fit(train_df, target),
        *[lambda recipe=recipe: recipe.fit(train_df) for recipe in recipes.values()],
    )
    classes.save(spark, f"{output_dir}/classes.json")
    prepared_df = repartition_if_small(split_df).withColumn(
        "label_code", classes.encode(column(target))
    )
    passthrough_cols = [roles.key, "split", "label_code"]
    encodings_by_name = dict(zip(recipes, encodings))

    def write_recipe_outputs(name: str) -> None:
        encodings_by_name[name].save(spark, f"{output_dir}/{name}/encoding.json")
        matrix = encodings_by_name[name].named_matrix(prepared_df, passthrough_cols)
        # A partitionBy write would first sort each task's wide rows. Writing each split separately streams them instead.
        for split_name in (TRAIN, VALID):
            write_table(
                side(matrix, split_name),
                f"{output_dir}/{name}/matrix/split={split_name}",
            )

    map_concurrently(spark, write_recipe_outputs, recipes)
    for name, encoding in encodings_by_name.items():
        prepared_df = encoding.transform(prepared_df).withColumnRenamed(
            "features", f"{name}_features"
        )
    return prepared_df.select(
        *map(column, [*passthrough_cols, *[f"{name}_features" for name in recipes]])
    )


def train_on_holdout(
    records: DataFrame,
    roles: ColumnRoles,
    recipe: Recipe,
    learner: Learner,
    model_dir: str,
    weight_rule: WeightRule = balanced,
    seed: int = SEED,
    valid_share: float = VALIDATION_FRACTION,
    stratify: bool = True,
) -> tuple[Classifier, DataFrame]:
    """Fit a classifier on the 'train' split and save it. Returns the classifier and the records with their ``split``."""
    split_df = split_records(records, roles, seed, valid_share, stratify)
    classifier = train_classifier(
        side(split_df, TRAIN), roles, recipe, learner, weight_rule
    )
    classifier.save(records.sparkSession, model_dir)
    return classifier, repartition_if_small(split_df)


def evaluate_seed_stability(
    records: DataFrame,
    roles: ColumnRoles,
    recipe: Recipe,
    learner: Learner,
    output_dir: str,
    seeds: Sequence[int] = STABILITY_SEEDS,
    metric: Metric = BALANCED_ACCURACY,
) -> DataFrame:
    """Return an unstratified holdout score per seed, with the mean, standard deviation and variance across seeds.

    The encoding and the model are refitted for every seed, and the predictions are written to ``output_dir``.
    """
    spark = records.sparkSession
    target = roles.require_target(records)
    splits_by_seed = Holdout(roles.key).sides(records, seeds)

    def predict_holdout(seed: int) -> DataFrame:
        split_df = records.withColumn("split", splits_by_seed[seed])
        scored_df = train_classifier(
            side(split_df, TRAIN), roles, recipe, learner
        ).predict(side(split_df, VALID))
        return scored_df.select(
            column(roles.key), column(target), "probabilities", "predicted"
        )

    combined_df = union_with_source(
        dict(zip(seeds, map_concurrently(spark, predict_holdout, seeds))), "seed"
    )
    predictions = write_table(combined_df, f"{output_dir}/predictions")
    score = column(metric.name)
    global_window = Window.partitionBy()
    return scores(predictions, target, ["seed"], [metric]).select(
        "seed",
        F.col("n_rows").alias("n_valid"),
        score,
        F.avg(score).over(global_window).alias("mean_score"),
        F.stddev_pop(score).over(global_window).alias("std_score"),
        F.var_pop(score).over(global_window).alias("var_score"),
    )
