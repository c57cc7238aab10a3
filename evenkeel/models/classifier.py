"""A fitted model bundled with everything needed to apply it to raw records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.encoding.recipes import Encoding, Recipe
from evenkeel.execution import run_concurrently, repartition_if_small
from evenkeel.functions.probabilities import divide_by_priors, normalize
from evenkeel.models.base import (
    ConstantModel,
    Learner,
    Model,
    TrainingSet,
    WeightedRows,
)
from evenkeel.models.boosting.booster import BoostedModel
from evenkeel.models.fitting import Training, fit_models
from evenkeel.models.mllib import MLlibModel
from evenkeel.models.tree_table import TableTree
from evenkeel.operators.labels import ClassList, count_classes
from evenkeel.operators.weights import WeightRule, priors, uniform
from evenkeel.roles import ColumnRoles
from evenkeel.storage import exists, read_json, write_json

_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (ConstantModel, MLlibModel, TableTree, BoostedModel)
}


@dataclass(frozen=True)
class Classifier:
    """Derived features, encoding, class list, training counts and model, saved and loaded as one unit."""

    encoding: Encoding
    classes: ClassList
    training_counts: Sequence[int]
    model: Model

    def predict(self, records: DataFrame, adjust_priors: bool = False) -> DataFrame:
        """Append ``probabilities``, in class order, and ``predicted``, the most probable class (the first on ties).

        With ``adjust_priors``, the probabilities are first divided by the training class priors and renormalised.
        """
        return self.classify(self.encoding.transform(records), adjust_priors).drop(
            "features"
        )

    def classify(self, examples: DataFrame, adjust_priors: bool = False) -> DataFrame:
        """Like ``predict``, but for rows that already have a ``features`` column."""
        scored_df = self.model.transform(examples)
        if adjust_priors:
            scored_df = scored_df.withColumn(
                "probabilities", divide_by_priors(F.col("probabilities"), self.priors)
            )
            scored_df = scored_df.withColumn(
                "probabilities", normalize(F.col("probabilities"))
            )
        return self._with_labels(scored_df)

    def predict_with_leaves(self, records: DataFrame) -> DataFrame:
        """Like ``predict``, but also append ``leaf`` and ``leaf_depth``. Requires a single decision tree."""
        scored_df = self.model.transform_with_leaves(self.encoding.transform(records))
        return self._with_labels(scored_df).drop("features")

    @property
    def priors(self) -> list[float]:
        counts = {
            name: n for name, n in zip(self.classes.names, self.training_counts) if n
        }
        return priors(counts, self.classes.names)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The manifest is written last, so a partial save cannot be loaded."""
        self.encoding.save(spark, f"{path}/encoding.json")
        self.classes.save(spark, f"{path}/classes.json")
        self.model.save(spark, f"{path}/model", self.encoding.names())
        manifest = {
            "kind": type(self.model).__name__,
            "training_counts": self.training_counts,
        }
        write_json(spark, f"{path}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        if not exists(spark, f"{path}/manifest.json"):
            raise FileNotFoundError(f"No classifier is saved in {path}.")
        manifest = read_json(spark, f"{path}/manifest.json")
        return cls(
            Encoding.load(spark, f"{path}/encoding.json"),
            ClassList.load(spark, f"{path}/classes.json"),
            tuple(manifest["training_counts"]),
            _MODEL_TYPES[manifest["kind"]].load(spark, f"{path}/model"),
        )

    def _with_labels(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.withColumn("predicted", self.classes.most_probable)


def fit_classifiers(
    trainings: Sequence[Training],
) -> dict[Training, list[dict[str, Classifier]]]:
    """Fit classifiers and return them by training, training set and learner name. All boosters share their passes."""

    def build_classifiers(
        training: Training, models: Mapping[str, Sequence[Model]], set_index: int
    ) -> dict[str, Classifier]:
        counts = training.sets[set_index].training.counts
        return {
            name: Classifier(
                training.encoding, training.classes, counts, by_set[set_index]
            )
            for name, by_set in models.items()
        }

    fitted = zip(trainings, fit_models(trainings))
    return {
        training: [
            build_classifiers(training, models, i) for i in range(len(training.sets))
        ]
        for training, models in fitted
    }


def plan_training(
    records: DataFrame,
    roles: ColumnRoles,
    recipe: Recipe,
    learners: Mapping[str, Learner],
    weight_rule: WeightRule = uniform,
) -> Training:
    """Fit the encoding, class list and weights on ``records``, and return a ``Training`` that uses every row."""
    target = roles.require_target(records)
    encoding, counts = run_concurrently(
        records.sparkSession,
        lambda: recipe.fit(records),
        lambda: count_classes(records, target),
    )
    classes = ClassList(tuple(counts))
    full_training_set = TrainingSet(
        WeightedRows.of(F.lit(True), counts, classes, weight_rule)
    )
    return Training(
        repartition_if_small(records),
        roles,
        encoding,
        classes,
        learners,
        [full_training_set],
    )


def train_classifiers(
    records: DataFrame,
    roles: ColumnRoles,
    recipe: Recipe,
    learners: Mapping[str, Learner],
    weight_rule: WeightRule = uniform,
) -> dict[str, Classifier]:
    """Run ``plan_training`` and fit one classifier per learner."""
    training = plan_training(records, roles, recipe, learners, weight_rule)
    return fit_classifiers([training])[training][0]


def train_classifier(
    records: DataFrame,
    roles: ColumnRoles,
    recipe: Recipe,
    learner: Learner,
    weight_rule: WeightRule = uniform,
) -> Classifier:
    """Run ``train_classifiers`` for a single learner."""
    return train_classifiers(records, roles, recipe, {"only": learner}, weight_rule)[
        "only"
    ]
