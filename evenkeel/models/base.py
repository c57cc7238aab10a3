"""Shared interfaces and types for learners and models.

Learners train on a DataFrame of examples with a row ``key``, an integer class code ``label`` and an array
of doubles ``features``. They receive all the training sets of an experiment at once, so they can share
scans of the data or run their jobs concurrently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.coding import element_at_index
from evenkeel.operators.labels import ClassCounts, ClassList
from evenkeel.operators.weights import WeightRule
from evenkeel.storage import read_json, write_json


@dataclass(frozen=True, eq=False)
class WeightedRows:
    """The examples that match ``condition``, with row counts and class weights indexed by class code."""

    condition: Column
    counts: tuple[int, ...]
    weights: tuple[float, ...]

    @classmethod
    def of(
        cls,
        condition: Column,
        counts: ClassCounts,
        classes: ClassList,
        weight_rule: WeightRule,
    ) -> "WeightedRows":
        weights = weight_rule(counts)
        return cls(
            condition,
            tuple(counts.get(name, 0) for name in classes.names),
            tuple(float(weights.get(name, 0.0)) for name in classes.names),
        )

    @property
    def n_rows(self) -> int:
        return sum(self.counts)

    @property
    def class_totals(self) -> list[float]:
        """The total weight of each class."""
        return [n * weight for n, weight in zip(self.counts, self.weights)]

    def weight(self) -> Column:
        """Return a column with each example's class weight."""
        return element_at_index(self.weights, F.col("label"))


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """The training rows for one fit, plus optional evaluation rows whose loss iterative learners report."""

    training: WeightedRows
    watched: WeightedRows | None = None

    def __post_init__(self):
        if self.training.n_rows == 0:
            raise ValueError("Cannot fit a model without training rows.")


class Model(Protocol):
    def transform(self, examples: DataFrame) -> DataFrame:
        """Append a ``probabilities`` column, indexed by class code and computed from ``features``."""

    def save(
        self, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> None:
        """Save the model to a new directory, from which the same class's ``load`` can restore it."""


class Learner(Protocol):
    def fit(
        self, examples: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[Model]:
        """Fit one model per training set."""


@dataclass(frozen=True)
class ConstantModel:
    """Predicts a single class with probability 1, regardless of the features."""

    code: int
    n_classes: int

    def transform(self, examples: DataFrame) -> DataFrame:
        probabilities = [float(code == self.code) for code in range(self.n_classes)]
        return examples.withColumn("probabilities", F.lit(probabilities))

    def save(
        self, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> None:
        write_json(
            spark,
            f"{path}/constant.json",
            {"code": self.code, "n_classes": self.n_classes},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConstantModel":
        return cls(**read_json(spark, f"{path}/constant.json"))


class MajorityClassLearner:
    """Baseline learner that predicts the class with the highest total weight. Every model should outperform it."""

    def fit(
        self, examples: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[Model]:
        return [
            self._heaviest(training_set.training.class_totals)
            for training_set in training_sets
        ]

    @staticmethod
    def _heaviest(totals: Sequence[float]) -> ConstantModel:
        # With balanced weights all classes tie up to rounding error; break ties by choosing the first class.
        tied_codes = [
            code
            for code, total in enumerate(totals)
            if total >= max(totals) * (1 - 1e-14)
        ]
        return ConstantModel(tied_codes[0], len(totals))
