"""Fit multiple learners together so that they share as much work as possible."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from evenkeel.encoding.recipes import Encoding
from evenkeel.execution import map_concurrently, run_concurrently
from evenkeel.functions.columns import column
from evenkeel.models.base import Learner, Model, TrainingSet
from evenkeel.models.boosting.booster import Booster, BoosterGroup, fit_booster_groups
from evenkeel.operators.labels import ClassList
from evenkeel.roles import ColumnRoles
from evenkeel.storage import ScratchFolders


@dataclass(frozen=True, eq=False)
class Training:
    """A training plan: labelled records, and named learners to fit on each of the training ``sets``."""

    records: DataFrame
    roles: ColumnRoles
    encoding: Encoding
    classes: ClassList
    learners: Mapping[str, Learner]
    sets: Sequence[TrainingSet]

    def examples(self) -> DataFrame:
        """Return the encoded records as ``key``, ``label`` and ``features``, plus ``fold`` if present."""
        return self.encoding.transform(self.records).select(
            column(self.roles.key).alias("key"),
            self.classes.encode(column(self.roles.require_target(self.records))).alias(
                "label"
            ),
            "features",
            *({"fold"} & set(self.records.columns)),
        )

    def is_part_of(self, other: "Training") -> bool:
        """Return whether ``other`` has the same DataFrame and sets, and these features are a prefix of its features."""
        return (
            self.records is other.records
            and self.sets == other.sets
            and self.encoding.begins(other.encoding)
        )


# A training and the name of one of its learners.
LearnerKey = tuple[Training, str]


def fit_models(trainings: Sequence[Training]) -> list[dict[str, list[Model]]]:
    """Fit all learners and return the models by training, learner name and training set.

    All boosters share one series of passes, while the other learners run concurrently. A booster whose training is
    part of a wider one reuses the wider training's blocks and ignores the extra features. Each fit reads its examples
    several times, so examples shared by multiple fits are encoded once and materialised.
    """
    if not trainings:
        return []
    spark = trainings[0].records.sparkSession
    boosters_by_group = defaultdict(dict)
    non_booster_keys = []
    for training in trainings:
        widest = max(
            [*filter(training.is_part_of, trainings), training],
            key=lambda candidate: len(candidate.encoding.encoders),
        )
        for name, learner in training.learners.items():
            if isinstance(learner, Booster):
                n_features = learner.n_features or len(training.encoding.names())
                boosters_by_group[widest, learner.max_bins][training, name] = replace(
                    learner, n_features=n_features
                )
            else:
                non_booster_keys.append((training, name))

    def prepare_examples(training: Training) -> DataFrame:
        should_materialise = (
            len(training.learners) * len(training.sets) > 1
            and training.encoding.encoders
        )
        return (
            scratch.keep(training.examples())
            if should_materialise or training.encoding.codes
            else training.examples()
        )

    def fit_boosters() -> dict[LearnerKey, list[Model]]:
        groups = [
            BoosterGroup(list(boosters.values()), examples[widest], widest.sets)
            for (widest, _), boosters in boosters_by_group.items()
        ]
        group_results = zip(
            boosters_by_group.values(), fit_booster_groups(groups) if groups else []
        )
        return {
            key: list(models)
            for boosters, by_set in group_results
            for key, models in zip(boosters, zip(*by_set))
        }

    def fit_learner(key: LearnerKey) -> list[Model]:
        training, name = key
        return training.learners[name].fit(examples[training], training.sets)

    with ScratchFolders() as scratch:
        source_trainings = {
            training for training, _ in [*boosters_by_group, *non_booster_keys]
        }
        examples = dict(
            zip(
                source_trainings,
                map_concurrently(spark, prepare_examples, source_trainings),
            )
        )
        models, non_booster_models = run_concurrently(
            spark,
            fit_boosters,
            lambda: map_concurrently(spark, fit_learner, non_booster_keys),
        )
    models |= zip(non_booster_keys, non_booster_models)
    return [
        {name: models[training, name] for name in training.learners}
        for training in trainings
    ]
