"""The gradient boosting learner, its three presets, and the fitted model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.execution import map_concurrently, run_concurrently
from evenkeel.models.base import Model, TrainingSet
from evenkeel.models.binning import BYTE_VALUES, Binning
from evenkeel.models.boosting.blocks import (
    ROOT,
    STOPPING,
    TRAINING,
    UNUSED,
    USES,
    WATCHED,
    Fit,
)
from evenkeel.models.boosting.growth import TreeGrower, Tree, TreeLimits, open_nodes
from evenkeel.models.boosting.histograms import Slots
from evenkeel.models.boosting.passes import Passes
from evenkeel.models.boosting.table import BlockTable, FitRowSpec, Subset
from evenkeel.models.ensemble import TreeEnsemble
from evenkeel.models.trees import Node
from evenkeel.operators.splits import SEED, VALID, Holdout
from evenkeel.storage import read_json, write_json


class Losses(NamedTuple):
    """Weighted mean log loss per row role after one iteration; None if the fit has no rows in that role."""

    training: float
    stopping: float | None
    watched: float | None

    @classmethod
    def from_sums(cls, losses: Sequence[float], weights: Sequence[float]) -> "Losses":
        return cls(
            *[
                losses[role] / weights[role] if weights[role] else None
                for role in (TRAINING, STOPPING, WATCHED)
            ]
        )


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble, including each node's training cover, and its per-iteration loss history."""

    ensemble: TreeEnsemble
    history: Sequence[Losses]

    def transform(self, examples: DataFrame) -> DataFrame:
        return self.ensemble.score(examples).drop("margins")

    def save(
        self, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> None:
        payload = {
            "features": feature_names,
            "node_fields": Node._fields,
            "trees": self.ensemble.trees_by_class,
        }
        write_json(spark, f"{path}/trees.json", payload)
        write_json(
            spark, f"{path}/losses.json", [losses._asdict() for losses in self.history]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        payload = read_json(spark, f"{path}/trees.json")
        trees_by_class = [
            [Node.from_fields(tree) for tree in trees] for trees in payload["trees"]
        ]
        history = [
            Losses(**losses) for losses in read_json(spark, f"{path}/losses.json")
        ]
        return cls(TreeEnsemble(trees_by_class, len(payload["features"])), history)


@dataclass(frozen=True)
class EarlyStopping:
    """With more than ``min_rows`` training rows, hold out a stratified ``share`` for validation and stop once
    the validation loss has not improved for ``patience`` iterations."""

    min_rows: int = 10_000
    share: float = 0.1
    patience: int = 10

    def has_stalled(self, history: Sequence[Losses]) -> bool:
        losses = [entry.stopping for entry in history if entry.stopping is not None]
        return len(losses) > self.patience and min(losses[-self.patience :]) >= min(
            losses[: -self.patience]
        )


@dataclass(frozen=True)
class Booster:
    """Second-order gradient boosting for softmax cross-entropy, with one tree per class and iteration.

    Each split learns a default direction for missing values. The per-class trees are fitted independently, so
    together they overshoot; ``curvature_scale`` scales the hessians to damp this, and None selects Friedman's
    K / (K - 1). There is no subsampling: ``seed`` only selects the early stopping holdout. If ``n_features`` is set,
    only the first ``n_features`` features are considered for splits.
    """

    limits: TreeLimits
    rate: float = 0.1
    n_iterations: int = 100
    max_bins: int = BYTE_VALUES - 1
    curvature_scale: float | None = None
    early_stopping: EarlyStopping | None = None
    seed: int = SEED
    n_features: int | None = None

    def __post_init__(self):
        if not 2 <= self.max_bins < BYTE_VALUES:
            raise ValueError(f"max_bins must lie between 2 and {BYTE_VALUES - 1}.")

    def fit(
        self, examples: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[Model]:
        """Fit one model per training set, sharing each Spark job across all sets.

        Each set's bins are fitted on its own training rows only, so held-out rows never leak into its model.
        """
        return [
            model
            for (model,) in fit_booster_groups(
                [BoosterGroup([self], examples, training_sets)]
            )[0]
        ]

    def goes_on(self, history: Sequence[Losses]) -> bool:
        has_stalled = (
            self.early_stopping is not None and self.early_stopping.has_stalled(history)
        )
        return len(history) < self.n_iterations and not has_stalled


@dataclass(frozen=True, eq=False)
class BoosterGroup:
    """Boosters to fit on each of the ``sets``. Rows are binned, shuffled and stored once and shared by all boosters."""

    boosters: Sequence[Booster]
    examples: DataFrame
    sets: Sequence[TrainingSet]

    def __post_init__(self):
        if len({booster.max_bins for booster in self.boosters}) != 1:
            raise ValueError("Only boosters with equal max_bins can share their bins.")

    def subsets(self) -> list[Subset]:
        spark = self.examples.sparkSession
        conditions = [dataset.training.condition for dataset in self.sets]
        configs = [(booster.early_stopping, booster.seed) for booster in self.boosters]
        keys = list(product(self.sets, set(configs)))
        binnings, specs = run_concurrently(
            spark,
            lambda: Binning.fit_subsets(
                self.examples, conditions, self.boosters[0].max_bins
            ),
            lambda: dict(
                zip(
                    keys,
                    map_concurrently(
                        spark, lambda key: self._rows_of(key[0], *key[1]), keys
                    ),
                )
            ),
        )
        by_set = zip(self.sets, binnings)
        return [
            Subset(self.examples, binning, [specs[dataset, cfg] for cfg in configs])
            for dataset, binning in by_set
        ]

    def _rows_of(
        self, dataset: TrainingSet, early_stopping: EarlyStopping | None, seed: int
    ) -> FitRowSpec:
        training = dataset.training
        watched = dataset.watched
        training_role = F.lit(TRAINING)
        if early_stopping and training.n_rows > early_stopping.min_rows:
            holdout = Holdout(
                "key", stratify_by="label", valid_share=early_stopping.share
            )
            assignment = holdout.sides(
                self.examples.filter(training.condition), [seed]
            )[seed]
            training_role = F.when(assignment == VALID, STOPPING).otherwise(TRAINING)
        role = F.when(training.condition, training_role)
        weights = np.zeros((len(USES), len(training.weights)))
        weights[[TRAINING, STOPPING]] = training.weights
        if watched:
            role, weights[WATCHED] = (
                role.when(watched.condition, WATCHED),
                watched.weights,
            )
        n_used = training.n_rows + (watched.n_rows if watched else 0)
        return FitRowSpec(
            role.otherwise(UNUSED),
            weights,
            training.n_rows,
            n_used,
            np.array(training.class_totals),
        )


class _FitProgress:
    """Training state of one fit: its finished trees, its losses, and the trees of the current iteration."""

    def __init__(
        self, booster: Booster, binning: Binning, slots: Slots, row_spec: FitRowSpec
    ):
        n_classes = len(row_spec.class_totals)
        curvature_scale = booster.curvature_scale or n_classes / max(n_classes - 1, 1)
        self.booster, self._binning = booster, binning
        self.grower = TreeGrower(slots, booster.limits, booster.rate, curvature_scale)
        # Each class's initial margin is stored as a single-leaf tree.
        self._trees = [
            [Node(row_spec.n_training, margin)]
            for margin in row_spec.initial_margins.tolist()
        ]
        self.growing: list[Tree] = [{} for _ in self._trees]
        self.losses: list[Losses] = []

    @property
    def history(self) -> list[Losses]:
        """Per-iteration losses, excluding the initial entry computed before any tree is added."""
        return self.losses[1:]

    def finish_iteration(self) -> list[Tree]:
        finished, self.growing = self.growing, [{} for _ in self._trees]
        for class_trees, tree in zip(self._trees, finished):
            class_trees.append(self._in_values(tree, ROOT))
        return finished

    def model(self) -> BoostedModel:
        return BoostedModel(
            TreeEnsemble(self._trees, len(self.grower.slots.digits)), self.history
        )

    def _in_values(self, tree: Tree, node: int) -> Node:
        """Convert a finished subtree to a ``Node``, replacing bin indices with feature value thresholds."""
        gradient, hessian, n_rows, _, split = tree[node]
        if split is None:
            return Node(n_rows, self.grower.leaf_value(gradient, hessian))
        feature, bin_idx, default_left = split
        children = self._in_values(tree, 2 * node), self._in_values(tree, 2 * node + 1)
        return Node(
            n_rows,
            0.0,
            feature,
            self._binning.upper_ends[feature].item(bin_idx),
            None,
            default_left,
            *children,
        )


def fit_booster_groups(groups: Sequence[BoosterGroup]) -> list[list[list[Model]]]:
    """Fit all groups using one block table and shared passes. Return the models indexed by group, set and booster.

    Each model is identical to the one its booster would produce if trained alone.
    """
    by_group = map_concurrently(
        groups[0].examples.sparkSession, BoosterGroup.subsets, groups
    )
    subsets = list(chain.from_iterable(by_group))
    get_slots = cache(Slots)

    def init_fit(
        booster: Booster, binning: Binning, row_spec: FitRowSpec
    ) -> _FitProgress:
        n_features = booster.n_features or len(binning.digits)
        resolution = row_spec.resolution if row_spec.weights.min() >= 0 else 0.0
        return _FitProgress(
            booster,
            binning,
            get_slots(tuple(binning.digits), n_features, resolution),
            row_spec,
        )

    nested_fits = [
        [
            [
                init_fit(booster, s.binning, spec)
                for booster, spec in zip(group.boosters, s.fits)
            ]
            for s in group_subsets
        ]
        for group, group_subsets in zip(groups, by_group)
    ]
    fits = {
        (i, learner): fit
        for i, set_fits in enumerate(chain(*nested_fits))
        for learner, fit in enumerate(set_fits)
    }
    with BlockTable(subsets) as table, Passes(
        table, {key: fit.grower for key, fit in fits.items()}
    ) as passes:
        _run_boosting(passes, fits)
    return [
        [[fit.model() for fit in set_fits] for set_fits in group_fits]
        for group_fits in nested_fits
    ]


def _run_boosting(passes: Passes, fits: Mapping[Fit, _FitProgress]) -> None:
    """Train all fits using shared passes. They advance in lockstep on large tables and independently on small ones."""
    while fits:
        trees = {
            (key, code): tree
            for key, fit in fits.items()
            for code, tree in enumerate(fit.growing)
        }
        grown, losses = passes.grow(
            {tree_key: tree for tree_key, tree in trees.items() if open_nodes(tree)}
        )
        for (key, code), tree in grown.items():
            fits[key].growing[code] = tree
        for key, loss_sums in losses.items():
            fits[key].losses.append(Losses.from_sums(*loss_sums))
        fits = {
            key: fit
            for key, fit in fits.items()
            if key not in losses or fit.booster.goes_on(fit.history)
        }
        finished = [
            key for key, fit in fits.items() if not any(map(open_nodes, fit.growing))
        ]
        if finished and (len(finished) == len(fits) or not passes.is_large):
            passes.apply_trees(
                {key: fits[key].finish_iteration() for key in finished}, fits
            )


def histogram_booster(seed: int = SEED) -> Booster:
    """Return a booster with best-first trees, undamped Newton steps, and early stopping on a 10% holdout."""
    limits = TreeLimits(max_leaves=31, min_leaf_rows=20)
    return Booster(
        limits, curvature_scale=1.0, early_stopping=EarlyStopping(), seed=seed
    )


def depthwise_booster() -> Booster:
    """Return an L2-regularized depth-6 booster with a high learning rate and the conservative hessian ``2p(1 - p)``."""
    return Booster(
        TreeLimits(max_depth=6, min_leaf_curvature=1.0, l2_penalty=1.0),
        rate=0.3,
        curvature_scale=2.0,
    )


def leafwise_booster() -> Booster:
    """Return a booster with best-first trees of up to 31 leaves, without regularization or early stopping."""
    return Booster(TreeLimits(max_leaves=31, min_leaf_rows=20))
