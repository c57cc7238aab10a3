"""Feature encoding recipe steps. Each step fits encoders for a group of columns.

A step reads only its own columns. Each row has a training subset ID in ``SUBSET_COL``, so the
encoders for all folds or seeds are fitted in the same passes over the data.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.encoding.encoders import (
    Encoder,
    Filled,
    FilledText,
    GapFlag,
    Indicators,
    Ranked,
    Scaled,
    Unchanged,
)
from evenkeel.execution import collect_bounded, create_local_dataframe
from evenkeel.operators.long_form import unpivot_numeric, unpivot_text
from evenkeel.operators.order_statistics import (
    QUARTILES,
    SKETCH_ACCURACY,
    interpolate_quantile,
    get_quantile_ranks,
    find_values_at_ranks,
)
from evenkeel.operators.overview import summarize_levels

SUBSET_COL = "_subset"
# One-hot vectors are dense, so reject high-cardinality columns such as free text to avoid running out of memory.
# A chain can encode such a column with one code per level instead.
MAX_LEVELS = 20_000

_PROFILE_KEYS = [SUBSET_COL, "position"]


class Step(Protocol):
    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        """Return the fitted encoders for each subset of ``df``."""


@dataclass(frozen=True)
class Passthrough:
    """Pass numeric columns through unchanged."""

    columns: Sequence[str]

    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        return [[Unchanged(name) for name in self.columns]] * n_subsets


@dataclass(frozen=True)
class MedianImputer:
    """Impute with the median and add a missing indicator for each column with missing training values."""

    columns: Sequence[str]
    approximate: bool = False

    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        return [
            [Filled(name, profile.median) for name, profile in profiles.items()]
            + [GapFlag(name) for name, profile in profiles.items() if profile.n_missing]
            for profiles in profile_numeric_columns(
                df, self.columns, n_subsets, self.approximate
            )
        ]


@dataclass(frozen=True)
class RobustScaler:
    """Impute like ``MedianImputer``, then center and scale values and indicators by median and interquartile range."""

    columns: Sequence[str]
    approximate: bool = False

    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        return [
            [
                Scaled(name, profile.median, *profile.filled_quartiles)
                for name, profile in profiles.items()
            ]
            + [
                _build_scaled_missing_indicator(name, profile)
                for name, profile in profiles.items()
                if profile.n_missing
            ]
            for profiles in profile_numeric_columns(
                df, self.columns, n_subsets, self.approximate
            )
        ]


@dataclass(frozen=True)
class ModeImputer:
    """Impute missing categorical values with the mode, breaking ties by the smallest value."""

    columns: Sequence[str]

    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        return [
            [FilledText(name, profile.top_level) for name, profile in profiles.items()]
            for profiles in profile_categorical_columns(df, self.columns, n_subsets)
        ]


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encode ordinal columns by their declared level order. If ``fill_gaps`` is set, impute with the mode first."""

    levels: Mapping[str, Sequence[str]]
    fill_gaps: bool = False

    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        if not self.fill_gaps:
            return [
                [Ranked(name, None, list(order)) for name, order in self.levels.items()]
            ] * n_subsets
        return [
            [
                Ranked(name, profile.top_level, list(self.levels[name]))
                for name, profile in profiles.items()
                if profile.n_distinct
            ]
            for profiles in profile_categorical_columns(
                df, list(self.levels), n_subsets
            )
        ]


@dataclass(frozen=True)
class OneHotEncoder:
    """Create one indicator per training level. Nulls get their own indicator, or the mode's if ``fill_gaps`` is set."""

    columns: Sequence[str]
    fill_gaps: bool = False

    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        counts_df = (
            unpivot_text(df, self.columns, [SUBSET_COL])
            .groupBy(*_PROFILE_KEYS, "level")
            .count()
        )
        counts = defaultdict(dict)
        for subset, position, level, n in collect_bounded(
            counts_df, MAX_LEVELS * n_subsets, "one-hot levels"
        ):
            counts[subset, position][level] = n
        return [
            [
                self._indicators(name, counts[subset, position])
                for position, name in enumerate(self.columns)
            ]
            for subset in range(n_subsets)
        ]

    def _indicators(self, name: str, counts: Mapping[str | None, int]) -> Indicators:
        levels = sorted(counts.keys() - {None})
        if self.fill_gaps:
            return Indicators(
                name,
                max(levels, key=counts.get, default=None),
                levels,
                has_gap_entry=False,
            )
        return Indicators(name, None, levels, has_gap_entry=None in counts)


class NumericProfile(NamedTuple):
    """Statistics for a numeric column in one subset. Quartiles are computed after median imputation."""

    n_present: int = 0
    n_missing: int = 0
    median: float | None = None
    filled_quartiles: Sequence[float | None] = (None, None, None)


class CategoricalProfile(NamedTuple):
    """Statistics for a categorical column in one subset."""

    n_distinct: int = 0
    has_gaps: bool = False
    top_level: str | None = None


def profile_numeric_columns(
    df: DataFrame, columns: Sequence[str], n_subsets: int, approximate: bool = False
) -> list[dict[str, NumericProfile]]:
    """Profile numeric columns in each subset."""
    values_df = unpivot_numeric(df, columns, [SUBSET_COL])
    profiles = (
        _compute_approx_profiles(values_df)
        if approximate
        else _compute_exact_profiles(values_df)
    )
    return _group_profiles_by_subset(profiles, columns, n_subsets, NumericProfile())


def profile_categorical_columns(
    df: DataFrame, columns: Sequence[str], n_subsets: int
) -> list[dict[str, CategoricalProfile]]:
    """Profile categorical columns in each subset."""
    summary_df = summarize_levels(df, columns, [SUBSET_COL]).select(
        *_PROFILE_KEYS, *CategoricalProfile._fields
    )
    profiles = {row[:2]: CategoricalProfile(*row[2:]) for row in summary_df.collect()}
    return _group_profiles_by_subset(profiles, columns, n_subsets, CategoricalProfile())


def _group_profiles_by_subset[P](
    profiles: Mapping[tuple, P], columns: Sequence[str], n_subsets: int, default: P
) -> list[dict[str, P]]:
    return [
        {
            name: profiles.get((subset, position), default)
            for position, name in enumerate(columns)
        }
        for subset in range(n_subsets)
    ]


def _compute_count_profiles(
    values_df: DataFrame, *extra_aggs
) -> dict[tuple, NumericProfile]:
    counts_df = values_df.groupBy(*_PROFILE_KEYS).agg(
        F.count("value"), F.count_if(F.isnull("value")), *extra_aggs
    )
    return {row[:2]: NumericProfile(*row[2:]) for row in counts_df.collect()}


def _compute_exact_profiles(values_df: DataFrame) -> dict[tuple, NumericProfile]:
    """Compute the exact median and post-imputation quartiles with one rank search over the non-null values.
    One search is enough because imputation only inserts copies of the median in the middle of the sorted values.
    """
    profiles = _compute_count_profiles(values_df)
    ranks = {
        key: get_quantile_ranks(profile.n_present, [0.5])
        | {
            _rank_before_imputation(profile, rank)
            for rank in get_quantile_ranks(_row_count(profile), QUARTILES)
        }
        - {None}
        for key, profile in profiles.items()
    }
    for key, values_by_rank in find_values_at_ranks(
        values_df, _PROFILE_KEYS, ranks
    ).items():
        profiles[key] = _with_exact_quantiles(profiles[key], values_by_rank)
    return profiles


def _with_exact_quantiles(
    profile: NumericProfile, values_by_rank: Mapping[int, float]
) -> NumericProfile:
    median = interpolate_quantile(values_by_rank.get, profile.n_present, 0.5)

    def get_imputed_value(rank: int) -> float:
        return values_by_rank.get(_rank_before_imputation(profile, rank), median)

    filled_quartiles = [
        interpolate_quantile(get_imputed_value, _row_count(profile), fraction)
        for fraction in QUARTILES
    ]
    return profile._replace(median=median, filled_quartiles=filled_quartiles)


def _rank_before_imputation(profile: NumericProfile, rank: int) -> int | None:
    """Map a rank in the imputed column to its rank among the non-null values, or None for an imputed value."""
    first_imputed_rank = profile.n_present // 2
    if rank < first_imputed_rank:
        return rank
    return (
        rank - profile.n_missing
        if rank >= first_imputed_rank + profile.n_missing
        else None
    )


def _compute_approx_profiles(values_df: DataFrame) -> dict[tuple, NumericProfile]:
    profiles = _compute_count_profiles(
        values_df, F.percentile_approx("value", 0.5, SKETCH_ACCURACY)
    )
    medians_df = create_local_dataframe(
        values_df.sparkSession,
        [
            (*key, profile.median)
            for key, profile in profiles.items()
            if profile.n_present
        ],
        f"{SUBSET_COL} int, position int, fill double",
    )
    quartiles = F.percentile_approx(
        F.coalesce("value", "fill"), list(QUARTILES), SKETCH_ACCURACY
    )
    for row in (
        values_df.join(F.broadcast(medians_df), _PROFILE_KEYS)
        .groupBy(*_PROFILE_KEYS)
        .agg(quartiles)
        .collect()
    ):
        profiles[row[:2]] = profiles[row[:2]]._replace(filled_quartiles=row[2])
    return profiles


def _build_scaled_missing_indicator(name: str, profile: NumericProfile) -> GapFlag:
    """Build a scaled missing indicator. Sorted indicators are zeros then ones, so the two counts give the quartiles."""
    q1, median, q3 = (
        interpolate_quantile(
            lambda rank: float(rank >= profile.n_present), _row_count(profile), fraction
        )
        for fraction in QUARTILES
    )
    return GapFlag(name, median, (q3 - q1) or 1.0)


def _row_count(profile: NumericProfile) -> int:
    return profile.n_present + profile.n_missing
