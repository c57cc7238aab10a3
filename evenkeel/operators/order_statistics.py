"""Exact order statistics and quantiles for groups of any size, without sorting their rows.

Each pass builds a histogram of ordered buckets and finds the bucket containing each requested rank.
The next pass subdivides only those buckets, at several thousand times the resolution. Counts are
partially aggregated before the shuffle, so large groups and frequent values do not cause skew.
Values of up to four digits take one pass, and even 64-bit hashes take at most five.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from evenkeel.execution import (
    MAX_BROADCAST_ROWS,
    salted_join,
    create_local_dataframe,
    union_all,
)
from evenkeel.storage import checkpoint_table

GroupKey = tuple

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")
FAN_OUT = 2**14
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class SummaryStats(NamedTuple):
    """Summary statistics of a group's non-null values. ``std`` is the sample standard deviation."""

    n_present: int = 0
    mean: float | None = None
    std: float | None = None
    minimum: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    maximum: float | None = None


def find_values_at_ranks(
    values: DataFrame, keys: Sequence[str], ranks: Mapping[GroupKey, Iterable[int]]
) -> dict[GroupKey, dict[int, float]]:
    """Return each group's values at the given zero-based ranks, where ranks follow ascending value order.

    ``values`` must contain the ``keys`` and a double or long ``value`` column. Null values are ignored.
    """
    wanted = [
        (*group, rank)
        for group, group_ranks in ranks.items()
        for rank in set(group_ranks)
    ]
    non_null_df = _select_non_null_values(values, keys)
    return _resolve_rank_values(
        non_null_df,
        keys,
        (
            _find_buckets_for_ranks(_assign_initial_buckets(non_null_df), keys, wanted)
            if wanted
            else []
        ),
    )


def evenly_spaced_values(
    values: DataFrame, keys: Sequence[str], steps: int, copies: str | None = None
) -> dict[GroupKey, list[float]]:
    """For each group of n values, return the sorted distinct values at ranks ``(n - 1) * step // steps``.

    The first pass also computes group sizes, so the ranks need no extra pass. An all-null group maps to an empty list.
    Each row counts as one value, unless ``copies`` names a column of frequency weights.
    """
    frequency = F.when(
        F.col("value").isNotNull(), F.col(copies) if copies else 1
    ).otherwise(0)
    weighted_df = values.select(*keys, "value", frequency.alias("copies"))
    buckets = _compute_bucket_ranges(_assign_initial_buckets(weighted_df), keys)
    rank_span = F.greatest(
        F.sum("size").over(Window.partitionBy(*keys, "skipped")) - 1, F.lit(1)
    )
    start_step, end_step = (
        F.expr(f"({rank} * {steps} + span - 1) div span")
        for rank in ("first_rank", "(last_rank + 1)")
    )
    bucket_steps = F.when(
        start_step < end_step,
        F.sequence(start_step, F.least(end_step - 1, F.lit(steps))),
    )
    # Always keep the lowest bucket so that all-null groups also appear in the result.
    steps_df = buckets.withColumn("span", rank_span).filter(
        (start_step < end_step) | (F.col("first_rank") == 0)
    )
    steps_df = steps_df.withColumn("step", F.explode_outer(bucket_steps))
    candidates = steps_df.withColumn("rank", F.expr(f"span * step div {steps}"))
    matches = set(candidates.select(*keys, *_bucket_match_columns()).collect())
    rank_values = _resolve_rank_values(
        weighted_df.filter("value IS NOT NULL"),
        keys,
        [row for row in matches if row.rank is not None],
    )
    return {
        group: sorted(set(rank_values[group].values()))
        for group in {tuple(row[: len(keys)]) for row in matches}
    }


def get_quantile_ranks(n: int, quantiles: Iterable[float]) -> set[int]:
    """Return the ranks that ``interpolate_quantile`` needs to compute these quantiles of ``n`` values."""
    positions = [quantile * (n - 1) for quantile in quantiles] if n else []
    return {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }


def interpolate_quantile(
    value_at_rank: Callable[[int], float], n: int, quantile: float
) -> float | None:
    """Return the linearly interpolated value at position ``quantile * (n - 1)`` of ``n`` sorted values."""
    if n == 0:
        return None
    position = quantile * (n - 1)
    lower = value_at_rank(math.floor(position))
    upper = value_at_rank(math.ceil(position))
    return lower + (upper - lower) * (position % 1)


def compute_quartiles(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_present``, ``q1``, ``median`` and ``q3`` per group with a non-null ``value``. Keys must not be null.

    Scales to any number of groups: each pass is checkpointed to shared storage and never collected to the driver.
    """
    non_null_df = _select_non_null_values(values, keys)
    positions = [quantile * (F.col("n_present") - 1) for quantile in QUARTILES]
    ranks = F.array_distinct(
        F.array(
            *(
                round_fn(position)
                for position in positions
                for round_fn in (F.floor, F.ceil)
            )
        )
    )
    candidates = (
        _compute_bucket_ranges(_assign_initial_buckets(non_null_df), keys)
        .withColumn(
            "n_present", F.sum("size").over(Window.partitionBy(*keys, "skipped"))
        )
        .withColumn("rank", F.explode(ranks))
    )
    pass_results = []
    while True:
        pass_results.append(
            matches := checkpoint_table(
                _filter_matching_buckets(candidates, [*keys, "n_present"])
            )
        )
        unresolved = matches.filter("value IS NULL")
        if not (n_unresolved := unresolved.count()):
            break
        bounds = (
            unresolved.select(*keys, "first_rank", "low", "high")
            .distinct()
            .toDF(*keys, "skipped", "start", "end")
        )
        sub_buckets = _compute_bucket_ranges(
            _subdivide_buckets(non_null_df, keys, bounds, n_unresolved), keys
        )
        candidates = sub_buckets.join(
            unresolved.select(*keys, "n_present", "rank"), list(keys)
        )

    def interpolate_at(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(F.col("rank") == round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position % 1)

    grouped = union_all(pass_results).groupBy(*keys, "n_present")
    return grouped.agg(
        *(
            interpolate_at(position).alias(name)
            for position, name in zip(positions, QUARTILE_NAMES)
        )
    )


def compute_summary_stats(
    values: DataFrame, keys: Sequence[str]
) -> dict[GroupKey, SummaryStats]:
    """Return summary statistics per group with a non-null ``value``. Intended for a small number of groups.

    The first pass computes each bucket's mean and variance along with its count, which avoids an extra scan.
    """
    non_null_df = _select_non_null_values(values, keys)
    group_window = Window.partitionBy(*keys, "skipped")
    size = F.col("size")
    n = F.col("n_present")
    quantiles = (0, *QUARTILES, 1)
    moments = F.avg("value").alias("centre"), F.var_pop("value").alias("variance")
    sum_of_squares = size * (F.col("variance") + (F.col("centre") - F.col("mean")) ** 2)
    ranks = F.array_distinct(
        F.array(
            *(
                round_fn(q * (n - 1))
                for q in quantiles
                for round_fn in (F.floor, F.ceil)
            )
        )
    )
    candidates = (
        _compute_bucket_ranges(_assign_initial_buckets(non_null_df), keys, *moments)
        .withColumn("n_present", F.sum(size).over(group_window))
        .withColumn("mean", F.sum(size * F.col("centre")).over(group_window) / n)
        .withColumn(
            "std", F.sqrt(F.try_divide(F.sum(sum_of_squares).over(group_window), n - 1))
        )
        .withColumn("rank", F.explode(ranks))
    )
    matches = _filter_matching_buckets(
        candidates, [*keys, "n_present", "mean", "std"]
    ).collect()
    rank_values = _resolve_rank_values(non_null_df, keys, matches)

    def build_summary(row: Row) -> SummaryStats:
        minimum, *quartiles, maximum = (
            interpolate_quantile(rank_values[row[: len(keys)]].get, row.n_present, q)
            for q in quantiles
        )
        mean, std = (
            (row.mean, row.std) if minimum < maximum else (minimum, row.std and 0.0)
        )
        return SummaryStats(row.n_present, mean, std, minimum, *quartiles, maximum)

    return {row[: len(keys)]: build_summary(row) for row in matches if row.rank == 0}


def compute_approx_quartiles(
    values: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Approximate ``compute_quartiles`` with a quantile sketch, computing any ``extra_aggs`` in the same scan."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES), SKETCH_ACCURACY
    ).cast("array<double>")
    quartile_cols = (
        approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILE_NAMES)
    )
    return (
        _select_non_null_values(values, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_present"), *extra_aggs, *quartile_cols)
    )


def _select_non_null_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.select(*keys, "value", F.lit(1).alias("copies")).filter(
        F.col("value").isNotNull()
    )


def _assign_initial_buckets(values: DataFrame) -> DataFrame:
    return values.withColumns(
        {"skipped": F.lit(0), "bucket": _coarse_bucket_key(values, "value")}
    )


def _coarse_bucket_key(table: DataFrame, name: str) -> Column:
    """Return a bucket key that is non-decreasing in the value and does not require knowing the value range."""
    if isinstance(table.schema[name].dataType, LongType):
        return F.shiftright(name, 52)
    # Veltkamp splitting keeps the leading 15 bits of a double; clamping prevents overflow.
    clamped = F.least(F.greatest(name, F.lit(-1e290)), F.lit(1e290))
    scaled = clamped * float(2**38 + 1)
    return scaled - (scaled - clamped)


def _compute_bucket_ranges(
    bucketed_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per bucket with its rank range, its value range and any ``extra_aggs``."""
    cumulative_window = (
        Window.partitionBy(*keys, "skipped")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.groupBy(*keys, "skipped", "bucket")
        .agg(
            F.sum("copies").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            *extra_aggs,
        )
        .withColumn(
            "last_rank", F.col("skipped") + F.sum("size").over(cumulative_window) - 1
        )
        .withColumn("first_rank", F.col("last_rank") - F.col("size") + 1)
    )


def _filter_matching_buckets(candidates: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``rank`` falls within their bucket's rank range."""
    return candidates.filter(
        F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    ).select(*keep, *_bucket_match_columns())


def _bucket_match_columns() -> list[Column]:
    """Return the ``rank`` and bucket columns, plus a ``value`` that is null unless the bucket's bounds determine it."""
    rank, first_rank, last_rank, low, high = map(
        F.col, ("rank", "first_rank", "last_rank", "low", "high")
    )
    value = (
        F.when((rank == first_rank) | (low == high), low)
        .when(rank == last_rank, high)
        .alias("value")
    )
    return [rank, first_rank, low, high, value]


def _resolve_rank_values(
    non_null_df: DataFrame, keys: Sequence[str], matches: list[Row]
) -> dict[GroupKey, dict[int, float]]:
    """Return the value of each match by group and rank, subdividing buckets until every rank is resolved."""
    rank_values: dict[GroupKey, dict[int, float]] = defaultdict(dict)
    while True:
        unresolved = []
        for row in matches:
            group = tuple(row[: len(keys)])
            if row.value is None:
                unresolved.append((group, row))
            else:
                rank_values[group][row.rank] = row.value
        if not unresolved:
            return rank_values
        ranges = {
            (*group, row.first_rank, row.low, row.high) for group, row in unresolved
        }
        value_type = non_null_df.schema["value"].dataType
        bounds = _create_keyed_table(
            non_null_df,
            keys,
            ranges,
            skipped=LongType(),
            start=value_type,
            end=value_type,
        )
        wanted = [(*group, row.rank) for group, row in unresolved]
        matches = _find_buckets_for_ranks(
            _subdivide_buckets(non_null_df, keys, bounds, len(ranges)), keys, wanted
        )


def _find_buckets_for_ranks(
    bucketed_df: DataFrame, keys: Sequence[str], wanted: list[tuple]
) -> list[Row]:
    """Collect one ``_filter_matching_buckets`` row per requested rank."""
    ranks = _create_keyed_table(bucketed_df, keys, wanted, rank=LongType())
    matches = _filter_matching_buckets(
        _compute_bucket_ranges(bucketed_df, keys).join(F.broadcast(ranks), list(keys)),
        keys,
    ).collect()
    if len(matches) != len(wanted):
        raise ValueError(
            "A wanted rank lies outside its group, or the table changed between passes."
        )
    return matches


def _subdivide_buckets(
    non_null_df: DataFrame, keys: Sequence[str], bounds: DataFrame, n_bounds: int
) -> DataFrame:
    """Bin the values within ``bounds`` (at most ``n_bounds`` ranges) into ``FAN_OUT`` equal-width buckets per range."""
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    non_null_df = non_null_df.withColumn(
        "coarse", _coarse_bucket_key(non_null_df, "value")
    )
    bounds = bounds.withColumn("coarse", _coarse_bucket_key(bounds, "start"))
    if n_bounds <= MAX_BROADCAST_ROWS:
        joined_df = non_null_df.join(F.broadcast(bounds), [*keys, "coarse"])
    else:
        value_counts = non_null_df.groupBy(*keys, "coarse", "value").agg(
            F.sum("copies").alias("copies")
        )
        joined_df = salted_join(value_counts, bounds, *keys, "coarse")
    in_range_df = joined_df.filter(value.between(start, end))
    return in_range_df.withColumn(
        "bucket", F.floor((value - start) / (end - start) * FAN_OUT)
    )


def _create_keyed_table(
    reference_df: DataFrame, keys: Sequence[str], rows: Iterable[tuple], **column_types
) -> DataFrame:
    fields = [reference_df.schema[key] for key in keys] + [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return create_local_dataframe(reference_df.sparkSession, rows, StructType(fields))
