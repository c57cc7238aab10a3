"""Check that the sketch-based approximations stay within their stated error bounds of exact pandas results."""

import numpy as np
import pandas as pd
import pytest
from evenkeel.health import TARGET
from evenkeel.queries import features, profiling


def read(data_dir, dataset):
    return pd.read_parquet(f"{data_dir}/health_{dataset}.parquet")


def assert_quantiles(values, estimates, probabilities=(0.25, 0.5, 0.75)):
    for estimate, probability in zip(estimates, probabilities):
        assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_describe(spark, medium_tables):
    rows = profiling.approx_describe(spark, medium_tables).collect()
    assert len(rows) == 14
    for row in rows:
        values = read(medium_tables, row.dataset)[row.feature].dropna()
        expected = len(values), values.mean(), values.std(), values.min(), values.max()
        assert (
            row.n_present,
            row.mean,
            row.std,
            row.minimum,
            row.maximum,
        ) == pytest.approx(expected)
        assert_quantiles(values, [row.q1, row.median, row.q3])


def test_box_stats(spark, medium_tables):
    train = read(medium_tables, "train")
    rows = profiling.approx_box_stats(spark, medium_tables).collect()
    assert len(rows) == 21
    for row in rows:
        values = train[train[TARGET] == row[TARGET]][row.feature].dropna()
        assert_quantiles(values, [row.q1, row.median, row.q3])
        fence_offset = 1.5 * (row.q3 - row.q1) + 1e-9
        inliers = values[values.between(row.q1 - fence_offset, row.q3 + fence_offset)]
        assert (row.whisker_low, row.whisker_high) == (inliers.min(), inliers.max())
        assert (row.n_below, row.n_above) == (
            (values < inliers.min()).sum(),
            (values > inliers.max()).sum(),
        )


@pytest.mark.parametrize(
    ("tables", "n_features"), [("medium_tables", 7), ("awkward_tables", 6)]
)
def test_robust_scale(spark, request, tables, n_features):
    data_dir = request.getfixturevalue(tables)
    rows = features.approx_robust_scale(spark, data_dir).collect()
    assert len(rows) == n_features
    for row in rows:
        train = read(data_dir, "train")[row.feature]
        test = read(data_dir, "test")[row.feature]
        assert_quantiles(train.dropna(), [row.fill_value], [0.5])
        assert_quantiles(train.fillna(row.fill_value), [row.q1, row.centre, row.q3])
        assert (
            row.scale == ((row.q3 - row.q1) or 1)
            and row.test_filled == test.isna().sum()
        )
        assert row.test_mean == pytest.approx(
            ((test.fillna(row.fill_value) - row.centre) / row.scale).mean()
        )


def test_density_skips_constant_and_all_missing_features(spark, awkward_tables):
    curves = (
        profiling.approx_density(spark, awkward_tables)
        .where("dataset = 'train'")
        .toPandas()
    )
    assert len(curves) == 5 * 200 and not {"heart_rate", "bmi"} & set(curves.feature)
