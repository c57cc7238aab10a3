"""Check that bin edges are computed from value counts pre-aggregated within each task."""

import math

import numpy as np
from pyspark.sql import functions as F

from evenkeel.models import binning
from evenkeel.models.binning import Binning


def test_preaggregates_duplicates_before_ranking_and_keeps_bin_edges_exact(
    spark, monkeypatch
):
    evenly_spaced_values = binning.evenly_spaced_values
    ranked_row_counts = []

    def record_row_count(values, *args):
        ranked_row_counts.append(values.count())
        return evenly_spaced_values(values, *args)

    monkeypatch.setattr(binning, "evenly_spaced_values", record_row_count)
    features_expr = (
        "array(double(id * id % 50), 1 + id % 97 * 1e-9, double(NULL)) AS features"
    )
    examples_df = spark.range(0, 6000, 1, 2).selectExpr("id", features_expr)
    ids = np.arange(6000)
    binnings = Binning.fit_subsets(
        examples_df, [F.lit(True), F.when(F.col("id") < 4000, True)], 8
    )
    for bins, subset_ids in zip(binnings, [ids, ids[:4000]], strict=True):
        for edges, values in zip(
            bins.upper_ends, [subset_ids * subset_ids % 50, 1 + subset_ids % 97 * 1e-9]
        ):
            expected = np.unique(
                np.sort(values)[(len(subset_ids) - 1) * np.arange(8) // 7]
            )[:-1]
            assert edges[np.isfinite(edges)].tolist() == expected.tolist()
        assert bins.upper_ends[2].tolist() == [math.inf]
    assert ranked_row_counts[0] < 1000


def test_scans_input_once_even_with_closely_spaced_values(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    examples_df = (
        spark.range(1001)
        .mapInArrow(count_rows, "id long")
        .selectExpr("array(1 + id * 1e-9) AS features")
    )
    (bins,) = Binning.fit_subsets(examples_df, [F.lit(True)], 5)
    assert bins.upper_ends[0].tolist() == [
        *(1 + np.arange(0, 1000, 250) * 1e-9),
        math.inf,
    ]
    assert rows_read.value == 1001
