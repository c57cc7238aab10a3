import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from evenkeel.operators.splits import (
    GroupFolds,
    Holdout,
    KFold,
    folds_from_column,
    mark_held_out_fold,
)
from evenkeel.queries import sampling

class_counts = st.lists(st.integers(1, 200), min_size=1, max_size=5).map(
    lambda sizes: dict(zip("abcde", sizes))
)


@settings(database=None)
@given(class_counts)
def test_holdout_sizes_use_largest_remainder_method(counts):
    n_rows = sum(counts.values())
    sizes = Holdout("id").sizes(counts)
    n_valid = -(-n_rows // 5)
    assert sum(valid for valid, _ in sizes.values()) == n_valid
    assert all(sum(sizes[label]) == n for label, n in counts.items())
    extra_rows = {
        label: sizes[label][0] - n_valid * n // n_rows for label, n in counts.items()
    }
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(n_valid * counts[label] % n_rows), label)
    )
    assert [extra_rows[label] for label in labels_by_remainder] == sorted(
        extra_rows.values(), reverse=True
    )
    assert set(extra_rows.values()) <= {0, 1}


@settings(database=None)
@given(class_counts, st.integers(2, 7))
def test_fold_sizes_match_round_robin_assignment(counts, n_folds):
    expected = Counter(
        (label, i % n_folds) for i, label in enumerate(Counter(counts).elements())
    )
    sizes = KFold("id", n_folds=n_folds).sizes(counts)
    assert sizes == {
        label: [expected[label, fold] for fold in range(n_folds)] for label in counts
    }


@pytest.mark.parametrize("n_rows", [0, 1, 3, 11, 35])
def test_split_sizes_are_exact_for_small_tables(spark, n_rows):
    df = spark.range(n_rows)
    assert Holdout("id")(df).where("split = 'valid'").count() == math.ceil(n_rows / 5)
    assert Counter(row.fold for row in KFold("id")(df).collect()) == Counter(
        i % 5 for i in range(n_rows)
    )


def test_stratified_split_sizes_on_edge_case_tables(spark, awkward_tables):
    split_counts = Counter(
        row[1:] for row in sampling.stratified_split(spark, awkward_tables).collect()
    )
    fold_counts = Counter(
        row[1:]
        for row in sampling.stratified_kfold_assign(spark, awkward_tables).collect()
    )
    counts = {"Zonked": 2, "at-risk": 74, "fit": 10, "unhealthy": 6}
    assert {
        label: (split_counts[label, "valid"], split_counts[label, "train"])
        for label in counts
    } == Holdout("id").sizes(counts)
    assert {
        label: [fold_counts[label, fold] for fold in range(5)] for label in counts
    } == KFold("id").sizes(counts)


@pytest.mark.parametrize("rule", [Holdout, KFold])
def test_assignment_depends_only_on_keys_and_seed(machines, rule):
    def get_assignments(df, seed):
        return {
            row.serial: row[-1]
            for row in rule("serial", "state", seed=seed)(df).collect()
        }

    assert get_assignments(machines, 42) == get_assignments(
        machines.orderBy(F.desc("serial")).repartition(17), 42
    )
    assert get_assignments(machines, 42) != get_assignments(machines, 43)


def test_holdout_is_independent_of_key_order_and_folds(spark):
    pdf = KFold("id")(Holdout("id")(spark.range(20_000))).toPandas()
    is_valid = pdf.split == "valid"
    for group_key in (pdf.id // 4000, pdf.id % 5, pdf.fold):
        assert np.abs(is_valid.groupby(group_key).mean() - 0.2).max() < 0.025


def test_rows_with_same_string_key_get_same_fold(spark):
    df = spark.range(300).select(
        F.concat(F.lit("site "), F.col("id") % 100).alias("key")
    )
    assert KFold("key")(df).distinct().count() == 100


def test_stratification_rejects_missing_or_null_labels(machines):
    with pytest.raises(ValueError, match="no target column"):
        Holdout("serial", "state")(machines.drop("state"))
    with pytest.raises(ValueError, match="have no value"):
        KFold("serial", "make")(machines)


def test_class_share_by_seed_matches_holdout_split(spark, small_tables):
    shares_pdf = sampling.class_share_by_seed(spark, small_tables).toPandas()
    split_counts = Counter(
        (row.split, row.health_condition)
        for row in sampling.holdout_split(spark, small_tables).collect()
    )
    assert {
        (row.split, row.health_condition): row.n_rows
        for row in shares_pdf[shares_pdf.seed == 42].itertuples()
    } == split_counts
    assert len(shares_pdf) == 24 and set(shares_pdf.side_rows) == {400, 1600}
    assert shares_pdf.groupby(["seed", "split"]).pct.sum().tolist() == pytest.approx(
        [100] * 8
    )
    assert shares_pdf.groupby(["split", "health_condition"]).n_rows.nunique().max() > 1


def test_class_share_by_fold_matches_folds_and_includes_absent_classes(
    spark, awkward_tables
):
    shares_pdf = sampling.class_share_by_fold(spark, awkward_tables).toPandas()
    assert len(shares_pdf) == 2 * 5 * 4
    for method, query in (
        ("plain", sampling.kfold_assign),
        ("stratified", sampling.stratified_kfold_assign),
    ):
        counts = Counter(row[1:] for row in query(spark, awkward_tables).collect())
        for label, class_pdf in shares_pdf[shares_pdf.method == method].groupby(
            "health_condition"
        ):
            assert class_pdf.n_rows.tolist() == [
                counts[label, fold] for fold in class_pdf.fold
            ]
            pct = 100 * class_pdf.n_rows / class_pdf.fold_rows
            actual_stats = class_pdf[["mean_pct", "var_pct", "std_pct"]].to_numpy()
            assert np.allclose(
                actual_stats, [pct.mean(), pct.var(ddof=0), pct.std(ddof=0)]
            )


def test_custom_folds_preserve_all_rows_and_columns(spark, machines):
    fold_lookup_df = create_local_dataframe(
        spark, [("ace", 0), ("b.c", 1)], "make string, batch int"
    )
    by_make_df = mark_held_out_fold(
        machines, GroupFolds(fold_lookup_df, "make", "batch"), fold=0
    )
    by_column_df = mark_held_out_fold(
        by_make_df.withColumnRenamed("fold", "own"), folds_from_column("own"), fold=0
    )
    for split_df in (by_make_df, by_column_df):
        assert set(machines.columns) < set(split_df.columns)
        rows = split_df.collect()
        assert len(rows) == 600
        assert all((row.side == "held_out") == (row.make == "ace") for row in rows)
