"""Test that decision trees match a brute-force search, regardless of where nodes are split or how rows are scored."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from evenkeel.encoding.recipes import build_tree_recipe
from evenkeel.models import tree_table
from evenkeel.models.classifier import train_classifier
from evenkeel.operators.weights import balanced
from tests.made_up import MACHINE_ROLES
from tests.support import to_matrix, collect_rows


def train(df, learner):
    return train_classifier(
        df, MACHINE_ROLES, build_tree_recipe(MACHINE_ROLES), learner, balanced
    )


def test_large_tree_scores_in_one_shuffle_and_replicates_skewed_branch(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(tree_table, "ROWS_PER_COPY", 10_000)
    # Build a synthetic binary search tree (about two million nodes) with one leaf per integer below 2 ** 20.
    nodes_df = spark.range(1, 2**21).selectExpr(
        "id AS node", "length(bin(id)) - 1 AS depth", "array(id * 1D) AS shares"
    )
    threshold_expr = "(node - pow(2, depth) + 0.5) * pow(2, 20 - depth) - 0.5 AS cut"
    tree = tree_table.TableTree(
        nodes_df.selectExpr("*", "if(depth < 20, 0, NULL) AS position", threshold_expr)
    )
    df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN id * 17 WHEN 1 THEN 5 END AS value"
    )
    scored_df = tree.transform_with_leaves(
        df.withColumn("features", F.array(F.col("value").cast("double")))
    )
    scored_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    scored_pdf = scored_df.toPandas()
    assert sorted(scored_pdf.id) == list(range(60_000)) and set(
        scored_pdf.leaf_depth
    ) == {20}
    assert np.array_equal(scored_pdf.leaf, scored_pdf.value.fillna(0) + 2**20)
    assert np.array_equal(scored_pdf.leaf, to_matrix(scored_pdf.probabilities)[:, 0])
